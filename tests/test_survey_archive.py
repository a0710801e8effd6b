"""Survey files of several layouts in one table."""

from rentlens.plans.ingest import survey_archive_from_files


def test_survey_archive_reads_each_layout_by_its_header(spark, tmp_path):
    # Made-up survey files: one cleaned by hand, one raw, one summary.
    files = {
        "m/average_rent_oct-2020.csv": 'area,bachelor,total\n"A ""b""\nc",1200,\n,5.5,x\n',
        "m/median_rent_oct-2020.csv": ",bachelor,,total,,\nA,**,,\"1,234\",a ,\nA,7,b,8,,\n",
        "m/summary_oct-2020.csv": ',vacancy_rate,,units,\nZone,++,,"19,852",c \n',
    }
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
    rows = {tuple(r)[0][2:5] + str(r["line_no"]) + r["measure"]: tuple(r)[2:] for r in survey_archive_from_files(spark, str(tmp_path)).collect()}
    assert rows == {
        "ave1bachelor": ('A "b"\nc', "bachelor", 1200.0, None), "ave1total": ('A "b"\nc', "total", None, None),
        "ave2bachelor": (None, "bachelor", 5.5, None), "ave2total": (None, "total", None, None),
        "med1bachelor": ("A", "bachelor", None, None), "med1total": ("A", "total", 1234.0, "a"),
        "med2bachelor": ("A", "bachelor", 7.0, "b"), "med2total": ("A", "total", 8.0, None),
        "sum1vacancy_rate": ("Zone", "vacancy_rate", None, None), "sum1units": ("Zone", "units", 19852.0, "c"),
    }
