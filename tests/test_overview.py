"""Entire homes against vacant rentals, on a made-up metro with expected values worked out by hand."""

import datetime
import json

from rentlens.plans.overview import entire_homes_vs_vacant_rentals

SQUARE = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]


def test_homes_per_vacant_unit(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    measures = ("vacancy_rate", "availability_rate", "average_rent", "median_rent", "pct_change", "units")
    summaries = [("m/summary_oct-2021.csv", 1, "Zone", "9.9", "5"), ("m/summary_oct-2021.csv", 2, "M CMA", "2.5", "1,600"),
                 ("m/summary_oct-2022.csv", 1, "M CMA", "**", "1,700"), ("m/summary_oct-2019.csv", 1, "M CMA", "0.0", "10"),
                 ("n/summary_oct-2021.csv", 1, "N CMA", "10", "100")]
    rows = [(release, line, zone, rate, None, None, None, None, units) for release, line, zone, rate, units in summaries]
    write("rent_summaries", rows, "release string, line_no int, zone string, " + ", ".join(f"{m} string" for m in measures))
    shape = json.dumps({"type": "Polygon", "coordinates": [SQUARE]})
    write("region_shapes", [("m/b.geojson", 0, "R", "Polygon", shape, "{}")],
          "collection string, feature_pos int, name string, geometry_type string, geometry string, properties string")
    day = datetime.date
    home = "Entire home/apt"
    listings = [
        (1, 10, day(2021, 9, 5), home, 1.0, 1.0), (1, 10, day(2021, 9, 5), home, 1.0, 1.0), (2, 10, day(2021, 9, 7), home, 0.5, 1.5),
        (3, 10, day(2021, 9, 5), "Private room", 1.0, 1.0), (4, 10, day(2021, 9, 5), home, 2.0, 1.0), (5, 10, day(2021, 9, 5), home, None, 1.0),
        (6, 11, day(2021, 11, 1), home, 1.0, 1.0), (7, 9, day(2021, 3, 1), home, 1.0, 1.0),
    ]
    write("listing_snapshots", listings, "id bigint, scrape_id bigint, last_scraped date, room_type string, latitude double, longitude double")
    found = {(r.folder, r.survey_year): tuple(r)[2:] for r in entire_homes_vs_vacant_rentals(spark, str(tmp_path)).collect()}
    assert found == {
        ("m", 2021): (1600, 2.5, 40.0, 10, 2, 0.05),
        ("m", 2022): (1700, None, None, 11, 1, None),
        ("m", 2019): (10, 0.0, 0.0, None, None, None),
        ("n", 2021): (100, 10.0, 10.0, 10, 0, 0.0),
    }
