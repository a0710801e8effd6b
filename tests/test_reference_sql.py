"""Every job with reference SQL returns exactly what the SQL states."""

import pytest

from rentlens.plans.catalog import JOBS
from rentlens.plans.reference import reference_sql, reference_sql_names
from tests.compare import diff, duckdb_rows, normalise

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = JOBS[name](spark, data_dir)
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    assert df.columns == cols, (df.columns, cols)
    actual = normalise(df.collect())
    exp = normalise(expected)
    assert actual == exp, diff(exp, actual)
