"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from canvass import jobs
from canvass.sql import available, reference_sql
from tests.helpers import diff, duck, duck_rows, scale_dir, spark_rows

QUERIES = available()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, data):
    d = scale_dir(data)
    cols, got = spark_rows(getattr(jobs, name)(spark, d))
    ref_cols, want = duck_rows(duck(d), reference_sql(name))
    assert cols == ref_cols
    assert got == want, diff(got, want)
