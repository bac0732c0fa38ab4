"""Every job with expected-result SQL returns the same rows as DuckDB does."""

import pytest

from folio import jobs
from folio.plans.sql import expected_names, expected_sql
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", expected_names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_expected_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck_rows(data_dir, expected_sql(name))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", expected_names())
def test_matches_expected_sql_on_odd_rows(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck_rows(data_dir, expected_sql(name))
    assert_same_rows(got, want)
