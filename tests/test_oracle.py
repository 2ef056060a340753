"""Every query with expected-result SQL returns what that SQL returns in DuckDB."""

import pytest
from conftest import data_dir
from oracle_compare import diff

from triplake import jobs
from triplake.oracle import oracle_queries

QUERIES = sorted(oracle_queries())
# The odd tables are checked for every query but the slow end-to-end pipelines.
PIPELINES = {"landing_source_diff", "stream_quality_counts"}
TRIP_AND_LINE_QUERIES = [q for q in QUERIES if q not in PIPELINES]


def _check(spark, name, scale):
    d = data_dir(scale)
    spark_cols, sql_cols, only_spark, only_sql = diff(getattr(jobs, name)(spark, d),
                                                      oracle_queries()[name], d)
    assert spark_cols == sql_cols
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, name):
    _check(spark, name, "sf0.01")


@pytest.mark.parametrize("name", TRIP_AND_LINE_QUERIES)
def test_matches_expected_sql_on_odd_rows(spark, name):
    _check(spark, name, "odd")


def test_sorted_profile_order(spark):
    rows = jobs.payment_profile_sorted(spark, data_dir("sf0.01")).collect()
    trips = [r["trips"] for r in rows]
    assert trips == sorted(trips, reverse=True)
