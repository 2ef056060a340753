"""Per-trip measures, the silver filter and the load summary on hand-made rows."""

import math

import pytest
from conftest import trips_frame, ts
from pyspark.sql import functions as F

from triplake.operators import silver

DURATIONS = [
    # pickup, dropoff, boundary minutes, elapsed minutes, kept by boundary, kept by elapsed
    (ts(10, 0, 59), ts(10, 1, 1), 1, 2 / 60, True, False),
    (ts(10, 0, 0), ts(10, 0, 59), 0, 59 / 60, False, False),
    (ts(10, 0, 0), ts(14, 0, 0), 240, 240.0, True, True),
    (ts(10, 0, 0), ts(14, 0, 59), 240, 240 + 59 / 60, True, False),
    (ts(10, 0, 59), ts(14, 1, 0), 241, 240 + 1 / 60, False, False),
    (ts(10, 0, 0), ts(9, 50, 0), -10, -10.0, False, False),
]


@pytest.mark.parametrize("pickup,dropoff,boundary,elapsed,keep_b,keep_e", DURATIONS)
def test_duration_rules(spark, pickup, dropoff, boundary, elapsed, keep_b, keep_e):
    df = trips_frame(spark, [{"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff}])
    m = silver.trip_measures(df).first()
    assert m["trip_minutes"] == boundary
    assert math.isclose(m["elapsed_minutes"], elapsed, rel_tol=1e-12)
    assert silver.clean_trips(df).count() == int(keep_b)
    assert silver.clean_trips(df, duration="elapsed").count() == int(keep_e)


def test_elapsed_drops_sub_second_parts(spark):
    import datetime as dt
    df = trips_frame(spark, [{"tpep_pickup_datetime": dt.datetime(2025, 8, 1, 10, 0, 0, 900000),
                              "tpep_dropoff_datetime": dt.datetime(2025, 8, 1, 10, 1, 0, 100000)}])
    assert silver.trip_measures(df).first()["elapsed_minutes"] == 1.0


CASES = [
    # overrides, kept in silver, counted invalid
    ({"passenger_count": 1}, True, False),
    ({"passenger_count": 6}, True, False),
    ({"passenger_count": 0}, False, True),
    ({"passenger_count": 7}, False, True),
    ({"passenger_count": None}, False, False),
    ({"passenger_count": None, "fare_amount": -3.0}, False, True),
    ({"trip_distance": 0.0}, False, True),
    ({"PULocationID": None}, False, True),
    ({"DOLocationID": None}, False, True),
    ({"trip_distance": None}, False, False),
    ({"trip_distance": float("nan")}, True, False),
]


@pytest.mark.parametrize("over,kept,invalid", CASES)
def test_cleaning_cases(spark, over, kept, invalid):
    df = trips_frame(spark, [over])
    assert silver.clean_trips(df).count() == int(kept)
    assert silver.trip_measures(df).first()["invalid_trip_flag"] is invalid
    s = silver.data_quality_summary(df).first()
    assert (s["bronze_rows"], s["invalid_bronze_rows"], s["silver_rows"]) == (1, int(invalid), int(kept))


def test_revenue_defaults_only_the_zone_fee(spark):
    df = trips_frame(spark, [{"cbd_congestion_fee": None}, {"congestion_surcharge": None}])
    rows = silver.clean_trips(df).orderBy("congestion_surcharge").collect()
    assert len(rows) == 2
    by_surcharge = {r["congestion_surcharge"]: r for r in rows}
    assert by_surcharge[None]["gross_revenue"] is None
    assert by_surcharge[2.5]["cbd_congestion_fee"] == 0.0
    assert by_surcharge[2.5]["gross_revenue"] == 12.5 + 2.0 + 0.0 + 2.5 + 0.0


def test_fare_per_mile(spark):
    df = trips_frame(spark, [{"trip_distance": 0.0}, {"trip_distance": -2.0}, {"trip_distance": 5.0}])
    got = sorted(silver.trip_measures(df).select("source_row", "fare_per_mile").collect())
    assert [r[1] for r in got] == [None, -6.25, 2.5]


def test_silver_flag_is_false_and_columns(spark):
    out = silver.clean_trips(trips_frame(spark, [{}]))
    assert out.first()["invalid_trip_flag"] is False
    assert "airport_fee" in out.columns and "pickup_ts" in out.columns


def test_empty_summary_is_zero(spark):
    s = silver.data_quality_summary(trips_frame(spark, []).filter(F.lit(False))).first()
    assert (s["bronze_rows"], s["invalid_bronze_rows"], s["silver_rows"]) == (0, 0, 0)


def test_out_of_month_direction(spark):
    import datetime as dt
    df = trips_frame(spark, [
        {"tpep_pickup_datetime": dt.datetime(2025, 7, 31, 23, 59, 59)},
        {"tpep_pickup_datetime": dt.datetime(2025, 9, 1, 0, 0, 0)},
        {"tpep_pickup_datetime": dt.datetime(2025, 8, 31, 23, 59, 59)},
    ])
    got = {r["source_row"]: r["direction"] for r in silver.out_of_month_trips(df).collect()}
    assert got == {0: "early", 1: "late"}
