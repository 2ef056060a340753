"""Queries over all trip datasets and over landed files."""

import datetime as dt
import json

import pytest
from conftest import data_dir, trips_frame, ts
from oracle_compare import multiset
from pyspark.sql import functions as F

from triplake import jobs, schemas
from triplake.operators import datasets
from triplake.sources import tables


def test_unified_rows_keep_their_values(spark):
    d = data_dir("sf0.001")
    got = jobs.unify_trip_datasets(spark, d)
    counts = {r["dataset"]: r["count"] for r in got.groupBy("dataset").count().collect()}
    assert counts == {name: tables.read_dataset(spark, d, name).count() for name in datasets.DATASETS}
    source = {(r["source_month"], r["source_row"]): r for r in tables.read_dataset(spark, d, "fhvhv").collect()}
    for r in got.filter("dataset = 'fhvhv'").collect():
        s = source[r["source_month"], r["source_row"]]
        assert (r["trip_distance"], r["fare_amount"], r["tip_amount"], r["pickup_location_id"], r["passenger_count"]) \
            == (s["trip_miles"], s["base_passenger_fare"], s["tips"], s["PULocationID"], None)
    fhv = got.filter("dataset = 'fhv'")
    assert fhv.filter("gross_revenue IS NOT NULL").isEmpty() and not fhv.filter("trip_minutes > 0").isEmpty()


def test_shares_of_a_zone_and_day_add_up(spark):
    got = jobs.dataset_zone_daily_share(spark, data_dir("sf0.001"))
    total = got.groupBy("service_day", "pickup_borough", "pickup_zone").agg(F.sum("trip_share").alias("together"))
    assert total.filter("abs(together - 1) > 1e-9").isEmpty() and total.count() > 100


def test_other_datasets_land_with_their_own_columns(spark):
    d = data_dir("sf0.001")
    lines = jobs.ingest_other_datasets(spark, d).collect()
    for name in ("green", "fhv", "fhvhv"):
        source = tables.read_dataset(spark, d, name).filter(F.col("source_month").isin(jobs.REFRESH_MONTHS))
        own = [c for c in source.columns if c not in ("source_month", "source_row")]
        records = [json.loads(r["line"]) for r in lines if r["file_path"].startswith(name + "/")]
        assert all(list(r) == own for r in records)
        as_sent = [tuple(v.isoformat() if isinstance(v, dt.datetime) else v for v in r)
                   for r in source.select(*own).collect()]
        assert multiset(tuple(r.values()) for r in records) == multiset(as_sent)


def lines_frame(spark, texts, month="2025-08"):
    return spark.createDataFrame([(f"yellow/{month}/batch_00001.jsonl", i, None, t) for i, t in enumerate(texts, 1)],
                                 schemas.BRONZE_LINE_SCHEMA)


GOOD = {"tpep_pickup_datetime": "2025-08-10T10:00:00", "tpep_dropoff_datetime": "2025-08-10T10:20:00",
        "passenger_count": 1, "trip_distance": 2.5, "PULocationID": 1, "DOLocationID": 2, "fare_amount": 3.0}


def test_speeds(spark):
    trips = trips_frame(spark, [
        {"trip_distance": 40.0, "tpep_dropoff_datetime": ts(10, 30)}, {"trip_distance": 40.1, "tpep_dropoff_datetime": ts(10, 30)},
        {"trip_distance": 0.0}, {"trip_distance": float("nan")}, {"trip_distance": None}, {"trip_distance": -1.0},
        {"tpep_dropoff_datetime": ts(10, 0)}, {"VendorID": None, "trip_distance": None}])
    got = datasets.speed_profile(datasets.with_speed(trips)).collect()
    assert multiset(got) == multiset([("2025-08", 1, 7, 3, 1, 1, 40.1 * 3600 / 1800), ("2025-08", None, 1, 0, 0, 0, None)])


def test_forecast_is_close_to_the_plain_mean_and_blind_to_the_week_itself(spark):
    hours = jobs.zone_hourly_metrics(spark, data_dir("sf0.01")).cache()
    args = ("2025-01-01", "2025-08-25")
    got = datasets.demand_forecast(hours, *args).toPandas()
    groups = hours.filter("pickup_hour >= '2025-01-01' AND pickup_hour < '2025-08-25'")
    assert len(got) == 168 * groups.select("pickup_borough", "pickup_zone").distinct().count()
    assert (got["predicted_trips"] >= 0).all()
    plain = groups.groupBy("pickup_borough", "pickup_zone", F.hour("pickup_hour").alias("h")).agg(
        (F.sum("trips") / 236).alias("mean")).toPandas()
    both = got.assign(h=got["pickup_hour"].dt.hour).merge(plain, "left", ["pickup_borough", "pickup_zone", "h"]).fillna({"mean": 0})
    error = lambda column: ((both[column] - both["actual_trips"]) ** 2).sum()
    assert error("predicted_trips") <= 1.05 * error("mean")
    changed = datasets.demand_forecast(hours.withColumn("trips", F.expr("if(pickup_hour >= '2025-08-25', 7, trips)")), *args)
    keys = ["pickup_borough", "pickup_zone", "pickup_hour"]
    assert changed.toPandas().sort_values(keys)["predicted_trips"].tolist() == pytest.approx(
        got.sort_values(keys)["predicted_trips"].tolist())


def _stale_by_hand(lines):
    """Files of which every line stands in a newer file of their partition, compared file by file."""
    texts, age = {}, {}
    for r in lines:
        age[r["file_path"]] = max(age.get(r["file_path"], r["modified_at"]), r["modified_at"])
        texts.setdefault(r["file_path"], set()).update([r["line"]] if r["line"].strip() else [])
    newer = {f: [g for g in texts if g.split("/")[:2] == f.split("/")[:2] and (age[g], g) > (age[f], f)] for f in texts}
    return {f for f in texts if all(any(t in texts[g] for g in newer[f]) for t in texts[f])}


def test_estimated_fares_are_close_and_always_there(spark):
    d = data_dir("sf0.01")
    got = jobs.fare_estimate(spark, d).cache()
    clean = jobs.clean_trips(spark, d)
    assert got.count() == jobs.silver.clean_trips(tables.read_trip_records(spark, d).filter("source_month = '2025-08'")).count()
    assert got.filter("estimated_fare IS NULL OR isnan(estimated_fare) OR estimated_fare <= 0").isEmpty()
    rate = clean.agg(F.median("fare_per_mile")).first()[0]
    rows = got.join(tables.read_trip_records(spark, d).select("source_month", "source_row", "trip_distance"),
                    ["source_month", "source_row"])
    ours, plain = rows.agg(F.median(F.abs(F.col("estimated_fare") - F.col("fare_amount"))),
                           F.median(F.abs(F.col("trip_distance") * rate - F.col("fare_amount")))).first()
    assert ours <= 0.7 * plain


def test_fares_of_odd_distances(spark):
    from triplake.operators import fares
    trained = spark.createDataFrame([(1.0, 8.0)] * 20 + [(5.0, 20.0)] * 3 + [(float("nan"), 900.0), (1.0, float("inf"))],
                                    "trip_distance double, fare_amount double")
    trips = spark.createDataFrame([(1.1,), (5.0,), (2000.0,), (float("nan"),), (float("inf"),), (1e308,)],
                                  "trip_distance double")
    got = dict(zip("abcdef", (r["estimated_fare"] for r in fares.estimate_fares(trained, trips).collect())))
    assert got == {"a": 8.0, "b": 40.0, "c": 16000.0, "d": 8.0, "e": 8.0, "f": 8.0}
