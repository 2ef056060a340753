"""Batch pipeline laws: reruns replace, merges equal full rebuilds, windows and ordering."""

import datetime as dt
import tempfile

from conftest import data_dir, trips_frame
from oracle_compare import multiset
from pyspark.sql import functions as F

from triplake import jobs
from triplake.operators import gold, merge, profiling, silver
from triplake.plans import batch_refine
from triplake.sources import tables


def _root(spark):
    from triplake.session import shared_dir
    import os
    path = os.path.join(shared_dir(spark).replace("file:", ""), "tests")
    os.makedirs(path, exist_ok=True)
    return tempfile.mkdtemp(dir=path)


def test_batch_refine_rerun_changes_nothing(spark):
    d = data_dir("sf0.001")
    trips, zones = tables.read_trip_records(spark, d), tables.read_zone_lookup(spark, d)
    root = _root(spark)
    first = sorted(tuple(r) for r in batch_refine.refine(spark, trips, zones, root).collect())
    gold_before = multiset(spark.table("gold.zone_hourly_metrics").collect())
    second = sorted(tuple(r) for r in batch_refine.refine(spark, trips, zones, root).collect())
    assert first == second
    assert multiset(spark.table("gold.zone_hourly_metrics").collect()) == gold_before
    counts = dict(((r[0], r[1]), r[2]) for r in first)
    assert counts[("bronze", "yellow_tripdata")] == trips.count()
    assert counts[("silver", "data_quality_summary")] == 1
    view = spark.table("gold.latest_hourly_view").count()
    assert view == counts[("gold", "latest_hourly_view")] > 0


def test_refine_fails_without_inputs(spark):
    import pytest
    root = _root(spark)
    with pytest.raises(Exception):
        batch_refine.refine_files(spark, f"{root}/missing/yellow_tripdata_*.parquet",
                                  f"{root}/missing/zones.csv", root)


def test_summary_counts_add_up(spark):
    d = data_dir("sf0.01")
    trips = tables.read_trip_records(spark, d)
    s = silver.data_quality_summary(trips).first()
    assert s["bronze_rows"] > s["invalid_bronze_rows"] + s["silver_rows"]
    monthly = silver.monthly_load_summary(trips).agg(
        F.sum("bronze_rows"), F.sum("invalid_bronze_rows"), F.sum("silver_rows")).first()
    assert tuple(monthly) == (s["bronze_rows"], s["invalid_bronze_rows"], s["silver_rows"])
    clean = silver.clean_trips(trips)
    assert gold.payment_type_metrics(clean).agg(F.sum("trips")).first()[0] == s["silver_rows"]


def test_silver_upsert_rerun_and_empty_month(spark):
    d = data_dir("sf0.001")
    trips = tables.read_trip_records(spark, d)
    path = _root(spark) + "/silver"
    merge.write_silver(trips, path)
    full = multiset(spark.read.parquet(path).collect())
    merge.write_silver(trips, path, ["2025-07", "2025-08"])
    assert multiset(spark.read.parquet(path).collect()) == full
    merge.write_silver(trips.filter(F.col("source_month") != "2025-08"), path, ["2025-08"])
    months = {r[0] for r in spark.read.parquet(path).select("source_month").distinct().collect()}
    assert "2025-08" not in months and "2025-07" in months


def test_gold_merges_equal_full_rebuild(spark):
    d = data_dir("sf0.01")
    zone = multiset(jobs.gold_zone_hourly_merge(spark, d).collect())
    assert zone == multiset(jobs.zone_hourly_metrics(spark, d).collect())
    pay = multiset(jobs.gold_payment_type_merge(spark, d).collect())
    assert pay == multiset(jobs.payment_type_metrics(spark, d).collect())


def test_merge_deletes_groups_left_without_trips(spark):
    trips = trips_frame(spark, [{"source_month": "2025-07",
                                 "tpep_pickup_datetime": dt.datetime(2025, 7, 3, 9, 5),
                                 "tpep_dropoff_datetime": dt.datetime(2025, 7, 3, 9, 25)},
                                {"source_month": "2025-08"}])
    zones = spark.createDataFrame([(10, "B", "Z", "S")],
                                  "location_id int, borough string, zone string, service_zone string")
    root = _root(spark)
    merge.refresh_months(spark, trips, zones, ["2025-07", "2025-08"], f"{root}/silver", f"{root}/zh", f"{root}/pd")
    assert spark.sql(merge.ZONE_HOURLY_SQL.format(path=f"{root}/zh")).count() == 2
    remaining = trips.filter(F.col("source_month") != "2025-07")
    merge.refresh_months(spark, remaining, zones, ["2025-07"], f"{root}/silver", f"{root}/zh", f"{root}/pd")
    hours = [r["pickup_hour"] for r in spark.sql(merge.ZONE_HOURLY_SQL.format(path=f"{root}/zh")).collect()]
    days = [r["service_day"] for r in spark.sql(merge.PAYMENT_DAILY_SQL.format(path=f"{root}/pd")).collect()]
    assert hours == [dt.datetime(2025, 8, 10, 10, 0)]
    assert days == [dt.datetime(2025, 8, 10, 0, 0)]


def test_trailing_window_bound(spark):
    rows = [(dt.datetime(2025, 8, 31, 12), "B", "Z"), (dt.datetime(2025, 8, 24, 12), "B", "Z"),
            (dt.datetime(2025, 8, 24, 11), "B", "Z")]
    g = spark.createDataFrame(rows, "pickup_hour timestamp_ntz, pickup_borough string, pickup_zone string")
    kept = sorted(r[0] for r in gold.latest_hourly(g).collect())
    assert kept == [dt.datetime(2025, 8, 24, 12), dt.datetime(2025, 8, 31, 12)]


def test_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    trips = tables.read_trip_records(spark, d)
    approx = {(r["month"], r["q"]): r for r in profiling.fare_distance_quantiles(trips).collect()}
    clean = silver.clean_trips(trips, keep=["source_month"]).select(
        "source_month", "fare_amount", "trip_distance", "trip_minutes").toPandas()
    for month, grp in clean.groupby("source_month"):
        n = len(grp)
        for q in (0.5, 0.9, 0.99):
            row = approx[(month, q)]
            for col in ("fare_amount", "trip_distance", "trip_minutes"):
                values = sorted(grp[col].astype(float))
                exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
                got = row[col]
                assert got in values
                lo = sum(1 for v in values if v < got) + 1
                hi = sum(1 for v in values if v <= got)
                assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_zone_audit_and_unmatched(spark):
    d = data_dir("sf0.01")
    audit = {(r["kind"], r["subject"]): r["rows"] for r in jobs.zone_lookup_audit(spark, d).collect()}
    assert audit[("repeated_id", "77")] == 2
    assert audit[("shared_name", "Isleport / Three Isles")] == 3
    missing = {r["PULocationID"] for r in jobs.trips_without_zone(spark, d).collect()}
    listed = {r[0] for r in jobs.normalize_zones(spark, d).select("location_id").collect()}
    assert not missing & listed


def test_refresh_interrupted_before_gold_is_completed_by_the_next(spark, monkeypatch):
    import pytest
    d = data_dir("sf0.001")
    trips = tables.read_trip_records(spark, d)
    zones = silver.normalize_zones(tables.read_zone_lookup(spark, d))
    root = _root(spark)
    merge.write_silver(trips, f"{root}/silver")
    merge.update_sums(spark, f"{root}/silver", f"{root}/zh", lambda rows: merge.zone_hour_sums(rows, zones))
    # The refresh removes August's trips, then dies before its gold step (a made-up failure).
    without_august = trips.filter(F.col("source_month") != "2025-08")

    def fail(*args, **kwargs):
        raise RuntimeError("injected failure")

    original = merge.zone_hour_sums
    monkeypatch.setattr(merge, "zone_hour_sums", fail)
    with pytest.raises(RuntimeError):
        merge.refresh_months(spark, without_august, zones, ["2025-08"], f"{root}/silver", f"{root}/zh")
    monkeypatch.setattr(merge, "zone_hour_sums", original)
    # The next refresh is of another month and mends August too.
    merge.refresh_months(spark, trips, zones, ["2025-03"], f"{root}/silver", f"{root}/zh")
    assert merge.months_out_of_date(spark, f"{root}/silver", f"{root}/zh") == []
    expected = gold.zone_hourly_metrics(spark.read.parquet(f"{root}/silver"), zones)
    assert multiset(spark.sql(merge.ZONE_HOURLY_SQL.format(path=f"{root}/zh")).collect()) == multiset(expected.collect())


def test_landed_report_equals_typed_report(spark):
    d = data_dir("sf0.01")
    landed = {r["name"]: (r["current_value"], r["status"])
              for r in jobs.landed_quality_report(spark, d).collect()}
    typed = {r["name"]: (r["current_value"], r["status"])
             for r in jobs.dq_report_trip_records(spark, d).collect()}
    assert len(landed) == 7
    assert {k: landed[k] for k in typed} == typed
