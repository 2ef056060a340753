"""File readers: glob scans across months with drifting schemas, scans by month, the zone CSV."""

import json
import os
import tempfile

import pytest
from conftest import trips_frame
from pyspark.sql import functions as F

from triplake import schemas
from triplake.operators.silver import normalize_zones
from triplake.sources.trips import page_rows, scan_monthly_files, scan_parquet_glob
from triplake.sources.zones import read_zone_csv


def _scratch(spark):
    from triplake.session import shared_dir
    path = os.path.join(shared_dir(spark).replace("file:", ""), "tests")
    os.makedirs(path, exist_ok=True)
    return tempfile.mkdtemp(dir=path)


def _write_months(spark, root):
    july = trips_frame(spark, [{"fare_amount": 1.0}, {"fare_amount": 2.0}], "2025-07")
    aug = trips_frame(spark, [{"fare_amount": 3.0}], "2025-08")
    # July written with 32-bit ids, August without the congestion-zone fee column.
    (july.select(*[F.col(c).cast("int").alias(c) if c in schemas.INTEGER_COLUMNS else F.col(c)
                   for c in schemas.TRIP_COLUMNS])
     .write.parquet(f"{root}/yellow_tripdata_2025-07.parquet"))
    (aug.select(*[c for c in schemas.TRIP_COLUMNS if c != "cbd_congestion_fee"])
     .write.parquet(f"{root}/yellow_tripdata_2025-08.parquet"))


def test_glob_scan_widens_and_labels(spark):
    root = _scratch(spark)
    _write_months(spark, root)
    df = scan_parquet_glob(spark, f"{root}/yellow_tripdata_*.parquet")
    assert dict(df.dtypes)["VendorID"] == "bigint"
    rows = sorted((r["source_month"], r["fare_amount"], r["cbd_congestion_fee"]) for r in df.collect())
    assert rows == [("2025-07", 1.0, 0.75), ("2025-07", 2.0, 0.75), ("2025-08", 3.0, None)]


def test_glob_scan_fails_without_files(spark):
    root = _scratch(spark)
    with pytest.raises(Exception):
        scan_parquet_glob(spark, f"{root}/yellow_tripdata_*.parquet").collect()


def test_scan_by_month_labels_dataset(spark):
    root = _scratch(spark)
    _write_months(spark, root)
    df = scan_monthly_files(spark, root, "yellow", ["2025-08"])
    assert [(r["dataset"], r["month"]) for r in df.collect()] == [("yellow", "2025-08")]


def test_zone_csv_padding_and_trim(spark):
    root = _scratch(spark)
    path = os.path.join(root, "zones.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("LocationID,Borough,Zone,service_zone\n")
        f.write("1, Eastbank ,Alder  Row  , Airports \n")
        f.write("2,,Überführung\t,\n")
    raw = read_zone_csv(spark, path)
    assert raw.orderBy("LocationID").first()["Borough"] == " Eastbank "
    got = sorted(tuple(r) for r in normalize_zones(raw).collect())
    assert got == [(1, "Eastbank", "Alder  Row", "Airports"), (2, None, "Überführung\t", None)]


def test_zone_csv_missing_fails(spark):
    with pytest.raises(Exception):
        read_zone_csv(spark, os.path.join(_scratch(spark), "absent.csv")).collect()
