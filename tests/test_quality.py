"""Quality rules over landed JSON lines: kinds, blanks, errors and rounding."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions.formatting import percent
from triplake.operators import quality

PREFIX = "yellow/2025-08/"
MODIFIED = dt.datetime(2025, 9, 23, 6, 0, 3, 500000, tzinfo=dt.timezone.utc)

GOOD = {
    "VendorID": 1, "tpep_pickup_datetime": "2025-08-10T10:00:00",
    "tpep_dropoff_datetime": "2025-08-10T10:20:00", "passenger_count": 1,
    "trip_distance": 2.5, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 10,
    "DOLocationID": 20, "payment_type": 1, "fare_amount": 12.5, "extra": 1.0, "mta_tax": 0.5,
    "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 19.5,
    "congestion_surcharge": 2.5, "Airport_fee": 0.0, "cbd_congestion_fee": 0.75,
}


def record(**over):
    r = dict(GOOD)
    for k, v in over.items():
        if v is ...:
            r.pop(k)
        else:
            r[k] = v
    return json.dumps(r)


def lines_frame(spark, texts, path=PREFIX + "batch_00001.jsonl"):
    rows = [(path, i + 1, MODIFIED, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.BRONZE_LINE_SCHEMA)


def rule_counts(spark, texts):
    stats = quality.partition_stats(lines_frame(spark, texts), PREFIX, "2025-08").first()
    return stats


KIND_CASES = [
    # record, complete, amounts valid, zones valid, in month
    (record(), True, True, True, True),
    (record(VendorID=...), False, True, True, True),
    (record(VendorID=None), False, True, True, True),
    (record(VendorID=""), False, True, True, True),
    (record(VendorID=0), True, True, True, True),
    (record(fare_amount="5"), True, False, True, True),
    (record(fare_amount=0), True, True, True, True),
    (record(PULocationID=5.0), True, True, False, True),
    (record(PULocationID=0), True, True, False, True),
    (record(PULocationID=266), True, True, False, True),
    (record(PULocationID=True), True, True, False, True),
    (record(tpep_pickup_datetime="2025-08-31T23:30:00-04:00"), True, True, True, True),
    (record(tpep_pickup_datetime="2025-08"), True, True, True, False),
    (record(tpep_pickup_datetime="20250801"), True, True, True, False),
    (record(tpep_pickup_datetime="x"), True, True, True, False),
    (record(tpep_pickup_datetime="2025-09-01T00:00:00"), True, True, True, False),
    (record(tpep_pickup_datetime="2025-08-32T00:00:00"), True, True, True, False),
    (record(total_amount=-0.5), True, False, True, True),
]


@pytest.mark.parametrize("text,complete,amounts,zones,month", KIND_CASES)
def test_rule_kinds(spark, text, complete, amounts, zones, month):
    s = rule_counts(spark, [text])
    assert (s["rows"], s["complete_rows"], s["amount_valid_rows"], s["zone_valid_rows"],
            s["in_month_rows"]) == (1, int(complete), int(amounts), int(zones), int(month))


def test_bare_nan_is_a_number(spark):
    # Made-up record with a bare NaN token, as the source serialiser writes it.
    text = record().replace('"fare_amount": 12.5', '"fare_amount": NaN')
    s = rule_counts(spark, [text])
    assert (s["rows"], s["complete_rows"], s["amount_valid_rows"]) == (1, 1, 0)


def test_blank_lines_are_not_rows(spark):
    s = rule_counts(spark, [record(), "", "   ", "\t"])
    assert s["rows"] == 1


def test_only_blank_lines_fail_every_rule(spark):
    lines = lines_frame(spark, ["", "  "])
    report = {r["name"]: r for r in quality.bronze_quality_report(lines, PREFIX, "2025-08").collect()}
    assert report["Row count"]["current_value"] == "0"
    scored = [r for r in report.values() if r["status"] != "informational"]
    assert len(scored) == 5 and all(r["status"] == "fail" for r in scored)
    assert report["Completeness of key columns"]["current_value"] == "0.0%"


def test_malformed_line_is_an_error(spark):
    lines = lines_frame(spark, [record(), '{"VendorID": 1'])
    with pytest.raises(Exception, match="not JSON"):
        quality.dq_completeness(lines, PREFIX, "2025-08").collect()
    with pytest.raises(Exception):
        quality.scan_bronze_jsonl(lines, PREFIX).collect()


def test_empty_partition_is_an_error(spark):
    lines = lines_frame(spark, [record()], path="yellow/2025-07/batch_00001.jsonl")
    with pytest.raises(Exception, match="no bronze files"):
        quality.dq_row_count(lines, PREFIX, "2025-08").collect()


def test_report_order_and_texts(spark):
    lines = lines_frame(spark, [record(), record(fare_amount="5"), record(), record()])
    rows = quality.bronze_quality_report(lines, PREFIX, "2025-08").collect()
    assert [r["name"] for r in rows] == [
        "Row count", "Completeness of key columns", "Validity of amount and distance values",
        "Validity of taxi zone IDs", "Pickup month consistency", "Data freshness",
        "Metrics generated at"]
    assert rows[2]["current_value"] == "75.0%" and rows[2]["status"] == "fail"
    assert rows[1]["current_value"] == "100.0%" and rows[1]["status"] == "pass"
    assert rows[5]["current_value"] == "2025-09-23T06:00:03+00:00"
    assert [r["expected_threshold"] for r in rows] == [
        ">= 3,500,000", ">= 99%", ">= 90%", ">= 99%", ">= 99%",
        "Updated after each successful streaming run", "N/A"]


def test_percent_matches_python_round(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, d), d) for d in (rng.randint(1, 200_000) for _ in range(3000))]
    pairs += [(98996, 100000), (98995, 100000), (1, 8), (1, 3), (2, 3), (0, 5), (5, 5)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", percent("n", "d").alias("p")).collect()
    for r in got:
        assert r["p"] == round((r["n"] / r["d"]) * 100, 2), (r["n"], r["d"], r["p"])
    assert df.limit(1).select(percent(F.lit(0), F.lit(0))).first()[0] == 0.0


def test_typed_scan_kinds(spark):
    texts = [record(VendorID="2", PULocationID=5.0, store_and_fwd_flag=" y ",
                    tpep_pickup_datetime="2025-08-31T23:30:00-04:00",
                    tpep_dropoff_datetime="2025-08-31T23:40:00.123456",
                    fare_amount="12.5", airport_fee=1.0, Airport_fee=...)]
    row = quality.scan_bronze_jsonl(lines_frame(spark, texts), PREFIX).first()
    assert row["VendorID"] is None and row["PULocationID"] is None
    assert row["store_and_fwd_flag"] == " y "
    assert row["tpep_pickup_datetime"] is None
    assert row["tpep_dropoff_datetime"] == dt.datetime(2025, 8, 31, 23, 40, 0, 123456)
    assert row["fare_amount"] is None and row["Airport_fee"] is None
    assert row["DOLocationID"] == 20 and row["trip_distance"] == 2.5


def test_payment_profile_groups_and_order(spark):
    texts = ([record(payment_type=1)] * 3 + [record(payment_type=2)] * 2
             + [record(payment_type="1"), record(payment_type=None), record(payment_type=...),
                record(payment_type=2.0, total_amount="x")])
    lines = lines_frame(spark, texts)
    got = {r["payment_type"]: (r["trips"], r["avg_total_amount"])
           for r in quality.payment_profile(lines, PREFIX).collect()}
    assert got == {1: (3, 19.5), 2: (2, 19.5), None: (4, 19.5)}
    trips = [r["trips"] for r in quality.payment_profile_sorted(lines, PREFIX).collect()]
    assert trips == sorted(trips, reverse=True)


def test_all_partitions_flags_unparseable(spark):
    good = lines_frame(spark, [record()], path="yellow/2025-08/batch_00001.jsonl")
    bad = lines_frame(spark, ['{"x": '], path="yellow/2025-06/batch_00001.jsonl")
    rows = {r["month"]: r for r in quality.dq_report_all_partitions(good.unionByName(bad)).collect()}
    assert rows["2025-06"]["error"] is True and rows["2025-06"]["rows"] is None
    assert rows["2025-08"]["error"] is False and rows["2025-08"]["failed_rules"] == 1


def test_repeated_key_keeps_the_last_value(spark):
    # Made-up line that writes the pickup zone twice; JSON readers keep the last value.
    text = record().replace('"PULocationID": 10', '"PULocationID": 999, "PULocationID": 10')
    assert rule_counts(spark, [text])["zone_valid_rows"] == 1
