"""Queue packing, decoding and landing, including delivery faults."""

import datetime as dt
import json
import math
import tempfile

import pytest
from conftest import data_dir, trips_frame

from triplake import schemas
from triplake.functions import json_kinds as J
from triplake.operators import envelopes


def numbered(spark, n, month="2025-08", start_row=0, step=3):
    """n valid trips whose source_row grows but is not dense."""
    rows = [{"source_row": start_row + i * step, "source_month": month, "fare_amount": float(i)}
            for i in range(n)]
    return trips_frame(spark, rows, month)


def test_record_texts_keep_values_as_sent(spark):
    # Made-up envelope whose records carry wrongly typed and non-finite values.
    value = ('{"dataset": "yellow", "month": "2025-08", "batch_id": 1, "records": '
             '[{"a": NaN, "b": "12.5", "c": 5.0, "d": null, "e": "NaN", "f": Infinity}, {"x": true}]}')
    df = spark.createDataFrame([(value,)], "value string")
    texts = df.select(J.record_texts("value").alias("r")).first()["r"]
    first = json.loads(texts[0])
    assert math.isnan(first["a"]) and first["b"] == "12.5" and first["c"] == 5.0
    assert isinstance(first["c"], float) and first["d"] is None and first["e"] == "NaN"
    assert first["f"] == float("inf")
    assert json.loads(texts[1]) == {"x": True}


def _message(offset, value):
    return (offset, "t", 0, None, dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc), value)


def _envelope(run, batch, fares, month="2025-08"):
    recs = [{"fare_amount": f} for f in fares]
    return json.dumps({"dataset": "yellow", "month": month, "run_id": run, "batch_id": batch,
                       "offset": 0, "row_count": len(recs), "records": recs})


def _scratch(spark):
    from triplake.session import shared_dir
    import os
    path = os.path.join(shared_dir(spark).replace("file:", ""), "tests")
    os.makedirs(path, exist_ok=True)
    return path


def test_reconcile_reports_lost_envelope(spark):
    log = spark.createDataFrame(
        [(1, "R", "yellow", "2025-08", 1, 1, dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)),
         (2, "R", "yellow", "2025-08", 2, 1, dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))],
        schemas.PUBLISH_LOG_SCHEMA)
    msgs = spark.createDataFrame([_message(1, _envelope("R", 1, [1.0]))], schemas.QUEUE_MESSAGE_SCHEMA)
    env = envelopes.with_envelope_fields(msgs)
    report = envelopes.reconcile(log, env)
    row = report.first()
    assert (row["published_batches"], row["landed_batches"], row["missing_batches"],
            row["status"]) == (2, 1, 1, "mismatch")
    with pytest.raises(RuntimeError):
        envelopes.require_reconciled(report, "R")
    lost = envelopes.lost_envelopes(log, env, "R").collect()
    assert [(r["batch_id"], r["ack_offset"]) for r in lost] == [(2, 2)]


def test_audit_classes(spark):
    rows = [_message(1, "null"), _message(2, ""), _message(3, _envelope(None, 1, [1.0])),
            _message(4, _envelope(None, 1, [1.0])), _message(5, _envelope("R", 1, [1.0])),
            _message(6, '{"dataset": "yellow", "month": "2025-08", "run_id": "R", "batch_id": 7}')]
    env = envelopes.with_envelope_fields(spark.createDataFrame(rows, schemas.QUEUE_MESSAGE_SCHEMA))
    got = {r["msg_offset"]: (r["run_id"], r["batch_id"], r["status"])
           for r in envelopes.audit(env).collect()}
    assert got == {1: (None, None, "malformed"), 2: (None, None, "malformed"),
                   3: (None, 1, "ok"), 4: (None, 1, "duplicate"), 5: ("R", 1, "ok"),
                   6: ("R", 7, "malformed")}


def _trip_record(fare, pickup, pu=10, rate=1, tip=1.0):
    # Made-up trip record in the queue's JSON shape.
    return {"VendorID": 1, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup[:14] + "59:00",
            "passenger_count": 1, "trip_distance": 2.0, "RatecodeID": rate, "store_and_fwd_flag": "N",
            "PULocationID": pu, "DOLocationID": 20, "payment_type": 1, "fare_amount": fare,
            "extra": 0.0, "mta_tax": 0.5, "tip_amount": tip, "tolls_amount": 0.0,
            "improvement_surcharge": 1.0, "total_amount": fare + 2.5, "congestion_surcharge": 2.5,
            "Airport_fee": 0.0, "cbd_congestion_fee": None}


def _trip_envelope(batch, records):
    return json.dumps({"dataset": "yellow", "month": "2025-08", "run_id": "R", "batch_id": batch,
                       "offset": 0, "row_count": len(records), "records": records})


def _streamed(spark, topic, root, checkpoint="ck"):
    from triplake.streaming.silver_stream import StreamingSilver
    zones = spark.createDataFrame([(10, "B", "Z", "S"), (11, "B", "Y", "S")],
                                  "location_id int, borough string, zone string, service_zone string")
    job = StreamingSilver(spark, topic, f"{root}/out", zones, "R", None)
    job.run(f"{root}/{checkpoint}")
    return job, zones


def _send(spark, topic, *rows):
    """Add each message as a file of its own, in the given order."""
    for row in rows:
        topic.mirror(spark.createDataFrame([row], schemas.QUEUE_MESSAGE_SCHEMA))


K1 = [_trip_record(10.0, "2025-08-01T10:05:00"), _trip_record(12.5, "2025-08-01T10:30:00", rate=2)]
K2 = [_trip_record(7.0, "2025-08-02T11:00:00", pu=11, tip=None)]
UNCLEAN = [_trip_record(-1.0, "2025-08-02T11:00:00")]
#: Rounds of deliveries (offset, batch, records), and the records that hold for each batch in the end.
FAULTS = {
    "sent again, changed, new": ([[(1, 1, K1), (2, 2, K2)], [(3, 1, K1), (4, 2, K1[:1])], [(5, 3, K2)]],
                                 {1: K1, 2: K1[:1], 3: K2}),
    "older one arrives later": ([[(5, 1, K1)], [(4, 1, K2)]], {1: K1}),
    "empty one replaces": ([[(1, 1, K1), (2, 2, K2)], [(3, 1, [])]], {1: [], 2: K2}),
    "no clean trips, then again": ([[(1, 1, K1), (2, 2, K2)], [(3, 1, UNCLEAN)], [(4, 1, UNCLEAN)]], {1: UNCLEAN, 2: K2}),
}


class _FailOnce:
    """Raises on the first call only: a made-up failure injected for the test."""

    def __init__(self):
        self.armed = True

    def __call__(self):
        if self.armed:
            self.armed = False
            raise RuntimeError("injected failure")


@pytest.mark.parametrize("job", ["consume_queue_to_bronze", "stream_clean_trips", "stream_zone_hourly_metrics",
                                 "stream_quality_counts", "stream_bounded_drain", "drain_in_rounds",
                                 "resume_bronze_landing"])
def test_an_empty_topic_gives_no_rows(spark, tmp_path, job):
    from triplake import jobs
    for table in ("queue_messages", "publish_log", "zone_lookup"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        (rows if table == "zone_lookup" else rows.limit(0)).write.parquet(f"{tmp_path}/{table}.parquet")
    result = getattr(jobs, job)(spark, str(tmp_path))
    assert result.count() == 0
    assert result.columns == getattr(jobs, job)(spark, data_dir("sf0.001")).columns


def test_repeated_trips_are_found_among_rows_with_equal_hashes_only(spark, monkeypatch):
    from triplake.operators import profiling
    hashes, cut = [], profiling.cut_lineage
    monkeypatch.setattr(profiling, "cut_lineage", lambda df: hashes.append(df.count()) or cut(df))
    rows = [{"VendorID": None, "fare_amount": 1.0}, {"VendorID": None, "fare_amount": 1.0}, {"VendorID": 1, "fare_amount": None},
            {"fare_amount": 3.0}, {"fare_amount": 3.0}, {"fare_amount": 3.0}]
    trips = trips_frame(spark, rows).unionByName(trips_frame(spark, [{"fare_amount": 3.0}], "2025-07"))
    got = sorted(tuple(r) for r in profiling.duplicate_trip_profile(trips).collect())
    assert got == [("2025-07", 0, 0), ("2025-08", 2, 3)]
    assert hashes == [2]
