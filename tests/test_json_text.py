"""JSON-text outputs checked against a brute-force reading of the same tables in Python."""

import json
import math
from datetime import datetime

import duckdb
import pytest
from conftest import data_dir

from triplake import jobs, schemas

RUN = jobs.RUN_ID


def canon(v):
    """Parsed JSON with NaN made comparable and numbers kept apart from text."""
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dict):
        return {k: canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [canon(x) for x in v]
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    return (type(v).__name__, v)


def messages(scale):
    con = duckdb.connect()
    rows = con.execute(f"SELECT msg_offset, value FROM '{data_dir(scale)}/queue_messages.parquet'").fetchall()
    log = con.execute(f"SELECT min(ack_offset) FROM '{data_dir(scale)}/publish_log.parquet' "
                      f"WHERE run_id = '{RUN}'").fetchone()[0]
    parsed = []
    for offset, value in rows:
        try:
            obj = json.loads(value)
        except (ValueError, TypeError):
            obj = None
        parsed.append((offset, obj))
    return sorted(parsed), log


def well_formed(obj):
    return isinstance(obj, dict) and all(k in obj for k in ("dataset", "month", "batch_id")) \
        and isinstance(obj.get("records"), list)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, scale):
    msgs, start = messages(scale)
    expected = {}
    for offset, obj in msgs:
        if offset >= start:
            assert well_formed(obj)
            for i, rec in enumerate(obj["records"]):
                expected[(offset, i)] = (obj["dataset"], obj["month"], obj.get("run_id"),
                                         obj["batch_id"], canon(rec))
    got = {(r["msg_offset"], r["record_index"]): (r["dataset"], r["month"], r["run_id"],
                                                  r["batch_id"], canon(json.loads(r["record"])))
           for r in jobs.stream_decode(spark, data_dir(scale)).collect()}
    assert got == expected


def test_consume_matches_python(spark):
    msgs, start = messages("sf0.01")
    chosen = {}
    for offset, obj in msgs:
        if offset >= start and well_formed(obj) and obj.get("run_id") == RUN:
            chosen[(obj["dataset"], obj["month"], obj["batch_id"])] = obj
    expected = {}
    for (ds, month, batch), obj in chosen.items():
        for i, rec in enumerate(obj["records"]):
            expected[(f"{ds}/{month}/batch_{batch:05d}.jsonl", i + 1)] = canon(rec)
    got = {(r["file_path"], r["line_no"]): canon(json.loads(r["line"]))
           for r in jobs.consume_queue_to_bronze(spark, data_dir("sf0.01")).collect()}
    assert got == expected


def test_encode_matches_python(spark):
    con = duckdb.connect()
    cols = ", ".join(schemas.TRIP_COLUMNS)
    rows = con.execute(f"SELECT source_row, {cols} FROM '{data_dir('sf0.01')}/trip_records.parquet' "
                       f"WHERE source_month = '2025-08'").fetchall()
    expected = {}
    for r in rows:
        rec = {}
        for c, v in zip(schemas.TRIP_COLUMNS, r[1:]):
            rec[c] = v.isoformat() if hasattr(v, "isoformat") else v
        expected[r[0]] = canon(json.loads(json.dumps(rec)))
    got = {r["source_row"]: canon(json.loads(r["record"]))
           for r in jobs.stream_encode_rows(spark, data_dir("sf0.01")).collect()}
    assert got == expected


def test_published_envelopes_cover_the_month(spark):
    env = jobs.publish_month_to_queue(spark, data_dir("sf0.01")).collect()
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{data_dir('sf0.01')}/trip_records.parquet' "
                    f"WHERE source_month = '2025-08'").fetchone()[0]
    assert sum(r["row_count"] for r in env) == n
    assert sorted(r["batch_id"] for r in env) == list(range(1, len(env) + 1))
    assert all(len(r["records"]) == r["row_count"] <= 1000 for r in env)
    assert all(r["source_url"].endswith("/yellow_tripdata_2025-08.parquet") for r in env)
    assert all(r["emitted_at"].endswith("+00:00") for r in env)


def test_ingest_lands_rows_in_file_order(spark):
    landed = jobs.stream_ingest(spark, data_dir("sf0.01")).collect()

    def batch_of(path):
        return int(path.rsplit("batch_", 1)[1].split(".")[0])

    ordered = [canon(json.loads(r["line"]))
               for r in sorted(landed, key=lambda r: (batch_of(r["file_path"]), r["line_no"]))]
    encoded = jobs.stream_encode_rows(spark, data_dir("sf0.01")).collect()
    expected = [canon(json.loads(r["record"])) for r in sorted(encoded, key=lambda r: r["source_row"])]
    assert ordered == expected
    assert {r["file_path"].split("/")[1] for r in landed} == {"2025-08"}
