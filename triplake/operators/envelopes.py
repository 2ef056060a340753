"""Reading queue envelopes: decoding, run isolation, duplicate handling,
audits and reconciliation against producer acknowledgements.

Each message value is parsed once into ``map<string, variant>``. A message
is a well-formed envelope when its value is a JSON object carrying
``dataset``, ``month``, ``batch_id`` and a ``records`` array. Groupings by
batch key hold the deliveries of one message, which a broker repeats only a
few times, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import json_kinds as J
from triplake.operators.dimensions import small_side

BATCH_KEY = ["dataset", "month", "batch_id"]


def with_envelope_fields(messages: DataFrame) -> DataFrame:
    """Add ``well_formed``, the envelope fields and ``n_records`` from one parse of the value."""
    obj = J.parse_object("value")
    df = messages.withColumn("_env", obj)
    env = F.col("_env")

    def has(k: str) -> Column:
        return F.coalesce(F.map_contains_key(env, F.lit(k)), F.lit(False))

    # Null unless it is an array. Asking for its kind would look at every value of every record.
    records = F.try_variant_get(J.field(env, "records"), "$", "array<variant>")
    well = env.isNotNull() & has("dataset") & has("month") & has("batch_id") & records.isNotNull()
    return df.select(
        *messages.columns,
        well.alias("well_formed"),
        J.as_text(J.field(env, "dataset")).alias("dataset"),
        J.as_text(J.field(env, "month")).alias("month"),
        J.as_text(J.field(env, "run_id")).alias("run_id"),
        J.as_long(J.field(env, "batch_id")).alias("batch_id"),
        J.as_long(J.field(env, "offset")).alias("offset"),
        J.as_long(J.field(env, "row_count")).alias("row_count"),
        J.as_text(J.field(env, "emitted_at")).alias("emitted_at"),
        F.size(records).alias("n_records"),
    )


def start_offset(publish_log: DataFrame, run_id: str | None) -> int | None:
    """Smallest acknowledged offset of a run; None for no run (read from the start)."""
    if run_id is None:
        return None
    return publish_log.filter(F.col("run_id") == run_id).agg(F.min("ack_offset")).first()[0]


def from_offset(messages: DataFrame, start: int | None) -> DataFrame:
    """Messages at or after ``start`` (all of them when ``start`` is None)."""
    return messages if start is None else messages.filter(F.col("msg_offset") >= start)


def of_run(envelopes: DataFrame, run_id: str | None) -> Column:
    """Predicate: a well-formed envelope of the run (any run when ``run_id`` is None)."""
    if run_id is None:
        return F.col("well_formed")
    return F.col("well_formed") & F.coalesce(F.col("run_id") == F.lit(run_id), F.lit(False))


def require_well_formed(envelopes: DataFrame, what: str = "queue") -> None:
    """Raise when an accepted message is not a well-formed envelope."""
    # In order, so that all tasks look at once; a plain limit would try a few partitions, then more.
    bad = envelopes.filter(~F.col("well_formed")).select("msg_offset").orderBy("msg_offset").limit(5).collect()
    if bad:
        offsets = ", ".join(str(r[0]) for r in bad)
        raise ValueError(f"{what}: message(s) at offset {offsets} are not valid envelopes")


def run_filter(envelopes: DataFrame, run_id: str | None) -> DataFrame:
    """Envelopes of one run, one row per delivery."""
    return envelopes.filter(of_run(envelopes, run_id)).select(
        "msg_offset", "dataset", "month", "batch_id", "row_count",
        F.col("n_records").alias("records"))


def latest_per_batch(envelopes: DataFrame, run_id: str | None) -> DataFrame:
    """For each batch key of the run: the last delivery's offset, the number of
    deliveries and the chosen message's record count."""
    kept = envelopes.filter(of_run(envelopes, run_id))
    return kept.groupBy(*BATCH_KEY).agg(
        F.max("msg_offset").alias("msg_offset"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("n_records", "msg_offset").alias("records"),
    )


def newest_deliveries(envelopes: DataFrame) -> DataFrame:
    """The envelopes that hold the greatest offset of their batch key.

    They are chosen by key and offset alone, so the payloads stay where they are.
    """
    newest = envelopes.groupBy(*BATCH_KEY).agg(F.max("msg_offset").alias("msg_offset"))
    return envelopes.join(small_side(newest), [*BATCH_KEY, "msg_offset"], "left_semi")


def records_of(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record: the ``keep`` columns, ``record_index`` (0-based) and ``record``."""
    return envelopes.select(*keep, F.posexplode(J.record_texts("value")).alias("record_index",
                                                                              "record"))


def decode(envelopes: DataFrame) -> DataFrame:
    """Unnest every record of every envelope, with lineage."""
    out = records_of(envelopes, ["msg_offset", "dataset", "month", "run_id", "batch_id"])
    return out.select("msg_offset", "dataset", "month", "run_id", "batch_id",
                      F.col("record_index").cast("int").alias("record_index"), "record")


def audit(envelopes: DataFrame) -> DataFrame:
    """Classify every message as malformed, a repeated delivery, or ok.

    Repeats are ranked within their batch key (run id, dataset, month, batch
    id; a null run id equals a null run id), so each window holds only the
    deliveries of one message.
    """
    key = ["run_id", "dataset", "month", "batch_id"]
    w = Window.partitionBy(*key).orderBy("msg_offset")
    good = envelopes.filter(F.col("well_formed")).withColumn("_rank", F.row_number().over(w))
    bad = envelopes.filter(~F.col("well_formed")).withColumn("_rank", F.lit(None).cast("int"))
    both = good.unionByName(bad)
    status = (F.when(~F.col("well_formed"), F.lit("malformed"))
              .when(F.col("_rank") > 1, F.lit("duplicate"))
              .otherwise(F.lit("ok")))
    return both.select("msg_offset", "run_id", "batch_id", status.alias("status"))


def acknowledged(publish_log: DataFrame) -> DataFrame:
    """Acknowledged batch keys per run: row count and smallest ack offset."""
    return publish_log.groupBy("run_id", *BATCH_KEY).agg(
        F.max("row_count").alias("row_count"), F.min("ack_offset").alias("ack_offset"))


def lost_envelopes(publish_log: DataFrame, envelopes: DataFrame, run_id: str) -> DataFrame:
    """Batch keys acknowledged for the run that never arrived as a valid envelope."""
    start = start_offset(publish_log, run_id)
    acked = acknowledged(publish_log.filter(F.col("run_id") == run_id))
    arrived = (from_offset(envelopes, start).filter(of_run(envelopes, run_id))
               .select(*BATCH_KEY).distinct())
    return (acked.join(arrived, BATCH_KEY, "left_anti")
            .select(*BATCH_KEY, "row_count", "ack_offset"))


def reconcile(publish_log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per run of the publish log: published against arrived batches and rows.

    Retried sends and repeated deliveries count once per batch key. The
    status is 'mismatch' on any missing batch or row difference. A message
    that carries a run id counts as arrived even if other fields are missing.
    """
    runs = publish_log.filter(F.col("run_id").isNotNull())
    acked = acknowledged(runs)
    published = acked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("published_batches"),
        F.sum("row_count").alias("published_rows"))
    starts = runs.groupBy("run_id").agg(F.min("ack_offset").alias("_start"))
    arrived_msgs = (envelopes.filter(F.col("run_id").isNotNull())
                    .join(small_side(starts), "run_id", "inner")
                    .filter(F.col("msg_offset") >= F.col("_start")))
    arrived = arrived_msgs.groupBy("run_id", *BATCH_KEY).agg(
        F.greatest(F.max_by("n_records", "msg_offset"), F.lit(0)).alias("records"))
    landed = arrived.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_batches"), F.sum("records").alias("landed_rows"))
    missing = (acked.join(arrived, ["run_id", *BATCH_KEY], "left_anti")
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("missing_batches")))
    out = (published.join(landed, "run_id", "left").join(missing, "run_id", "left")
           .select("run_id", "published_batches",
                   F.coalesce("landed_batches", F.lit(0)).cast("long").alias("landed_batches"),
                   F.coalesce("missing_batches", F.lit(0)).cast("long").alias("missing_batches"),
                   F.col("published_rows").cast("long").alias("published_rows"),
                   F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows")))
    ok = ((F.col("missing_batches") == 0)
          & (F.col("landed_batches") == F.col("published_batches"))
          & (F.col("landed_rows") == F.col("published_rows")))
    return out.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("mismatch")))


def require_reconciled(report: DataFrame, run_id: str) -> None:
    """Raise when the run's reconciliation status is 'mismatch'."""
    row = report.filter(F.col("run_id") == run_id).first()
    if row is None or row["status"] != "ok":
        raise RuntimeError(f"run {run_id} does not reconcile: {row}")

def latency_profile(envelopes: DataFrame) -> DataFrame:
    """Queue delay per run, dataset and month: broker arrival minus sending time.

    Over well-formed envelopes of the whole topic; a null run id is its own
    group. ``deliveries`` counts messages, repeated deliveries included, and
    ``batches`` the distinct batch ids. Delays are in seconds; an envelope
    whose ``emitted_at`` does not parse as an ISO instant has no delay.
    """
    emitted = F.try_to_timestamp(F.col("emitted_at"))
    delay = (F.unix_micros("broker_ts") - F.unix_micros(emitted)) / F.lit(1_000_000.0)
    good = envelopes.filter(F.col("well_formed")).withColumn("_delay", delay)
    return good.groupBy("run_id", "dataset", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("_delay").alias("min_delay_s"),
        F.avg("_delay").alias("avg_delay_s"),
        F.max("_delay").alias("max_delay_s"),
    )
