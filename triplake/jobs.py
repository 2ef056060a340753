"""One function per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a staging folder holding the input tables as Parquet
(``trip_records``, ``zone_lookup``, ``queue_messages``, ``bronze_lines``,
``publish_log``). Jobs that write tables, topics, bronze files or
checkpoints do so in a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
Parameters default to the values of the published product: the 2025-08
bronze partition, the current ingestion run, chunks of 5,000 rows and
messages of 1,000 records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import json_kinds as J
from triplake.functions.records import typed_trips
from triplake.operators import (batching, datasets, drift, envelopes, fares, gold, high_volume, landed, merge,
                                occupancy, profiling, quality, silver)
from triplake.plans import batch_refine as refine_plan
from triplake.plans import stream_ingest as ingest_plan
from triplake.session import new_run_dir, prepare
from triplake.sources import tables, trips as trip_source
from triplake.sources.bronze import read_batch_files
from triplake.sources.queue import TopicFolder
from triplake.streaming.drain import BoundedDrain
from triplake.streaming.landing import BronzeLanding
from triplake.streaming.silver_stream import StreamingSilver

PARTITION = "yellow/2025-08/"
MONTH = "2025-08"
RUN_ID = "c3a9e1f07b2d4c58a6e0f19d2b7c4e35"
REFRESH_MONTHS = ["2025-07", "2025-08"]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_trip_records(spark, data_dir)


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.normalize_zones(tables.read_zone_lookup(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_bronze_lines(spark, data_dir)


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return envelopes.with_envelope_fields(tables.read_queue_messages(spark, data_dir))


def _accepted(spark: SparkSession, data_dir: str, run_id: str | None) -> DataFrame:
    start = envelopes.start_offset(tables.read_publish_log(spark, data_dir), run_id)
    return envelopes.from_offset(_envelopes(spark, data_dir), start)


# -- batch refinement ------------------------------------------------------------

def batch_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold; one row per published relation with its row count."""
    root = new_run_dir(spark, "batch_refine")
    return refine_plan.refine(spark, _trips(spark, data_dir),
                              tables.read_zone_lookup(spark, data_dir), root)


def bronze_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row unchanged under one schema, written as the bronze table."""
    path = new_run_dir(spark, "bronze_copy")
    trip_source.bronze_copy(_trips(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with an integer id and space-trimmed names, repeated ids kept."""
    prepare(spark)
    return _zones(spark, data_dir)


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, revenue, fare per mile and the invalid flag of every raw trip."""
    return silver.trip_measures(_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver trip table: plausible trips with their measures (minute boundaries)."""
    return silver.clean_trips(_trips(spark, data_dir))


def clean_trips_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with the elapsed-seconds duration rule instead of minute boundaries."""
    return silver.clean_trips(_trips(spark, data_dir), duration="elapsed")


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load-summary row: raw, definitely invalid and silver rows."""
    return silver.data_quality_summary(_trips(spark, data_dir))


def monthly_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, definitely invalid, silver and out-of-month rows per source month."""
    return silver.monthly_load_summary(_trips(spark, data_dir))


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose pickup lies before or after the month of their file."""
    return silver.out_of_month_trips(_trips(spark, data_dir))


def zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold trips, passengers, miles, revenue, fees and tips per pickup hour and zone name."""
    return gold.zone_hourly_metrics(silver.clean_trips(_trips(spark, data_dir)),
                                    _zones(spark, data_dir))


def payment_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold trips, revenue and mean fare per mile per pickup day and payment name."""
    return gold.payment_type_metrics(silver.clean_trips(_trips(spark, data_dir)))


def latest_hourly(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """The trailing window over the saved zone-hour table, as a view would read it."""
    path = new_run_dir(spark, "zone_hourly_metrics")
    zone_hourly_metrics(spark, data_dir).write.mode("overwrite").parquet(path)
    return gold.latest_hourly(spark.read.parquet(path), days)


def trips_without_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips per pickup id the lookup does not list (dropped from zone gold)."""
    return gold.trips_without_zone(silver.clean_trips(_trips(spark, data_dir)),
                                   _zones(spark, data_dir))


def pickup_dropoff_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, miles and revenue per pickup and dropoff zone name pair."""
    return gold.pickup_dropoff_zone_pairs(silver.clean_trips(_trips(spark, data_dir)),
                                          _zones(spark, data_dir))


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup ids listed more than once and names shared by several ids."""
    prepare(spark)
    return profiling.zone_lookup_audit(_zones(spark, data_dir))


def duplicate_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sent more than once per source month: repeated value groups and surplus rows."""
    return profiling.duplicate_trip_profile(_trips(spark, data_dir))


def fare_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of fare, distance and minutes per month."""
    return profiling.fare_distance_quantiles(_trips(spark, data_dir))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each monthly source file."""
    return trip_source.source_row_counts(_trips(spark, data_dir))


def scan_dataset_months(spark: SparkSession, data_dir: str,
                        months: Sequence[str] = ("2025-02", "2025-07")) -> DataFrame:
    """The rows of two chosen months, labelled with dataset and month."""
    return trip_source.scan_dataset_months(_trips(spark, data_dir), "yellow", months)


def page_rows(spark: SparkSession, data_dir: str, month: str = MONTH, limit: int = 5000,
              offset: int = 10000) -> DataFrame:
    """One page of a month in file order, as the publisher reads it chunk by chunk."""
    return trip_source.page_rows(_trips(spark, data_dir), month, limit, offset)


# -- month refresh and merges -------------------------------------------------------

def silver_month_upsert(spark: SparkSession, data_dir: str,
                        months: Sequence[str] = REFRESH_MONTHS) -> DataFrame:
    """Silver built earlier, then the listed months replaced; all of silver after the run."""
    root = new_run_dir(spark, "silver_month_upsert")
    trips = _trips(spark, data_dir)
    path = f"{root}/silver"
    merge.write_silver(trips, path)
    merge.write_silver(trips, path, months)
    return spark.read.parquet(path).select(*schemas.SILVER_COLUMNS, "source_month")


def gold_zone_hourly_merge(spark: SparkSession, data_dir: str,
                           months: Sequence[str] = REFRESH_MONTHS) -> DataFrame:
    """Silver and zone-hour gold built earlier, then the listed months refreshed; gold after the run."""
    root = new_run_dir(spark, "gold_zone_hourly_merge")
    trips, zones = _trips(spark, data_dir), _zones(spark, data_dir)
    silver_path, sums_path = f"{root}/silver", f"{root}/gold_zone_hourly"
    merge.write_silver(trips, silver_path)
    merge.update_sums(spark, silver_path, sums_path, lambda rows: merge.zone_hour_sums(rows, zones))
    merge.refresh_months(spark, trips, zones, months, silver_path, zone_sums_path=sums_path)
    table = merge.ZONE_HOURLY_SQL.format(path=sums_path)
    # The trailing view reads the table's folder on every use, so it follows later refreshes.
    spark.sql(gold.LATEST_HOURLY_VIEW_SQL.format(
        kind="TEMPORARY VIEW", view="latest_hourly_view", table=f"({table}) AS g", days=7))
    return spark.sql(table)


def gold_payment_type_merge(spark: SparkSession, data_dir: str,
                            months: Sequence[str] = REFRESH_MONTHS) -> DataFrame:
    """Silver and payment-day gold built earlier, then the listed months refreshed; gold after the run."""
    root = new_run_dir(spark, "gold_payment_type_merge")
    trips = _trips(spark, data_dir)
    silver_path, sums_path = f"{root}/silver", f"{root}/gold_payment_daily"
    merge.write_silver(trips, silver_path)
    merge.update_sums(spark, silver_path, sums_path, merge.payment_day_sums)
    merge.refresh_months(spark, trips, _zones(spark, data_dir), months, silver_path, payment_sums_path=sums_path)
    return spark.sql(merge.PAYMENT_DAILY_SQL.format(path=sums_path))


# -- quality of landed bronze -------------------------------------------------------

def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume rule over the 2025-08 bronze partition."""
    return quality.dq_row_count(_lines(spark, data_dir), PARTITION, MONTH)


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness rule: rows with all eight key fields present."""
    return quality.dq_completeness(_lines(spark, data_dir), PARTITION, MONTH)


def dq_amount_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity rule: distance, fare and total are non-negative JSON numbers."""
    return quality.dq_amount_validity(_lines(spark, data_dir), PARTITION, MONTH)


def dq_zone_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity rule: both zone ids are JSON integers from 1 to 265."""
    return quality.dq_zone_validity(_lines(spark, data_dir), PARTITION, MONTH)


def dq_month_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency rule: the pickup text lies in the product month."""
    return quality.dq_month_consistency(_lines(spark, data_dir), PARTITION, MONTH)


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest modification time among the partition's files."""
    return quality.dq_freshness(_lines(spark, data_dir), PARTITION)


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-row report of the 2025-08 partition, saved and read back."""
    path = new_run_dir(spark, "bronze_quality_report")
    quality.bronze_quality_report(_lines(spark, data_dir), PARTITION, MONTH).coalesce(1) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dq_report_all_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze partition scored against its own month; unparseable ones flagged."""
    return quality.dq_report_all_partitions(_lines(spark, data_dir))


def dq_report_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rules over a source month of typed trip rows, before publishing."""
    return quality.dq_report_trip_records(_trips(spark, data_dir), MONTH)


def bronze_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance and total over the partition's uncleaned rows."""
    return quality.bronze_overview(_lines(spark, data_dir), PARTITION)


def payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total per raw payment type over the partition."""
    return quality.payment_profile(_lines(spark, data_dir), PARTITION)


def payment_profile_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment profile, most trips first."""
    return quality.payment_profile_sorted(_lines(spark, data_dir), PARTITION)


def scan_bronze_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows of the partition, with each line's file and position."""
    return quality.scan_bronze_jsonl(_lines(spark, data_dir), PARTITION)


# -- queue: producing ------------------------------------------------------------------

def stream_encode_rows(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """The JSON object the queue carries for each row of a month."""
    return batching.encode_rows(_trips(spark, data_dir), month)


def stream_assign_batches(spark: SparkSession, data_dir: str,
                          months: Sequence[str] = REFRESH_MONTHS) -> DataFrame:
    """Each row's message: batch id, row offset and position, for two months in order."""
    return batching.assign_batches(_trips(spark, data_dir), months).select(
        "source_month", "source_row", "row_index", "batch_id", "offset", "position")


def _envelope_rows(messages: DataFrame) -> DataFrame:
    head = F.from_json("value", "dataset string, month string, run_id string, source_url string, "
                                "batch_id bigint, offset bigint, row_count bigint, "
                                "emitted_at string")
    return messages.select(head.alias("h"), J.record_texts("value").alias("records")).select(
        "h.*", "records")


def publish_month_to_queue(spark: SparkSession, data_dir: str,
                           months: Sequence[str] = (MONTH,), run_id: str | None = None
                           ) -> DataFrame:
    """Envelopes of the months, published to a topic folder and read back from it."""
    root = new_run_dir(spark, "publish_month_to_queue")
    topic = TopicFolder(spark, f"{root}/topic")
    ingest_plan.publish(spark, _trips(spark, data_dir), topic, list(months), run_id,
                        log_path=f"{root}/publish_log")
    return _envelope_rows(topic.read())


def envelope_roundtrip(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Pack a month into envelope JSON and type the records back."""
    trips = _trips(spark, data_dir)
    env = batching.build_envelopes(batching.assign_batches(trips, [month]), "yellow", None,
                                   ingest_plan.DEFAULT_BASE_URL)
    wire = env.select("batch_id", batching.envelope_value(env).alias("value"))
    records = typed_trips(envelopes.records_of(wire, ["batch_id"]), "record", "batch_id", "record_index")
    return records.select(*schemas.TRIP_COLUMNS, "batch_id", F.col("record_index").cast("int").alias("record_index"))


def stream_ingest(spark: SparkSession, data_dir: str, months: Sequence[str] = (MONTH,),
                  chunk: int = batching.DEFAULT_CHUNK) -> DataFrame:
    """Publish, land and reconcile a new run; the landed lines."""
    root = new_run_dir(spark, "stream_ingest")
    result = ingest_plan.ingest(spark, _trips(spark, data_dir), list(months), root, chunk=chunk)
    return ingest_plan.landed_lines(spark, result.bronze_root, "yellow", months).select(
        "file_path", "line_no", "line")


def landing_source_diff(spark: SparkSession, data_dir: str,
                        months: Sequence[str] = REFRESH_MONTHS) -> DataFrame:
    """Ingest the months, then compare landed lines with source rows as multisets."""
    root = new_run_dir(spark, "landing_source_diff")
    trips = _trips(spark, data_dir)
    result = ingest_plan.ingest(spark, trips, list(months), root)
    landed = ingest_plan.landed_lines(spark, result.bronze_root, "yellow", months)
    typed = typed_trips(landed, "line", F.split("file_path", "/")[1].alias("month"))
    source = trips.filter(F.col("source_month").isin(list(months))).select(
        F.col("source_month").alias("month"), *schemas.TRIP_COLUMNS)
    return compare_multisets(source, typed)


def compare_multisets(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Per month: source rows, landed rows, and the multiset differences both ways.

    Both sides are tagged and unioned, then grouped once on every column
    (grouping treats nulls as equal), so each distinct row costs one
    shuffle record per task instead of an aggregation per side plus a join.
    """
    keys = ["month", *schemas.TRIP_COLUMNS]
    tagged = (source.select(*keys, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
              .unionByName(landed.select(*keys, F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
    per_row = tagged.groupBy(*keys).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    return per_row.groupBy("month").agg(
        F.sum("_s").cast("long").alias("source_rows"),
        F.sum("_t").cast("long").alias("landed_rows"),
        F.sum(F.greatest(F.col("_s") - F.col("_t"), F.lit(0))).cast("long").alias("missing_rows"),
        F.sum(F.greatest(F.col("_t") - F.col("_s"), F.lit(0))).cast("long").alias("extra_rows"),
    )


# -- queue: consuming -----------------------------------------------------------------

def stream_decode(spark: SparkSession, data_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """Every record of every envelope from the run's first offset, with lineage."""
    accepted = _accepted(spark, data_dir, run_id)
    envelopes.require_well_formed(accepted, "stream_decode")
    return envelopes.decode(accepted)


def stream_run_filter(spark: SparkSession, data_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """The run's envelopes from its first offset, one row per delivery."""
    return envelopes.run_filter(_accepted(spark, data_dir, run_id), run_id)


def latest_envelope_per_batch(spark: SparkSession, data_dir: str,
                              run_id: str = RUN_ID) -> DataFrame:
    """The delivery that lands for each batch key of the run: the last one."""
    return envelopes.latest_per_batch(_accepted(spark, data_dir, run_id), run_id)


def queue_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message on the topic classified as malformed, duplicate or ok."""
    return envelopes.audit(_envelopes(spark, data_dir))


def lost_envelopes(spark: SparkSession, data_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """Batch keys acknowledged for the run that never arrived as an envelope."""
    return envelopes.lost_envelopes(tables.read_publish_log(spark, data_dir),
                                    _envelopes(spark, data_dir), run_id)


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: acknowledged against arrived batches and rows, with a status."""
    return envelopes.reconcile(tables.read_publish_log(spark, data_dir),
                               _envelopes(spark, data_dir))


def _mirrored_topic(spark: SparkSession, data_dir: str, root: str) -> TopicFolder:
    """The retained topic replayed into a topic folder a stream can follow."""
    prepare(spark)
    return TopicFolder(spark, f"{root}/topic").mirror(tables.read_queue_messages(spark, data_dir))


def consume_queue_to_bronze(spark: SparkSession, data_dir: str,
                            run_id: str | None = RUN_ID) -> DataFrame:
    """Land one run from its first acknowledged offset; the bronze lines written."""
    root = new_run_dir(spark, "consume_queue_to_bronze")
    topic = _mirrored_topic(spark, data_dir, root)
    start = envelopes.start_offset(tables.read_publish_log(spark, data_dir), run_id)
    landing = BronzeLanding(spark, topic, f"{root}/bronze", f"{root}/checkpoint", run_id, start)
    landing.run()
    return read_batch_files(spark, f"{root}/bronze").select("file_path", "line_no", "line")


def _drain(spark: SparkSession, data_dir: str, label: str, run_id: str) -> tuple[BoundedDrain, str]:
    prepare(spark)
    root = new_run_dir(spark, label)
    messages = tables.read_queue_messages(spark, data_dir)
    start = envelopes.start_offset(tables.read_publish_log(spark, data_dir), run_id)
    return BoundedDrain(spark, messages, f"{root}/state", f"{root}/bronze", run_id, start), root


def stream_bounded_drain(spark: SparkSession, data_dir: str, max_batches: int = 5,
                         run_id: str = RUN_ID) -> DataFrame:
    """Land at most N messages of the run; one row per bronze file afterwards."""
    drain, root = _drain(spark, data_dir, "stream_bounded_drain", run_id)
    drain.drain(max_batches, 1)
    last = drain.processed().groupBy(*envelopes.BATCH_KEY).agg(
        F.max("msg_offset").alias("msg_offset"))
    files = read_batch_files(spark, f"{root}/bronze")
    parts = F.split("file_path", "/")
    lines = files.groupBy("file_path").agg(F.count(F.lit(1)).cast("int").alias("lines")).select(
        parts[0].alias("dataset"), parts[1].alias("month"),
        F.regexp_extract("file_path", r"batch_(\d+)\.jsonl$", 1).cast("long").alias("batch_id"),
        "lines")
    return lines.join(last, envelopes.BATCH_KEY, "inner").select(
        *envelopes.BATCH_KEY, "msg_offset", "lines")


def drain_in_rounds(spark: SparkSession, data_dir: str, per_round: int = 3,
                    run_id: str = RUN_ID) -> DataFrame:
    """Drain in rounds of N messages until a round finds nothing; message and round."""
    drain, _ = _drain(spark, data_dir, "drain_in_rounds", run_id)
    drain.drain_rounds(per_round)
    return drain.processed().select("msg_offset", F.col("label").alias("round"))


def resume_bronze_landing(spark: SparkSession, data_dir: str, first_attempt: int = 7,
                          run_id: str = RUN_ID) -> DataFrame:
    """Stop after K messages, restart from the commit and land the rest; message and attempt."""
    drain, _ = _drain(spark, data_dir, "resume_bronze_landing", run_id)
    drain.drain(first_attempt, 1)
    drain.catch_up(2)
    return drain.processed().select("msg_offset", F.col("label").alias("attempt"))


def _streamed_silver(spark: SparkSession, data_dir: str, label: str,
                     run_id: str = RUN_ID) -> StreamingSilver:
    root = new_run_dir(spark, label)
    topic = _mirrored_topic(spark, data_dir, root)
    start = envelopes.start_offset(tables.read_publish_log(spark, data_dir), run_id)
    job = StreamingSilver(spark, topic, f"{root}/out", _zones(spark, data_dir), run_id, start)
    job.run(f"{root}/checkpoint")
    return job


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips typed from the run's streamed envelopes, one per landed record."""
    job = _streamed_silver(spark, data_dir, "stream_clean_trips")
    return job.silver().select(*schemas.SILVER_COLUMNS, "batch_id", "record_index")


def stream_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hour metrics maintained from the streamed clean trips."""
    return _streamed_silver(spark, data_dir, "stream_zone_hourly_metrics").gold()


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quality counts of the run's landed records per dataset and month."""
    return _streamed_silver(spark, data_dir, "stream_quality_counts").quality_counts()


# -- all datasets, and refining what was landed -------------------------------------

def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _unified(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return datasets.unify({d: tables.read_dataset(spark, data_dir, d) for d in datasets.DATASETS})


def ingest_other_datasets(spark: SparkSession, data_dir: str,
                          months: Sequence[str] = REFRESH_MONTHS) -> DataFrame:
    """Publish and land two months of the green, fhv and fhvhv trips, each as its own run."""
    prepare(spark)
    root = new_run_dir(spark, "ingest_other_datasets")
    landed_rows = None
    for dataset in datasets.DATASETS[1:]:
        result = ingest_plan.ingest(spark, tables.read_dataset(spark, data_dir, dataset), months, root, dataset)
        lines = ingest_plan.landed_lines(spark, result.bronze_root, dataset, months)
        landed_rows = lines if landed_rows is None else landed_rows.union(lines)
    return landed_rows.select("file_path", "line_no", "line")


def unify_trip_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of all four datasets in one saved table with common columns."""
    return _saved(_unified(spark, data_dir), new_run_dir(spark, "unify_trip_datasets"))


def dataset_zone_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of a day's trips from a zone each dataset has."""
    return datasets.zone_daily_share(_unified(spark, data_dir), tables.read_zone_lookup(spark, data_dir))


def trips_under_way_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles each dataset's trips needed at once in every hour."""
    return occupancy.trips_under_way_hourly(_unified(spark, data_dir))


def refine_high_volume_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and gold tables of the high-volume for-hire trips; the gold rows."""
    prepare(spark)
    return high_volume.refine(tables.read_dataset(spark, data_dir, "fhvhv"), _zones(spark, data_dir),
                              new_run_dir(spark, "refine_high_volume_trips"))


def shared_ride_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often riders who asked for a shared ride were matched, per month and pickup zone."""
    prepare(spark)
    return high_volume.shared_ride_profile(tables.read_dataset(spark, data_dir, "fhvhv"), _zones(spark, data_dir))


def fare_estimate(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Estimated and charged fares of a month's clean trips, learnt from the months before it."""
    trips = _trips(spark, data_dir)
    rows = silver.clean_trips(trips.filter(F.col("source_month") == month), keep=["source_month", "source_row"])
    trained = silver.clean_trips(trips.filter(F.col("source_month") < month))
    return fares.estimate_fares(trained, rows).select("source_month", "source_row", "fare_amount", "estimated_fare")


def month_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each field's values moved from one source month to the next."""
    return drift.month_drift_report(_trips(spark, data_dir))


def refine_landed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, gold and a quarantine of unreadable lines from all landed files; the silver rows."""
    root = new_run_dir(spark, "refine_landed_bronze")
    lines = _lines(spark, data_dir)
    rows = _saved(landed.silver_of_lines(lines), f"{root}/silver")
    landed.unreadable_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    gold.zone_hourly_metrics(rows, _zones(spark, data_dir)).write.mode("overwrite").parquet(
        f"{root}/zone_hourly_metrics")
    gold.payment_type_metrics(rows).write.mode("overwrite").parquet(f"{root}/payment_type_metrics")
    return rows


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed table of all landed lines, without the files that earlier runs left behind."""
    return landed.compact(_lines(spark, data_dir), new_run_dir(spark, "compact_bronze"))


def contract_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, null, wrongly typed and undeclared fields of every landed partition."""
    return landed.schema_report(_lines(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of implausible speed per month and vendor; the trips themselves are saved beside."""
    trips = datasets.with_speed(_trips(spark, data_dir))
    datasets.speed_outliers(trips).write.parquet(new_run_dir(spark, "trip_speed_outliers"))
    return datasets.speed_profile(trips)


def zone_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2025-01-01",
                         split: str = "2025-08-25") -> DataFrame:
    """Expected and actual trips of each pickup zone for every hour of the week from ``split``."""
    return datasets.demand_forecast(zone_hourly_metrics(spark, data_dir), start, split)


# -- further gold views ------------------------------------------------------------

def dropoff_zone_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hour metrics on the arrival side: per dropoff hour and dropoff zone name."""
    return gold.dropoff_zone_hourly_metrics(silver.clean_trips(_trips(spark, data_dir)),
                                            _zones(spark, data_dir))


def airport_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips from and to airport zones, flat-rate trips and their revenue."""
    return gold.airport_trip_profile(silver.clean_trips(_trips(spark, data_dir)),
                                     _zones(spark, data_dir))


def top_revenue_zones_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten pickup zones with the most gross revenue on each pickup day."""
    return gold.top_revenue_zones_daily(silver.clean_trips(_trips(spark, data_dir)),
                                        _zones(spark, data_dir), k)


def queue_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between sending and broker arrival per run, dataset and month."""
    return envelopes.latency_profile(_envelopes(spark, data_dir))


def landed_quality_report(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Publish a month, land it through the queue, and score the landed bronze files."""
    root = new_run_dir(spark, "landed_quality_report")
    result = ingest_plan.ingest(spark, _trips(spark, data_dir), [month], root)
    lines = ingest_plan.landed_lines(spark, result.bronze_root, "yellow", [month])
    return quality.bronze_quality_report(lines, f"yellow/{month}/", month)
