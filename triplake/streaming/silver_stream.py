"""Streamed silver, gold and quality counts from the ingest topic.

One Structured Streaming query reads the topic, keeps the envelopes of one run
and appends three tables per micro-batch: the clean trips, their partial
zone-hour sums, and one row per delivery with its quality counts. Every row
names the delivery it came from.

Readers see the delivery with the greatest offset of each batch key and none of
the others, so a repeated, late or empty delivery needs no correction of rows
written before. A micro-batch costs work in proportion to its own size.

Each micro-batch owns a folder, named for its stream and number. A replay after
a crash overwrites that folder, and its deliveries, written last, make its rows
visible. Streams with other checkpoints write beside it, never into it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import json_kinds as J
from triplake.functions.records import typed_trips
from triplake.operators import envelopes as E
from triplake.operators import gold, quality
from triplake.operators.dimensions import small_side
from triplake.operators.silver import clean_trips
from triplake.session import path_exists
from triplake.sources.queue import KafkaTopic, TopicFolder

#: What names a delivery: its key and offset, and the micro-batch that read it.
DELIVERY = [*E.BATCH_KEY, "msg_offset"]
WRITTEN_BY = ["stream", "epoch"]
COUNTS = ["rows", "complete_rows", "amount_valid_rows", "zone_valid_rows", "in_month_rows"]


def zone_hour_parts(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Partial zone-hour sums of each delivery's trips, with counts of non-null values."""
    return gold.with_pickup_zone(rows, zones).groupBy(
        *DELIVERY, gold.pickup_hour().alias("pickup_hour"), "pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("total_miles"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("cbd_congestion_fee").alias("congestion_fees"),
        F.sum("tip_amount").alias("tips"),
        F.count_if(F.col("RatecodeID") == 2).alias("jfk_trips"),
    )


class StreamingSilver:
    """Maintains silver, zone-hour gold and quality counts from one run's envelopes."""

    def __init__(self, spark: SparkSession, topic: TopicFolder | KafkaTopic, root: str,
                 zones: DataFrame, run_id: str | None, start: int | None):
        self.spark = spark
        self.topic = topic
        self.root = root.rstrip("/")
        self.zones = zones
        self.run_id = run_id
        self.start = start

    def _write(self, rows: DataFrame, table: str, stream: str, epoch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/stream={stream}/epoch={epoch_id}")

    def _process(self, batch: DataFrame, stream: str, epoch_id: int) -> None:
        env = E.with_envelope_fields(E.from_offset(batch, self.start))
        newest = E.newest_deliveries(env.filter(E.of_run(env, self.run_id)))
        # The rows follow from the batch's messages alone, so a lost cached block is recomputed alike.
        records = (newest.select(*DELIVERY, F.posexplode_outer(J.record_texts("value"))
                                 .alias("record_index", "record"))
                   .withColumn("obj", J.parse_object("record")).persist())
        try:
            obj = F.col("obj")
            counts = records.groupBy(*DELIVERY).agg(
                F.count("record_index").alias("rows"),
                F.count_if(quality.complete_record(obj)).alias("complete_rows"),
                F.count_if(quality.valid_amounts(obj)).alias("amount_valid_rows"),
                F.count_if(quality.valid_zones(obj)).alias("zone_valid_rows"),
                F.count_if(quality.pickup_in_month(obj, F.col("month"))).alias("in_month_rows"))
            typed = typed_trips(records.filter("record_index IS NOT NULL"), "record",
                                *DELIVERY, F.col("record_index").cast("int").alias("record_index"))
            trips = clean_trips(typed, keep=[*DELIVERY, "record_index"])
            self._write(trips, "silver", stream, epoch_id)
            self._write(zone_hour_parts(trips, self.zones), "zone_hours", stream, epoch_id)
            self._write(counts, "deliveries", stream, epoch_id)
        finally:
            records.unpersist()

    def run(self, checkpoint: str) -> None:
        """Process everything available on the topic, then stop."""
        def process(batch: DataFrame, epoch_id: int) -> None:
            # A checkpoint keeps the id of its stream over restarts.
            identity = self.spark.read.text(f"{checkpoint}/metadata").first()[0]
            self._process(batch, json.loads(identity)["id"], epoch_id)

        query = (self.topic.read_stream(self.start).writeStream
                 .foreachBatch(process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        if not path_exists(self.spark, f"{self.root}/deliveries"):  # nothing has arrived yet
            self._process(self.topic.read(self.start).limit(0), "none", 0)

    def deliveries(self) -> DataFrame:
        """The delivery that holds for each batch key, with its quality counts."""
        rows = self.spark.read.parquet(f"{self.root}/deliveries")
        order = F.struct("msg_offset", *WRITTEN_BY)
        return (rows.groupBy(*E.BATCH_KEY)
                .agg(F.max_by(F.struct("msg_offset", *WRITTEN_BY, *COUNTS), order).alias("_last"))
                .select(*E.BATCH_KEY, "_last.*"))

    def _held(self, table: str) -> DataFrame:
        held = small_side(self.deliveries().select(*DELIVERY, *WRITTEN_BY))
        return self.spark.read.parquet(f"{self.root}/{table}").join(held, [*DELIVERY, *WRITTEN_BY], "left_semi")

    def silver(self) -> DataFrame:
        """The clean trips of the deliveries that hold."""
        return self._held("silver").drop(*WRITTEN_BY)

    def gold(self) -> DataFrame:
        """The zone-hour metrics of those trips, from their partial sums."""
        sums = ["trips", "passengers", "total_miles", "gross_revenue", "congestion_fees", "tips", "jfk_trips"]
        total = self._held("zone_hours").groupBy(*gold.ZONE_HOURLY_KEYS).agg(*[F.sum(c).alias(c) for c in sums])
        return total.select(
            *gold.ZONE_HOURLY_KEYS, "trips", "passengers", "total_miles",
            (F.col("total_miles") / F.col("trips")).alias("avg_miles"),
            "gross_revenue", "congestion_fees", "tips", "jfk_trips")

    def quality_counts(self) -> DataFrame:
        """Running quality counts per dataset and month."""
        return self.deliveries().groupBy("dataset", "month").agg(
            *[F.sum(c).cast("long").alias(c) for c in COUNTS])
