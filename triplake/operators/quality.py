"""Quality rules and profiles over landed bronze lines and typed trip rows.

Rows are the non-blank lines of a bronze partition, each a JSON object. All
rules of a partition are counted in one aggregation over one scan: each
line is parsed once into ``map<string, variant>`` and the rules test the
JSON kind of each field, so "12.5" (text) is not a number, 5.0 is not a
zone id and a bare NaN is a number that fails ``>= 0``.

Every percentage uses all rows as its denominator and is rounded half-even
to two places before it is compared with its threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import json_kinds as J
from triplake.functions.records import typed_trips
from triplake.functions.formatting import (percent, percent_text, utc_iso_seconds, pass_or_fail,
                                           year_month)

MIN_ROWS = 3_500_000
MIN_ZONE_ID, MAX_ZONE_ID = 1, 265


@dataclass(frozen=True)
class Rule:
    """A quality rule: a name, what it measures and its pass threshold."""

    key: str
    name: str
    definition: str
    threshold: float
    threshold_text: str


# The five scored rules, in report order; the row count compares a count,
# the others a percentage.
ROW_COUNT = Rule("rows", "Row count",
                 "Number of records landed in the bronze partition.",
                 MIN_ROWS, ">= 3,500,000")
COMPLETENESS = Rule("completeness", "Completeness of key columns",
                    "Percentage of rows where vendor, pickup and dropoff times, pickup and "
                    "dropoff zones, distance, fare and total are present.",
                    99, ">= 99%")
AMOUNT_VALIDITY = Rule("amount_validity", "Validity of amount and distance values",
                       "Percentage of rows where distance, fare and total are non-negative "
                       "numbers.",
                       90, ">= 90%")
ZONE_VALIDITY = Rule("zone_validity", "Validity of taxi zone IDs",
                     "Percentage of rows where pickup and dropoff zone ids are integers "
                     "from 1 to 265.",
                     99, ">= 99%")
MONTH_CONSISTENCY = Rule("month_consistency", "Pickup month consistency",
                         "Percentage of rows whose pickup time lies in the product month.",
                         99, ">= 99%")
PERCENT_RULES = [COMPLETENESS, AMOUNT_VALIDITY, ZONE_VALIDITY, MONTH_CONSISTENCY]

FRESHNESS_NAME = "Data freshness"
FRESHNESS_DEFINITION = "UTC time of the most recently modified bronze file in the partition."
FRESHNESS_CADENCE = "Updated after each successful streaming run"
GENERATED_NAME = "Metrics generated at"
GENERATED_DEFINITION = "UTC time at which this report was produced."
RULE_CADENCE = "Every pipeline run"
GENERATED_CADENCE = "Every report run"


# -- row predicates over parsed JSON objects --------------------------------

def complete_record(obj: Column) -> Column:
    return _all([J.is_present(J.field(obj, c)) for c in schemas.KEY_COLUMNS])


def _all(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def _non_negative_number(obj: Column, name: str) -> Column:
    v = J.field(obj, name)
    d = J.as_double(v)
    return F.coalesce(J.is_number(v) & ~F.isnan(d) & (d >= 0), F.lit(False))


def valid_amounts(obj: Column) -> Column:
    return _all([_non_negative_number(obj, c)
                 for c in ("trip_distance", "fare_amount", "total_amount")])


def _zone_id(obj: Column, name: str) -> Column:
    v = J.field(obj, name)
    return F.coalesce(J.is_integer(v) & J.as_long(v).between(MIN_ZONE_ID, MAX_ZONE_ID),
                      F.lit(False))


def valid_zones(obj: Column) -> Column:
    return _zone_id(obj, "PULocationID") & _zone_id(obj, "DOLocationID")


def pickup_in_month(obj: Column, month: Column) -> Column:
    return F.coalesce(J.iso_year_month(J.field(obj, "tpep_pickup_datetime")) == month,
                      F.lit(False))


# -- parsing lines -------------------------------------------------------------

def in_partition(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix`` (e.g. 'yellow/2025-08/')."""
    return lines.filter(F.col("file_path").startswith(prefix))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_row`` (a non-blank line) and ``obj`` (its JSON object or null)."""
    return (lines.withColumn("is_row", ~J.is_blank("line"))
            .withColumn("obj", F.when(F.col("is_row"), J.parse_object("line"))))


def _bad_line() -> Column:
    return F.col("is_row") & F.col("obj").isNull()


def _rule_aggregates(month: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(_bad_line()).alias("_bad"),
        F.count_if(F.col("is_row")).alias("rows"),
        F.count_if(F.col("is_row") & complete_record(F.col("obj"))).alias("complete_rows"),
        F.count_if(F.col("is_row") & valid_amounts(F.col("obj"))).alias("amount_valid_rows"),
        F.count_if(F.col("is_row") & valid_zones(F.col("obj"))).alias("zone_valid_rows"),
        F.count_if(F.col("is_row") & pickup_in_month(F.col("obj"), month)).alias("in_month_rows"),
        F.max("modified_at").alias("_last_modified"),
    ]


def _checked(stats: DataFrame, what: str) -> DataFrame:
    """``stats``, or a failure when the partition has no files or a line is not JSON.

    The test is a filter, which holds whatever columns are read afterwards.
    """
    return stats.filter(
        F.when(F.col("_lines") == 0, F.raise_error(F.lit(f"no bronze files found for {what}")).cast("boolean"))
        .when(F.col("_bad") > 0,
              F.raise_error(F.concat(F.lit(f"{what}: "), F.col("_bad").cast("string"),
                                     F.lit(" line(s) are not JSON objects"))).cast("boolean"))
        .otherwise(F.lit(True)))


def partition_stats(lines: DataFrame, prefix: str, month: str) -> DataFrame:
    """One row of rule counts for a bronze partition, from a single scan."""
    parsed = parse_lines(in_partition(lines, prefix))
    return _checked(parsed.agg(*_rule_aggregates(F.lit(month))), prefix)


def _rule_result(stats: DataFrame, valid: str, rule: Rule) -> DataFrame:
    pct = percent(F.col(valid), F.col("rows"))
    return stats.select(
        F.col(valid).alias("valid_rows"),
        F.col("rows"),
        pct.alias("percent"),
        pass_or_fail(pct, rule.threshold).alias("status"),
    )


def dq_row_count(lines: DataFrame, prefix: str, month: str) -> DataFrame:
    stats = partition_stats(lines, prefix, month)
    return stats.select("rows", pass_or_fail(F.col("rows"), ROW_COUNT.threshold).alias("status"))


def dq_completeness(lines: DataFrame, prefix: str, month: str) -> DataFrame:
    return _rule_result(partition_stats(lines, prefix, month), "complete_rows",
                        COMPLETENESS)


def dq_amount_validity(lines: DataFrame, prefix: str, month: str) -> DataFrame:
    return _rule_result(partition_stats(lines, prefix, month), "amount_valid_rows",
                        AMOUNT_VALIDITY)


def dq_zone_validity(lines: DataFrame, prefix: str, month: str) -> DataFrame:
    return _rule_result(partition_stats(lines, prefix, month), "zone_valid_rows",
                        ZONE_VALIDITY)


def dq_month_consistency(lines: DataFrame, prefix: str, month: str) -> DataFrame:
    return _rule_result(partition_stats(lines, prefix, month), "in_month_rows",
                        MONTH_CONSISTENCY)


def dq_freshness(lines: DataFrame, prefix: str) -> DataFrame:
    """Latest modification time among the partition's files, blank files included."""
    stats = in_partition(lines, prefix).agg(
        F.count(F.lit(1)).alias("_lines"), F.lit(0).alias("_bad"),
        F.max("modified_at").alias("_last_modified"))
    return _checked(stats, prefix).select(utc_iso_seconds("_last_modified").alias("last_update"),
                                          F.lit("informational").alias("status"))


def _report_row(name, definition, value, threshold, cadence, status) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(definition).alias("definition"),
                    value.alias("current_value"), F.lit(threshold).alias("expected_threshold"),
                    F.lit(cadence).alias("update_cadence"), status.alias("status"))


def bronze_quality_report(lines: DataFrame, prefix: str, month: str,
                          now: Column | None = None) -> DataFrame:
    """The seven-row quality report of one bronze partition.

    Five scored rules, the freshness of the files and the generation time.
    Failing rules are reported, not raised.
    """
    stats = partition_stats(lines, prefix, month)
    generated = now if now is not None else F.current_timestamp()
    entries = [_report_row(ROW_COUNT.name, ROW_COUNT.definition, F.col("rows").cast("string"),
                           ROW_COUNT.threshold_text, RULE_CADENCE,
                           pass_or_fail(F.col("rows"), ROW_COUNT.threshold))]
    for rule, col in zip(PERCENT_RULES, ["complete_rows", "amount_valid_rows",
                                         "zone_valid_rows", "in_month_rows"]):
        pct = percent(F.col(col), F.col("rows"))
        entries.append(_report_row(rule.name, rule.definition, percent_text(pct),
                                   rule.threshold_text, RULE_CADENCE,
                                   pass_or_fail(pct, rule.threshold)))
    entries.append(_report_row(FRESHNESS_NAME, FRESHNESS_DEFINITION,
                               utc_iso_seconds("_last_modified"), FRESHNESS_CADENCE,
                               RULE_CADENCE, F.lit("informational")))
    entries.append(_report_row(GENERATED_NAME, GENERATED_DEFINITION, utc_iso_seconds(generated),
                               "N/A", GENERATED_CADENCE, F.lit("informational")))
    return stats.select(F.inline(F.array(*entries)))


def dq_report_all_partitions(lines: DataFrame) -> DataFrame:
    """Score every (dataset, month) partition in one pass, each against its own month.

    A partition holding a line that is not JSON is flagged in ``error`` and
    gets null measures instead of failing the whole job.
    """
    parts = F.split(F.col("file_path"), "/")
    parsed = parse_lines(lines.withColumn("dataset", parts[0]).withColumn("month", parts[1]))
    stats = parsed.groupBy("dataset", "month").agg(*_rule_aggregates(F.col("month")))
    error = F.col("_bad") > 0
    pcts = {r.key: percent(F.col(c), F.col("rows"))
            for r, c in zip(PERCENT_RULES, ["complete_rows", "amount_valid_rows",
                                            "zone_valid_rows", "in_month_rows"])}
    fails = [F.when(F.col("rows") < ROW_COUNT.threshold, 1).otherwise(0)]
    fails += [F.when(pcts[r.key] < r.threshold, 1).otherwise(0) for r in PERCENT_RULES]
    failed = fails[0]
    for f in fails[1:]:
        failed = failed + f

    def ok(c: Column) -> Column:
        return F.when(~error, c)

    return stats.select(
        "dataset", "month", error.alias("error"),
        ok(F.col("rows")).alias("rows"),
        ok(pcts["completeness"]).alias("completeness"),
        ok(pcts["amount_validity"]).alias("amount_validity"),
        ok(pcts["zone_validity"]).alias("zone_validity"),
        ok(pcts["month_consistency"]).alias("month_consistency"),
        ok(utc_iso_seconds("_last_modified")).alias("last_update"),
        ok(failed.cast("int")).alias("failed_rules"),
    )


def dq_report_trip_records(trips: DataFrame, month: str) -> DataFrame:
    """The five rules over one source month of typed trip rows, before publishing."""
    rows = trips.filter(F.col("source_month") == month)
    complete = _all([F.col(c).isNotNull() for c in schemas.KEY_COLUMNS])
    amounts = _all([F.coalesce(F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0), F.lit(False))
                    for c in ("trip_distance", "fare_amount", "total_amount")])
    zones = _all([F.coalesce(F.col(c).between(MIN_ZONE_ID, MAX_ZONE_ID), F.lit(False))
                  for c in ("PULocationID", "DOLocationID")])
    in_month = F.coalesce(year_month("tpep_pickup_datetime") == F.lit(month), F.lit(False))
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(complete, F.lit(False))).alias("complete_rows"),
        F.count_if(amounts).alias("amount_valid_rows"),
        F.count_if(zones).alias("zone_valid_rows"),
        F.count_if(in_month).alias("in_month_rows"),
    )
    entries = [F.struct(F.lit(ROW_COUNT.name).alias("name"),
                        F.col("rows").cast("string").alias("current_value"),
                        pass_or_fail(F.col("rows"), ROW_COUNT.threshold).alias("status"))]
    for rule, col in zip(PERCENT_RULES, ["complete_rows", "amount_valid_rows",
                                         "zone_valid_rows", "in_month_rows"]):
        pct = percent(F.col(col), F.col("rows"))
        entries.append(F.struct(F.lit(rule.name).alias("name"),
                                percent_text(pct).alias("current_value"),
                                pass_or_fail(pct, rule.threshold).alias("status")))
    return stats.select(F.inline(F.array(*entries)))


# -- published profiles and typed reads of bronze lines --------------------------

def _checked_rows(lines: DataFrame, prefix: str) -> DataFrame:
    """Non-blank parsed rows of a partition.

    A partition without files is an error at once, a line that is not JSON when
    the rows are read, whatever columns are used.
    """
    lines = in_partition(lines, prefix)
    if lines.isEmpty():
        raise ValueError(f"no bronze files found for {prefix}")
    wrong = F.raise_error(F.concat(F.lit(f"{prefix}: line "), F.col("file_path"), F.lit(":"),
                                   F.col("line_no").cast("string"), F.lit(" is not a JSON object")))
    return parse_lines(lines).filter(
        F.when(~F.col("is_row"), F.lit(False)).when(F.col("obj").isNull(), wrong.cast("boolean"))
        .otherwise(F.lit(True)))


def _mean_number(obj: Column, name: str) -> Column:
    v = J.field(obj, name)
    d = J.as_double(v)
    return F.avg(F.when(J.is_number(v) & ~F.isnan(d), d))


def bronze_overview(lines: DataFrame, prefix: str) -> DataFrame:
    """Trips and mean distance and total over the partition's uncleaned rows."""
    parsed = parse_lines(in_partition(lines, prefix))
    agg = parsed.agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(_bad_line()).alias("_bad"),
        F.count_if(F.col("is_row")).alias("trips"),
        _mean_number(F.col("obj"), "trip_distance").alias("avg_trip_distance"),
        _mean_number(F.col("obj"), "total_amount").alias("avg_total_amount"),
    )
    return _checked(agg, prefix).select("trips", "avg_trip_distance", "avg_total_amount")


def payment_profile(lines: DataFrame, prefix: str) -> DataFrame:
    """Trips and mean total per raw payment type; non-integer codes form one null group."""
    rows = _checked_rows(lines, prefix)
    code = J.integer_value(J.field(F.col("obj"), "payment_type"))
    return rows.groupBy(code.alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"),
        _mean_number(F.col("obj"), "total_amount").alias("avg_total_amount"),
    )


def payment_profile_sorted(lines: DataFrame, prefix: str) -> DataFrame:
    """The payment profile, most trips first."""
    return payment_profile(lines, prefix).orderBy(F.desc("trips"), F.asc_nulls_last("payment_type"))


def scan_bronze_jsonl(lines: DataFrame, prefix: str) -> DataFrame:
    """Typed trip rows of a bronze partition, with each line's file and position."""
    return typed_trips(_checked_rows(lines, prefix), "line", "file_path", "line_no")
