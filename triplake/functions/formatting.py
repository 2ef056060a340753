"""Number and time formatting shared by the quality reports and the encoder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator, denominator) -> Column:
    """Share in percent, rounded half-even to two places on its exact binary value.

    ``format_number`` rounds the exact double (98.996 gives 99.00), which is
    what the pass or fail decision compares. No rows give 0.0.
    """
    share = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    rounded = F.regexp_replace(F.format_number(share * F.lit(100.0), 2), ",", "").cast("double")
    return F.coalesce(F.when(_col(denominator) > 0, rounded), F.lit(0.0))


def percent_text(p) -> Column:
    """Shortest decimal form of a percent plus '%': '92.69%', '100.0%', '0.0%'."""
    return F.concat(_col(p).cast("string"), F.lit("%"))


def pass_or_fail(value, threshold) -> Column:
    """'pass' when the value reaches the threshold, else 'fail'."""
    return F.when(_col(value) >= F.lit(threshold), F.lit("pass")).otherwise(F.lit("fail"))


def utc_iso_seconds(ts) -> Column:
    """An instant as ISO UTC text to the second: 2025-09-23T06:00:03+00:00.

    The session zone is UTC (see ``triplake.session.prepare``).
    """
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def utc_iso_micros(ts) -> Column:
    """An instant as ISO UTC text with microseconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def wall_clock_iso(ts) -> Column:
    """Zone-less timestamp as 'yyyy-MM-ddTHH:mm:ss', plus '.ffffff' only when
    the microseconds are not zero."""
    c = _col(ts)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(micros == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), micros))


def year_month(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def padded_batch(batch_id) -> Column:
    """Batch number zero-padded to at least five digits."""
    return F.format_string("%05d", _col(batch_id))


def batch_file_path(dataset, month, batch_id) -> Column:
    """Logical bronze file name '<dataset>/<month>/batch_<NNNNN>.jsonl'."""
    return F.concat_ws("/", _col(dataset), _col(month),
                       F.concat(F.lit("batch_"), padded_batch(batch_id), F.lit(".jsonl")))
