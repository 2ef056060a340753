"""Per-trip measures and validity tests as Column expressions.

The same expressions serve batch and streaming frames. They follow SQL
three-valued logic: a test on a null value is unknown, which drops a row
from silver but never marks it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of a plausible trip.
MIN_PASSENGERS, MAX_PASSENGERS = 1, 6
MIN_MINUTES, MAX_MINUTES = 1, 240


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def boundary_minutes(pickup, dropoff) -> Column:
    """Signed count of minute boundaries crossed between pickup and dropoff.

    Both ends are truncated to the minute first, so 10:00:59 to 10:01:01 is
    one minute and 10:00 to 09:50 is minus ten.
    """
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(pickup)), F.date_trunc("minute", _col(dropoff))
    )


def elapsed_minutes(pickup, dropoff) -> Column:
    """Whole seconds elapsed (sub-second parts dropped) divided by 60."""
    seconds = F.timestamp_diff(
        "SECOND", F.date_trunc("second", _col(pickup)), F.date_trunc("second", _col(dropoff))
    )
    return seconds / F.lit(60.0)


def default_cbd_fee(fee="cbd_congestion_fee") -> Column:
    """The congestion-zone fee with a missing value read as zero."""
    return F.coalesce(_col(fee), F.lit(0.0))


def gross_revenue(fare="fare_amount", tip="tip_amount", tolls="tolls_amount",
                  surcharge="congestion_surcharge", cbd_fee="cbd_congestion_fee") -> Column:
    """Fare + tip + tolls + congestion surcharge + congestion-zone fee.

    Only the zone fee is defaulted; a null in any other term makes the
    revenue null. Extra, MTA tax, improvement surcharge and airport fee are
    not revenue.
    """
    return (_col(fare) + _col(tip) + _col(tolls) + _col(surcharge)
            + default_cbd_fee(cbd_fee))


def fare_per_mile(fare="fare_amount", distance="trip_distance") -> Column:
    """Fare over distance; null at zero or null distance."""
    return F.try_divide(_col(fare), _col(distance))


def validity_tests(minutes: Column, distance="trip_distance", fare="fare_amount",
                   passengers="passenger_count", pickup_zone="PULocationID",
                   dropoff_zone="DOLocationID") -> list[Column]:
    """The six tests a plausible trip passes, each true, false or unknown."""
    return [
        _col(distance) > 0,
        _col(fare) > 0,
        _col(passengers).between(MIN_PASSENGERS, MAX_PASSENGERS),
        minutes.between(MIN_MINUTES, MAX_MINUTES),
        _col(pickup_zone).isNotNull(),
        _col(dropoff_zone).isNotNull(),
    ]


def all_of(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def any_of(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_clean(minutes: Column, **names) -> Column:
    """True only when every test passes; unknown when a tested value is null."""
    return all_of(validity_tests(minutes, **names))


def is_invalid(minutes: Column, **names) -> Column:
    """True when some test definitely fails; never null."""
    return F.coalesce(any_of([~t for t in validity_tests(minutes, **names)]), F.lit(False))
