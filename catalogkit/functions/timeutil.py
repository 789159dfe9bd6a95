"""UTC calendar arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def day_end(day: Column) -> Column:
    """The instant at which a UTC calendar day ends (midnight of the next day)."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * F.lit(MICROS_PER_DAY))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_SECOND)).cast(
        "long"
    )


def unpadded_date(d: Column) -> Column:
    """A date as year-month-day text without zero padding, e.g. 2001-1-2."""
    return F.when(
        d.isNotNull(),
        F.concat_ws(
            "-", F.year(d).cast("string"), F.month(d).cast("string"), F.dayofmonth(d).cast("string")
        ),
    )
