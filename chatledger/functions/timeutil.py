"""Time helpers. Calendar logic is UTC; the runners pin the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of times in exported JSON lines: UTC, six fraction digits.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

MICROS_PER_SECOND = 1_000_000


def micros_to_seconds(micros: Column) -> Column:
    """Whole seconds of a microsecond count, truncated toward zero."""
    # Spark's % keeps the dividend's sign, so subtracting it truncates toward zero.
    whole = micros - (micros % F.lit(MICROS_PER_SECOND))
    return (whole / F.lit(MICROS_PER_SECOND)).cast("bigint")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, the fraction dropped toward zero."""
    return micros_to_seconds(F.unix_micros(end) - F.unix_micros(start))


def abs_seconds_between(a: Column, b: Column) -> Column:
    """Unsigned whole seconds between two times; null if either is null."""
    return F.abs(whole_seconds_between(a, b))


def iso_micros(ts: Column) -> Column:
    """UTC ISO-8601 text with microseconds and a trailing Z."""
    return F.date_format(ts, ISO_MICROS_FORMAT)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the (UTC) session zone."""
    return F.to_date(ts)
