"""Helpers for typed values: missing numbers, truncation, dates and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def is_positive(number: Column) -> Column:
    """Return whether a number is finite and positive. Spark sorts NaN above every number."""
    return F.coalesce((number > 0) & (number < float("inf")), F.lit(False))


def positive_or_null(number: Column) -> Column:
    """Return a finite, positive number as a double, otherwise null. Zero is treated as missing."""
    return F.when(is_positive(number), number.cast("double"))


def cast_or_zero(number: Column, sql_type: str) -> Column:
    """Cast a double to ``sql_type``; 0 if it is null, NaN or out of range."""
    return F.coalesce(number.try_cast(sql_type), F.lit(0).cast(sql_type))


def truncate_or_zero(number: Column, sql_type: str) -> Column:
    """Like `cast_or_zero`, but truncate the fractional part first."""
    return cast_or_zero(number - number % 1, sql_type)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to the range from ``low`` to ``high``, preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a name and collapse repeated spaces. Accents are preserved."""
    return F.upper(F.regexp_replace(F.trim(name), " {2,}", " "))
