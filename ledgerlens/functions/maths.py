"""Arithmetic helpers that never divide by zero or produce NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is NULL or 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def div_or(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is NULL or 0."""
    return F.coalesce(ratio_or_null(num, den), F.lit(default))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
