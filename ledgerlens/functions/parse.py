"""Parsers for exported text: numbers, dates, months and flags.

Each parser returns NULL (or false for flags) instead of raising, so one bad
record never fails a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fractional part.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}\z"


def parse_plain_decimal(c: Column, dtype: str = "decimal(18,2)") -> Column:
    """The number when the text is a plain decimal, else NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(dtype))


def parse_iso_date(c: Column) -> Column:
    """A real ``yyyy-MM-dd`` calendar date, else NULL (``2024-02-30`` is NULL)."""
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_month(c: Column) -> Column:
    """First day of the month for ``yyyy-MM`` or a real ``yyyy-MM-dd`` date, else NULL."""
    return F.when(
        c.rlike(_YEAR_MONTH), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")
    ).when(c.rlike(_ISO_DATE), F.trunc(F.try_to_date(c, "yyyy-MM-dd"), "month"))


def parse_flag_words(c: Column) -> Column:
    """True only for trimmed, case-folded ``true``, ``1`` or ``yes``; never NULL."""
    return F.coalesce(F.lower(F.trim(c)).isin("true", "1", "yes"), F.lit(False))


def parse_flag(c: Column) -> Column:
    """Like :func:`parse_flag_words`, and any non-zero plain number is also true."""
    t = F.lower(F.trim(c))
    number = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    return F.coalesce(t.isin("true", "1", "yes") | (number != 0), F.lit(False))
