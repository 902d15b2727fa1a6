"""Column expressions used across the operators (all JVM-side built-ins)."""

from ledgerlens.functions.parse import (
    parse_flag,
    parse_flag_words,
    parse_iso_date,
    parse_month,
    parse_plain_decimal,
    PLAIN_DECIMAL,
)
from ledgerlens.functions.text import clean_label, collapse_spaces, sentence_case, title_case_runs
from ledgerlens.functions.maths import div_or, ratio_or_null, utc_day

__all__ = [
    "PLAIN_DECIMAL",
    "clean_label",
    "collapse_spaces",
    "div_or",
    "parse_flag",
    "parse_flag_words",
    "parse_iso_date",
    "parse_month",
    "parse_plain_decimal",
    "ratio_or_null",
    "sentence_case",
    "title_case_runs",
    "utc_day",
]
