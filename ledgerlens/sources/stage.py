"""Stage tables: writing them out and decoding exported text copies.

Stages are written as Parquet by default.  CSV is offered for exchange with
other tools; nested columns are then serialised with ``to_json``.  The decoder
restores types on a stage that went through text: numbers, months, flags,
lists and maps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import parse_flag, parse_month, parse_plain_decimal

# Whole literals, so that text after a valid one or items of another kind count as malformed.
_QUOTED = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _whole(opening: str, item: str, closing: str) -> str:
    return rf"(?s)\A\s*\{opening}\s*(?:{item}(?:\s*,\s*{item})*+)?\s*\{closing}\s*\z"


_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}


def write_stage(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the stage table at ``path`` (header row and no index for CSV)."""
    out = df
    if fmt == "csv":
        nested = (T.ArrayType, T.MapType, T.StructType)
        out = df.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Quotes inside fields are doubled, as the CSV reader expects.
        writer = writer.option("header", "true").option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def decode_number(c: Column) -> Column:
    """A plain decimal number as a double; empty, ``nan`` or other text gives NULL."""
    return parse_plain_decimal(c, "double")


def decode_list(c: Column, element: T.DataType) -> Column:
    """A list literal (single or double quotes) as an array; blank or malformed gives ``[]``."""
    whole = c.rlike(_whole("[", _QUOTED if isinstance(element, T.StringType) else _NUMBER, "]"))
    parsed = F.when(whole, F.from_json(c, T.ArrayType(element), _JSON_OPTIONS))
    return F.coalesce(parsed, F.array().cast(T.ArrayType(element)))


def decode_map(c: Column) -> Column:
    """A dict literal of quoted keys and numbers; blank, ``None`` or malformed gives ``{}``."""
    dtype = T.MapType(T.StringType(), T.DoubleType())
    parsed = F.when(c.rlike(_whole("{", rf"{_QUOTED}\s*:\s*{_NUMBER}", "}")), F.from_json(c, dtype, _JSON_OPTIONS))
    return F.coalesce(parsed, F.create_map().cast(dtype))


def decode_label(c: Column, none_word: bool = False) -> Column:
    """Empty text gives NULL; with ``none_word`` the word ``None`` does too."""
    bad = (c == "") | (c == "None") if none_word else (c == "")
    return F.when(~bad, c)


def decode_stage(exported: DataFrame) -> DataFrame:
    """Restore types on an exported monthly signal table; one row per input row."""
    cols = set(exported.columns)
    out = {
        "user_id": F.col("user_id"),
        "year_month": F.date_format(parse_month(F.col("year_month")), "yyyy-MM"),
    }
    for name in ("total_spending", "total_income", "savings_rate"):
        if name in cols:
            out[name] = decode_number(F.col(name))
    if "savings_level" in cols:
        out["savings_level"] = decode_label(F.col("savings_level"))
    if "top_merchants" in cols:
        out["top_merchants"] = decode_list(F.col("top_merchants"), T.StringType())
    if "top_merchants_spend" in cols:
        out["top_merchants_spend"] = decode_list(F.col("top_merchants_spend"), T.DoubleType())
    if "category_spend_dict" in cols:
        out["category_spend_dict"] = decode_map(F.col("category_spend_dict"))
    for name in ("has_spike", "rb_low_or_negative_savings"):
        if name in cols:
            out[name] = parse_flag(F.col(name))
    if "stat_spend_zscore" in cols:
        out["stat_spend_zscore"] = decode_number(F.col("stat_spend_zscore"))
    if "top_overspend_category" in cols:
        out["top_overspend_category"] = decode_label(F.col("top_overspend_category"), none_word=True)
    return exported.select(*[v.alias(k) for k, v in out.items()])
