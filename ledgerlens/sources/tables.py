"""Scans of the input tables with declared schemas.

A table is read from Parquet (the default) or CSV with a header row.  Column
names are normalised first (trimmed, lower-cased, spaces to ``_``); then the
table is conformed to its declared schema: a missing required column raises,
a missing optional one is added as NULL, and every column is cast to its
declared type so later stages never depend on inference.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim, lower-case and replace each space with ``_`` in every column name."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def conform(df: DataFrame, schema: T.StructType, required: Iterable[str] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their declared types.

    Raises ``ValueError`` naming every absent required column; absent optional
    columns become typed NULLs.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Iterable[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read ``path`` and conform it to ``schema``.

    For CSV every column is read as text (no inference) and cast afterwards.
    """
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, escape='"', inferSchema=False)
    else:
        raw = spark.read.format(fmt).load(path)
    return conform(normalize_columns(raw), schema, required)


def read_ledger_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw transaction export (``ledger_raw``)."""
    return read_table(spark, path, schemas.RAW_LEDGER, schemas.RAW_LEDGER_REQUIRED, fmt)


def read_accounts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Nested account documents: ``user_id``, ``profile`` struct, ``transactions`` array.

    JSON documents (a multi-line array per file) are read with the declared
    nested schema; Parquet keeps its own nested types and is cast to it.
    """
    if fmt == "json":
        raw = spark.read.schema(schemas.ACCOUNTS).json(path, multiLine=True)
        return conform(raw, schemas.ACCOUNTS, schemas.ACCOUNTS_REQUIRED)
    return read_table(spark, path, schemas.ACCOUNTS, schemas.ACCOUNTS_REQUIRED, fmt)


def read_month_factors(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Price index per month (``year_month``, ``factor``)."""
    return read_table(spark, path, schemas.MONTH_FACTORS, ("year_month", "factor"), fmt)


def read_spend_targets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Spend-to-income target per user and month."""
    return read_table(spark, path, schemas.SPEND_TARGETS, ("user_id", "year_month", "target"), fmt)


def read_signal_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """An exported monthly signal table, every column as text."""
    return read_table(spark, path, schemas.SIGNAL_EXPORTS, ("user_id", "year_month"), fmt)
