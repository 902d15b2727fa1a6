"""Readers and writers: CSV round trips of typed and nested stage tables (made-up rows)."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.sources import read_table, write_stage
from ledgerlens.sources.stage import decode_list, decode_map


def test_csv_stage_round_trip_keeps_lists_and_maps(spark):
    rows = [
        ("u1", "2024-01", Decimal("10.50"), ["A", "B's"], {"Food": 1.5}),
        ("u2", "2024-02", Decimal("0.00"), [], {}),
    ]
    schema = "user_id string, year_month string, total decimal(28,2), names array<string>, spend map<string,double>"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "stage")
    write_stage(df, path, "csv")
    text = spark.read.csv(path, header=True, escape='"')
    back = text.select(
        "user_id",
        "year_month",
        F.col("total").cast("decimal(28,2)").alias("total"),
        decode_list(F.col("names"), T.StringType()).alias("names"),
        decode_map(F.col("spend")).alias("spend"),
    )
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_read_raw_ledger_from_csv_with_messy_header(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "raw.csv")
    with open(path, "w") as f:
        f.write(" TXN ID,User Id,date,amount,type,category, Payment Mode\n")
        f.write("1,u1,2024-01-05,-10,expense,Food,cash\n")
    df = read_table(spark, path, schemas.RAW_LEDGER, schemas.RAW_LEDGER_REQUIRED, fmt="csv")
    row = df.first()
    assert df.columns == [f.name for f in schemas.RAW_LEDGER.fields]
    assert (row["txn_id"], row["payment_mode"], row["merchant"]) == (1, "cash", None)
