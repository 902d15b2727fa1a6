"""Streaming ingestion of the raw export into the cleaned ledger and running totals.

Records arrive in any order and any lateness; nothing is dropped for being
late.  Duplicate groups -- records equal on every column but ``txn_id`` and
``recorded_at`` -- are named by a digest, by which batches are compared:

* the ledger keeps, per group, the lowest ``txn_id`` seen so far, so a late
  duplicate with a lower id replaces the earlier one;
* daily and monthly totals count each group once: all records of a group carry
  the same date, amount and type, so which one is kept does not change a total.

Each micro-batch is merged into a keyed Parquet table by ``foreachBatch``.  The
checkpoint folder records which files were read, and the table's commits which
batches and groups it holds, so a restart neither loses nor repeats records.
Batches are ordinary jobs over Parquet: no record has to stay in a state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.operators.cleaning import (
    DUPLICATE_KEY,
    add_calendar,
    fill_defaults,
    invalid_reason,
    normalize_sign,
    parse_records,
)
from ledgerlens.operators.features import savings_level, savings_rate
from ledgerlens.plans import store
from ledgerlens.plans.tables import KeyedTable
from ledgerlens.session import Scratch
from ledgerlens.sources.tables import conform, normalize_columns, table_path

STREAM_LEDGER_COLUMNS = [c for c in schemas.LEDGER_COLUMNS if c != "running_balance"]


def read_raw_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The raw export as a stream of Parquet files in ``folder`` with the declared schema."""
    reader = spark.readStream.schema(schemas.RAW_LEDGER).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(normalize_columns(reader.parquet(folder)), schemas.RAW_LEDGER)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw export stored at ``path`` as a stream, whether it is one Parquet file or a folder of part files."""
    folder, _, name = path.rpartition("/")
    return read_raw_stream(spark, path) if store.is_folder(spark, path) else read_raw_stream(spark, folder, name)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def _ledger_schema(spark: SparkSession) -> T.StructType:
    from ledgerlens.operators.cleaning import clean_ledger

    empty = spark.createDataFrame([], schemas.RAW_LEDGER)
    return clean_ledger(empty, balance=False).schema


def group_digest() -> Column:
    """Names the duplicate group of a parsed record; a NULL differs from any value."""
    return F.md5(F.to_json(F.struct(*[F.col(c).cast("string") for c in DUPLICATE_KEY])))


def not_seen(rows: DataFrame, table: KeyedTable) -> DataFrame:
    """The ``rows`` whose ``_group`` is in no batch that ``table`` holds; its commits name their groups' folders."""
    seen = [c["seen"] for c in table.committed()]
    return rows.join(rows.sparkSession.read.parquet(*seen).select("_group"), "_group", "left_anti") if seen else rows


def ingest_ledger(stream: DataFrame, out_root: str, checkpoint: str) -> tuple[KeyedTable, KeyedTable]:
    """Run the ingest stream to the end of its input; returns (ledger table, quarantine table)."""
    spark = stream.sparkSession
    ledger_schema = T.StructType(_ledger_schema(spark).fields + [T.StructField("_group", T.StringType())])
    ledger = KeyedTable(spark, f"{out_root}/ledger", ledger_schema, ["_group"])
    quarantine_schema = T.StructType(
        [
            T.StructField("txn_id", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("_group", T.StringType()),
        ]
    )
    quarantine = KeyedTable(spark, f"{out_root}/quarantine", quarantine_schema, ["_group"])

    def merge(batch: DataFrame, epoch: int) -> None:
        done = ledger.last_commit()
        if done is not None and done.get("epoch", -1) >= epoch:
            return
        scratch = Scratch(spark)
        kept = F.min("txn_id").alias("txn_id"), F.min_by("recorded_at", "txn_id").alias("recorded_at")
        rows = parse_records(batch).groupBy(*DUPLICATE_KEY).agg(*kept)
        rows = scratch.store(rows.withColumns({"_group": group_digest(), "reason": invalid_reason()}), "groups")

        def lower(found: DataFrame, table: KeyedTable) -> DataFrame:
            """Without the groups of which the table has a record with the same or a lower id."""
            if table.last_commit() is None:
                return found
            known = table.read().select("_group", F.col("txn_id").alias("_known"))
            return found.join(known, (found["_group"] == known["_group"]) & (known["_known"] <= found["txn_id"]), "left_anti")

        valid = add_calendar(normalize_sign(fill_defaults(rows.where(F.col("reason").isNull()))))
        bad = rows.where(F.col("reason").isNotNull()).select("txn_id", "user_id", "reason", "_group")
        # After a stop between the two, the first one finds its rows there and adds none.
        quarantine.commit(lower(bad, quarantine), {"epoch": epoch})
        ledger.commit(lower(valid.select(*STREAM_LEDGER_COLUMNS, "_group"), ledger), {"epoch": epoch})
        scratch.clear()

    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return ledger, quarantine


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    a = F.col("amount")
    return df.where(F.col("user_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(a < 0, -a)), F.lit(0)).alias("spend"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).alias("income"),
        F.count_if(a != 0).alias("nonzero"),
    )


def _new_sums(batch: DataFrame, table: KeyedTable) -> tuple[DataFrame, str]:
    """Sums by the table's keys over the batch's valid groups that are new to it, and the folder that names these groups."""
    parsed = parse_records(batch)
    valid = add_calendar(normalize_sign(fill_defaults(parsed.withColumn("_group", group_digest()).where(invalid_reason().isNull()))))
    once = valid.select("_group", *table.keys, "amount").dropDuplicates(["_group"])
    folder = f"{table.root}/_seen/{uuid.uuid4().hex[:12]}"
    not_seen(once, table).write.parquet(folder)
    return _sums(batch.sparkSession.read.parquet(folder), table.keys), folder


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("daily_transaction_count", T.LongType()),
        T.StructField("daily_total_spending", T.DecimalType(28, 2)),
        T.StructField("daily_total_income", T.DecimalType(28, 2)),
    ]
)
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("total_spending", T.DecimalType(28, 2)),
        T.StructField("total_income", T.DecimalType(28, 2)),
        T.StructField("savings_rate", T.DoubleType()),
        T.StructField("savings_level", T.StringType()),
    ]
)


def daily_totals_stream(stream: DataFrame, out_root: str, checkpoint: str) -> KeyedTable:
    """Per (user, date) count, spend and income, each duplicate group counted once."""
    spark = stream.sparkSession
    table = KeyedTable(spark, f"{out_root}/daily_totals", DAILY_SCHEMA, ["user_id", "date"])
    zero = F.lit(0).cast("decimal(28,2)")

    def merge(batch: DataFrame, epoch: int) -> None:
        done = table.last_commit()
        if done is not None and done.get("epoch", -1) >= epoch:
            return
        new, seen = _new_sums(batch, table)
        rows = new.join(table.read(), table.keys, "left").select(
            *table.keys,
            (F.col("n") + F.coalesce("daily_transaction_count", F.lit(0))).alias("daily_transaction_count"),
            (F.col("spend") + F.coalesce("daily_total_spending", zero)).cast("decimal(28,2)").alias("daily_total_spending"),
            (F.col("income") + F.coalesce("daily_total_income", zero)).cast("decimal(28,2)").alias("daily_total_income"),
        )
        table.commit(rows, {"epoch": epoch, "seen": seen})

    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return table


def monthly_totals_stream(stream: DataFrame, out_root: str, checkpoint: str) -> KeyedTable:
    """Per (user, month) spend, income, savings rate and level, once the month holds a non-zero amount."""
    spark = stream.sparkSession
    table = KeyedTable(spark, f"{out_root}/monthly_totals", MONTHLY_SCHEMA, ["user_id", "year_month"])
    zero = F.lit(0).cast("decimal(28,2)")

    def merge(batch: DataFrame, epoch: int) -> None:
        done = table.last_commit()
        if done is not None and done.get("epoch", -1) >= epoch:
            return
        new, seen = _new_sums(batch, table)
        rows = new.where(F.col("nonzero") > 0).join(table.read(), table.keys, "left").select(
            *table.keys,
            (F.col("spend") + F.coalesce("total_spending", zero)).cast("decimal(28,2)").alias("total_spending"),
            (F.col("income") + F.coalesce("total_income", zero)).cast("decimal(28,2)").alias("total_income"),
        )
        rate = savings_rate(F.col("total_income"), F.col("total_spending"))
        rows = rows.withColumn("savings_rate", rate).withColumn("savings_level", savings_level(F.col("savings_rate")))
        table.commit(rows, {"epoch": epoch, "seen": seen})

    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return table


def _work_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    return store.work_folder(spark, [table_path(base_dir, "ledger_raw")], f"stream-{name}")


def streaming_ledger_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ``ledger_raw`` into the cleaned ledger (invalid records go to a quarantine table)."""
    root = work_dir or _work_dir(spark, base_dir, "ledger")
    stream = stream_table(spark, table_path(base_dir, "ledger_raw"))
    ledger, _ = ingest_ledger(stream, f"{root}/tables", f"{root}/checkpoint")
    return ledger.read().drop("_group")


def streaming_daily_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ``ledger_raw`` into per-user daily counts, spend and income."""
    root = work_dir or _work_dir(spark, base_dir, "daily")
    stream = stream_table(spark, table_path(base_dir, "ledger_raw"))
    return daily_totals_stream(stream, f"{root}/tables", f"{root}/checkpoint").read()


def streaming_monthly_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ``ledger_raw`` into per-user monthly spend, income, savings rate and level."""
    root = work_dir or _work_dir(spark, base_dir, "monthly")
    stream = stream_table(spark, table_path(base_dir, "ledger_raw"))
    return monthly_totals_stream(stream, f"{root}/tables", f"{root}/checkpoint").read()
