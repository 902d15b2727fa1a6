"""Alerts on unusual expenses, raised while the export streams in.

Every expense is judged once, on arrival, against what the same user has spent before.  Between batches only three
exact sums are kept for each user (how many expenses, their cents and their squared cents), so the alerts don't depend
on how the stream is cut into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.cleaning import DUPLICATE_KEY, LEDGER_CTES, fill_defaults, invalid_reason, normalize_sign, parse_records
from ledgerlens.operators.encoding import running_sums
from ledgerlens.plans import store
from ledgerlens.plans.tables import KeyedTable
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming.ingest import _run, group_digest, not_seen, stream_table

SUMS = {"n": "bigint", "total": "decimal(38,0)", "squares": "decimal(38,0)"}
STATE = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("n", T.LongType()), *(T.StructField(c, T.DecimalType(38, 0)) for c in ("total", "squares"))])
ALERTS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("history_count", T.LongType()),
        T.StructField("z_score", T.DoubleType()),
    ]
)


def _z_score(amount: Column, n: Column, total: Column, squares: Column) -> Column:
    """Distance from the mean in sample deviations; without any spread the deviation is exactly 0."""
    exact = F.try_subtract(F.try_multiply(n.cast("decimal(38,0)"), squares), F.try_multiply(total, total)).cast("double")
    rough = n * squares.cast("double") - total.cast("double") * total.cast("double")
    spread = F.greatest(F.coalesce(exact, rough), F.lit(0.0))
    deviation = F.sqrt(spread / (n.cast("double") * (n - 1))) / 100
    return (amount.cast("double") - total.cast("double") / n / 100) / (deviation + 0.000001)


def spike_alerts(stream: DataFrame, out_root: str, checkpoint: str, limit: float = 3.0) -> DataFrame:
    """Run the stream to the end of its input and return all alerts so far.

    Records come in the order of ``recorded_at``, ties by ``txn_id``.  Of duplicates the first arrival counts.  An expense
    is an alert if at least two came before it and it lies more than ``limit`` deviations from their mean.  Each
    batch writes a folder of alerts, then commits it with the users' sums; what a stopped batch left uncommitted is never read.
    """
    spark = stream.sparkSession
    state = KeyedTable(spark, f"{out_root}/history", STATE, ["user_id"])
    first = F.min(F.struct("recorded_at", "txn_id")).alias("first")

    def judge(batch: DataFrame, epoch: int) -> None:
        done = state.last_commit()
        if done and done["epoch"] >= epoch:
            return
        order = F.struct(F.unix_micros("first.recorded_at"), "first.txn_id")
        last = done and done["last"]
        groups = parse_records(batch).groupBy(*DUPLICATE_KEY).agg(first).withColumns({"order": order, "_group": group_digest()})
        arrived = groups.where(F.col("order") > F.struct(*(F.lit(x).cast("bigint") for x in last))) if last else groups
        seen = f"{out_root}/seen/{epoch}-{uuid.uuid4().hex[:12]}"
        not_seen(arrived, state).write.parquet(seen)
        arrived = spark.read.parquet(seen).drop("_group")
        latest = arrived.agg(F.max("order")).first()[0]
        valid = normalize_sign(fill_defaults(arrived.select("*", "first.*").where(invalid_reason().isNull())))
        cents = (F.col("amount") * 100).cast("decimal(38,0)")
        spent = valid.where("type = 'Expense' and user_id is not null").withColumns({"_n": F.lit(1), "_cents": cents, "_squares": (cents * cents).cast("decimal(38,0)")})
        columns = dict(zip(SUMS, ("_n", "_cents", "_squares")))
        judged = running_sums(spent, "user_id", ["recorded_at", "txn_id"], {k: (c, SUMS[k]) for k, c in columns.items()}, before=True)
        known = state.read().withColumnsRenamed({c: f"_{c}_known" for c in SUMS})
        judged = judged.join(known, "user_id", "left").withColumns({c: (F.col(c) + F.coalesce(f"_{c}_known", F.lit(0))).cast(kind) for c, kind in SUMS.items()})
        alerts = judged.where("n >= 2").withColumns({"history_count": F.col("n"), "z_score": _z_score(*map(F.col, ("amount", "n", "total", "squares")))})
        folder = f"{out_root}/alerts/{epoch}-{uuid.uuid4().hex[:12]}"
        alerts.where(F.abs("z_score") > limit).select(*ALERTS.names).write.parquet(folder)
        more = spent.groupBy("user_id").agg(*(F.sum(c).cast(SUMS[k]).alias(k) for k, c in columns.items()))
        merged = more.join(known, "user_id", "left").select("user_id", *((F.col(c) + F.coalesce(f"_{c}_known", F.lit(0))).cast(kind).alias(c) for c, kind in SUMS.items()))
        state.commit(merged, {"epoch": epoch, "last": list(latest) if latest else last, "alerts": folder, "seen": seen})

    _run(stream.writeStream.foreachBatch(judge), checkpoint)
    found = [c["alerts"] for c in state.committed()]
    return spark.read.schema(ALERTS).parquet(*found) if found else spark.createDataFrame([], ALERTS)


def streaming_spike_alerts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream ``ledger_raw`` and alert on expenses far outside what the user has spent per transaction so far."""
    path = table_path(base_dir, "ledger_raw")
    root = work_dir or store.work_folder(spark, [path], "stream-alerts")
    return spike_alerts(stream_table(spark, path), f"{root}/tables", f"{root}/checkpoint")


# --- The same result in plain SQL (DuckDB) ----------------------------------

_FIRST_ARRIVALS = LEDGER_CTES.replace("ORDER BY txn_id) AS dup_rank", "ORDER BY recorded_at, txn_id) AS dup_rank")
STREAMING_SPIKE_ALERTS_SQL = f"""WITH {_FIRST_ARRIVALS},
spent AS (
  SELECT *, CAST(amount * 100 AS HUGEINT) AS cents FROM shaped WHERE type = 'Expense' AND user_id IS NOT NULL
),
history AS (
  SELECT *, count(*) OVER w AS n, CAST(sum(cents) OVER w AS HUGEINT) AS total, CAST(sum(cents * cents) OVER w AS HUGEINT) AS squares
  FROM spent
  WINDOW w AS (PARTITION BY user_id ORDER BY recorded_at, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
  SELECT *, (CAST(amount AS DOUBLE) - CAST(total AS DOUBLE) / n / 100)
    / (sqrt(CAST(n * squares - total * total AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1))) / 100 + 0.000001) AS z_score
  FROM history WHERE n >= 2
)
SELECT txn_id, user_id, date, amount, category, merchant, recorded_at, n AS history_count, z_score
FROM judged WHERE abs(z_score) > 3"""
