"""Sorted integer codes for text values, computed without a single-task sort.

A global ``row_number`` over all distinct values would pull every value into
one partition.  Instead the distinct values are range-partitioned, numbered
within their partition, and shifted by the number of values in all earlier
partitions; the offsets table has one row per partition, so broadcasting it
is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _ranged(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` range-partitioned by ``cols``, stored with its partition ids.

    Range bounds are sampled anew each time a plan runs, so the rows and the
    offsets of their partitions must come from one stored run.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(parts, *cols).withColumn("_part", F.spark_partition_id()), "ranged")


def sorted_codes(df: DataFrame, col: str, code: str) -> DataFrame:
    """``(col, code)``: the 0-based position of each distinct non-NULL value in code-point order."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = _ranged(values, col)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_local") + F.col("_offset")).cast("int").alias(code)
    )


def count_at_or_below(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the number of rows of the same ``group`` whose ``value`` is <= this row's.

    Rows are range-partitioned by (group, value), so equal values share a
    partition; each row counts its partition's rows up to and including its
    value and adds the group's rows in earlier partitions.  The offsets table
    has at most (partitions x groups) rows.
    """
    ranged = _ranged(df, group, value)
    upto = Window.partitionBy("_part", group).orderBy(value).rangeBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.count(F.lit(1)).over(upto))
    counts = local.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), ["_part", group])
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )


def running_sums(df: DataFrame, group: str, order: list[str], sums: dict[str, tuple[str, str]], before: bool = False) -> DataFrame:
    """Add running sums within each ``group``, in the order of ``order``, which names each of its rows.

    ``sums`` maps new columns to the column they add up and their type.  With ``before`` a row's own value doesn't
    count, and a group's first row has 0.

    Rows are range-partitioned by group, then order, so that any group, and any single day of one, can lie in many
    partitions.  Each partition sums its own rows.  Only groups that go on from one partition to the next need more: their
    earlier partitions' totals, at most one row for each partition.
    """
    ranged = _ranged(df, group, *order)
    upto = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(F.col("_part").alias("_of"), F.col(group).alias("_group")).agg(*(F.sum(c).alias(n) for n, (c, _) in sums.items()))
    carried = totals.select("_of", "_group", *(F.sum(n).over(earlier).alias(f"_carried_{n}") for n in sums), (F.row_number().over(Window.partitionBy("_group").orderBy("_of")) > 1).alias("_on"))
    carried = carried.where("_on").drop("_on")
    added = {n: (F.coalesce(F.sum(c).over(upto), F.lit(0)) + F.coalesce(f"_carried_{n}", F.lit(0))).cast(kind) for n, (c, kind) in sums.items()}
    joined = ranged.join(F.broadcast(carried), (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")), "left")
    return joined.withColumns(added).select(*df.columns, *sums)


def share_cut(df: DataFrame, column: str, share: float) -> float | None:
    """The least value that at least ``share`` of all non-NULL values don't exceed; NULL without any.

    Equal values are counted first; running counts then need one small total
    per partition and the rows of the one partition that holds the cut.
    """
    counts = _ranged(df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")), column)
    totals = sorted(map(tuple, counts.groupBy("_part").agg(F.sum("_n")).collect()))
    need, before = share * sum(n for _, n in totals), 0
    for part, n in totals:
        if before + n >= need:
            upto = F.sum("_n").over(Window.partitionBy("_part").orderBy(column)) + before
            return counts.where(F.col("_part") == part).withColumn("_upto", upto).where(F.col("_upto") >= need).agg(F.min(column)).first()[0]
        before += n
    return None
