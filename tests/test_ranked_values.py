"""Running counts over range partitions, on inputs large enough for sampled bounds to differ between runs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.cleaning import ledger_audit_approx
from ledgerlens.operators import encoding
from ledgerlens.operators.encoding import count_at_or_below, running_sums, share_cut, sorted_codes
from ledgerlens.sources.stage import decode_list, decode_map


@pytest.fixture(scope="module")
def values(spark):
    rows = spark.range(200_000).select("id", (F.col("id") % 3).alias("team"), (F.xxhash64("id") % 50_000).cast("double").alias("x"))
    return rows.repartition(8, "id").cache()


def test_counts_at_or_below_equal_a_window(values):
    want = Window.partitionBy("team").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    found = count_at_or_below(values, "team", "x", "n")
    both = found.join(values.select("id", F.count("*").over(want).alias("want")), "id")
    assert both.count() == 200_000
    assert both.where("n != want").count() == 0


def test_codes_of_many_values_follow_their_order(values):
    codes = sorted_codes(values.select(F.hex("id").alias("word")), "word", "code")
    rows = [tuple(r) for r in codes.orderBy("word").collect()]
    assert [c for _, c in rows] == list(range(200_000))


@pytest.mark.parametrize("share", [0.0, 0.5, 0.97, 1.0])
def test_the_cut_is_the_exact_percentile(values, share):
    want = values.agg(F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY x)")).first()[0]
    assert share_cut(values, "x", share) == want
    assert share_cut(values.limit(0), "x", share) is None


@pytest.mark.parametrize("users", [0, 99, 1_000, 5_000])
def test_sketches_are_exact_for_small_counts(spark, users):
    ledger = spark.range(users * 2).select((F.col("id") % max(users, 1)).cast("string").alias("user_id"), F.lit("2024-01-01").cast("date").alias("date"))
    assert ledger_audit_approx(ledger.union(spark.sql("select null, date'2024-01-02'"))).first().asDict() == {"row_count": 2 * users + 1, "missing_user_rows": 1, "missing_date_rows": 0, "user_days": users, "users": users}


def test_literals_are_read_whole_or_not_at_all(spark):
    texts = ["['A', \"b's\"]", "['A'] x", "[1, 'a']", "[]", "['x", "['it\\'s']", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_list(F.col("t"), T.StringType()).alias("t"))
    assert [r.t for r in rows.collect()] == [["A", "b's"], [], [], [], [], ["it's"], []]
    texts = ["{'Food': 1200.0, 'a b': 3}", "{'Food': 1} x", "{bad", "{}", "{'a': 'b'}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_map(F.col("t")).alias("t"))
    assert [r.t for r in rows.collect()] == [{"Food": 1200.0, "a b": 3.0}, {}, {}, {}, {}]


def test_running_sums_spread_a_single_busy_day(spark):
    # Made up: one user with thousands of rows on one day, beside a few small users and rows without a user.
    rows = [("busy", 1, i, i % 7 - 3) for i in range(4_000)] + [(u, d, i, 1) for u in ("a", "z", None) for d in (2, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "user string, day int, id long, amount long").repartition(5)
    for before in (False, True):
        found = running_sums(df, "user", ["day", "id"], {"so_far": ("amount", "bigint")}, before)
        want, sums = {}, {}
        for user, day, i, amount in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
            earlier = sums.get(user, 0)
            sums[user] = earlier + amount
            want[user, day, i] = earlier if before else sums[user]
        assert {(r.user, r.day, r.id): r.so_far for r in found.collect()} == want
    busy = encoding._ranged(df, "user", "day", "id").where("user = 'busy'")
    assert busy.select("_part").distinct().count() > 4
