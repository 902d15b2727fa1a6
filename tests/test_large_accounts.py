"""Joins on users are split when one account holds most rows."""

import pytest
from ledgers import raw_rows
from pyspark.sql import functions as F

from ledgerlens.operators import adjustment, cleaning, encoding, features
from ledgerlens.session import materialize

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def split_early(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def one_large_account(spark, split_early):
    """Made-up expenses: nine rows in ten belong to one user and month."""
    rows = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("txn_id"),
        F.when(F.col("id") % 10 > 0, "large").otherwise(F.concat(F.lit("u"), F.col("id") % 500)).alias("user_id"),
        F.lit("2024-01").alias("year_month"),
        F.lit("2024-01-05").cast("date").alias("date"),
        F.lit("Expense").alias("type"),
        (-(F.col("id") % 97) - 1).cast("decimal(18,2)").alias("amount"),
    )
    return materialize(rows, "test-ledger")


def _plan_after_running(df):
    assert len(df.collect()) == 60_000
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_sums_split_a_large_account(one_large_account):
    assert "skew=true" in _plan_after_running(adjustment.month_income_attach(one_large_account))


def test_balances_are_summed_without_the_calendar_fields(spark, monkeypatch):
    store, stored = encoding.materialize, []

    def seen(df, name):
        stored.append(set(df.columns))
        return store(df, name)

    monkeypatch.setattr(encoding, "materialize", seen)
    days = [{"txn_id": i, "user_id": "u", "date": f"2024-02-0{i}", "amount": "5", "type": "income", "category": "Salary"} for i in (3, 1, 2)]
    ledger = cleaning.clean_ledger(raw_rows(spark, days)).orderBy("txn_id").collect()
    assert [(r.day, r.day_of_week, r.running_balance) for r in ledger] == [(1, "Thursday", 5), (2, "Friday", 10), (3, "Saturday", 15)]
    assert stored and not stored[0] & {"year_month", "month", "day", "day_of_week", "is_weekend", "day_type"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_deals_records_once_in_ranges_of_users_and_days(spark):
    day = {"user_id": "u", "date": "2024-02-01", "type": "income", "category": "Salary"}
    ledger = cleaning.clean_ledger(raw_rows(spark, [{**day, "txn_id": i, "amount": a} for i, a in ((2, "5"), (1, "5.00"), (3, "6"))]), balance=False)
    assert _plan(ledger).count("Exchange ") == _plan(ledger).count("Exchange rangepartitioning(user_id") == 1
    assert sorted(r.txn_id for r in ledger.collect()) == [1, 3]


def test_monthly_features_sum_merchants_once(one_large_account):
    ledger = one_large_account.select("*", F.lit("shop").alias("merchant"), F.lit("Cash").alias("payment_mode"))
    assert _plan(features.monthly_features(ledger)).count("FileScan") == 2
