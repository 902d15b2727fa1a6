"""Account documents, ledger adjustments and stage decoding (made-up records)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions import parse_iso_date
from ledgerlens.operators import adjustment
from ledgerlens.plans.context import Stages
from ledgerlens.sources import conform, decode_stage

TS = dt.datetime(2024, 1, 1)


def _seed(date, amount, type_):
    return (date, amount, type_, "Food", "M", "Cash", None, None)


def accounts(spark):
    t = _seed
    rows = [
        ("a", (30, "Engineer", "85000.9", None), [t("2024-01-02", "500", "expense"), t("2024-01-03", "abc", "income")]),
        ("b", (22, "Freelance designer", "variable", "saver"), [t("2024-01-02", "1200", "income"), t("2024-01-05", "300.5", "income")]),
        ("c", None, None),
        ("d", (19, "Student", "", None), []),
        ("e", (40, "Clerk", "15000", None), [t("2024-01-02", "-20", "Expense")]),
    ]
    return conform(spark.createDataFrame(rows, schemas.ACCOUNTS), schemas.ACCOUNTS)


def test_declared_income_branches(spark):
    out = {r["user_id"]: (r["monthly_income"], r["income_source"]) for r in adjustment.declared_income(accounts(spark)).collect()}
    assert out == {
        "a": (85000, "declared"),
        "b": (1500, "transactions"),
        "c": (30000, "default"),
        "d": (30000, "default"),
        "e": (15000, "declared"),
    }


def test_earner_types(spark):
    out = {r["user_id"]: (r["earner_type"], r["is_freelancer"]) for r in adjustment.earner_types(accounts(spark)).collect()}
    assert out == {
        "a": ("salaried", False),
        "b": ("freelancer", True),
        "c": ("salaried", False),
        "d": ("freelancer", True),
        "e": ("student", False),
    }


def test_flatten_signs_and_defaults(spark):
    rows = {(r["user_id"], r["txn_index"]): r for r in adjustment.flatten_accounts(accounts(spark)).collect()}
    assert len(rows) == 5
    assert float(rows[("a", 0)]["amount"]) == -500.0 and float(rows[("a", 1)]["amount"]) == 0.0
    assert float(rows[("e", 0)]["amount"]) == 20.0
    assert rows[("b", 0)]["is_variable_income"] and rows[("b", 0)]["persona_label"] == "saver"
    assert rows[("a", 0)]["persona_label"] == "base_template" and rows[("a", 0)]["recurring"] is False


def _ledger(spark, rows):
    from decimal import Decimal

    cols = "txn_id bigint, user_id string, year_month string, date date, amount decimal(18,2), type string"
    return spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5]) for r in rows], cols)


def test_overspend_cap_one_pass(spark):
    d = dt.date
    led = _ledger(
        spark,
        [
            (1, "u", "2024-01", d(2024, 1, 1), 100, "Income"),
            (2, "u", "2024-01", d(2024, 1, 2), -80, "Expense"),
            (3, "u", "2024-01", d(2024, 1, 3), -50, "Expense"),
            (4, "v", "2024-01", d(2024, 1, 1), 100, "Income"),
            (5, "v", "2024-01", d(2024, 1, 2), -150, "Expense"),
            (6, "v", "2024-01", d(2024, 1, 3), -10, "Expense"),
        ],
    )
    out = {r["txn_id"]: float(r["amount"]) for r in adjustment.overspend_cap(led).collect()}
    assert out == {1: 100.0, 2: -80.0, 3: -20.0, 4: 100.0, 5: -150.0}


def test_spend_floor_scaling_and_index(spark):
    d = dt.date
    led = _ledger(
        spark,
        [
            (1, "u", "2024-01", d(2024, 1, 1), 1000, "Income"),
            (2, "u", "2024-01", d(2024, 1, 2), -100, "Expense"),
            (3, "u", "2024-01", d(2024, 1, 3), -1, "Expense"),
            (4, "u", "2024-02", d(2024, 2, 1), -100, "Expense"),
        ],
    )
    targets = spark.createDataFrame([("u", "2024-01", 0.5), ("u", "2024-02", 0.5)], "user_id string, year_month string, target double")
    out = {r["txn_id"]: float(r["amount"]) for r in adjustment.spend_floor_scaling(led, targets).collect()}
    # ratio 101/1000: factor 0.5 / 0.101
    assert out[2] == float(int(-100 * 0.5 / 0.101)) and out[3] == -20.0 and out[1] == 1000.0 and out[4] == -100.0
    factors = spark.createDataFrame([("2024-01", 1.05)], "year_month string, factor double")
    idx = {r["txn_id"]: float(r["amount"]) for r in adjustment.period_index_adjustment(led, factors).collect()}
    assert idx == {1: 1000.0, 2: -105.0, 3: -1.0, 4: -100.0}


def test_income_first_balance_books_freelancer_income_first(spark):
    d = dt.date
    led = _ledger(
        spark,
        [
            (1, "f", "2024-01", d(2024, 1, 1), -30, "Expense"),
            (2, "f", "2024-01", d(2024, 1, 5), 100, "Income"),
            (3, "f", "2024-02", d(2024, 2, 1), -10, "Expense"),
        ],
    )
    earners = spark.createDataFrame([("f", True)], "user_id string, is_freelancer boolean")
    out = {r["txn_id"]: float(r["running_balance"]) for r in adjustment.income_first_balance(led, earners).collect()}
    assert out == {2: 100.0, 1: 70.0, 3: 60.0}
    attach = {r["txn_id"]: r["monthly_income"] for r in adjustment.month_income_attach(led).collect()}
    assert attach == {1: 100, 2: 100, 3: 0}


def test_decode_stage_export(spark):
    rows = [
        ("u", "2024-03", "12.5", "nan", "", "None", "['A', \"B's\"]", "[6820, 4275]", "{'Food': 1200.0}", "1.0", "yes", "-0.5", "None"),
        ("u", "2024-03-15", "x", "5", "0.1", "low", "['x", "", "{bad", "0.0", "nan", "", "Rent"),
        ("u", "2024/03", None, None, None, None, None, None, None, "2", None, None, ""),
    ]
    df = spark.createDataFrame(rows, schemas.SIGNAL_EXPORTS)
    out = decode_stage(df).collect()
    a, b, c = out
    assert a["year_month"] == "2024-03" and a["total_spending"] == 12.5 and a["total_income"] is None
    assert a["top_merchants"] == ["A", "B's"] and a["top_merchants_spend"] == [6820.0, 4275.0]
    assert a["category_spend_dict"] == {"Food": 1200.0} and a["has_spike"] and a["rb_low_or_negative_savings"]
    assert a["top_overspend_category"] is None and a["savings_level"] == "None"
    assert b["year_month"] == "2024-03" and b["top_merchants"] == [] and b["category_spend_dict"] == {}
    assert not b["has_spike"] and not b["rb_low_or_negative_savings"] and b["top_overspend_category"] == "Rent"
    assert c["year_month"] is None and c["has_spike"] and c["top_overspend_category"] is None


def test_conform_requires_columns(spark):
    df = spark.createDataFrame([(1, "u")], ["txn_id", "user_id"])
    with pytest.raises(ValueError, match="amount"):
        conform(df, schemas.RAW_LEDGER, schemas.RAW_LEDGER_REQUIRED)
    ok = conform(df, schemas.RAW_LEDGER, ["txn_id"])
    assert ok.columns == [f.name for f in schemas.RAW_LEDGER.fields]
    assert ok.select(F.col("amount").isNull()).first()[0]


def test_assembly_keeps_rows_outside_any_user_month(spark, sf0001):
    """Rows without a real date or a user pass through with their amounts, one per record."""
    s = Stages(spark, sf0001)
    combined = adjustment.combined_ledger(s.accounts, s.raw)
    outside = parse_iso_date(F.col("date")).isNull() | F.col("user_id").isNull()
    want = combined.where(outside & (F.col("source") == "ledger")).dropDuplicates(["txn_id"])
    out = adjustment.assemble_ledger(s.accounts, s.raw, s.spend_targets, s.month_factors)
    found = out.where((F.col("date").isNull() | F.col("user_id").isNull()) & (F.col("source") == "ledger"))
    assert want.count() > 0
    assert sorted(found.select("txn_id", "amount").collect()) == sorted(want.select("txn_id", "amount").collect())
    assert found.where("running_balance IS NOT NULL").count() == 0
    # Every other record has a balance, and none appears twice.
    assert out.where("date IS NOT NULL AND user_id IS NOT NULL AND running_balance IS NULL").count() == 0
    assert out.count() == out.select("txn_id").distinct().count()
