"""Hand-built ledgers for each cleaning rule (all values are made up for the tests)."""

import datetime as dt

from ledgers import raw_rows
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from ledgerlens.sources import normalize_columns

TS = dt.datetime(2024, 3, 1, 12, 0, 0)


def row(txn_id, **kw):
    base = {
        "txn_id": txn_id,
        "user_id": "u1",
        "date": "2024-03-01",
        "amount": "-50",
        "type": "expense",
        "category": "Food",
        "merchant": "Shop",
        "payment_mode": "Cash",
        "recurring": "False",
        "recorded_at": TS,
    }
    base.update(kw)
    return base


def by_id(df):
    return {r["txn_id"]: r for r in df.collect()}


def test_column_names_are_normalised(spark):
    df = spark.createDataFrame([(1, "x")], [" Payment Mode", "User ID "])
    assert normalize_columns(df).columns == ["payment_mode", "user_id"]


def test_text_is_title_cased_per_letter_run(spark):
    raw = raw_rows(
        spark,
        [
            row(1, payment_mode="  credit   card", category="restaurant", merchant="e-mart"),
            row(2, merchant="o'malley's", payment_mode="UPI", date="2024-03-02"),
            row(3, merchant="café\tłąka", type=" EXPENSE ", date="2024-03-03"),
            row(4, type="credit NOTE", date="2024-03-04"),
        ],
    )
    out = by_id(cleaning.clean_ledger(raw))
    assert (out[1]["payment_mode"], out[1]["category"], out[1]["merchant"]) == ("Credit Card", "Food", "E-Mart")
    assert (out[2]["merchant"], out[2]["payment_mode"]) == ("O'Malley'S", "Upi")
    assert (out[3]["merchant"], out[3]["type"]) == ("Café Łąka", "Expense")
    assert out[4]["type"] == "Credit note"


def test_invalid_rows_are_dropped_with_the_first_failing_field(spark):
    # Deliberately corrupted amounts and dates, made up for this test.
    raw = raw_rows(
        spark,
        [
            row(1, amount="12o0"),
            row(2, date="2024-02-30", amount="N/A"),
            row(3, category=None, date="2024-03-05"),
            row(4, type=None, date="2024-03-06"),
            row(5, amount="1,250.00", date="2024-03-07"),
            row(6, date="unknown", amount="10"),
            row(7, type="", category="", date="2024-03-08"),
        ],
    )
    assert sorted(r["txn_id"] for r in cleaning.clean_ledger(raw).collect()) == [7]
    reasons = {r["txn_id"]: r["reason"] for r in cleaning.invalid_transactions(raw).collect()}
    assert reasons == {1: "amount", 2: "date", 3: "category", 4: "type", 5: "amount", 6: "date"}


def test_defaults_fill_merchant_mode_and_recurring(spark):
    raw = raw_rows(spark, [row(1, merchant="  ", payment_mode=None, recurring=None), row(2, merchant=None, recurring=" YES ", date="2024-03-02")])
    out = by_id(cleaning.clean_ledger(raw))
    assert (out[1]["merchant"], out[1]["payment_mode"], out[1]["recurring"]) == ("Unknown Merchant", "Unknown", False)
    assert (out[2]["merchant"], out[2]["recurring"]) == ("Unknown Merchant", True)


def test_duplicates_keep_the_lowest_txn_id(spark):
    raw = raw_rows(
        spark,
        [
            row(20, merchant="AMAZON"),
            row(10, merchant="amazon", recorded_at=TS + dt.timedelta(days=3)),
            row(10, merchant="amazon", recorded_at=TS + dt.timedelta(days=3)),
            row(30, merchant="Amazon", amount="-51"),
        ],
    )
    assert sorted(r["txn_id"] for r in cleaning.clean_ledger(raw).collect()) == [10, 30]
    dups = [tuple(r) for r in cleaning.duplicate_transactions(raw).collect()]
    assert dups == [(20, 10, "u1")]


def test_signs_follow_the_type(spark):
    raw = raw_rows(
        spark,
        [
            row(1, amount="50", type="expense"),
            row(2, amount="-50", type="income", date="2024-03-02"),
            row(3, amount="-50", type="transfer", date="2024-03-03"),
        ],
    )
    out = by_id(cleaning.clean_ledger(raw))
    assert [float(out[i]["amount"]) for i in (1, 2, 3)] == [-50.0, 50.0, -50.0]


def test_calendar_and_running_balance(spark):
    raw = raw_rows(
        spark,
        [
            row(3, amount="100", type="income", date="2024-03-02"),
            row(1, amount="-30", date="2024-03-02"),
            row(2, amount="-20", date="2024-03-01"),
            row(4, user_id=None, amount="-5", date="2024-03-03"),
        ],
    )
    out = by_id(cleaning.clean_ledger(raw))
    assert [float(out[i]["running_balance"]) for i in (2, 1, 3)] == [-20.0, -50.0, 50.0]
    assert out[4]["running_balance"] is None
    assert (out[2]["day_of_week"], out[2]["is_weekend"], out[2]["day_type"]) == ("Friday", False, "Weekday")
    assert (out[1]["day_of_week"], out[1]["is_weekend"], out[1]["day_type"]) == ("Saturday", True, "Weekend")
    assert (out[1]["year_month"], out[1]["month"], out[1]["day"]) == ("2024-03", 3, 2)


def test_balance_equals_net_of_user(spark, sf0001):
    from ledgerlens.plans import batch

    led = batch.ledger_cleaning(spark, sf0001)
    w = led.where(F.col("user_id").isNotNull())
    last = w.groupBy("user_id").agg(
        F.max_by("running_balance", F.struct("date", "txn_id")).alias("last"), F.sum("amount").alias("net")
    )
    assert last.where(F.col("last") != F.col("net")).count() == 0


def test_audit_counts(spark):
    raw = raw_rows(spark, [row(1), row(2, user_id=None, amount="-7"), row(3, date="2024-03-02", amount="-3")])
    led = cleaning.clean_ledger(raw, balance=False)
    audit = cleaning.ledger_audit(led).first().asDict()
    assert audit == {"row_count": 3, "missing_user_rows": 1, "missing_date_rows": 0, "user_days": 2, "users": 1}
    assert cleaning.ledger_audit_approx(led).first().asDict() == audit
