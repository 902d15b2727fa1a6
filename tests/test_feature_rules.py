"""Boundary cases of the monthly features, patterns and signals (made-up ledgers)."""

import datetime as dt

from ledgers import raw_rows
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features, patterns, signals

TS = dt.datetime(2024, 1, 1)
UM = ["user_id", "year_month"]


def txns(rows):
    out = []
    for i, (user, date, amount, merchant, *rest) in enumerate(rows):
        category = rest[0] if rest else "Food"
        mode = rest[1] if len(rest) > 1 else "Upi"
        out.append(
            {
                "txn_id": i + 1,
                "user_id": user,
                "date": date,
                "amount": str(amount),
                "type": "income" if amount > 0 else "expense",
                "category": category,
                "merchant": merchant,
                "payment_mode": mode,
                "recorded_at": TS,
            }
        )
    return out


def ledger(spark, rows):
    return cleaning.clean_ledger(raw_rows(spark, txns(rows)), balance=False)


def by_month(df, col):
    return {r["year_month"]: r[col] for r in df.collect()}


def test_one_sided_months_and_savings_bounds(spark):
    led = ledger(
        spark,
        [
            ("u", "2024-01-05", -100, "A"),
            ("u", "2024-02-05", 100, "Job"),
            ("u", "2024-03-05", 100, "Job"),
            ("u", "2024-03-06", -100, "A"),
            ("u", "2024-04-05", 100, "Job"),
            ("u", "2024-04-06", -80, "A"),
            ("u", "2024-05-05", 100, "Job"),
            ("u", "2024-05-06", -60, "A"),
        ],
    )
    mt = features.monthly_totals(led)
    assert by_month(mt, "savings_rate") == {"2024-01": 0.0, "2024-02": 1.0, "2024-03": 0.0, "2024-04": 0.2, "2024-05": 0.4}
    assert by_month(mt, "savings_level") == {
        "2024-01": "low", "2024-02": "high", "2024-03": "low", "2024-04": "medium", "2024-05": "high",
    }
    mf = features.monthly_features(led)
    feb = [r for r in mf.collect() if r["year_month"] == "2024-02"][0]
    assert feb["top_merchants"] == [] and feb["cash_vs_digital_ratio"] == 0.0
    pref = patterns.payment_preference(mf)
    assert by_month(pref, "payment_preference")["2024-02"] == "digital_heavy"


def test_zero_amount_month_has_no_row(spark):
    led = ledger(spark, [("u", "2024-01-05", -10, "A"), ("u", "2024-02-05", 0, "A")])
    assert sorted(by_month(features.monthly_totals(led), "total_spending")) == ["2024-01"]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.2,), (0.5,), (0.50001,), (0.1,), (0.3,)], ["x"])
    got = df.select(
        features.volatility_level(F.col("x")).alias("v"), patterns.burden_level(F.col("x")).alias("b")
    ).collect()
    assert [r["v"] for r in got] == ["low", "medium", "high", "low", "medium"]
    assert [r["b"] for r in got] == ["medium", "high", "high", "low", "medium"]


def test_recurrence_needs_three_months(spark):
    led = ledger(
        spark,
        [
            ("u", "2024-01-05", -10, "Two"),
            ("u", "2024-02-05", -10, "Two"),
            ("u", "2024-01-06", -10, "Three"),
            ("u", "2024-03-06", 5, "Three"),
            ("u", "2024-06-06", -10, "Three"),
        ],
    )
    pairs = {(r["merchant"], r["month_count"]) for r in features.recurring_merchants(led).collect()}
    assert pairs == {("Three", 3)}
    spend = by_month(features.recurring_spend(led), "recurring_expense_total")
    assert {k: float(v) for k, v in spend.items()} == {"2024-01": 10.0, "2024-06": 10.0}


def test_spike_bound_is_exact(spark):
    days = [("u", f"2024-01-0{d}", -x, "A") for d, x in zip(range(1, 6), (0, 0, 0, 0, 100))]
    led = ledger(spark, days)
    # spends 0, 0, 0, 0, 100 put the last day exactly on mean + 2 std: no spike
    five = patterns.daily_spikes(features.daily_features(led)).first()
    assert five["spike_count"] == 0 and not five["has_spike"] and five["max_spike_spend"] == 0.0
    led6 = ledger(spark, days + [("u", "2024-01-06", 0, "A")])
    six = patterns.daily_spikes(features.daily_features(led6)).first()
    assert six["spike_count"] == 1 and six["max_spike_spend"] == 100.0
    assert six["stat_spike_intensity"] == 100.0 / six["mean_daily_spend"]


def test_top_merchant_ties_break_by_name(spark):
    led = ledger(spark, [("u", "2024-01-05", -10, m) for m in "FEDCBA"])
    top = features.top_merchants(led).first()
    assert top["top_merchants"] == ["A", "B", "C", "D", "E"]


def test_gaps_flat_history_and_category_shift(spark):
    led = ledger(
        spark,
        [
            ("u", "2024-01-05", -100, "A", "Food"),
            ("u", "2024-01-06", -100, "B", "Rent"),
            ("u", "2024-04-05", -120, "A", "Food"),
            ("u", "2024-04-06", -80, "B", "Rent"),
            ("u", "2024-05-05", -121, "A", "Food"),
            ("u", "2024-05-06", -79, "B", "Travel"),
        ],
    )
    mt = features.monthly_totals(led)
    trend = patterns.spending_trend(mt)
    assert by_month(trend, "prev_total_spending")["2024-04"] == 200
    assert set(by_month(trend, "spending_trend").values()) == {"no_prev_data"}
    z = signals.monthly_zscores(mt).collect()
    assert all(r["stat_spend_zscore"] is None and not r["stat_spend_unusually_high"] for r in z)
    shares = features.category_share(led)
    base = mt.join(patterns.category_spend_dict(shares), UM)
    shift = by_month(signals.category_shift(base), "comp_category_shift_count")
    # Jan->Apr: Food 100->120 is 20% (no), Rent 100->80 is 20% (no); Apr->May: Food 120->121 no, Rent vanishes
    assert shift == {"2024-01": 0, "2024-04": 0, "2024-05": 0}


def test_category_shift_counts_strictly_above_twenty_percent(spark):
    df = spark.createDataFrame(
        [("u", "2024-01", {"A": 100.0, "B": 100.0}), ("u", "2024-02", {"A": 120.0, "B": 121.0, "C": 5.0})],
        "user_id string, year_month string, category_spend_dict map<string,double>",
    )
    out = by_month(signals.category_shift(df), "comp_category_shift_count")
    assert out == {"2024-01": 0, "2024-02": 1}


def test_category_overspend_uses_previous_month_with_spend(spark):
    led = ledger(
        spark,
        [
            ("u", "2024-01-05", -50, "A", "Food"),
            ("u", "2024-01-06", -50, "A", "Rent"),
            ("u", "2024-02-06", -100, "A", "Rent"),
            ("u", "2024-03-05", -70, "A", "Food"),
            ("u", "2024-03-06", -30, "A", "Rent"),
        ],
    )
    out = {r["year_month"]: r for r in patterns.category_overspend(features.category_share(led)).collect()}
    assert out["2024-02"]["overspend_category_count"] == 1 and out["2024-02"]["top_overspend_category"] == "Rent"
    assert out["2024-03"]["top_overspend_category"] == "Food"
    assert abs(out["2024-03"]["top_overspend_share_change"] - 20.0) < 1e-9
    assert out["2024-01"]["top_overspend_category"] is None


def test_a_category_shift_of_exactly_a_fifth_does_not_count(spark):
    months = [("u", "2025-01", {"Food": 3.30, "Rent": 100.0}), ("u", "2025-02", {"Food": 3.96, "Rent": 120.01})]
    monthly = spark.createDataFrame(months, "user_id string, year_month string, category_spend_dict map<string,double>")
    counts = {r.year_month: r.comp_category_shift_count for r in signals.category_shift(monthly).collect()}
    assert counts == {"2025-01": 0, "2025-02": 1}
