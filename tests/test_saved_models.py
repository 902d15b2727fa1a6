"""Models saved and applied later, forecasts of past months, and personas checked against their centres."""

import os
import tempfile

import numpy as np
import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from ledgerlens.operators import forecasts, personas
from ledgerlens.plans.context import Stages

CUTOFF = "2025-12-01T00:00:00Z"


def few_trees(rows, label="target_next_spending"):
    return forecasts.fit_regressor(rows, label, trees=4, rate=0.4, depth=3)


@pytest.fixture
def quick_models(monkeypatch):
    risk = forecasts.fit_risk_model
    monkeypatch.setattr(forecasts, "fit_spend_model", few_trees)
    monkeypatch.setattr(forecasts, "fit_savings_model", lambda rows: few_trees(rows, "target_next_savings_rate"))
    monkeypatch.setattr(forecasts, "fit_risk_model", lambda rows: risk(rows, trees=3))


def changed_export(raw, where):
    """The export with tripled amounts in the rows that ``where`` names, in a new folder."""
    base = tempfile.mkdtemp(prefix="run-")
    tripled = F.when(where, F.col("amount").try_cast("decimal(18,2)") * 3).cast("string")
    assert raw.where(tripled.isNotNull()).count() > 0
    raw.withColumn("amount", F.coalesce(tripled, "amount")).write.parquet(base + "/ledger_raw.parquet")
    return base


def test_a_single_class_of_risk_is_saved_too(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/models"
    rows = [(f"u{i}", "2024-01", *([float(i)] * 6), float(i), 0.1, True) for i in range(12)]
    df = spark.createDataFrame(rows, ["user_id", "year_month", *forecasts.LAG1_FEATURES, "target_next_spending", "target_next_savings_rate", "overspend_risk"])
    model = few_trees(df)
    saved = forecasts.ForecastModels(model, model, forecasts.fit_risk_model(df))
    saved.save(spark, folder)
    assert_same(forecasts.ForecastModels.load(spark, folder).score(df), saved.score(df).toPandas(), ["user_id"])


def test_backtest_sees_only_earlier_months(spark, sf0001):
    signals = Stages(spark, sf0001).signals
    found = forecasts.backtest(signals, fit=few_trees).toPandas()
    months = sorted(r[0] for r in signals.select("year_month").distinct().collect())[-3:]
    assert set(found.year_month) <= set(months) and len(found) > 0
    spent = {(r.user_id, r.year_month): r.total_spending for r in signals.collect()}
    assert all(spent[r.user_id, r.year_month] == r.actual_spending for r in found.itertuples())

    first = found.year_month.min()
    later = F.col("year_month") >= first
    changed = signals.withColumn("total_spending", F.when(later, F.col("total_spending") * 7).otherwise(F.col("total_spending")).cast(signals.schema["total_spending"].dataType))
    again = forecasts.backtest(changed, fit=few_trees).toPandas()
    keys = ["user_id", "pred_spending", "training_rows"]
    before, after = (x[x.year_month == first].sort_values("user_id")[keys].values.tolist() for x in (found, again))
    assert before == after

    quality = {r.year_month: r for r in forecasts.backtest_quality(spark.createDataFrame(found)).collect()}
    for month, rows in found.groupby("year_month"):
        actual = rows.actual_spending.astype(float)
        squares = ((rows.pred_spending - actual) ** 2).sum()
        assert quality[month].rmse == pytest.approx(np.sqrt(squares / len(rows)))
        if len(rows) > 1:
            assert quality[month].r2 == pytest.approx(1 - squares / ((actual - actual.mean()) ** 2).sum())


def test_backtest_of_one_month_is_empty(spark, sf0001):
    signals = Stages(spark, sf0001).signals
    assert forecasts.backtest(signals.where(F.col("year_month") == "2024-05"), fit=few_trees).count() == 0
    assert forecasts.backtest(signals.limit(0), fit=few_trees).count() == 0


def test_assignments_are_checked_against_all_centres(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(c, 1, (6, 2)) for c in (0, 20)])
    rows = [(f"u{i:02d}", float(a), float(b), 7.0) for i, (a, b) in enumerate(points)]
    vectors = spark.createDataFrame(rows, "user_id string, a_mean double, b_max double, same_std double")
    own = [0] * 5 + [2] + [2] * 6  # u05 is put with the far group
    clusters = spark.createDataFrame([(r[0], c) for r, c in zip(rows, own)], "user_id string, persona_cluster int")
    got = personas.assignment_check(clusters, vectors).toPandas().sort_values("user_id")
    at = (points - points.mean(0)) / points.std(0)
    for c in (0, 2):
        centre = at[np.array(own) == c].mean(0)
        assert np.allclose(got[f"distance_{c}"], np.sqrt(((at - centre) ** 2).sum(1)))
    assert got.distance_1.isna().all()
    assert list(got.nearest_cluster) == [0] * 6 + [2] * 6
    assert list(got.is_nearest) == [True] * 5 + [False] + [True] * 6
