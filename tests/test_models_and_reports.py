"""Anomalies, personas, forecasts and reports on small made-up tables."""

import datetime as dt
import json
import os
import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features, forecasts, personas, reports
from ledgerlens.plans import batch

TS = dt.datetime(2024, 1, 1)
UM = ["user_id", "year_month"]


def _vectors(spark, values):
    rows = [(f"u{i}", float(v), float(v) / 10, float(v) / 100) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "user_id string, total_spending_mean double, savings_rate_mean double, income_3m_cv_mean double")


def test_peer_percentiles_count_ties_as_at_or_below(spark):
    vec = _vectors(spark, [1, 2, 2, 3])
    clusters = vec.select("user_id", F.lit(0).alias("persona_cluster"))
    out = {r["user_id"]: r for r in personas.peer_comparison(clusters, vec).collect()}
    assert [out[f"u{i}"]["user_spending_percentile_in_cluster"] for i in range(4)] == [25.0, 75.0, 75.0, 100.0]
    assert out["u0"]["cluster_size"] == 4 and out["u0"]["cluster_avg_spending"] == 2.0
    assert abs(out["u0"]["cluster_avg_savings_rate_pct"] - 20.0) < 1e-9


def test_segment_levels_and_sentence(spark):
    vec = _vectors(spark, [1, 1, 10, 10])
    clusters = vec.select("user_id", F.when(F.col("total_spending_mean") > 5, 1).otherwise(0).alias("persona_cluster"))
    out = {r["persona_cluster"]: r for r in personas.segment_descriptions(clusters, vec).collect()}
    assert out[1]["spend_level"] == "high" and out[0]["spend_level"] == "low"
    assert out[0]["segment_id"] == "cluster_0" and out[0]["segment_label"] == "Persona Cluster 0"
    assert out[1]["segment_description"] == (
        "Users in this persona are high spenders with high savings rates and high income volatility."
    )
    flat = _vectors(spark, [3, 3, 3])
    c = flat.select("user_id", F.lit(0).alias("persona_cluster"))
    assert personas.segment_descriptions(c, flat).first()["spend_level"] == "typical"


def test_kmeans_recovers_separated_groups(spark):
    rows = []
    rng = np.random.default_rng(1)
    for g, centre in enumerate((0.0, 50.0, 100.0)):
        for i in range(8):
            v = centre + rng.normal()
            rows.append((f"g{g}_{i}", float(v), float(v) * 2, float(rng.normal()), float(v) + 1))
    vec = spark.createDataFrame(
        rows, "user_id string, total_spending_mean double, total_spending_max double, savings_rate_mean double, income_3m_cv_max double"
    )
    out = {r["user_id"]: r["persona_cluster"] for r in personas.persona_clusters(vec, k=3, restarts=3).collect()}
    for g in range(3):
        assert {out[f"g{g}_{i}"] for i in range(8)} == {g}


def test_persona_restarts_run_side_by_side(spark, monkeypatch):
    fit, together = personas.KMeans.fit, threading.Barrier(2, timeout=30)

    def met(self, data):
        together.wait()
        return fit(self, data)

    monkeypatch.setattr(personas.KMeans, "fit", met)
    vec = spark.createDataFrame([(f"u{i}", float(i // 4 * 10 + i % 4)) for i in range(8)], "user_id string, total_spending_mean double")
    out = {r["user_id"]: r["persona_cluster"] for r in personas.persona_clusters(vec, k=2, restarts=2).collect()}
    assert [out[f"u{i}"] for i in range(8)] == [0] * 4 + [1] * 4


def test_few_users_need_few_tasks(spark, monkeypatch):
    fit, partitions = personas.KMeans.fit, []

    def seen(self, data):
        partitions.append(data.rdd.getNumPartitions())
        return fit(self, data)

    monkeypatch.setattr(personas.KMeans, "fit", seen)
    vec = spark.createDataFrame([(f"u{i}", float(i // 4 * 10 + i % 4)) for i in range(8)], "user_id string, total_spending_mean double")
    personas.persona_clusters(vec, k=2, restarts=1)
    assert partitions == [1]


def test_standardize_uses_population_std(spark):
    vec = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "user_id string, x_mean double, y_max double")
    out = {r["user_id"]: (r["x_mean"], r["y_max"]) for r in personas.standardize(vec).collect()}
    assert out == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}


def test_split_is_stable_and_near_twenty_percent(spark):
    rows = [(f"u{i % 50}", f"2024-{i // 50 + 1:02d}", *([1.0] * 6), 1.0, 0.1) for i in range(600)]
    cols = ["user_id", "year_month", *forecasts.LAG1_FEATURES, "target_next_spending", "target_next_savings_rate"]
    df = spark.createDataFrame(rows, cols)
    a = {(r["user_id"], r["year_month"]): r["is_test"] for r in forecasts.training_split(df).collect()}
    b = {(r["user_id"], r["year_month"]): r["is_test"] for r in forecasts.training_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    assert 0.15 <= sum(a.values()) / len(a) <= 0.25
    with pytest.raises(ValueError):
        forecasts.training_split(df.where(F.lit(False)))


def test_boosted_trees_beat_the_mean_on_a_planted_signal(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        x = rng.normal(size=6)
        rows.append((f"u{i}", "2024-01", *map(float, x), float(3 * x[0] + rng.normal(scale=0.3)), i % 5 == 0))
    cols = ["user_id", "year_month", *forecasts.LAG1_FEATURES, "target_next_spending", "is_test"]
    df = spark.createDataFrame(rows, cols)
    train, test = df.where(~F.col("is_test")), df.where(F.col("is_test"))
    model = forecasts.fit_regressor(train, "target_next_spending", trees=20, rate=0.3, depth=3)
    pred = forecasts.apply_model(model, test, forecasts.LAG1_FEATURES, "p")
    mean = train.agg(F.avg("target_next_spending")).first()[0]
    err = pred.agg(
        F.avg((F.col("p") - F.col("target_next_spending")) ** 2).alias("m"),
        F.avg((F.lit(mean) - F.col("target_next_spending")) ** 2).alias("b"),
    ).first()
    assert err["m"] < err["b"]


def test_single_class_risk_model_is_constant(spark):
    rows = [(f"u{i}", "2024-01", *([float(i)] * 6), True) for i in range(10)]
    df = spark.createDataFrame(rows, ["user_id", "year_month", *forecasts.LAG1_FEATURES, "overspend_risk"])
    model = forecasts.fit_risk_model(df)
    out = forecasts.apply_risk(model, df, forecasts.LAG1_FEATURES)
    assert {r["overspend_risk_prob"] for r in out.collect()} == {1.0}


def test_forecast_metrics_match_brute_force(spark):
    rows = [(1.0, 2.0, 0.1, 0.2, True, True), (3.0, 2.0, 0.3, 0.1, False, True), (5.0, 5.5, 0.5, 0.5, True, True)]
    df = spark.createDataFrame(
        rows,
        "target_next_spending double, pred_next_spending double, target_next_savings_rate double,"
        " pred_next_savings double, overspend_risk boolean, pred_overspend_risk boolean",
    )
    got = {(r["target"], r["metric"]): r["value"] for r in forecasts.forecast_metrics(df).collect()}
    t = np.array([1.0, 3.0, 5.0])
    p = np.array([2.0, 2.0, 5.5])
    assert abs(got[("spending", "rmse")] - np.sqrt(np.mean((t - p) ** 2))) < 1e-12
    assert abs(got[("spending", "r2")] - (1 - np.sum((t - p) ** 2) / np.sum((t - t.mean()) ** 2))) < 1e-12
    assert abs(got[("overspend_risk", "accuracy")] - 2 / 3) < 1e-12


def test_risk_levels_and_period_bounds(spark):
    df = spark.createDataFrame([(0.1,), (0.33,), (0.66,), (None,)], "p double")
    assert [r[0] for r in df.select(reports.risk_level(F.col("p"))).collect()] == ["low", "medium", "high", None]
    months = spark.createDataFrame([("2024-02",), ("2024-02-15",), ("2024/03",), ("2025-13",), ("2024-02-30",)], ["year_month"])
    out = {r["year_month"]: r for r in reports.period_bounds(months).collect()}
    assert str(out["2024-02"]["end_date"]) == "2024-02-29" and out["2024-02-15"]["label"] == "2024-02"
    assert all(out[k]["label"] is None for k in ("2024/03", "2025-13", "2024-02-30"))


def test_financial_health_levels(spark):
    cols = "user_id string, year_month string, total_income double, total_spending double, recurring_expense_total double, savings_rate double, rb_low_or_negative_savings boolean"
    df = spark.createDataFrame(
        [
            ("a", "m", 100.0, 95.0, 10.0, 0.05, False),
            ("b", "m", 100.0, 80.0, 10.0, 0.2, False),
            ("c", "m", 100.0, 50.0, 45.0, 0.5, False),
            ("d", "m", 0.0, 50.0, 0.0, 0.0, True),
            ("e", "m", 100.0, 10.0, 0.0, 0.9, False),
        ],
        cols,
    )
    out = {r["user_id"]: r for r in reports.financial_health(df).collect()}
    assert [out[k]["risk_level"] for k in "abcde"] == ["high", "medium", "medium", "high", "low"]
    assert out["d"]["expense_to_income_pct"] is None and out["d"]["recurring_as_expense_pct"] == 0.0
    assert out["e"]["unrealistic_savings_suspected"] and not out["b"]["unrealistic_savings_suspected"]


def test_top_insights_pins_financial_health(spark):
    ids = ["a", "b", "c", "d", "e", "f", "financial_health_overview"]
    cands = [(i, "t", 0.9 - k * 0.05, "{}") for k, i in enumerate(ids)]
    df = spark.createDataFrame(
        [("u", "2024-01", cands)],
        "user_id string, year_month string, insight_candidates array<struct<id:string,type:string,priority:double,data:string>>",
    )
    got = [(r["rank"], r["id"]) for r in reports.top_insights(df).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "financial_health_overview")]
    short = spark.createDataFrame(
        [("u", "2024-01", cands[-2:])],
        "user_id string, year_month string, insight_candidates array<struct<id:string,type:string,priority:double,data:string>>",
    )
    assert [r["id"] for r in reports.top_insights(short).orderBy("rank").collect()] == ["f", "financial_health_overview"]


def test_documents_are_written_by_month(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/documents"
    rows = [("a", "2024-01", 2.5, None), ("b", "2024-02", 2.5, "é\n")]
    rows = spark.createDataFrame(rows, "user_id string, year_month string, total_spending double, note string")
    found = reports.write_documents(reports.export_reports(rows, "Report:\n{report}\nEnd"), path).orderBy("user_id").collect()
    assert sorted(n for n in os.listdir(path) if "=" in n) == ["year_month=2024-01", "year_month=2024-02"]
    assert [(d.user_id, d.year_month) for d in found] == [("a", "2024-01"), ("b", "2024-02")]
    inner = [json.loads(d.document.removeprefix("Report:\n").removesuffix("\nEnd")) for d in found]
    assert [(x["total_spending"], x["note"]) for x in inner] == [(2.5, None), (2.5, "é\n")]


def test_held_out_quality_is_stored_with_the_scores(spark, monkeypatch, caplog):
    # Stand-in scores, made up for the test: the models themselves are tested above.
    rows = [("a", "2024-01", 10.0, 12.0, 0.2, 0.1, True, 0.9), ("b", "2024-01", 20.0, 20.0, 0.4, 0.4, False, 0.7)]
    scored = spark.createDataFrame(rows, "user_id string, year_month string, target_next_spending double, pred_next_spending double, target_next_savings_rate double, pred_next_savings double, overspend_risk boolean, overspend_risk_prob double")
    monkeypatch.setattr(batch, "forecast_scores", lambda s: (scored, scored))
    base = tempfile.mkdtemp(prefix="run-")
    with caplog.at_level("INFO", logger="ledgerlens.plans.batch"):
        assert batch.spend_forecasts(spark, base).count() == 2
    assert len(caplog.messages) == 5 and "overspend_risk accuracy over 2 held-out rows: 0.5" in caplog.messages
    assert {(r.target, r.metric): round(r.value, 6) for r in batch.forecast_quality(spark, base).collect()}["spending", "rmse"] == round(2**0.5, 6)
