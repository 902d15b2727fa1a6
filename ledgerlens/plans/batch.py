"""Batch jobs: each reads the stored tables under ``base_dir`` and returns one result table.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` and runs
over the whole of its input tables.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    adjustment,
    anomalies,
    cleaning,
    features,
    forecasts,
    isolation_forest,
    patterns,
    personas,
    reports,
    signals,
)
from ledgerlens.operators.features import UM
from ledgerlens.plans import store
from ledgerlens.plans.context import Stages
from ledgerlens.session import materialize
from ledgerlens.sources import decode_stage

log = logging.getLogger(__name__)


# --- accounts and ledger assembly -------------------------------------------

def accounts_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ledger row per seed transaction of the account documents."""
    return adjustment.flatten_accounts(Stages(spark, base_dir).accounts)


def declared_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, the monthly income to use and where it came from."""
    return adjustment.declared_income(Stages(spark, base_dir).accounts)


def earner_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, freelancer / student / salaried and a freelancer flag."""
    return adjustment.earner_types(Stages(spark, base_dir).accounts)


def combined_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed transactions and exported ledger rows in one raw ledger."""
    s = Stages(spark, base_dir)
    return adjustment.combined_ledger(s.accounts, s.raw)


def spend_floor_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expenses of months under the spend floor, scaled toward each month's target."""
    s = Stages(spark, base_dir)
    return adjustment.spend_floor_scaling(s.ledger_nb, s.spend_targets)


def period_index_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expenses multiplied by their month's price index."""
    s = Stages(spark, base_dir)
    return adjustment.period_index_adjustment(s.ledger_nb, s.month_factors)


def overspend_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger after one pass of capping overspending months."""
    return adjustment.overspend_cap(Stages(spark, base_dir).ledger_nb)


def month_income_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger row stamped with its user-month's actual income."""
    return adjustment.month_income_attach(Stages(spark, base_dir).ledger_nb)


def income_first_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running balance that books a freelancer's income first within each month."""
    s = Stages(spark, base_dir)
    return adjustment.income_first_balance(s.ledger_nb, adjustment.earner_types(s.accounts))


def accounts_ledger_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full raw ledger built from account documents and exported rows."""
    s = Stages(spark, base_dir)
    return adjustment.assemble_ledger(s.accounts, s.raw, s.spend_targets, s.month_factors)


def decode_stage_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported text signal table with its types restored."""
    return decode_stage(Stages(spark, base_dir).signal_exports)


# --- cleaning and features ----------------------------------------------------

def ledger_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned, deduplicated, signed ledger with calendar fields and running balance."""
    return Stages(spark, base_dir).ledger


def duplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records dropped as duplicates, with the record kept in their place."""
    s = Stages(spark, base_dir)
    return s.stored("duplicates", lambda: cleaning.duplicate_transactions(s.raw))


def invalid_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records dropped for a missing or unparseable required field."""
    s = Stages(spark, base_dir)
    return s.stored("invalid", lambda: cleaning.invalid_transactions(s.raw))


def ledger_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact one-row count summary of the cleaned ledger."""
    return cleaning.ledger_audit(Stages(spark, base_dir).ledger_nb)


def ledger_audit_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count summary with approximate distinct user-days and users."""
    return cleaning.ledger_audit_approx(Stages(spark, base_dir).ledger_nb)


def daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and active day: counts, spend, income, mean size, weekend share."""
    return Stages(spark, base_dir).daily


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month: spend, income, savings rate and level."""
    return Stages(spark, base_dir).monthly_totals


def monthly_totals_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each user-month's totals changed as late records arrived."""
    return features.monthly_totals_history(cleaning.ledger_arrivals(Stages(spark, base_dir).raw))


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, month and category: spend and share of the month's spend."""
    return Stages(spark, base_dir).shares


def global_top_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three merchants with the most spend."""
    s = Stages(spark, base_dir)
    return s.stored("top-merchants", lambda: features.global_top_merchants(s.ledger_nb))


def monthly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly feature table."""
    m = Stages(spark, base_dir).monthly
    return m.drop("savings_level", "income_volatility_level")


def recurring_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, merchants seen in at least three distinct months."""
    return features.recurring_merchants(Stages(spark, base_dir).ledger_nb)


def recurring_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, spend at recurring merchants."""
    return features.recurring_spend(Stages(spark, base_dir).ledger_nb)


def cash_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, cash and other spend and the cash share."""
    return features.cash_ratio(Stages(spark, base_dir).ledger_nb)


def top_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, the five merchants with most spend."""
    return features.top_merchants(Stages(spark, base_dir).ledger_nb)


def income_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, income spread over the last three recorded months."""
    out = features.income_volatility(Stages(spark, base_dir).monthly_totals)
    return out.select(*UM, "income_3m_std", "income_3m_cv", "income_volatility_level")


# --- patterns -------------------------------------------------------------------

def merchant_dependency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, top-merchant share of spend and a dependency flag."""
    s = Stages(spark, base_dir)
    out = patterns.merchant_dependency(s.monthly)
    return out.select(*UM, "merchant_concentration", "is_high_merchant_dependency")


def recurring_burden(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, recurring share of spend and its level."""
    s = Stages(spark, base_dir)
    out = patterns.recurring_burden(s.monthly)
    return out.select(*UM, "recurring_expense_total", "recurring_to_spend_ratio", "recurring_burden_level")


def payment_preference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, cash-heavy, digital-heavy or mixed."""
    s = Stages(spark, base_dir)
    out = patterns.payment_preference(s.monthly)
    return out.select(*UM, "cash_vs_digital_ratio", "payment_preference")


def weekend_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, mean daily spend and weekend share of active days."""
    return patterns.weekend_pattern(Stages(spark, base_dir).daily)


def daily_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, days of unusually high spend."""
    return patterns.daily_spikes(Stages(spark, base_dir).daily)


def category_overspend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, categories whose share rose more than ten points."""
    return patterns.category_overspend(Stages(spark, base_dir).shares)


def spending_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, spend change against the previous recorded month."""
    out = patterns.spending_trend(Stages(spark, base_dir).monthly_totals)
    return out.select(*UM, "prev_total_spending", "spend_change_pct", "spending_trend")


def user_month_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour-pattern table."""
    s = Stages(spark, base_dir)
    return s.stored("patterns", lambda: patterns.user_month_patterns(s.monthly, s.daily, s.shares))


# --- signals --------------------------------------------------------------------

def user_month_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The signal table: patterns, rule flags, z-scores and comparisons."""
    return Stages(spark, base_dir).signals


def rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, eight rule-based warning flags."""
    return signals.rule_flags(user_month_patterns(spark, base_dir)).select(*UM, *signals.RULE_FLAGS)


def monthly_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, z-scores against the user's history."""
    out = signals.monthly_zscores(Stages(spark, base_dir).monthly_totals)
    return out.select(*UM, *[c for c in signals.STAT_COLUMNS if c != "stat_spike_intensity"])


def month_over_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, spend and income against the previous recorded month."""
    out = signals.month_over_month_change(Stages(spark, base_dir).monthly_totals)
    return out.select(*UM, *[c for c in out.columns if c.startswith("comp_")])


def category_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, the number of categories that shifted more than 20%."""
    s = Stages(spark, base_dir)
    base = s.monthly_totals.join(patterns.category_spend_dict(s.shares), UM, "left").withColumn(
        "category_spend_dict", F.coalesce("category_spend_dict", F.create_map().cast("map<string,double>"))
    )
    return signals.category_shift(base).select(
        *UM, "category_spend_dict", "comp_category_shift_count", "comp_has_category_shift"
    )


def cash_usage_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, change in the cash share of spend."""
    s = Stages(spark, base_dir)
    out = signals.cash_usage_change(s.monthly)
    return out.select(
        *UM, "comp_prev_cash_ratio", "comp_cash_ratio_change", "comp_cash_usage_increase", "comp_cash_usage_decrease"
    )


def weekend_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, weekend share of spend and whether it shifted."""
    s = Stages(spark, base_dir)
    base = s.monthly_totals.join(signals.weekend_spend_share(s.daily), UM, "left")
    return signals.weekend_shift(base).select(*UM, "comp_weekend_share", "comp_prev_weekend_share", "comp_weekend_shift")


def trend_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, three-month mean spend and distance from it."""
    out = signals.trend_strength(Stages(spark, base_dir).monthly_totals)
    return out.select(*UM, "comp_trend_3mo", "comp_trend_strength")


# --- anomalies ---------------------------------------------------------------------

def anomaly_feature_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger row, the numeric features of the anomaly model."""
    out = anomalies.anomaly_feature_encoding(Stages(spark, base_dir).ledger_nb)
    return out.select("txn_id", "weekday", "day_type_num", "category_enc", "merchant_enc")


def amount_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Expense row, its z-score against the user's expenses and a spike flag."""
    return anomalies.amount_spikes(Stages(spark, base_dir).ledger_nb).select("txn_id", "user_id", "z_score", "spike_flag")


def _isolation(s: Stages) -> DataFrame:
    def build() -> DataFrame:
        enc = anomalies.anomaly_feature_encoding(s.ledger_nb).where(F.col("type") == "Expense")
        return isolation_forest.isolation_anomalies(enc, anomalies.ANOMALY_FEATURES)

    return store.stage(s.spark, "isolation", [s.path("ledger_raw")], build, (200, 256, 0.03, 42))


def isolation_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Expense row, its isolation-forest score and the top-3% flag."""
    return _isolation(Stages(spark, base_dir)).select("txn_id", "iso_score", "iso_anomaly")


def _anomaly_table(s: Stages) -> DataFrame:
    return s.stored("anomalies", lambda: anomalies.transaction_anomalies(s.ledger_nb, anomalies.amount_spikes(s.ledger_nb), _isolation(s)))


def transaction_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger row with its spike, isolation-forest and combined flags."""
    out = _anomaly_table(Stages(spark, base_dir))
    return out.select("txn_id", "user_id", "z_score", "spike_flag", "iso_anomaly", "final_anomaly")


def anomaly_reason_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, anomalous transactions by what flagged them."""
    return anomalies.reason_breakdown(_anomaly_table(Stages(spark, base_dir)))


# --- personas -----------------------------------------------------------------------

def user_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, mean, median, std and max of every numeric signal."""
    return Stages(spark, base_dir).vectors


def _clusters(s: Stages) -> DataFrame:
    return store.stage(
        s.spark, "personas", [s.path("ledger_raw")], lambda: personas.persona_clusters(s.vectors), (3, 10, 42)
    )


def persona_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, one of three k-means personas."""
    return _clusters(Stages(spark, base_dir))


def persona_assignment_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the distance to each persona's centre and whether its own is the nearest."""
    s = Stages(spark, base_dir)
    return personas.assignment_check(_clusters(s), s.vectors)


# --- forecasts -----------------------------------------------------------------------

def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, six measures from one, three and six rows earlier."""
    sig = Stages(spark, base_dir).signals
    out = forecasts.lag_features(sig.select(*UM, *forecasts.LAG_MEASURES))
    return out.drop(*forecasts.LAG_MEASURES)


def next_month_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, next recorded month's spend, savings rate and overspend flag."""
    out = forecasts.next_month_targets(Stages(spark, base_dir).monthly_totals)
    return out.select(*UM, "target_next_spending", "target_next_savings_rate", "overspend_risk")


def _split(s: Stages) -> DataFrame:
    return forecasts.training_split(materialize(forecasts.training_frame(s.signals), "training-frame"))


def training_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible labelled user-months with a stable 80/20 test flag."""
    return _split(Stages(spark, base_dir)).select(*UM, "is_test")


def _fit_and_test(s: Stages, fit, output: str) -> DataFrame:
    split = _split(s)
    model = fit(split.where(~F.col("is_test")))
    test = split.where(F.col("is_test"))
    return forecasts.apply_model(model, test, forecasts.LAG1_FEATURES, output).select(*UM, output)


def next_spend_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree predictions of next month's spend for the test rows."""
    return _fit_and_test(Stages(spark, base_dir), forecasts.fit_spend_model, "pred_next_spending")


def next_savings_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree predictions of next month's savings rate for the test rows."""
    return _fit_and_test(Stages(spark, base_dir), forecasts.fit_savings_model, "pred_next_savings")


def overspend_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-classifier probabilities of overspending for the test rows."""
    split = _split(Stages(spark, base_dir))
    model = forecasts.fit_risk_model(split.where(~F.col("is_test")))
    test = split.where(F.col("is_test"))
    return forecasts.apply_risk(model, test, forecasts.LAG1_FEATURES).select(*UM, "overspend_risk_prob")


def category_spend_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, boosted-tree predictions of next month's category spend for the test rows."""
    s = Stages(spark, base_dir)
    frame, categories = forecasts.category_spend_frame(s.signals, s.shares)
    split = forecasts.training_split(materialize(frame, "category-frame"))
    return forecasts.category_spend_models(split, categories)


def forecast_scores(s: Stages) -> tuple[DataFrame, DataFrame]:
    """Scores for every row with lag-1 features, and the held-out test rows with truths.

    Both tables are kept as stages, so the models train once per input.
    """
    inputs = [s.path("ledger_raw")]
    fitted = cache(lambda: train_and_score(s.signals))  # for these two stages only
    scored = store.stage(s.spark, "forecast-scored", inputs, lambda: fitted()[0], "gbt-300-250-200")
    test = store.stage(s.spark, "forecast-test", inputs, lambda: fitted()[1], "gbt-300-250-200")
    return scored, test


def train_and_score(signal_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train the spend, savings and risk models; score every row with lag-1 features and the test rows."""
    frame = materialize(forecasts.training_frame(signal_table), "training-frame")
    split = forecasts.training_split(frame)
    models = forecasts.fit_models(split.where(~F.col("is_test")))
    return models.score(frame.na.drop(subset=list(forecasts.LAG1_FEATURES))), models.score(split.where(F.col("is_test")))


def spend_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's newest forecast from the three trained models, whose held-out quality is logged."""
    s = Stages(spark, base_dir)
    scored, _ = forecast_scores(s)
    for row in held_out_quality(s).collect():
        log.info("%s %s over %d held-out rows: %s", row["target"], row["metric"], row["rows"], row["value"])
    latest = forecasts.latest_forecast(scored)
    return latest.select(*UM, "pred_next_spending", "pred_next_savings", "overspend_risk_prob")


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's spend in the last three months, predicted from earlier months only; the quality by month is logged."""
    s = Stages(spark, base_dir)
    found = s.stored("backtest", lambda: forecasts.backtest(s.signals))
    for row in forecasts.backtest_quality(found).orderBy("year_month").collect():
        log.info("spend forecast for %s over %d users: rmse %s, r2 %s", row["year_month"], row["rows"], row["rmse"], row["r2"])
    return found


def forecast_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out RMSE, R2 and accuracy of the trained forecast models."""
    return held_out_quality(Stages(spark, base_dir))


def held_out_quality(s: Stages) -> DataFrame:
    """The metrics of the models behind :func:`forecast_scores`, stored beside their scores."""
    _, test = forecast_scores(s)
    evaluated = test.withColumn("pred_overspend_risk", F.col("overspend_risk_prob") >= 0.5)
    return s.stored("forecast-metrics", lambda: forecasts.forecast_metrics(evaluated))


# --- reports ---------------------------------------------------------------------------

def user_month_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the sorted months that have a report."""
    return reports.user_month_index(Stages(spark, base_dir).signals)


def category_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, expense amount and share per category."""
    s = Stages(spark, base_dir)
    return reports.category_breakdown(s.ledger_nb, reports.report_keys(s.signals))


def payment_mode_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, percent of expense by payment mode."""
    s = Stages(spark, base_dir)
    return reports.payment_mode_shares(s.ledger_nb, reports.report_keys(s.signals))


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, the profile shown in the report."""
    s = Stages(spark, base_dir)
    return reports.user_profile(s.ledger_nb, reports.report_keys(s.signals))


def period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month label and first and last day for each exported month text."""
    return reports.period_bounds(Stages(spark, base_dir).signal_exports)


def financial_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, savings and recurring ratios, risk level and unrealistic-savings flag."""
    return reports.financial_health(Stages(spark, base_dir).signals)


def month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, the nested summary, comparison and flag sections."""
    s = Stages(spark, base_dir)
    return reports.month_summary(s.signals, reports.weekday_weekend_spend(s.daily))


def declared_profiles(s: Stages) -> DataFrame:
    """Per account, the declared age, occupation and numeric income."""
    inc = adjustment.declared_income(s.accounts).where(F.col("income_source") == "declared")
    return s.accounts.select(
        "user_id", F.col("profile.age").alias("age"), F.col("profile.occupation").alias("occupation")
    ).join(inc.select("user_id", "monthly_income"), "user_id", "left")


def model_sections(s: Stages) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Anomalies, segments, peer comparison and forecast outlook from the trained models."""
    # Each model trains in many short jobs, so the three run side by side over the stored signal table.
    s.signals
    with ThreadPoolExecutor(max_workers=3) as pool:
        anomaly_table, clusters, (scored, _) = pool.map(lambda build: build(s), (_anomaly_table, _clusters, forecast_scores))
    segments = clusters.join(personas.segment_descriptions(clusters, s.vectors), "persona_cluster")
    peers = personas.peer_comparison(clusters, s.vectors)
    outlook = reports.forecast_outlook(forecasts.latest_forecast(scored), s.monthly_totals)
    return anomaly_table, segments, peers, outlook


def stored_reports(s: Stages) -> DataFrame:
    """The reports of all users, stored in order of users, so that reading one user's skips most of the table."""

    def build() -> DataFrame:
        anomaly_table, segments, peers, outlook = model_sections(s)
        found = reports.build_reports(s.signals, s.ledger_nb, s.daily, anomaly_table, segments, peers, outlook, declared_profiles(s))
        return found.repartitionByRange("user_id", "year_month").sortWithinPartitions(*UM)

    return store.stage(s.spark, "reports", [s.path("ledger_raw"), s.path("accounts")], build)


def user_month_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested report per user and month with ranked insight candidates."""
    return stored_reports(Stages(spark, base_dir))


def insight_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, the scored insight candidates in priority order."""
    return stored_reports(Stages(spark, base_dir)).select(*UM, "insight_candidates")


def top_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and month, the five best candidates, always including financial health."""
    return reports.top_insights(stored_reports(Stages(spark, base_dir)))


def report_lookup(spark: SparkSession, base_dir: str, user_id: str | None = None, year_month: str | None = None) -> DataFrame:
    """One user's report for a month, or for the user's latest month.

    Without a ``user_id`` the first user in id order is shown.  Raises
    ``LookupError`` for an unknown user or month.
    """
    s = Stages(spark, base_dir)
    months = s.monthly_totals
    if user_id is None:
        user_id = months.agg(F.min("user_id")).first()[0]
        if user_id is None:
            raise LookupError("no reports")
    # The month is settled first: an unknown one must not wait for reports to be built.
    month = reports.select_user_month(months, user_id, year_month).select("year_month").first()
    if month is None:
        raise LookupError(f"no report for user {user_id!r}" + (f" in {year_month}" if year_month else ""))
    return reports.select_user_month(stored_reports(s), user_id, month[0])


def insight_prompt_export(spark: SparkSession, base_dir: str, template: str | None = None, out_path: str | None = None) -> DataFrame:
    """Write every report as one JSON document, optionally wrapped in a text template, and return the documents.

    They go to the new folder ``out_path``, by default one of this call's own in the shared folder.
    """
    s = Stages(spark, base_dir)
    path = out_path or f"{store.work_folder(spark, [s.path('ledger_raw')], 'report-documents')}/{uuid.uuid4().hex[:12]}"
    return reports.write_documents(reports.export_reports(stored_reports(s), template), path)
