"""Report sections and ranked insight candidates, for every user and month at once.

A single report is a filter over the table built here.  Sections are plain
columns or structs; list-valued sections are built per (user, month) from
pre-aggregated rows, bounded by the number of categories, payment modes or
top items, never by a user's transaction count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import parse_month, ratio_or_null
from ledgerlens.operators.features import UM
from ledgerlens.operators.signals import RULE_FLAGS, SIGNAL_CTES

REPORT_FLAGS = (
    *RULE_FLAGS,
    "stat_spend_unusually_high",
    "stat_spend_unusually_low",
    "stat_savings_unusually_low",
    "comp_has_category_shift",
    "comp_cash_usage_increase",
    "comp_cash_usage_decrease",
    "comp_weekend_shift",
    "has_spike",
)
# Payment modes reported as shares of expense, in report order: (lower-case mode, column).
PAYMENT_MODES = (
    ("upi", "UPI_pct"),
    ("credit card", "credit_card_pct"),
    ("debit card", "debit_card_pct"),
    ("bank transfer", "bank_transfer_pct"),
    ("cash", "cash_pct"),
)


def report_keys(signals: DataFrame) -> DataFrame:
    """The (user, month) pairs that get a report."""
    return signals.select(*UM).where(F.col("user_id").isNotNull() & F.col("year_month").isNotNull())


def user_month_index(signals: DataFrame) -> DataFrame:
    """Per user, the ascending list of months with a report."""
    return report_keys(signals).groupBy("user_id").agg(F.sort_array(F.collect_set("year_month")).alias("months"))


def select_user_month(df: DataFrame, user_id: str, year_month: str | None = None) -> DataFrame:
    """That user's row for the month, or for the user's latest month when none is given."""
    rows = df.where(F.col("user_id") == user_id)
    if year_month is not None:
        return rows.where(F.col("year_month") == year_month)
    w = Window.partitionBy("user_id").orderBy(F.col("year_month").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _round2(c: Column) -> Column:
    return F.round(c.cast("decimal(38,10)"), 2).cast("double")


def category_breakdown(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Per report key: Expense amount and percent share per category, in name order."""
    per_cat = (
        ledger.where((F.col("type") == "Expense") & F.col("user_id").isNotNull())
        .groupBy(*UM, "category")
        .agg(F.abs(F.sum("amount")).alias("amt"))
        .withColumn("_total", F.sum("amt").over(Window.partitionBy(*UM)))
        .withColumn(
            "_share",
            F.when(F.col("_total") != 0, F.col("amt").cast("decimal(38,12)") * 100 / F.col("_total")),
        )
    )
    lists = per_cat.groupBy(*UM).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("category"),
                    _round2(F.col("amt")).alias("amount"),
                    _round2(F.col("_share")).alias("share_pct"),
                )
            )
        ).alias("categories")
    )
    empty = F.array().cast("array<struct<category:string,amount:double,share_pct:double>>")
    return keys.join(lists, UM, "left").withColumn("categories", F.coalesce("categories", empty))


def payment_mode_shares(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Per report key: percent of Expense paid by each reported mode (case-insensitive)."""
    expense = ledger.where((F.col("type") == "Expense") & F.col("user_id").isNotNull())
    mode = F.lower(F.col("payment_mode"))
    amt = F.abs(F.col("amount"))
    sums = expense.groupBy(*UM).agg(
        F.sum(amt).alias("_total"),
        *[F.coalesce(F.sum(F.when(mode == m, amt)), F.lit(0)).alias(f"_{c}") for m, c in PAYMENT_MODES],
    )
    shares = sums.select(
        *UM,
        *[
            F.coalesce(
                _round2(F.when(F.col("_total") != 0, F.col(f"_{c}").cast("decimal(38,12)") * 100 / F.col("_total"))),
                F.lit(0.0),
            ).alias(c)
            for _, c in PAYMENT_MODES
        ],
    )
    return keys.join(shares, UM, "left").fillna(0.0, subset=[c for _, c in PAYMENT_MODES])


def risk_level(prob: Column) -> Column:
    return F.when(prob < 0.33, "low").when(prob < 0.66, "medium").when(prob.isNotNull(), "high")


def forecast_outlook(latest: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per user with a forecast: predicted expense, savings, savings rate and risk level."""
    income = monthly.select(*UM, F.col("total_income").cast("double").alias("_income"))
    return latest.join(income, UM, "left").select(
        "user_id",
        F.col("pred_next_spending").cast("double").alias("predicted_total_expense"),
        (F.col("pred_next_savings") * F.col("_income")).alias("predicted_savings"),
        (F.lit(100.0) * F.col("pred_next_savings")).alias("predicted_savings_rate_pct"),
        risk_level(F.col("overspend_risk_prob")).alias("risk_of_overspend_level"),
    )


def anomaly_summary(anomalies: DataFrame, keys: DataFrame, k: int = 3) -> DataFrame:
    """Per report key: count and total size of anomalous rows and the ``k`` largest with reasons."""
    flagged = anomalies.where(F.col("final_anomaly") & F.col("user_id").isNotNull())
    size = F.abs(F.col("amount"))
    reason = F.concat_ws(
        "; ",
        F.when(F.col("spike_flag"), F.lit("amount spike")),
        F.when(F.col("iso_anomaly"), F.lit("isolation forest anomaly")),
    )
    reason = F.when(reason == "", F.lit("flagged anomalous")).otherwise(reason)
    w = Window.partitionBy(*UM).orderBy(size.desc(), F.col("txn_id").asc())
    ranked = flagged.withColumn("_rn", F.row_number().over(w))
    item = F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("amount").cast("double").alias("amount"),
        F.col("category"),
        F.col("merchant"),
        reason.alias("reason"),
    )
    summary = ranked.groupBy(*UM).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.sum(size).cast("double").alias("total_anomalous_amount"),
        F.sort_array(F.collect_list(F.when(F.col("_rn") <= k, F.struct(F.col("_rn"), item.alias("i"))))).alias("_top"),
    )
    empty = "array<struct<date:string,amount:double,category:string,merchant:string,reason:string>>"
    return keys.join(summary, UM, "left").select(
        *UM,
        F.coalesce("anomaly_count", F.lit(0).cast("bigint")).alias("anomaly_count"),
        F.coalesce("total_anomalous_amount", F.lit(0.0)).alias("total_anomalous_amount"),
        F.coalesce(F.col("_top.i"), F.array().cast(empty)).alias("top_anomalies"),
    )


def user_profile(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Per report key: age, occupation and declared income from the month's first ledger row."""
    first = (
        ledger.where(F.col("user_id").isNotNull())
        .groupBy(*UM)
        .agg(
            F.min_by(
                F.struct("age", "occupation", "monthly_income"), F.struct("date", "txn_id")
            ).alias("_p")
        )
    )
    return keys.join(first, UM, "left").select(
        *UM, F.col("_p.age").alias("age"), F.col("_p.occupation").alias("occupation"),
        F.col("_p.monthly_income").alias("monthly_income"),
    )


def period_bounds(months: DataFrame, col: str = "year_month") -> DataFrame:
    """Distinct month texts with ``label`` (yyyy-MM), ``start_date`` and ``end_date``; NULL when unparseable."""
    start = parse_month(F.col(col))
    return (
        months.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .select(
            col,
            F.date_format(start, "yyyy-MM").alias("label"),
            start.alias("start_date"),
            F.last_day(start).alias("end_date"),
        )
    )


def financial_health(signals: DataFrame) -> DataFrame:
    """Per signal row: savings, expense and recurring ratios, a risk level and an unrealistic-savings flag."""
    income = F.col("total_income").cast("double")
    expense = F.col("total_spending").cast("double")
    recurring = F.col("recurring_expense_total").cast("double")
    rate_pct = F.lit(100.0) * F.col("savings_rate")
    exp_inc = F.when(income > 0, F.lit(100.0) * expense / income)
    rec_inc = F.when(income > 0, F.lit(100.0) * recurring / income)
    rec_exp = F.when(expense > 0, F.lit(100.0) * recurring / expense)
    base = (
        F.when((rate_pct < 10) | F.coalesce(F.col("rb_low_or_negative_savings"), F.lit(False)), "high")
        .when(rate_pct < 25, "medium")
        .otherwise("low")
    )
    worse = F.coalesce(rec_inc > 40, F.lit(False))
    level = F.when(worse & (base == "low"), "medium").when(worse & (base == "medium"), "high").otherwise(base)
    return signals.select(
        *UM,
        (income - expense).alias("savings"),
        rate_pct.alias("savings_rate_pct"),
        exp_inc.alias("expense_to_income_pct"),
        rec_inc.alias("recurring_as_income_pct"),
        rec_exp.alias("recurring_as_expense_pct"),
        level.alias("risk_level"),
        F.coalesce((rate_pct > 70) | F.coalesce(exp_inc < 20, F.lit(False)), F.lit(False)).alias(
            "unrealistic_savings_suspected"
        ),
    )


def weekday_weekend_spend(daily: DataFrame) -> DataFrame:
    """Per user-month, total spend on weekdays and on weekend days."""
    spend = F.col("daily_total_spending")
    weekend = F.col("daily_weekend_tx_count") > 0
    return daily.groupBy(*UM).agg(
        F.coalesce(F.sum(F.when(~weekend, spend)), F.lit(0)).cast("double").alias("weekday_spend"),
        F.coalesce(F.sum(F.when(weekend, spend)), F.lit(0)).cast("double").alias("weekend_spend"),
    )


def month_summary(signals: DataFrame, temporal: DataFrame) -> DataFrame:
    """Per signal row: the nested summary, comparison and flag sections of a report.

    ``temporal`` is :func:`weekday_weekend_spend`; the weekend-to-weekday
    ratio is their quotient, NULL without weekday spend.  Recurring items
    list the month's top merchants.  Income sources, essential and
    discretionary shares and the income and savings changes are not derived
    from the ledger and stay empty.
    """
    s = signals.join(temporal, UM, "left")
    income = F.col("total_income").cast("double")
    expense = F.col("total_spending").cast("double")
    items = F.zip_with(
        "top_merchants",
        "top_merchants_spend",
        lambda name, amt: F.struct(name.alias("name"), amt.cast("double").alias("amount"), name.alias("category")),
    )
    weekday = F.coalesce("weekday_spend", F.lit(0.0))
    weekend = F.coalesce("weekend_spend", F.lit(0.0))
    summary = F.struct(
        F.struct(
            income.alias("total_income"),
            F.array().cast("array<string>").alias("sources"),
            F.coalesce("income_volatility_level", F.lit("unknown")).alias("volatility_flag"),
        ).alias("income"),
        F.struct(
            expense.alias("total_expense"),
            (income - expense).alias("savings"),
            (F.lit(100.0) * F.col("savings_rate")).alias("savings_rate_pct"),
            F.lit(None).cast("double").alias("essential_share_pct"),
            F.lit(None).cast("double").alias("discretionary_share_pct"),
        ).alias("spending"),
        F.struct(
            weekday.alias("weekday_spend"),
            weekend.alias("weekend_spend"),
            ratio_or_null(weekend, weekday).alias("weekend_to_weekday_ratio"),
        ).alias("temporal"),
        F.struct(
            F.col("recurring_expense_total").cast("double").alias("total_recurring"),
            items.alias("items"),
        ).alias("recurring"),
    )
    comparative = F.struct(
        F.struct(
            F.col("spend_change_pct").alias("expense_change_pct"),
            F.lit(None).cast("double").alias("income_change_pct"),
            F.lit(None).cast("double").alias("savings_rate_change_pct_points"),
        ).alias("vs_prev_month")
    )
    flags = F.struct(*[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in REPORT_FLAGS])
    return s.select(*UM, summary.alias("summary"), comparative.alias("comparative"), flags.alias("flags"))


# --- Insight candidates ------------------------------------------------------

CANDIDATE_TYPE = "struct<rule:int,id:string,type:string,priority:double,data:string>"


def _candidate(rule: int, cid: str, ctype: str, priority: Column, data: Column, when: Column | None = None) -> Column:
    pri = F.round(F.least(priority, F.lit(1).cast("decimal(10,3)")), 3).cast("double")
    c = F.struct(
        F.lit(rule).alias("rule"),
        F.lit(cid).alias("id"),
        F.lit(ctype).alias("type"),
        pri.alias("priority"),
        F.to_json(data, {"ignoreNullFields": "false"}).alias("data"),
    )
    return c if when is None else F.when(when, c)


def _dec(x: float) -> Column:
    return F.lit(x).cast("decimal(10,3)")


def insight_candidates(report: DataFrame) -> DataFrame:
    """Per report: up to eight scored candidates, priority descending, ties in rule order.

    ``report`` carries the sections built by :func:`build_reports`.
    """
    summary = F.col("summary")
    flags = F.col("flags")
    cats = F.col("summary.by_category")
    top3 = F.slice(
        F.array_sort(
            cats,
            lambda a, b: F.when(a["amount"] > b["amount"], -1)
            .when(a["amount"] < b["amount"], 1)
            .when(a["category"] < b["category"], -1)
            .when(a["category"] > b["category"], 1)
            .otherwise(0),
        ),
        1,
        3,
    )
    top_share = F.coalesce(top3[0]["share_pct"], F.lit(0.0)).cast("decimal(20,6)")
    c1 = _candidate(
        1,
        "spend_top_categories",
        "spending_pattern",
        _dec(0.6) + F.least(top_share / 200, _dec(0.3)),
        F.struct(top3.alias("top_categories"), F.col("summary.spending.total_expense").alias("total_expense")),
        F.size(cats) > 0,
    )
    income = F.coalesce(F.col("summary.income.total_income"), F.lit(0.0))
    rec = F.coalesce(F.col("summary.recurring.total_recurring"), F.lit(0.0))
    rec_pct = rec / income * 100
    c2 = _candidate(
        2,
        "recurring_burden",
        "recurring_expenses",
        _dec(0.7)
        + F.when(rec_pct > 30, _dec(0.15)).otherwise(_dec(0))
        + F.when(flags["rb_high_recurring_burden"], _dec(0.1)).otherwise(_dec(0)),
        F.struct(
            rec.alias("recurring_total"),
            rec_pct.alias("recurring_as_income_pct"),
            F.col("summary.recurring.items").alias("items"),
        ),
        (income > 0) & (rec > 0),
    )
    pm = F.col("summary.payment_modes")
    modes = [c for _, c in PAYMENT_MODES]
    top_pct = F.greatest(*[pm[c] for c in modes])
    dominant = None
    for c in reversed(modes):
        dominant = F.when(pm[c] == top_pct, F.lit(c)) if dominant is None else F.when(pm[c] == top_pct, F.lit(c)).otherwise(dominant)
    c3 = _candidate(
        3,
        "payment_concentration",
        "payment_preferences",
        _dec(0.6)
        + F.when(top_pct > 70, _dec(0.2)).otherwise(_dec(0))
        + F.when(flags["rb_extreme_payment_preference"], _dec(0.15)).otherwise(_dec(0)),
        F.struct(pm.alias("payment_modes_pct"), dominant.alias("dominant_mode"), top_pct.alias("dominant_pct")),
    )
    ratio = F.coalesce(F.col("summary.temporal.weekend_to_weekday_ratio"), F.lit(0.0))
    c4 = _candidate(
        4,
        "temporal_pattern",
        "temporal_behavior",
        _dec(0.4)
        + F.when(ratio > 1, _dec(0.25)).otherwise(_dec(0))
        + F.when(flags["rb_weekend_heavy_pattern"], _dec(0.15)).otherwise(_dec(0)),
        F.struct(
            F.col("summary.temporal.weekday_spend").alias("weekday_spend"),
            F.col("summary.temporal.weekend_spend").alias("weekend_spend"),
            ratio.alias("weekend_to_weekday_ratio"),
        ),
    )
    risk = F.col("financial_health.risk_level")
    c5 = _candidate(
        5,
        "financial_health_overview",
        "financial_health",
        F.when(risk == "high", _dec(0.95)).when(risk == "medium", _dec(0.85)).otherwise(_dec(0.8)),
        F.col("financial_health"),
    )
    c6 = _candidate(
        6,
        "anomalies_and_spikes",
        "anomaly_detection",
        F.when(flags["stat_spend_unusually_high"], _dec(0.95)).otherwise(_dec(0.9)),
        F.col("anomalies"),
        (F.col("anomalies.anomaly_count") > 0) | flags["has_spike"] | flags["rb_has_spending_spike"],
    )
    c7 = _candidate(
        7,
        "peer_comparison",
        "comparative_analysis",
        _dec(0.6),
        F.struct(
            F.col("clustering.segment_label").alias("segment_label"),
            F.col("clustering.segment_description").alias("segment_description"),
            F.col("clustering.peer_comparison").alias("peer_comparison"),
        ),
        F.col("clustering.segment_id").isNotNull(),
    )
    c8 = _candidate(
        8,
        "next_month_outlook",
        "prediction",
        _dec(0.55),
        F.col("predictions.next_month"),
        F.col("predictions.next_month").isNotNull(),
    )
    ordered = F.array_sort(
        F.array_compact(F.array(c1, c2, c3, c4, c5, c6, c7, c8)),
        lambda a, b: F.when(a["priority"] > b["priority"], -1)
        .when(a["priority"] < b["priority"], 1)
        .when(a["rule"] < b["rule"], -1)
        .when(a["rule"] > b["rule"], 1)
        .otherwise(0),
    )
    return report.withColumn(
        "insight_candidates",
        F.transform(ordered, lambda c: F.struct(c["id"].alias("id"), c["type"].alias("type"), c["priority"].alias("priority"), c["data"].alias("data"))),
    )


def top_insights(candidates: DataFrame, n: int = 5, pinned: str = "financial_health_overview") -> DataFrame:
    """The ``n`` best candidates per report, always including ``pinned`` (it replaces the last if needed)."""
    best = F.slice(F.col("insight_candidates"), 1, n)
    pin = F.filter(F.col("insight_candidates"), lambda c: c["id"] == pinned)
    has_pin = F.exists(best, lambda c: c["id"] == pinned)
    chosen = F.when(has_pin | (F.size(pin) == 0), best).otherwise(
        F.concat(F.slice(best, 1, n - 1), pin)
    )
    return candidates.select(*UM, F.posexplode(chosen).alias("pos", "c")).select(
        *UM,
        (F.col("pos") + 1).alias("rank"),
        F.col("c.id").alias("id"),
        F.col("c.type").alias("type"),
        F.col("c.priority").alias("priority"),
        F.col("c.data").alias("data"),
    )


# --- The same results in plain SQL (DuckDB) --------------------------------


def build_reports(
    signals: DataFrame,
    ledger: DataFrame,
    daily: DataFrame,
    anomalies: DataFrame,
    segments: DataFrame | None = None,
    peers: DataFrame | None = None,
    outlook: DataFrame | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """One nested report per signal row, with ranked insight candidates.

    ``segments`` (per user: persona cluster, segment id, label, description),
    ``peers`` (per user, :func:`peer_comparison` columns) and ``outlook``
    (per user, :func:`forecast_outlook`) are optional: users missing from them
    get NULL sections and no candidate for them.  ``profiles`` (per user:
    ``age``, ``occupation``, ``monthly_income`` as declared on the account)
    fills profile fields the ledger leaves NULL.
    """
    keys = report_keys(signals)
    ms = month_summary(signals.join(keys, UM, "left_semi"), weekday_weekend_spend(daily))
    cats = category_breakdown(ledger, keys)
    modes = payment_mode_shares(ledger, keys)
    anom = anomaly_summary(anomalies, keys)
    prof = user_profile(ledger, keys)
    health = financial_health(signals.join(keys, UM, "left_semi"))
    mode_cols = [c for _, c in PAYMENT_MODES]
    rep = (
        ms.join(cats, UM, "left")
        .join(modes, UM, "left")
        .join(anom, UM, "left")
        .join(prof, UM, "left")
        .join(health, UM, "left")
    )
    if profiles is not None:
        declared = profiles.select(
            "user_id",
            F.col("age").alias("_d_age"),
            F.col("occupation").alias("_d_occupation"),
            F.col("monthly_income").alias("_d_income"),
        )
        rep = rep.join(declared, "user_id", "left").withColumns(
            {
                "age": F.coalesce("age", "_d_age"),
                "occupation": F.coalesce("occupation", "_d_occupation"),
                "monthly_income": F.coalesce("monthly_income", F.col("_d_income").cast("decimal(18,2)")),
            }
        )
    start = parse_month(F.col("year_month"))
    rep = rep.withColumns(
        {
            "user_profile": F.struct("age", "occupation", "monthly_income"),
            "period": F.struct(
                F.date_format(start, "yyyy-MM").alias("label"),
                start.alias("start_date"),
                F.last_day(start).alias("end_date"),
            ),
            "summary": F.col("summary")
            .withField("by_category", F.col("categories"))
            .withField("payment_modes", F.struct(*mode_cols)),
            "anomalies": F.struct("anomaly_count", "total_anomalous_amount", "top_anomalies"),
            "financial_health": F.struct(
                "savings",
                "savings_rate_pct",
                "expense_to_income_pct",
                "recurring_as_income_pct",
                "recurring_as_expense_pct",
                "risk_level",
                "unrealistic_savings_suspected",
            ),
        }
    )
    seg_type = "struct<segment_id:string,segment_label:string,segment_description:string,persona_cluster:int>"
    if segments is not None:
        seg = segments.select(
            "user_id",
            F.struct("segment_id", "segment_label", "segment_description", "persona_cluster").alias("_seg"),
        )
        rep = rep.join(seg, "user_id", "left")
    else:
        rep = rep.withColumn("_seg", F.lit(None).cast(seg_type))
    peer_cols = (
        "cluster_size",
        "cluster_avg_spending",
        "cluster_avg_savings_rate_pct",
        "cluster_avg_income_volatility",
        "user_spending_percentile_in_cluster",
        "user_savings_rate_percentile_in_cluster",
        "user_income_volatility_percentile_in_cluster",
    )
    if peers is not None:
        rep = rep.join(peers.select("user_id", F.struct(*peer_cols).alias("_peer")), "user_id", "left")
    else:
        rep = rep.withColumn(
            "_peer",
            F.lit(None).cast(
                "struct<cluster_size:bigint,cluster_avg_spending:double,cluster_avg_savings_rate_pct:double,"
                "cluster_avg_income_volatility:double,user_spending_percentile_in_cluster:double,"
                "user_savings_rate_percentile_in_cluster:double,user_income_volatility_percentile_in_cluster:double>"
            ),
        )
    rep = rep.withColumn(
        "clustering",
        F.struct(
            F.col("_seg.persona_cluster").alias("persona_cluster"),
            F.col("_seg.segment_id").alias("segment_id"),
            F.col("_seg.segment_label").alias("segment_label"),
            F.col("_seg.segment_description").alias("segment_description"),
            F.col("_peer").alias("peer_comparison"),
        ),
    )
    out_cols = ("predicted_total_expense", "predicted_savings", "predicted_savings_rate_pct", "risk_of_overspend_level")
    if outlook is not None:
        rep = rep.join(outlook.select("user_id", F.struct(*out_cols).alias("_next")), "user_id", "left")
    else:
        rep = rep.withColumn(
            "_next",
            F.lit(None).cast(
                "struct<predicted_total_expense:double,predicted_savings:double,"
                "predicted_savings_rate_pct:double,risk_of_overspend_level:string>"
            ),
        )
    rep = rep.withColumn("predictions", F.struct(F.col("_next").alias("next_month")))
    sections = (
        "user_profile",
        "period",
        "summary",
        "comparative",
        "clustering",
        "predictions",
        "anomalies",
        "flags",
        "financial_health",
    )
    return insight_candidates(rep.select(*UM, *sections))


def export_reports(reports: DataFrame, template: str | None = None, placeholder: str = "{report}") -> DataFrame:
    """``user_id, year_month, document``: each report as JSON, optionally wrapped in a text template.

    In the template, ``placeholder`` marks where the JSON goes; NULL fields
    are kept so every document has the same keys.
    """
    doc = F.to_json(F.struct(*[c for c in reports.columns]), {"ignoreNullFields": "false"})
    if template is not None:
        before, _, after = template.partition(placeholder)
        doc = F.concat(F.lit(before), doc, F.lit(after))
    return reports.select(*UM, doc.alias("document"))


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write exported reports as JSON lines, in a folder for each month under the new folder ``path``, and read them back.

    A line holds user_id and document, so a template may have line feeds.
    """
    documents.write.partitionBy("year_month").json(path)
    schema = "user_id string, document string, year_month string"
    return documents.sparkSession.read.schema(schema).json(path).select(*UM, "document")


REPORT_CTES = SIGNAL_CTES + """,
report_keys AS (SELECT user_id, year_month FROM signals WHERE user_id IS NOT NULL AND year_month IS NOT NULL)"""

USER_MONTH_INDEX_SQL = f"""WITH {REPORT_CTES}
SELECT user_id, list(DISTINCT year_month ORDER BY year_month) AS months FROM report_keys GROUP BY user_id"""

CATEGORY_BREAKDOWN_SQL = f"""WITH {REPORT_CTES},
per_cat AS (
  SELECT user_id, year_month, category, abs(sum(amount)) AS amt
  FROM ledger WHERE type = 'Expense' AND user_id IS NOT NULL GROUP BY ALL
),
shares AS (
  SELECT *, sum(amt) OVER (PARTITION BY user_id, year_month) AS total FROM per_cat
),
lists AS (
  SELECT user_id, year_month,
    list({{'category': category, 'amount': CAST(round(amt, 2) AS DOUBLE),
           'share_pct': CASE WHEN total = 0 THEN NULL
                             ELSE CAST(round(CAST(amt AS DECIMAL(38,12)) * 100 / total, 2) AS DOUBLE) END}}
         ORDER BY category) AS categories
  FROM shares GROUP BY user_id, year_month
)
SELECT k.user_id, k.year_month, coalesce(l.categories, []) AS categories
FROM report_keys k LEFT JOIN lists l USING (user_id, year_month)"""

PAYMENT_MODE_SHARES_SQL = f"""WITH {REPORT_CTES},
sums AS (
  SELECT user_id, year_month, sum(abs(amount)) AS total,
    {", ".join(f"coalesce(sum(abs(amount)) FILTER (WHERE lower(payment_mode) = '{m}'), 0) AS s_{c}" for m, c in PAYMENT_MODES)}
  FROM ledger WHERE type = 'Expense' AND user_id IS NOT NULL GROUP BY user_id, year_month
)
SELECT k.user_id, k.year_month,
  {", ".join(f"coalesce(CASE WHEN s.total = 0 THEN 0.0 ELSE CAST(round(CAST(s.s_{c} AS DECIMAL(38,12)) * 100 / s.total, 2) AS DOUBLE) END, 0.0) AS {c}" for _, c in PAYMENT_MODES)}
FROM report_keys k LEFT JOIN sums s USING (user_id, year_month)"""

USER_PROFILE_SQL = f"""WITH {REPORT_CTES},
firsts AS (
  SELECT user_id, year_month, arg_min({{'age': age, 'occupation': occupation, 'monthly_income': monthly_income}},
    (date, txn_id)) AS p
  FROM ledger WHERE user_id IS NOT NULL GROUP BY user_id, year_month
)
SELECT k.user_id, k.year_month, f.p.age AS age, f.p.occupation AS occupation, f.p.monthly_income AS monthly_income
FROM report_keys k LEFT JOIN firsts f USING (user_id, year_month)"""

PERIOD_BOUNDS_SQL = """
WITH months AS (SELECT DISTINCT year_month FROM signal_exports WHERE year_month IS NOT NULL),
parsed AS (
  SELECT year_month,
    CASE WHEN regexp_full_match(year_month, '[0-9]{4}-[0-9]{2}')
           THEN CAST(try_strptime(year_month || '-01', '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(year_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN date_trunc('month', CAST(try_strptime(year_month, '%Y-%m-%d') AS DATE)) END AS start_date
  FROM months
)
SELECT year_month, strftime(start_date, '%Y-%m') AS label, CAST(start_date AS DATE) AS start_date,
  CAST(last_day(start_date) AS DATE) AS end_date
FROM parsed"""

FINANCIAL_HEALTH_SQL = f"""WITH {REPORT_CTES},
h AS (
  SELECT user_id, year_month,
    CAST(total_income AS DOUBLE) - CAST(total_spending AS DOUBLE) AS savings,
    100.0 * savings_rate AS savings_rate_pct,
    CASE WHEN total_income > 0 THEN 100.0 * CAST(total_spending AS DOUBLE) / CAST(total_income AS DOUBLE) END
      AS expense_to_income_pct,
    CASE WHEN total_income > 0 THEN 100.0 * CAST(recurring_expense_total AS DOUBLE) / CAST(total_income AS DOUBLE) END
      AS recurring_as_income_pct,
    CASE WHEN total_spending > 0
         THEN 100.0 * CAST(recurring_expense_total AS DOUBLE) / CAST(total_spending AS DOUBLE) END
      AS recurring_as_expense_pct,
    CASE WHEN 100.0 * savings_rate < 10 OR rb_low_or_negative_savings THEN 'high'
         WHEN 100.0 * savings_rate < 25 THEN 'medium' ELSE 'low' END AS base_level
  FROM signals
)
SELECT user_id, year_month, savings, savings_rate_pct, expense_to_income_pct, recurring_as_income_pct,
  recurring_as_expense_pct,
  CASE WHEN coalesce(recurring_as_income_pct > 40, false) AND base_level = 'low' THEN 'medium'
       WHEN coalesce(recurring_as_income_pct > 40, false) AND base_level = 'medium' THEN 'high'
       ELSE base_level END AS risk_level,
  coalesce(savings_rate_pct > 70 OR coalesce(expense_to_income_pct < 20, false), false) AS unrealistic_savings_suspected
FROM h"""
