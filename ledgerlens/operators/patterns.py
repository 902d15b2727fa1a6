"""Behaviour patterns per user and month.

Each pattern is a label or measure read off the monthly and daily features.
Windows run over per-month or per-day tables (one row per user-month or
user-day), so even a user with a very large share of transactions contributes
only a few hundred rows to any window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds
from ledgerlens.functions import div_or
from ledgerlens.operators.features import FEATURE_CTES, MONEY, UM



def by_month() -> Window:
    """A user's monthly rows in month order (rows, not calendar months)."""
    return Window.partitionBy("user_id").orderBy("year_month")


def _sum_array(c: Column) -> Column:
    return F.aggregate(c, F.lit(0).cast("decimal(38,2)"), lambda acc, x: (acc + x).cast("decimal(38,2)"))


def merchant_dependency(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Share of spend at the top merchants, and a flag above 0.6."""
    spend = F.col("total_spending")
    top = _sum_array(F.coalesce("top_merchants_spend", F.array().cast(f"array<{MONEY}>")))
    conc = F.when(spend != 0, div_or(top, spend)).otherwise(F.lit(0.0))
    return monthly.withColumn("merchant_concentration", conc).withColumn(
        "is_high_merchant_dependency", F.col("merchant_concentration") > t.merchant_dependency
    )


def burden_level(ratio: Column, t: Thresholds = DEFAULTS) -> Column:
    return (
        F.when(ratio.isNull(), "unknown")
        .when(ratio <= t.recurring_low, "low")
        .when(ratio <= t.recurring_medium, "medium")
        .otherwise("high")
    )


def recurring_burden(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Recurring spend over all spend, with a right-closed burden level."""
    if "recurring_expense_total" not in monthly.columns:
        return monthly.withColumns(
            {"recurring_to_spend_ratio": F.lit(0.0), "recurring_burden_level": F.lit("unknown")}
        )
    rec = F.coalesce("recurring_expense_total", F.lit(0).cast(MONEY))
    return (
        monthly.withColumn("recurring_expense_total", rec)
        .withColumn("recurring_to_spend_ratio", div_or(rec, F.col("total_spending")))
        .withColumn("recurring_burden_level", burden_level(F.col("recurring_to_spend_ratio"), t))
    )


def payment_preference_label(ratio: Column, t: Thresholds = DEFAULTS) -> Column:
    return (
        F.when(ratio.isNull(), "unknown")
        .when(ratio > t.cash_heavy, "cash_heavy")
        .when(ratio < t.digital_heavy, "digital_heavy")
        .otherwise("mixed")
    )


def payment_preference(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """cash_heavy above 0.6, digital_heavy below 0.2, else mixed; no spend counts as 0."""
    ratio = F.coalesce("cash_vs_digital_ratio", F.lit(0.0))
    return monthly.withColumn("cash_vs_digital_ratio", ratio).withColumn(
        "payment_preference", payment_preference_label(F.col("cash_vs_digital_ratio"), t)
    )


def weekend_pattern(daily: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per user-month: mean daily spend, share of active days on weekends, and a label."""
    frac = F.col("avg_weekend_fraction")
    return (
        daily.groupBy(*UM)
        .agg(
            F.avg(F.col("daily_total_spending").cast("double")).alias("avg_daily_spend"),
            F.avg(F.col("daily_weekend_fraction")).alias("avg_weekend_fraction"),
        )
        .withColumn(
            "weekend_pattern",
            F.when(frac > t.weekend_heavy, "weekend_heavy")
            .when(frac < t.weekday_heavy, "weekday_heavy")
            .otherwise("balanced"),
        )
    )


def daily_spikes(daily: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Days whose spend exceeds mean + k * population std of the month's active days.

    The comparison is exact: with n days, S = sum and Q = sum of squares (in
    cents, as decimals), a day x is a spike when d = n*x - S > 0 and
    d^2 > k^2 * (n*Q - S^2).  When the spread is 0 no day can exceed twice the
    mean, so the exact test and the documented fallback threshold agree.
    """
    w = Window.partitionBy(*UM)
    x = F.col("daily_total_spending")
    cents = (x * 100).cast("decimal(38,0)")
    k = t.spike_k
    per_day = (
        daily.select(*UM, x.alias("x"), cents.alias("c"))
        .withColumns(
            {
                "n": F.count(F.lit(1)).over(w).cast("decimal(38,0)"),
                "s": F.sum("c").over(w),
                "q": F.sum(F.col("c") * F.col("c")).over(w),
                "mean": F.avg(F.col("x").cast("double")).over(w),
                "std": F.stddev_pop(F.col("x").cast("double")).over(w),
            }
        )
        .withColumn("d", F.col("n") * F.col("c") - F.col("s"))
        .withColumn(
            "is_spike",
            (F.col("d") > 0)
            & (F.col("d") * F.col("d") > F.lit(k * k) * (F.col("n") * F.col("q") - F.col("s") * F.col("s"))),
        )
    )
    mean = F.first("mean")
    std = F.first("std")
    out = per_day.groupBy(*UM).agg(
        mean.alias("mean_daily_spend"),
        std.alias("std_daily_spend"),
        F.count_if("is_spike").alias("spike_count"),
        F.coalesce(F.max(F.when(F.col("is_spike"), F.col("x").cast("double"))), F.lit(0.0)).alias(
            "max_spike_spend"
        ),
    )
    out = out.withColumns(
        {
            "spike_threshold": F.when(
                F.col("std_daily_spend") == 0, F.lit(float(k)) * F.col("mean_daily_spend")
            ).otherwise(F.col("mean_daily_spend") + F.lit(float(k)) * F.col("std_daily_spend")),
            "has_spike": F.col("spike_count") > 0,
        }
    ).withColumn(
        "stat_spike_intensity",
        F.when(F.col("has_spike"), div_or(F.col("max_spike_spend"), F.col("mean_daily_spend"))).otherwise(
            F.lit(0.0)
        ),
    )
    return out.select(
        *UM,
        "mean_daily_spend",
        "std_daily_spend",
        "spike_threshold",
        "spike_count",
        "max_spike_spend",
        "has_spike",
        "stat_spike_intensity",
    )


def category_overspend(shares: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Categories whose share rose more than ``points`` since their previous month with spend."""
    by_cat = Window.partitionBy("user_id", "category").orderBy("year_month")
    change = F.col("category_spend_share_pct") - F.lag("category_spend_share_pct").over(by_cat)
    counted = F.col("change") > t.overspend_points
    best = F.min(F.when(counted, F.struct((-F.col("change")).alias("neg"), F.col("category").alias("cat"))))
    return (
        shares.withColumn("change", change)
        .groupBy(*UM)
        .agg(F.count_if(counted).alias("overspend_category_count"), best.alias("_best"))
        .select(
            *UM,
            "overspend_category_count",
            F.col("_best.cat").alias("top_overspend_category"),
            F.coalesce(-F.col("_best.neg"), F.lit(0.0)).alias("top_overspend_share_change"),
        )
    )


def trend_label(change: Column, t: Thresholds = DEFAULTS) -> Column:
    return (
        F.when(change == 0, "no_prev_data")
        .when(change > t.trend_change, "increase")
        .when(change < -t.trend_change, "decrease")
        .otherwise("stable")
    )


def spending_trend(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Change in spend against the user's previous recorded month, with a label."""
    prev = F.coalesce(F.lag("total_spending").over(by_month()), F.lit(0).cast(MONEY))
    return (
        monthly.withColumn("prev_total_spending", prev)
        .withColumn(
            "spend_change_pct",
            div_or(F.col("total_spending") - F.col("prev_total_spending"), F.col("prev_total_spending")),
        )
        .withColumn("spending_trend", trend_label(F.col("spend_change_pct"), t))
    )


def category_spend_dict(shares: DataFrame) -> DataFrame:
    """Per user-month, a map of category to its spend."""
    return shares.groupBy(*UM).agg(
        F.map_from_entries(
            F.collect_list(F.struct("category", F.col("total_spend").cast("double")))
        ).alias("category_spend_dict")
    )


PATTERN_COLUMNS = (
    "user_id",
    "year_month",
    "total_spending",
    "total_income",
    "savings_rate",
    "savings_level",
    "monthly_avg_transaction_amount",
    "income_3m_cv",
    "income_volatility_level",
    "top_merchants",
    "top_merchants_spend",
    "merchant_concentration",
    "is_high_merchant_dependency",
    "recurring_expense_total",
    "recurring_to_spend_ratio",
    "recurring_burden_level",
    "cash_vs_digital_ratio",
    "payment_preference",
    "avg_daily_spend",
    "avg_weekend_fraction",
    "weekend_pattern",
    "mean_daily_spend",
    "std_daily_spend",
    "spike_threshold",
    "spike_count",
    "max_spike_spend",
    "has_spike",
    "overspend_category_count",
    "top_overspend_category",
    "top_overspend_share_change",
    "prev_total_spending",
    "spend_change_pct",
    "spending_trend",
    "category_spend_dict",
)


def user_month_patterns(
    monthly: DataFrame,
    daily: DataFrame,
    shares: DataFrame,
    t: Thresholds = DEFAULTS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The behaviour-pattern table: one row per monthly-features row.

    ``keep`` names extra columns to carry through (used by the signal stage,
    which needs the spike intensity and the weekend spend share).
    """
    base = spending_trend(payment_preference(recurring_burden(merchant_dependency(monthly, t), t), t), t)
    weekend = weekend_pattern(daily, t)
    spikes = daily_spikes(daily, t)
    overspend = category_overspend(shares, t)
    cats = category_spend_dict(shares)
    joined = (
        base.join(weekend, UM, "left")
        .join(spikes.drop("stat_spike_intensity") if "stat_spike_intensity" not in keep else spikes, UM, "left")
        .join(overspend, UM, "left")
        .join(cats, UM, "left")
    )
    zero = F.lit(0.0)
    filled = joined.withColumns(
        {
            "avg_daily_spend": F.coalesce("avg_daily_spend", zero),
            "avg_weekend_fraction": F.coalesce("avg_weekend_fraction", zero),
            "weekend_pattern": F.coalesce("weekend_pattern", F.lit("unknown")),
            "mean_daily_spend": F.coalesce("mean_daily_spend", zero),
            "std_daily_spend": F.coalesce("std_daily_spend", zero),
            "spike_threshold": F.coalesce("spike_threshold", zero),
            "spike_count": F.coalesce("spike_count", F.lit(0).cast("bigint")),
            "max_spike_spend": F.coalesce("max_spike_spend", zero),
            "has_spike": F.coalesce("has_spike", F.lit(False)),
            "overspend_category_count": F.coalesce("overspend_category_count", F.lit(0).cast("bigint")),
            "top_overspend_share_change": F.coalesce("top_overspend_share_change", zero),
            "category_spend_dict": F.coalesce(
                "category_spend_dict", F.create_map().cast("map<string,double>")
            ),
            "savings_level": F.coalesce("savings_level", F.lit("unknown")),
            "income_volatility_level": F.coalesce("income_volatility_level", F.lit("unknown")),
        }
    )
    if "stat_spike_intensity" in keep:
        filled = filled.withColumn("stat_spike_intensity", F.coalesce("stat_spike_intensity", zero))
    return filled.select(*PATTERN_COLUMNS, *keep)


# --- The same results in plain SQL (DuckDB) --------------------------------

PATTERN_CTES = FEATURE_CTES + """,
dependency AS (
  SELECT user_id, year_month,
    CASE WHEN total_spending = 0 THEN 0.0
         ELSE CAST(coalesce(list_sum(top_merchants_spend), 0) AS DOUBLE) / CAST(total_spending AS DOUBLE)
    END AS merchant_concentration
  FROM monthly_features
),
burden AS (
  SELECT user_id, year_month, recurring_expense_total,
    CASE WHEN total_spending = 0 THEN 0.0
         ELSE CAST(recurring_expense_total AS DOUBLE) / CAST(total_spending AS DOUBLE) END AS recurring_to_spend_ratio
  FROM monthly_features
),
preference AS (
  SELECT user_id, year_month, cash_vs_digital_ratio,
    CASE WHEN cash_vs_digital_ratio > 0.6 THEN 'cash_heavy' WHEN cash_vs_digital_ratio < 0.2 THEN 'digital_heavy'
         ELSE 'mixed' END AS payment_preference
  FROM monthly_features
),
weekend AS (
  SELECT user_id, year_month, avg(CAST(daily_total_spending AS DOUBLE)) AS avg_daily_spend,
    avg(daily_weekend_fraction) AS avg_weekend_fraction
  FROM daily GROUP BY user_id, year_month
),
day_stats AS (
  SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q,
    avg(CAST(x AS DOUBLE)) OVER w AS mean, stddev_pop(CAST(x AS DOUBLE)) OVER w AS std
  FROM (SELECT user_id, year_month, CAST(daily_total_spending AS DECIMAL(38,2)) AS x FROM daily)
  WINDOW w AS (PARTITION BY user_id, year_month)
),
spikes AS (
  SELECT user_id, year_month, any_value(mean) AS mean_daily_spend, any_value(std) AS std_daily_spend,
    CASE WHEN any_value(std) = 0 THEN 2 * any_value(mean) ELSE any_value(mean) + 2 * any_value(std) END
      AS spike_threshold,
    count(*) FILTER (WHERE spike) AS spike_count,
    coalesce(max(CAST(x AS DOUBLE)) FILTER (WHERE spike), 0.0) AS max_spike_spend
  FROM (SELECT *, (n * x - s) > 0 AND (n * x - s) * (n * x - s) > 4 * (n * q - s * s) AS spike FROM day_stats)
  GROUP BY user_id, year_month
),
overspend AS (
  SELECT user_id, year_month,
    count(*) FILTER (WHERE change > 10) AS overspend_category_count,
    arg_min(category, (-change, category)) FILTER (WHERE change > 10) AS top_overspend_category,
    coalesce(max(change) FILTER (WHERE change > 10), 0.0) AS top_overspend_share_change
  FROM (
    SELECT *, category_spend_share_pct - lag(category_spend_share_pct) OVER (
      PARTITION BY user_id, category ORDER BY year_month) AS change
    FROM category_share)
  GROUP BY user_id, year_month
),
trend AS (
  SELECT user_id, year_month, prev_total_spending,
    CASE WHEN prev_total_spending = 0 THEN 0.0
         ELSE CAST(total_spending - prev_total_spending AS DOUBLE) / CAST(prev_total_spending AS DOUBLE)
    END AS spend_change_pct
  FROM (SELECT *, coalesce(lag(total_spending) OVER (PARTITION BY user_id ORDER BY year_month), 0)
          AS prev_total_spending FROM monthly)
),
cat_dict AS (
  SELECT user_id, year_month, map_from_entries(list((category, CAST(total_spend AS DOUBLE)))) AS category_spend_dict
  FROM category_share GROUP BY user_id, year_month
),
patterns AS (
  SELECT f.user_id, f.year_month, f.total_spending, f.total_income, f.savings_rate, f.savings_level,
    f.monthly_avg_transaction_amount, f.income_3m_cv, f.income_volatility_level, f.top_merchants,
    f.top_merchants_spend, d.merchant_concentration, d.merchant_concentration > 0.6 AS is_high_merchant_dependency,
    b.recurring_expense_total, b.recurring_to_spend_ratio,
    CASE WHEN b.recurring_to_spend_ratio <= 0.1 THEN 'low' WHEN b.recurring_to_spend_ratio <= 0.3 THEN 'medium'
         ELSE 'high' END AS recurring_burden_level,
    p.cash_vs_digital_ratio, p.payment_preference,
    coalesce(w.avg_daily_spend, 0.0) AS avg_daily_spend,
    coalesce(w.avg_weekend_fraction, 0.0) AS avg_weekend_fraction,
    CASE WHEN w.avg_weekend_fraction IS NULL THEN 'unknown' WHEN w.avg_weekend_fraction > 0.6 THEN 'weekend_heavy'
         WHEN w.avg_weekend_fraction < 0.4 THEN 'weekday_heavy' ELSE 'balanced' END AS weekend_pattern,
    coalesce(s.mean_daily_spend, 0.0) AS mean_daily_spend,
    coalesce(s.std_daily_spend, 0.0) AS std_daily_spend,
    coalesce(s.spike_threshold, 0.0) AS spike_threshold,
    coalesce(s.spike_count, 0) AS spike_count,
    coalesce(s.max_spike_spend, 0.0) AS max_spike_spend,
    coalesce(s.spike_count, 0) > 0 AS has_spike,
    CASE WHEN coalesce(s.spike_count, 0) > 0 AND s.mean_daily_spend <> 0
         THEN s.max_spike_spend / s.mean_daily_spend ELSE 0.0 END AS stat_spike_intensity,
    coalesce(o.overspend_category_count, 0) AS overspend_category_count,
    o.top_overspend_category,
    coalesce(o.top_overspend_share_change, 0.0) AS top_overspend_share_change,
    t.prev_total_spending, t.spend_change_pct,
    CASE WHEN t.spend_change_pct = 0 THEN 'no_prev_data' WHEN t.spend_change_pct > 0.1 THEN 'increase'
         WHEN t.spend_change_pct < -0.1 THEN 'decrease' ELSE 'stable' END AS spending_trend,
    coalesce(c.category_spend_dict, MAP {}) AS category_spend_dict
  FROM monthly_features f
  JOIN dependency d USING (user_id, year_month)
  JOIN burden b USING (user_id, year_month)
  JOIN preference p USING (user_id, year_month)
  JOIN trend t USING (user_id, year_month)
  LEFT JOIN weekend w USING (user_id, year_month)
  LEFT JOIN spikes s USING (user_id, year_month)
  LEFT JOIN overspend o USING (user_id, year_month)
  LEFT JOIN cat_dict c USING (user_id, year_month)
)"""

MERCHANT_DEPENDENCY_SQL = f"""WITH {PATTERN_CTES}
SELECT user_id, year_month, merchant_concentration, is_high_merchant_dependency FROM patterns"""
RECURRING_BURDEN_SQL = f"""WITH {PATTERN_CTES}
SELECT user_id, year_month, recurring_expense_total, recurring_to_spend_ratio, recurring_burden_level FROM patterns"""
PAYMENT_PREFERENCE_SQL = f"""WITH {PATTERN_CTES}
SELECT user_id, year_month, cash_vs_digital_ratio, payment_preference FROM patterns"""
WEEKEND_PATTERN_SQL = f"""WITH {PATTERN_CTES}
SELECT user_id, year_month, avg_daily_spend, avg_weekend_fraction,
  CASE WHEN avg_weekend_fraction > 0.6 THEN 'weekend_heavy' WHEN avg_weekend_fraction < 0.4 THEN 'weekday_heavy'
       ELSE 'balanced' END AS weekend_pattern
FROM weekend"""
DAILY_SPIKES_SQL = f"""WITH {PATTERN_CTES}
SELECT user_id, year_month, mean_daily_spend, std_daily_spend, spike_threshold, spike_count, max_spike_spend,
  spike_count > 0 AS has_spike,
  CASE WHEN spike_count > 0 AND mean_daily_spend <> 0 THEN max_spike_spend / mean_daily_spend ELSE 0.0 END
    AS stat_spike_intensity
FROM spikes"""
CATEGORY_OVERSPEND_SQL = f"WITH {PATTERN_CTES}\nSELECT * FROM overspend"
SPENDING_TREND_SQL = f"""WITH {PATTERN_CTES}
SELECT user_id, year_month, prev_total_spending, spend_change_pct, spending_trend FROM patterns"""
USER_MONTH_PATTERNS_SQL = f"WITH {PATTERN_CTES}\nSELECT * EXCLUDE (stat_spike_intensity) FROM patterns"
