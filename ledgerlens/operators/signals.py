"""Signals per user and month: rule flags, z-scores and month-over-month comparisons.

Lags count rows, not calendar months: a user's previous row is the previous
month that has data, however far back.  Every window is partitioned by user
over the monthly table (one row per user-month), so all the signals share a
single shuffle and a single sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds
from ledgerlens.functions import ratio_or_null
from ledgerlens.operators.features import UM
from ledgerlens.operators.patterns import PATTERN_COLUMNS, PATTERN_CTES, by_month, user_month_patterns


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


RULE_FLAGS = (
    "rb_low_or_negative_savings",
    "rb_high_income_volatility",
    "rb_high_merchant_dependency",
    "rb_high_recurring_burden",
    "rb_weekend_heavy_pattern",
    "rb_extreme_payment_preference",
    "rb_has_spending_spike",
    "rb_has_category_overspend",
)


def rule_flags(patterns: DataFrame) -> DataFrame:
    """Eight warning flags read off the behaviour patterns; NULL input gives false."""
    return patterns.withColumns(
        {
            "rb_low_or_negative_savings": _flag(F.col("savings_level").isin("negative", "low")),
            "rb_high_income_volatility": _flag(F.col("income_volatility_level") == "high"),
            "rb_high_merchant_dependency": _flag(F.col("is_high_merchant_dependency")),
            "rb_high_recurring_burden": _flag(F.col("recurring_burden_level") == "high"),
            "rb_weekend_heavy_pattern": _flag(F.col("weekend_pattern") == "weekend_heavy"),
            "rb_extreme_payment_preference": _flag(
                F.col("payment_preference").isin("cash_heavy", "digital_heavy")
            ),
            "rb_has_spending_spike": _flag(F.col("has_spike")),
            "rb_has_category_overspend": _flag(F.col("overspend_category_count") > 0),
        }
    )


def _zscore(col: str) -> Column:
    w = Window.partitionBy("user_id")
    x = F.col(col).cast("double")
    std = F.stddev_samp(x).over(w)
    return F.try_divide(x - F.avg(x).over(w), F.when(std != 0, std))


def monthly_zscores(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """z-scores of spend, income and savings rate against the user's whole history."""
    return monthly.withColumns(
        {
            "stat_spend_zscore": _zscore("total_spending"),
            "stat_income_zscore": _zscore("total_income"),
            "stat_savings_zscore": _zscore("savings_rate"),
        }
    ).withColumns(
        {
            "stat_spend_unusually_high": _flag(F.col("stat_spend_zscore") > t.spend_z_high),
            "stat_spend_unusually_low": _flag(F.col("stat_spend_zscore") < t.spend_z_low),
            "stat_savings_unusually_low": _flag(F.col("stat_savings_zscore") < t.savings_z_low),
        }
    )


def month_over_month_change(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Spend and income against the previous recorded month, with change flags."""
    w = by_month()
    out = monthly
    for src, name in (("total_spending", "spending"), ("total_income", "income")):
        prev = f"comp_prev_{name}"
        pct = f"comp_{name}_change_pct"
        out = out.withColumn(prev, F.lag(src).over(w)).withColumn(
            pct, ratio_or_null(F.col(src) - F.col(prev), F.col(prev))
        )
        out = out.withColumns(
            {
                f"comp_{name}_increase": _flag(F.col(pct) > t.trend_change),
                f"comp_{name}_decrease": _flag(F.col(pct) < -t.trend_change),
            }
        )
    return out


def category_shift(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Count categories whose spend moved more than 20% against the previous row.

    ``monthly`` must carry ``category_spend_dict``.  Only categories present
    in both months with previous spend > 0 count.
    """
    prev = F.lag("category_spend_dict").over(by_month())
    limit = F.lit(Decimal(str(t.category_shift)))

    def moved(category: Column, spend: Column) -> Column:
        # Money as decimals, so that a move of exactly the limit doesn't count.
        before = F.try_element_at(F.col("_prev_dict"), category).cast("decimal(28,2)")
        return (before > 0) & (F.abs(spend.cast("decimal(28,2)") - before) > before * limit)

    shifted = F.map_filter(F.col("category_spend_dict"), moved)
    return (
        monthly.withColumn("_prev_dict", prev)
        .withColumn(
            "comp_category_shift_count",
            F.when(F.col("_prev_dict").isNull(), F.lit(0)).otherwise(F.size(shifted)).cast("bigint"),
        )
        .withColumn("comp_has_category_shift", F.col("comp_category_shift_count") > 0)
        .drop("_prev_dict")
    )


def cash_usage_change(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Change of the cash share against the previous row (a difference, not a ratio)."""
    ratio = F.coalesce("cash_vs_digital_ratio", F.lit(0.0))
    return (
        monthly.withColumn("_cash", ratio)
        .withColumn("comp_prev_cash_ratio", F.lag("_cash").over(by_month()))
        .withColumn("comp_cash_ratio_change", F.col("_cash") - F.col("comp_prev_cash_ratio"))
        .withColumns(
            {
                "comp_cash_usage_increase": _flag(F.col("comp_cash_ratio_change") > t.cash_change),
                "comp_cash_usage_decrease": _flag(F.col("comp_cash_ratio_change") < -t.cash_change),
            }
        )
        .drop("_cash")
    )


def weekend_spend_share(daily: DataFrame) -> DataFrame:
    """Per user-month, weekend spend over all spend of the active days (NULL without spend)."""
    spend = F.col("daily_total_spending")
    weekend = F.col("daily_weekend_tx_count") > 0
    return daily.groupBy(*UM).agg(
        ratio_or_null(F.sum(F.when(weekend, spend).otherwise(F.lit(0))), F.sum(spend)).alias(
            "comp_weekend_share"
        )
    )


def weekend_shift(monthly: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Weekend share of spend and whether it moved more than 0.1 since the previous row.

    ``monthly`` must carry ``comp_weekend_share``.
    """
    return monthly.withColumn("comp_prev_weekend_share", F.lag("comp_weekend_share").over(by_month())).withColumn(
        "comp_weekend_shift",
        _flag(F.abs(F.col("comp_weekend_share") - F.col("comp_prev_weekend_share")) > t.weekend_shift),
    )


def trend_strength(monthly: DataFrame, n: int = 3) -> DataFrame:
    """Mean spend of this and the two previous rows, and how far this month lies from it."""
    w = by_month().rowsBetween(-(n - 1), 0)
    spend = F.col("total_spending").cast("double")
    mean = F.when(F.count(F.lit(1)).over(w) >= n, F.avg(spend).over(w))
    return monthly.withColumn("comp_trend_3mo", mean).withColumn(
        "comp_trend_strength", ratio_or_null(spend - F.col("comp_trend_3mo"), F.col("comp_trend_3mo"))
    )


STAT_COLUMNS = (
    "stat_spend_zscore",
    "stat_income_zscore",
    "stat_savings_zscore",
    "stat_spend_unusually_high",
    "stat_spend_unusually_low",
    "stat_savings_unusually_low",
    "stat_spike_intensity",
)
COMP_COLUMNS = (
    "comp_prev_spending",
    "comp_spending_change_pct",
    "comp_spending_increase",
    "comp_spending_decrease",
    "comp_prev_income",
    "comp_income_change_pct",
    "comp_income_increase",
    "comp_income_decrease",
    "comp_category_shift_count",
    "comp_has_category_shift",
    "comp_prev_cash_ratio",
    "comp_cash_ratio_change",
    "comp_cash_usage_increase",
    "comp_cash_usage_decrease",
    "comp_weekend_share",
    "comp_prev_weekend_share",
    "comp_weekend_shift",
    "comp_trend_3mo",
    "comp_trend_strength",
)
SIGNAL_COLUMNS = PATTERN_COLUMNS + RULE_FLAGS + STAT_COLUMNS + COMP_COLUMNS

# Numeric (non-boolean) columns of the signal table, in table order.
NUMERIC_SIGNAL_COLUMNS = (
    "total_spending",
    "total_income",
    "savings_rate",
    "monthly_avg_transaction_amount",
    "income_3m_cv",
    "merchant_concentration",
    "recurring_expense_total",
    "recurring_to_spend_ratio",
    "cash_vs_digital_ratio",
    "avg_daily_spend",
    "avg_weekend_fraction",
    "mean_daily_spend",
    "std_daily_spend",
    "spike_threshold",
    "spike_count",
    "max_spike_spend",
    "overspend_category_count",
    "top_overspend_share_change",
    "prev_total_spending",
    "spend_change_pct",
    "stat_spend_zscore",
    "stat_income_zscore",
    "stat_savings_zscore",
    "stat_spike_intensity",
    "comp_prev_spending",
    "comp_spending_change_pct",
    "comp_prev_income",
    "comp_income_change_pct",
    "comp_category_shift_count",
    "comp_prev_cash_ratio",
    "comp_cash_ratio_change",
    "comp_weekend_share",
    "comp_prev_weekend_share",
    "comp_trend_3mo",
    "comp_trend_strength",
)


def user_month_signals(
    monthly: DataFrame, daily: DataFrame, shares: DataFrame, t: Thresholds = DEFAULTS
) -> DataFrame:
    """The signal table: patterns plus rule flags, z-scores and comparisons, per user-month."""
    patterns = user_month_patterns(monthly, daily, shares, t, keep=("stat_spike_intensity",))
    base = patterns.join(weekend_spend_share(daily), UM, "left")
    out = rule_flags(base)
    out = monthly_zscores(out, t)
    out = month_over_month_change(out, t)
    out = category_shift(out, t)
    out = cash_usage_change(out, t)
    out = weekend_shift(out, t)
    out = trend_strength(out)
    return out.select(*SIGNAL_COLUMNS)


# --- The same results in plain SQL (DuckDB) --------------------------------

SIGNAL_CTES = PATTERN_CTES + """,
weekend_share AS (
  SELECT user_id, year_month,
    CASE WHEN sum(daily_total_spending) = 0 THEN NULL
         ELSE CAST(sum(daily_total_spending) FILTER (WHERE daily_weekend_tx_count > 0) AS DOUBLE)
              / CAST(sum(daily_total_spending) AS DOUBLE) END AS ws_raw,
    sum(daily_total_spending) AS all_spend
  FROM daily GROUP BY user_id, year_month
),
sig_base AS (
  SELECT p.*,
    CASE WHEN w.all_spend IS NULL OR w.all_spend = 0 THEN NULL ELSE coalesce(w.ws_raw, 0.0) END AS comp_weekend_share,
    lag(total_spending) OVER u AS comp_prev_spending,
    lag(total_income) OVER u AS comp_prev_income,
    lag(category_spend_dict) OVER u AS prev_dict,
    lag(cash_vs_digital_ratio) OVER u AS comp_prev_cash_ratio,
    CASE WHEN count(*) OVER u3 >= 3 THEN avg(CAST(total_spending AS DOUBLE)) OVER u3 END AS comp_trend_3mo,
    (CAST(total_spending AS DOUBLE) - avg(CAST(total_spending AS DOUBLE)) OVER a)
      / nullif(stddev_samp(CAST(total_spending AS DOUBLE)) OVER a, 0) AS stat_spend_zscore,
    (CAST(total_income AS DOUBLE) - avg(CAST(total_income AS DOUBLE)) OVER a)
      / nullif(stddev_samp(CAST(total_income AS DOUBLE)) OVER a, 0) AS stat_income_zscore,
    (savings_rate - avg(savings_rate) OVER a) / nullif(stddev_samp(savings_rate) OVER a, 0) AS stat_savings_zscore
  FROM patterns p LEFT JOIN weekend_share w USING (user_id, year_month)
  WINDOW u AS (PARTITION BY user_id ORDER BY year_month),
         u3 AS (PARTITION BY user_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY user_id)
),
sig_pct AS (
  SELECT *,
    CASE WHEN comp_prev_spending IS NULL OR comp_prev_spending = 0 THEN NULL
         ELSE CAST(total_spending - comp_prev_spending AS DOUBLE) / CAST(comp_prev_spending AS DOUBLE)
    END AS comp_spending_change_pct,
    CASE WHEN comp_prev_income IS NULL OR comp_prev_income = 0 THEN NULL
         ELSE CAST(total_income - comp_prev_income AS DOUBLE) / CAST(comp_prev_income AS DOUBLE)
    END AS comp_income_change_pct,
    CASE WHEN prev_dict IS NULL THEN 0 ELSE (
      SELECT count(*) FROM (SELECT unnest(map_keys(category_spend_dict)) AS k, unnest(map_values(category_spend_dict)) AS v)
      WHERE prev_dict[k] > 0
        AND abs(CAST(v AS DECIMAL(18,2)) - CAST(prev_dict[k] AS DECIMAL(18,2))) * 5 > CAST(prev_dict[k] AS DECIMAL(18,2))) END AS comp_category_shift_count,
    cash_vs_digital_ratio - comp_prev_cash_ratio AS comp_cash_ratio_change,
    lag(comp_weekend_share) OVER (PARTITION BY user_id ORDER BY year_month) AS comp_prev_weekend_share,
    CASE WHEN comp_trend_3mo IS NULL OR comp_trend_3mo = 0 THEN NULL
         ELSE (CAST(total_spending AS DOUBLE) - comp_trend_3mo) / comp_trend_3mo END AS comp_trend_strength
  FROM sig_base
),
signals AS (
  SELECT *,
    savings_level IN ('negative', 'low') AS rb_low_or_negative_savings,
    income_volatility_level = 'high' AS rb_high_income_volatility,
    is_high_merchant_dependency AS rb_high_merchant_dependency,
    recurring_burden_level = 'high' AS rb_high_recurring_burden,
    weekend_pattern = 'weekend_heavy' AS rb_weekend_heavy_pattern,
    payment_preference IN ('cash_heavy', 'digital_heavy') AS rb_extreme_payment_preference,
    has_spike AS rb_has_spending_spike,
    overspend_category_count > 0 AS rb_has_category_overspend,
    coalesce(stat_spend_zscore > 2, false) AS stat_spend_unusually_high,
    coalesce(stat_spend_zscore < -2, false) AS stat_spend_unusually_low,
    coalesce(stat_savings_zscore < -1, false) AS stat_savings_unusually_low,
    coalesce(comp_spending_change_pct > 0.1, false) AS comp_spending_increase,
    coalesce(comp_spending_change_pct < -0.1, false) AS comp_spending_decrease,
    coalesce(comp_income_change_pct > 0.1, false) AS comp_income_increase,
    coalesce(comp_income_change_pct < -0.1, false) AS comp_income_decrease,
    comp_category_shift_count > 0 AS comp_has_category_shift,
    coalesce(comp_cash_ratio_change > 0.1, false) AS comp_cash_usage_increase,
    coalesce(comp_cash_ratio_change < -0.1, false) AS comp_cash_usage_decrease,
    coalesce(abs(comp_weekend_share - comp_prev_weekend_share) > 0.1, false) AS comp_weekend_shift
  FROM sig_pct
)"""

RULE_FLAGS_SQL = f"WITH {SIGNAL_CTES}\nSELECT user_id, year_month, {', '.join(RULE_FLAGS)} FROM signals"
MONTHLY_ZSCORES_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month, stat_spend_zscore, stat_income_zscore, stat_savings_zscore,
  stat_spend_unusually_high, stat_spend_unusually_low, stat_savings_unusually_low FROM signals"""
MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month, comp_prev_spending, comp_spending_change_pct, comp_spending_increase,
  comp_spending_decrease, comp_prev_income, comp_income_change_pct, comp_income_increase, comp_income_decrease
FROM signals"""
CATEGORY_SHIFT_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month, category_spend_dict, comp_category_shift_count, comp_has_category_shift FROM signals"""
CASH_USAGE_CHANGE_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month, comp_prev_cash_ratio, comp_cash_ratio_change, comp_cash_usage_increase,
  comp_cash_usage_decrease FROM signals"""
WEEKEND_SHIFT_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month, comp_weekend_share, comp_prev_weekend_share, comp_weekend_shift FROM signals"""
TREND_STRENGTH_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month, comp_trend_3mo, comp_trend_strength FROM signals"""
USER_MONTH_SIGNALS_SQL = f"WITH {SIGNAL_CTES}\nSELECT {', '.join(SIGNAL_COLUMNS)} FROM signals"
