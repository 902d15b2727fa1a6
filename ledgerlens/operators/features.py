"""Daily and monthly features of the cleaned ledger.

Spend is ``|amount|`` of rows with ``amount < 0`` and income the sum of
``amount > 0``.  Sums stay ``DECIMAL(28,2)``; ratios are doubles computed from
the decimal sums, never NaN.

Scale: every monthly feature is built from two pre-aggregated tables -- one
row per (user, month) and one per (user, month, merchant) -- so the ledger is
scanned and shuffled once per grain with map-side partial aggregation, and
the windows that follow (top merchants, recurring merchants, volatility) run
over those small tables, never over raw transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds
from ledgerlens.functions import div_or, utc_day
from ledgerlens.operators.cleaning import LEDGER_CTES

MONEY = "decimal(28,2)"
UM = ["user_id", "year_month"]


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _spend(amount: str = "amount") -> Column:
    a = F.col(amount)
    return F.when(a < 0, -a)


def _income(amount: str = "amount") -> Column:
    a = F.col(amount)
    return F.when(a > 0, a)


def savings_rate(income: Column, spend: Column) -> Column:
    """(income - spend) / income when income > 0, else 0."""
    return F.when(income > 0, div_or(income - spend, income)).otherwise(F.lit(0.0))


def savings_level(rate: Column, t: Thresholds = DEFAULTS) -> Column:
    """negative / low / medium / high; ``unknown`` for NULL."""
    return (
        F.when(rate.isNull(), "unknown")
        .when(rate < 0, "negative")
        .when(rate < t.savings_low, "low")
        .when(rate < t.savings_medium, "medium")
        .otherwise("high")
    )


def known_users(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("user_id").isNotNull())


def daily_features(ledger: DataFrame) -> DataFrame:
    """One row per (user, active date): counts, spend, income, mean size, weekend share."""
    n = F.count(F.lit(1))
    return (
        known_users(ledger)
        .groupBy("user_id", "date")
        .agg(
            F.first("year_month").alias("year_month"),
            n.alias("daily_transaction_count"),
            F.coalesce(F.sum(_spend()), _zero()).alias("daily_total_spending"),
            F.coalesce(F.sum(_income()), _zero()).alias("daily_total_income"),
            (F.sum(F.abs("amount")).cast("double") / n).alias("daily_average_transaction_amount"),
            F.count_if("is_weekend").alias("daily_weekend_tx_count"),
        )
        .withColumn(
            "daily_weekend_fraction",
            F.col("daily_weekend_tx_count").cast("double") / F.col("daily_transaction_count"),
        )
    )


def month_aggregates(ledger: DataFrame) -> DataFrame:
    """Every (user, month) sum the monthly features need, in one aggregation.

    Includes months holding only zero amounts (``nonzero_rows`` = 0); callers
    that follow the monthly-totals grain drop those.
    """
    a = F.col("amount")
    cash = F.lower(F.trim(F.col("payment_mode"))) == "cash"
    return (
        known_users(ledger)
        .groupBy(*UM)
        .agg(
            F.coalesce(F.sum(_spend()), _zero()).alias("total_spending"),
            F.coalesce(F.sum(_income()), _zero()).alias("total_income"),
            F.count_if(a != 0).alias("nonzero_rows"),
            F.count_if(a < 0).alias("spend_rows"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.abs(a)).alias("abs_total"),
            F.coalesce(F.sum(F.when(cash, _spend())), _zero()).alias("cash_spend"),
            F.coalesce(F.sum(F.when(~cash | cash.isNull(), _spend())), _zero()).alias("digital_spend"),
        )
    )


def monthly_totals_history(arrivals: DataFrame) -> DataFrame:
    """Each user-month's totals as they stood at the end of every month in which rows of it arrived.

    ``arrivals`` is the ledger with ``arrived_at``.  Rows after a user-month's
    first restate totals that may have been reported before.
    """
    amounts = known_users(arrivals).where(F.col("amount") != 0)
    changes = amounts.groupBy(*UM, F.date_format(utc_day(F.col("arrived_at")), "yyyy-MM").alias("as_of_month")).agg(
        F.coalesce(F.sum(_spend()), _zero()).cast("decimal(28,2)").alias("spending_change"),
        F.coalesce(F.sum(_income()), _zero()).cast("decimal(28,2)").alias("income_change"),
    )
    so_far = Window.partitionBy(*UM).orderBy("as_of_month")
    return changes.select(
        *UM,
        "as_of_month",
        F.sum("spending_change").over(so_far).cast("decimal(28,2)").alias("total_spending"),
        F.sum("income_change").over(so_far).cast("decimal(28,2)").alias("total_income"),
        "spending_change",
        "income_change",
        (F.row_number().over(so_far) > 1).alias("is_restatement"),
    )


def _totals_columns(agg: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    rate = savings_rate(F.col("total_income"), F.col("total_spending"))
    return agg.where(F.col("nonzero_rows") > 0).withColumns(
        {"savings_rate": rate, "savings_level": savings_level(rate, t)}
    )


def monthly_totals(ledger: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per (user, month) with a non-zero amount: spend, income, savings rate and level."""
    return _totals_columns(month_aggregates(ledger), t).select(
        *UM, "total_spending", "total_income", "savings_rate", "savings_level"
    )


def month_changes(arrivals: DataFrame, arrival: str) -> DataFrame:
    """What the rows of each ``arrival`` add to a user-month's spend, income and number of non-zero amounts."""
    return known_users(arrivals).groupBy(*UM, arrival).agg(
        F.coalesce(F.sum(_spend()), _zero()).alias("spending_change"),
        F.coalesce(F.sum(_income()), _zero()).alias("income_change"),
        F.count_if(F.col("amount") != 0).alias("nonzero_change"),
    )


def totals_of_changes(changes: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """:func:`monthly_totals` of all rows that :func:`month_changes` summed."""
    sums = changes.groupBy(*UM).agg(
        F.sum("spending_change").cast(MONEY).alias("total_spending"),
        F.sum("income_change").cast(MONEY).alias("total_income"),
        F.sum("nonzero_change").alias("nonzero_rows"),
    )
    return _totals_columns(sums, t).select(*UM, "total_spending", "total_income", "savings_rate", "savings_level")


def category_share(ledger: DataFrame) -> DataFrame:
    """Per (user, month, category) spend, the month's spend and the category's percent share."""
    per_cat = (
        known_users(ledger)
        .where(F.col("amount") < 0)
        .groupBy(*UM, "category")
        .agg(F.sum(-F.col("amount")).alias("total_spend"))
    )
    month = Window.partitionBy(*UM)
    return per_cat.withColumn("month_total_spend", F.sum("total_spend").over(month).cast(MONEY)).withColumn(
        "category_spend_share_pct",
        F.lit(100.0) * F.col("total_spend").cast("double") / F.col("month_total_spend").cast("double"),
    )


def global_top_merchants(ledger: DataFrame, k: int = DEFAULTS.global_top_k) -> DataFrame:
    """The ``k`` merchants with most spend over all rows, ties by name; ``rank`` 1..k."""
    top = (
        ledger.where(F.col("amount") < 0)
        .groupBy("merchant")
        .agg(F.sum(-F.col("amount")).alias("merchant_spend"))
        .orderBy(F.col("merchant_spend").desc(), F.col("merchant").asc())
        .limit(k)
    )
    # ``top`` holds at most k rows, so ranking it in one partition is free.
    rank = F.row_number().over(Window.orderBy(F.col("merchant_spend").desc(), F.col("merchant").asc()))
    return top.select(rank.cast("int").alias("rank"), "merchant", "merchant_spend")


def merchant_months(ledger: DataFrame) -> DataFrame:
    """One row per (user, month, merchant) with its spend and number of spend rows."""
    return (
        known_users(ledger)
        .groupBy(*UM, "merchant")
        .agg(
            F.coalesce(F.sum(_spend()), _zero()).alias("spend"),
            F.count_if(F.col("amount") < 0).alias("spend_rows"),
        )
    )


def _with_month_count(mm: DataFrame) -> DataFrame:
    return mm.withColumn("month_count", F.count(F.lit(1)).over(Window.partitionBy("user_id", "merchant")))


def recurring_merchants(ledger: DataFrame, min_months: int = DEFAULTS.recurring_min_months) -> DataFrame:
    """(user, merchant) pairs seen in at least ``min_months`` distinct months."""
    return (
        merchant_months(ledger)
        .groupBy("user_id", "merchant")
        .agg(F.count(F.lit(1)).alias("month_count"))
        .where(F.col("month_count") >= min_months)
    )


def recurring_spend_from(mm: DataFrame, min_months: int = DEFAULTS.recurring_min_months) -> DataFrame:
    return (
        _with_month_count(mm)
        .where((F.col("month_count") >= min_months) & (F.col("spend_rows") > 0))
        .groupBy(*UM)
        .agg(F.sum("spend").cast(MONEY).alias("recurring_expense_total"))
    )


def recurring_spend(ledger: DataFrame, min_months: int = DEFAULTS.recurring_min_months) -> DataFrame:
    """Per (user, month): spend at the user's recurring merchants (months with such spend)."""
    return recurring_spend_from(merchant_months(ledger), min_months)


def _cash_ratio_columns(agg: DataFrame) -> DataFrame:
    return agg.withColumn(
        "cash_vs_digital_ratio",
        div_or(F.col("cash_spend"), F.col("cash_spend") + F.col("digital_spend")),
    )


def cash_ratio(ledger: DataFrame) -> DataFrame:
    """Per (user, month) with spend: cash spend, other spend and the cash share."""
    return (
        _cash_ratio_columns(month_aggregates(ledger))
        .where(F.col("spend_rows") > 0)
        .select(*UM, "cash_spend", "digital_spend", "cash_vs_digital_ratio")
    )


def top_merchants_from(mm: DataFrame, k: int = DEFAULTS.top_merchants_k) -> DataFrame:
    order = [F.col("spend").desc(), F.col("merchant").asc()]
    ranked = (
        mm.where(F.col("spend_rows") > 0)
        .withColumn("rank", F.row_number().over(Window.partitionBy(*UM).orderBy(*order)))
        .where(F.col("rank") <= k)
    )
    lists = F.sort_array(F.collect_list(F.struct("rank", "merchant", "spend")))
    return (
        ranked.groupBy(*UM)
        .agg(lists.alias("_top"))
        .select(
            *UM,
            F.col("_top.merchant").alias("top_merchants"),
            F.col("_top.spend").alias("top_merchants_spend"),
        )
    )


def top_merchants(ledger: DataFrame, k: int = DEFAULTS.top_merchants_k) -> DataFrame:
    """Per (user, month): up to ``k`` merchants by spend (ties by name) as parallel lists."""
    return top_merchants_from(merchant_months(ledger), k)


def merchant_features(mm: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """:func:`recurring_spend_from` and :func:`top_merchants_from` side by side, from one pass over the merchants' months."""
    order = Window.partitionBy(*UM).orderBy(F.col("spend").desc(), F.col("merchant").asc())
    ranked = _with_month_count(mm).where(F.col("spend_rows") > 0).withColumn("rank", F.row_number().over(order))
    recurring = F.when(F.col("month_count") >= t.recurring_min_months, F.col("spend"))
    top = F.when(F.col("rank") <= t.top_merchants_k, F.struct("rank", "merchant", "spend"))
    return (
        ranked.groupBy(*UM)
        .agg(F.sum(recurring).cast(MONEY).alias("recurring_expense_total"), F.sort_array(F.collect_list(top)).alias("_top"))
        .select(
            *UM,
            "recurring_expense_total",
            F.col("_top.merchant").alias("top_merchants"),
            F.col("_top.spend").alias("top_merchants_spend"),
        )
    )


def volatility_level(cv: Column, t: Thresholds = DEFAULTS) -> Column:
    """Right-closed bins: cv <= 0.2 low, <= 0.5 medium, else high; NULL unknown."""
    return (
        F.when(cv.isNull(), "unknown")
        .when(cv <= t.volatility_low, "low")
        .when(cv <= t.volatility_medium, "medium")
        .otherwise("high")
    )


def income_volatility(monthly: DataFrame, n: int = 3, t: Thresholds = DEFAULTS) -> DataFrame:
    """Sample std and coefficient of variation of income over the last ``n`` rows per user."""
    w = Window.partitionBy("user_id").orderBy("year_month").rowsBetween(-(n - 1), 0)
    income = F.col("total_income").cast("double")
    std = F.coalesce(F.stddev_samp(income).over(w), F.lit(0.0))
    mean = F.avg(income).over(w)
    return (
        monthly.withColumn("income_3m_std", std)
        .withColumn("income_3m_cv", div_or(F.col("income_3m_std"), mean))
        .withColumn("income_volatility_level", volatility_level(F.col("income_3m_cv"), t))
    )


def monthly_features(ledger: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """The monthly feature table, one row per monthly-totals row."""
    months = _cash_ratio_columns(_totals_columns(month_aggregates(ledger), t)).withColumn(
        "monthly_avg_transaction_amount", F.col("abs_total").cast("double") / F.col("row_count")
    )
    joined = (
        months.join(merchant_features(merchant_months(ledger), t), UM, "left")
        .withColumns(
            {
                "recurring_expense_total": F.coalesce("recurring_expense_total", _zero()),
                "top_merchants": F.coalesce("top_merchants", F.array().cast("array<string>")),
                "top_merchants_spend": F.coalesce(
                    "top_merchants_spend", F.array().cast(f"array<{MONEY}>")
                ),
            }
        )
    )
    return income_volatility(joined, 3, t).select(
        *UM,
        "total_spending",
        "total_income",
        "savings_rate",
        "monthly_avg_transaction_amount",
        "recurring_expense_total",
        "cash_vs_digital_ratio",
        "top_merchants",
        "top_merchants_spend",
        "income_3m_std",
        "income_3m_cv",
        # carried for later stages
        "savings_level",
        "income_volatility_level",
    )


# --- The same results in plain SQL (DuckDB) --------------------------------
# Plain-SQL statements of the same features, appended to the cleaning CTEs.

FEATURE_CTES = LEDGER_CTES + """,
known AS (SELECT * FROM ledger WHERE user_id IS NOT NULL),
daily AS (
  SELECT user_id, date, any_value(year_month) AS year_month,
    count(*) AS daily_transaction_count,
    coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS daily_total_spending,
    coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS daily_total_income,
    CAST(sum(abs(amount)) AS DOUBLE) / count(*) AS daily_average_transaction_amount,
    count(*) FILTER (WHERE is_weekend) AS daily_weekend_tx_count,
    CAST(count(*) FILTER (WHERE is_weekend) AS DOUBLE) / count(*) AS daily_weekend_fraction
  FROM known GROUP BY user_id, date
),
monthly_totals AS (
  SELECT user_id, year_month,
    coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS total_spending,
    coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS total_income,
    CAST(sum(abs(amount)) AS DOUBLE) / count(*) AS monthly_avg_transaction_amount
  FROM known GROUP BY user_id, year_month
  HAVING count(*) FILTER (WHERE amount <> 0) > 0
),
monthly_rated AS (
  SELECT *,
    CASE WHEN total_income > 0 THEN CAST(total_income - total_spending AS DOUBLE) / CAST(total_income AS DOUBLE)
         ELSE 0.0 END AS savings_rate
  FROM monthly_totals
),
monthly AS (
  SELECT *, CASE WHEN savings_rate < 0 THEN 'negative' WHEN savings_rate < 0.2 THEN 'low'
                 WHEN savings_rate < 0.4 THEN 'medium' ELSE 'high' END AS savings_level
  FROM monthly_rated
),
category_share AS (
  SELECT *, sum(total_spend) OVER (PARTITION BY user_id, year_month) AS month_total_spend,
    100.0 * CAST(total_spend AS DOUBLE) / CAST(sum(total_spend) OVER (PARTITION BY user_id, year_month) AS DOUBLE)
      AS category_spend_share_pct
  FROM (SELECT user_id, year_month, category, sum(-amount) AS total_spend
        FROM known WHERE amount < 0 GROUP BY ALL)
),
recurring_pairs AS (
  SELECT user_id, merchant, count(DISTINCT year_month) AS month_count
  FROM known GROUP BY user_id, merchant HAVING count(DISTINCT year_month) >= 3
),
recurring_spend AS (
  SELECT k.user_id, k.year_month, sum(-k.amount) AS recurring_expense_total
  FROM known k SEMI JOIN recurring_pairs r ON k.user_id = r.user_id AND k.merchant = r.merchant
  WHERE k.amount < 0 GROUP BY k.user_id, k.year_month
),
cash_ratio AS (
  SELECT user_id, year_month,
    coalesce(sum(-amount) FILTER (WHERE lower(trim(payment_mode)) = 'cash'), 0) AS cash_spend,
    coalesce(sum(-amount) FILTER (WHERE lower(trim(payment_mode)) IS DISTINCT FROM 'cash'), 0) AS digital_spend,
    CAST(coalesce(sum(-amount) FILTER (WHERE lower(trim(payment_mode)) = 'cash'), 0) AS DOUBLE)
      / CAST(sum(-amount) AS DOUBLE) AS cash_vs_digital_ratio
  FROM known WHERE amount < 0 GROUP BY user_id, year_month
),
merchant_spend AS (
  SELECT user_id, year_month, merchant, sum(-amount) AS spend,
    row_number() OVER (PARTITION BY user_id, year_month ORDER BY sum(-amount) DESC, merchant ASC) AS rnk
  FROM known WHERE amount < 0 GROUP BY user_id, year_month, merchant
),
top_merchants AS (
  SELECT user_id, year_month,
    list(merchant ORDER BY rnk) AS top_merchants,
    list(spend ORDER BY rnk) AS top_merchants_spend
  FROM merchant_spend WHERE rnk <= 5 GROUP BY user_id, year_month
),
volatility AS (
  SELECT user_id, year_month, income_3m_std,
    CASE WHEN income_mean = 0 OR income_mean IS NULL THEN 0.0 ELSE income_3m_std / income_mean END AS income_3m_cv
  FROM (
    SELECT user_id, year_month,
      coalesce(stddev_samp(CAST(total_income AS DOUBLE)) OVER w, 0.0) AS income_3m_std,
      avg(CAST(total_income AS DOUBLE)) OVER w AS income_mean
    FROM monthly
    WINDOW w AS (PARTITION BY user_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
  )
),
monthly_features AS (
  SELECT m.user_id, m.year_month, m.total_spending, m.total_income, m.savings_rate, m.savings_level,
    m.monthly_avg_transaction_amount,
    coalesce(r.recurring_expense_total, 0) AS recurring_expense_total,
    coalesce(c.cash_vs_digital_ratio, 0.0) AS cash_vs_digital_ratio,
    coalesce(t.top_merchants, []) AS top_merchants,
    coalesce(t.top_merchants_spend, []) AS top_merchants_spend,
    v.income_3m_std, v.income_3m_cv,
    CASE WHEN v.income_3m_cv <= 0.2 THEN 'low' WHEN v.income_3m_cv <= 0.5 THEN 'medium' ELSE 'high' END
      AS income_volatility_level
  FROM monthly m
  LEFT JOIN recurring_spend r USING (user_id, year_month)
  LEFT JOIN cash_ratio c USING (user_id, year_month)
  LEFT JOIN top_merchants t USING (user_id, year_month)
  LEFT JOIN volatility v USING (user_id, year_month)
)"""

DAILY_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM daily"
MONTHLY_TOTALS_HISTORY_SQL = f"""WITH {LEDGER_CTES},
arrived AS (
  SELECT l.txn_id, l.user_id, l.year_month, l.amount, strftime(min(r.recorded_at), '%Y-%m') AS as_of_month
  FROM ledger l JOIN ranked r ON r.kept_txn_id = l.txn_id
  WHERE l.user_id IS NOT NULL AND l.amount <> 0
  GROUP BY l.txn_id, l.user_id, l.year_month, l.amount
),
changes AS (
  SELECT user_id, year_month, as_of_month, CAST(sum(greatest(-amount, 0)) AS DECIMAL(28,2)) AS spending_change,
    CAST(sum(greatest(amount, 0)) AS DECIMAL(28,2)) AS income_change
  FROM arrived GROUP BY user_id, year_month, as_of_month
)
SELECT user_id, year_month, as_of_month, CAST(sum(spending_change) OVER w AS DECIMAL(28,2)) AS total_spending,
  CAST(sum(income_change) OVER w AS DECIMAL(28,2)) AS total_income, spending_change, income_change,
  row_number() OVER w > 1 AS is_restatement
FROM changes WINDOW w AS (PARTITION BY user_id, year_month ORDER BY as_of_month)"""
MONTHLY_TOTALS_SQL = (
    f"WITH {FEATURE_CTES}\nSELECT user_id, year_month, total_spending, total_income, savings_rate, savings_level "
    "FROM monthly"
)
CATEGORY_SHARE_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM category_share"
GLOBAL_TOP_MERCHANTS_SQL = f"""WITH {LEDGER_CTES}
SELECT CAST(row_number() OVER (ORDER BY merchant_spend DESC, merchant) AS INTEGER) AS rank, merchant, merchant_spend
FROM (SELECT merchant, sum(-amount) AS merchant_spend FROM ledger WHERE amount < 0 GROUP BY merchant)
ORDER BY merchant_spend DESC, merchant LIMIT 3"""
RECURRING_MERCHANTS_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM recurring_pairs"
RECURRING_SPEND_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM recurring_spend"
CASH_RATIO_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM cash_ratio"
TOP_MERCHANTS_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM top_merchants"
INCOME_VOLATILITY_SQL = f"""WITH {FEATURE_CTES}
SELECT user_id, year_month, income_3m_std, income_3m_cv,
  CASE WHEN income_3m_cv <= 0.2 THEN 'low' WHEN income_3m_cv <= 0.5 THEN 'medium' ELSE 'high' END
    AS income_volatility_level
FROM volatility"""
MONTHLY_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT user_id, year_month, total_spending, total_income, savings_rate, monthly_avg_transaction_amount,
  recurring_expense_total, cash_vs_digital_ratio, top_merchants, top_merchants_spend, income_3m_std, income_3m_cv
FROM monthly_features"""
