"""Declared schemas of the input tables and the cleaned ledger."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_LEDGER = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("monthly_income", T.DecimalType(18, 2)),
        T.StructField("is_variable_income", T.BooleanType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("payment_mode", T.StringType()),
        T.StructField("recurring", T.StringType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("persona_label", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
RAW_LEDGER_REQUIRED = ("txn_id", "user_id", "date", "amount", "type", "category")

SEED_TRANSACTION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("payment_mode", T.StringType()),
        T.StructField("recurring", T.BooleanType()),
        T.StructField("day_type", T.StringType()),
    ]
)
PROFILE = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("monthly_income", T.StringType()),
        T.StructField("persona_label", T.StringType()),
    ]
)
ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("profile", PROFILE),
        T.StructField("transactions", T.ArrayType(SEED_TRANSACTION)),
    ]
)
ACCOUNTS_REQUIRED = ("user_id",)

MONTH_FACTORS = T.StructType(
    [T.StructField("year_month", T.StringType()), T.StructField("factor", T.DoubleType())]
)
SPEND_TARGETS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("target", T.DoubleType()),
    ]
)

SIGNAL_EXPORT_COLUMNS = (
    "user_id",
    "year_month",
    "total_spending",
    "total_income",
    "savings_rate",
    "savings_level",
    "top_merchants",
    "top_merchants_spend",
    "category_spend_dict",
    "has_spike",
    "rb_low_or_negative_savings",
    "stat_spend_zscore",
    "top_overspend_category",
)
SIGNAL_EXPORTS = T.StructType([T.StructField(c, T.StringType()) for c in SIGNAL_EXPORT_COLUMNS])

# Column order of the cleaned ledger.
LEDGER_COLUMNS = (
    "txn_id",
    "user_id",
    "age",
    "occupation",
    "monthly_income",
    "is_variable_income",
    "date",
    "amount",
    "type",
    "category",
    "merchant",
    "payment_mode",
    "recurring",
    "day_type",
    "persona_label",
    "recorded_at",
    "year_month",
    "month",
    "day",
    "day_of_week",
    "is_weekend",
    "running_balance",
)
