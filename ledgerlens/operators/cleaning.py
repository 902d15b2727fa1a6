"""Cleaning the raw export into the typed, deduplicated, signed ledger.

Order of the rules (each later rule sees the output of the earlier ones):

1. parse ``amount`` (plain decimal) and ``date`` (real ``yyyy-MM-dd``), NULL
   when unparseable; ``recurring`` is true only for ``true``/``1``/``yes``;
2. normalise text in ``type``, ``category``, ``merchant``, ``payment_mode``
   and ``occupation`` (collapse white space, trim, title-case letter runs;
   ``type`` keeps only its first letter upper);
3. rows equal in every column except ``txn_id`` and ``recorded_at`` are
   duplicates, and the lowest ``txn_id`` is kept (repeats of one ``txn_id``
   are exact copies and count once);
4. drop rows missing ``date``, ``amount``, ``type`` or ``category``;
5. fill ``Unknown Merchant`` / ``Unknown``, map ``Restaurant`` to ``Food``;
6. sign amounts by type, add calendar fields and a running balance per user.

Scale: the cleaning shuffles the ledger once, in ranges of users and days.  A
large account is spread over many tasks, and most others have all their rows in
one file, so that later sums by user are nearly complete before they are shuffled.
The running balance sums range partitions of the sorted ledger and carries totals
from one to the next, so no user or day has to fit one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    collapse_spaces,
    parse_flag_words,
    parse_iso_date,
    parse_plain_decimal,
    sentence_case,
    title_case_runs,
)
from ledgerlens.operators.encoding import running_sums
from ledgerlens.schemas import LEDGER_COLUMNS

TEXT_COLUMNS = ("type", "category", "merchant", "payment_mode", "occupation")

# Columns that decide whether two records are the same transaction.
DUPLICATE_KEY = (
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
)

CALENDAR_COLUMNS = ("year_month", "month", "day", "day_of_week", "is_weekend", "day_type")

# Category synonyms applied after deduplication; unmapped values pass through.
CATEGORY_SYNONYMS = {"Restaurant": "Food"}


def parse_records(raw: DataFrame) -> DataFrame:
    """Typed and text-normalised records, before any row is dropped."""
    # White space first, in a step of its own: title-casing refers to its input several times.
    return raw.withColumns({c: collapse_spaces(F.col(c)) for c in TEXT_COLUMNS}).withColumns(
        {
            "date": parse_iso_date(F.col("date")),
            "amount": parse_plain_decimal(F.col("amount")),
            "recurring": parse_flag_words(F.col("recurring")),
            **{c: title_case_runs(F.col(c)) for c in TEXT_COLUMNS},
        }
    ).withColumn("type", sentence_case(F.col("type")))


def complete_records(raw: DataFrame) -> DataFrame:
    """Raw records whose date and amount parse and that have a type and a category.

    Text normalisation never makes a value NULL, and duplicates agree in these
    columns, so the test can run on the raw columns before anything else.
    """
    return raw.where(
        parse_iso_date(F.col("date")).isNotNull()
        & parse_plain_decimal(F.col("amount")).isNotNull()
        & F.col("type").isNotNull()
        & F.col("category").isNotNull()
    )


def mark_duplicates(parsed: DataFrame) -> DataFrame:
    """Add ``kept_txn_id``, ``is_kept`` and ``is_first_copy`` to parsed records.

    ``kept_txn_id`` is the lowest ``txn_id`` among records equal on
    :data:`DUPLICATE_KEY` (NULL equals NULL).  ``is_kept`` marks exactly one
    row per group; ``is_first_copy`` marks one row per distinct ``txn_id``.
    """
    w = Window.partitionBy(*DUPLICATE_KEY).orderBy("txn_id")
    return (
        parsed.withColumn("kept_txn_id", F.first("txn_id").over(w))
        .withColumn("is_kept", F.row_number().over(w) == 1)
        .withColumn("is_first_copy", F.coalesce(F.lag("txn_id").over(w) != F.col("txn_id"), F.lit(True)))
    )


def invalid_reason() -> Column:
    """Name of the first missing required field, in the order date, amount, type, category."""
    return (
        F.when(F.col("date").isNull(), "date")
        .when(F.col("amount").isNull(), "amount")
        .when(F.col("type").isNull(), "type")
        .when(F.col("category").isNull(), "category")
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Default merchant and payment mode, and map category synonyms."""
    category = F.col("category")
    for src, dst in CATEGORY_SYNONYMS.items():
        category = F.when(category == src, F.lit(dst)).otherwise(category)
    return df.withColumns(
        {
            "merchant": F.coalesce(F.nullif(F.col("merchant"), F.lit("")), F.lit("Unknown Merchant")),
            "payment_mode": F.coalesce(F.col("payment_mode"), F.lit("Unknown")),
            "category": category,
        }
    )


def normalize_sign(df: DataFrame) -> DataFrame:
    """Income is positive, Expense negative; other types keep their sign."""
    a = F.col("amount")
    t = F.col("type")
    return df.withColumn(
        "amount", F.when(t == "Income", F.abs(a)).when(t == "Expense", -F.abs(a)).otherwise(a)
    )


def add_calendar(df: DataFrame) -> DataFrame:
    """``year_month``, ``month``, ``day``, ``day_of_week``, ``is_weekend`` and ``day_type`` from ``date``."""
    d = F.col("date")
    weekend = F.dayofweek(d).isin(1, 7)
    return df.withColumns(
        {
            "year_month": F.date_format(d, "yyyy-MM"),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "day_of_week": F.date_format(d, "EEEE"),
            "is_weekend": weekend,
            "day_type": F.when(weekend, "Weekend").otherwise("Weekday"),
        }
    )


def running_balance(df: DataFrame, order: tuple[str, ...] = ("date", "txn_id")) -> DataFrame:
    """Cumulative ``amount`` per user in the order of ``order``; NULL for NULL users.

    A user's rows, and even those of a single day, are spread over as many tasks as their number needs.
    """
    summed = running_sums(df, "user_id", list(order), {"running_balance": ("amount", "decimal(28,2)")})
    return summed.withColumn("running_balance", F.when(F.col("user_id").isNotNull(), F.col("running_balance")))


def with_balance(ledger: DataFrame) -> DataFrame:
    """The cleaned ledger with its running balance.

    The calendar fields follow from the date, so they are left out while rows move between tasks.
    """
    return add_calendar(running_balance(ledger.drop(*CALENDAR_COLUMNS))).select(*LEDGER_COLUMNS)


def clean_ledger(raw: DataFrame, balance: bool = True) -> DataFrame:
    """The cleaned ledger: one row per kept, valid record (key ``txn_id``).

    With ``balance=False`` the ``running_balance`` column is left out, which
    saves the second pass that every feature stage would otherwise pay for.
    """
    # Duplicates have the same date text, so its ranges keep them together, and finding the ranges needs no parsing.
    dealt = complete_records(raw).withColumn("_day", F.col("date")).repartitionByRange("user_id", "_day")
    return ledger_of(parse_records(dealt), balance, ("_day",))


def ledger_of(parsed: DataFrame, balance: bool = True, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`clean_ledger` of records that :func:`parse_records` has typed, all of them complete.

    ``dealt_by`` names further columns in which duplicates agree, and by which the records are partitioned already.
    """
    # Duplicates agree in all other columns, so a hash aggregate keeps the lowest txn_id without sorting the ledger.
    records = parsed.groupBy(*DUPLICATE_KEY, *dealt_by)
    kept = records.agg(F.min("txn_id").alias("txn_id"), F.min_by("recorded_at", "txn_id").alias("recorded_at"))
    shaped = add_calendar(normalize_sign(fill_defaults(kept)))
    return with_balance(shaped) if balance else shaped.select(*[c for c in LEDGER_COLUMNS if c != "running_balance"])


def ledger_arrivals(raw: DataFrame) -> DataFrame:
    """The cleaned ledger with ``arrived_at``, when a record or a duplicate of it was first recorded."""
    return first_arrivals(parse_records(complete_records(raw)), "recorded_at").withColumnRenamed("recorded_at", "arrived_at")


def first_arrivals(parsed: DataFrame, arrival: str) -> DataFrame:
    """The cleaned ledger of complete, parsed records, with the least ``arrival`` of a record and its duplicates."""
    first = parsed.groupBy(*DUPLICATE_KEY).agg(F.min("txn_id").alias("txn_id"), F.min(arrival).alias(arrival))
    return add_calendar(normalize_sign(fill_defaults(first)))


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Records dropped as duplicates, with the ``txn_id`` kept in their place."""
    marked = mark_duplicates(parse_records(raw))
    return marked.where(~F.col("is_kept") & F.col("is_first_copy")).select(
        "txn_id", "kept_txn_id", "user_id"
    )


def invalid_transactions(raw: DataFrame) -> DataFrame:
    """Kept records dropped because a required field is missing or unparseable."""
    marked = mark_duplicates(parse_records(raw))
    return (
        marked.where(F.col("is_kept"))
        .withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .select("txn_id", "user_id", "reason")
    )


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """One row of exact counts: rows, missing users and dates, user-days, users."""
    return ledger.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("user_id").isNull()).alias("missing_user_rows"),
        F.count_if(F.col("date").isNull()).alias("missing_date_rows"),
        F.count_distinct("user_id", "date").alias("user_days"),
        F.count_distinct("user_id").alias("users"),
    )


def ledger_audit_approx(ledger: DataFrame) -> DataFrame:
    """:func:`ledger_audit` with Theta-sketch estimates of user-days and users.

    One pass with partial aggregation and no shuffle of distinct keys.  The
    sketches are exact up to 16,384 distinct values and about 1% off beyond.
    """

    def distinct(*cols: str) -> Column:
        present = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in cols))
        sketch = F.theta_sketch_agg(F.when(present, F.xxhash64(*cols)), 14)
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return ledger.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("user_id").isNull()).alias("missing_user_rows"),
        F.count_if(F.col("date").isNull()).alias("missing_date_rows"),
        distinct("user_id", "date").alias("user_days"),
        distinct("user_id").alias("users"),
    )


# --- The same results in plain SQL (DuckDB) --------------------------------
# The same cleaning written as plain SQL over a view named ``ledger_raw``.
# Tests run it in DuckDB and compare with the Spark result; other modules
# append their own CTEs to LEDGER_CTES.


def _sql_title(col: str) -> str:
    """DuckDB expression title-casing each letter run of ``col``."""
    ch = f"substring({col}, i, 1)"
    prev = f"substring({col}, i - 1, 1)"
    letter = "'\\p{L}'"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({col}) + 1), "
        f"lambda i: CASE WHEN NOT regexp_full_match({ch}, {letter}) THEN {ch} "
        f"WHEN i = 1 OR NOT regexp_full_match({prev}, {letter}) THEN upper({ch}) "
        f"ELSE lower({ch}) END), '') END"
    )


def _sql_collapse(col: str) -> str:
    return f"trim(regexp_replace({col}, '\\s+', ' ', 'g'))"


_DUP_KEY_SQL = ", ".join(DUPLICATE_KEY)

LEDGER_CTES = f"""
raw_once AS (
  SELECT DISTINCT ON (txn_id) * FROM ledger_raw ORDER BY txn_id
),
collapsed AS (
  SELECT txn_id, user_id, age, monthly_income, is_variable_income, day_type, persona_label, recorded_at,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount,
    coalesce(lower(trim(recurring)) IN ('true', '1', 'yes'), false) AS recurring,
    {_sql_collapse('type')} AS c_type,
    {_sql_collapse('category')} AS c_category,
    {_sql_collapse('merchant')} AS c_merchant,
    {_sql_collapse('payment_mode')} AS c_payment_mode,
    {_sql_collapse('occupation')} AS c_occupation
  FROM raw_once
),
titled AS (
  SELECT * EXCLUDE (c_type, c_category, c_merchant, c_payment_mode, c_occupation),
    {_sql_title('c_type')} AS t_type,
    {_sql_title('c_category')} AS category,
    {_sql_title('c_merchant')} AS merchant,
    {_sql_title('c_payment_mode')} AS payment_mode,
    {_sql_title('c_occupation')} AS occupation
  FROM collapsed
),
parsed AS (
  SELECT * EXCLUDE (t_type), upper(substring(t_type, 1, 1)) || lower(substring(t_type, 2)) AS type
  FROM titled
),
ranked AS (
  SELECT *,
    min(txn_id) OVER (PARTITION BY {_DUP_KEY_SQL}) AS kept_txn_id,
    row_number() OVER (PARTITION BY {_DUP_KEY_SQL} ORDER BY txn_id) AS dup_rank
  FROM parsed
),
kept AS (
  SELECT * FROM ranked
  WHERE dup_rank = 1 AND date IS NOT NULL AND amount IS NOT NULL AND type IS NOT NULL AND category IS NOT NULL
),
shaped AS (
  SELECT txn_id, user_id, age, occupation, monthly_income, is_variable_income, date,
    CASE WHEN type = 'Income' THEN abs(amount) WHEN type = 'Expense' THEN -abs(amount) ELSE amount END AS amount,
    type,
    CASE WHEN category = 'Restaurant' THEN 'Food' ELSE category END AS category,
    coalesce(nullif(merchant, ''), 'Unknown Merchant') AS merchant,
    coalesce(payment_mode, 'Unknown') AS payment_mode,
    recurring,
    CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    persona_label, recorded_at,
    strftime(date, '%Y-%m') AS year_month,
    CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day,
    strftime(date, '%A') AS day_of_week,
    dayofweek(date) IN (0, 6) AS is_weekend
  FROM kept
),
ledger AS (
  SELECT *,
    CASE WHEN user_id IS NOT NULL THEN CAST(sum(amount) OVER (
      PARTITION BY user_id ORDER BY date, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS DECIMAL(28,2)) END AS running_balance
  FROM shaped
)"""

LEDGER_CLEANING_SQL = f"WITH {LEDGER_CTES}\nSELECT {', '.join(LEDGER_COLUMNS)} FROM ledger"

DUPLICATE_TRANSACTIONS_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_id, kept_txn_id, user_id FROM ranked WHERE txn_id <> kept_txn_id"""

INVALID_TRANSACTIONS_SQL = f"""WITH {LEDGER_CTES}
SELECT txn_id, user_id,
  CASE WHEN date IS NULL THEN 'date' WHEN amount IS NULL THEN 'amount'
       WHEN type IS NULL THEN 'type' ELSE 'category' END AS reason
FROM ranked
WHERE dup_rank = 1 AND (date IS NULL OR amount IS NULL OR type IS NULL OR category IS NULL)"""

LEDGER_AUDIT_SQL = f"""WITH {LEDGER_CTES}
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE user_id IS NULL) AS missing_user_rows,
  count(*) FILTER (WHERE date IS NULL) AS missing_date_rows,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, date FROM ledger
     WHERE user_id IS NOT NULL AND date IS NOT NULL)) AS user_days,
  count(DISTINCT user_id) AS users
FROM ledger"""
