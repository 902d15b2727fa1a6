"""Account documents and ledger adjustments.

Flattening nested account documents into ledger rows, resolving each
person's income and earner type, combining seed and exported rows, and the
table steps that shape a ledger month: scaling spend up to a floor, applying
a monthly price index, capping overspend, stamping actual income and an
income-first running balance.

Scale: account-level values are computed per document without a shuffle
(``aggregate``/``filter`` over the nested array); joins back to the ledger
are on ``user_id`` with adaptive skew handling, and month-level sums are
windows over (user, month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_MONTHLY_INCOME, STUDENT_INCOME_BELOW
from ledgerlens.functions import PLAIN_DECIMAL, parse_plain_decimal
from ledgerlens.operators.cleaning import LEDGER_CTES, running_balance
from ledgerlens.operators.features import UM
from ledgerlens.session import materialize

_NUM = "decimal(38,6)"


def _parses(c: Column) -> Column:
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def _trunc_long(c: Column) -> Column:
    """Truncate toward zero to a whole number (decimal cast, so no float error)."""
    return c.cast(_NUM).cast("bigint")


def _seed_income(transactions: Column) -> Column:
    """Sum of parsing amounts of seed rows typed exactly ``income``; NULL when there is none."""
    rows = F.filter(
        F.coalesce(transactions, F.array()),
        lambda t: (t["type"] == "income") & _parses(t["amount"]),
    )
    total = F.aggregate(rows, F.lit(0).cast(_NUM), lambda acc, t: (acc + t["amount"].cast(_NUM)).cast(_NUM))
    return F.when(F.size(rows) > 0, total)


def resolved_income(default: int = DEFAULT_MONTHLY_INCOME) -> Column:
    """An account's monthly income: declared when numeric, else the sum of its seed income, else ``default``."""
    declared = F.col("profile.monthly_income")
    seed = _trunc_long(_seed_income(F.col("transactions")))
    return F.when(_parses(declared), _trunc_long(declared)).otherwise(F.coalesce(seed, F.lit(default).cast("bigint")))


def declared_income(accounts: DataFrame, default: int = DEFAULT_MONTHLY_INCOME) -> DataFrame:
    """Per account: ``monthly_income`` and the branch that gave it (declared, transactions, default)."""
    declared = F.col("profile.monthly_income")
    seed = _seed_income(F.col("transactions"))
    return accounts.select(
        "user_id",
        resolved_income(default).alias("monthly_income"),
        F.when(_parses(declared), "declared").when(seed.isNotNull(), "transactions").otherwise("default").alias(
            "income_source"
        ),
    )


def earner_types(accounts: DataFrame, *keep: str, student_below: int = STUDENT_INCOME_BELOW) -> DataFrame:
    """Per account: freelancer, student or salaried, and an ``is_freelancer`` flag; further columns to ``keep`` follow."""
    declared = F.col("profile.monthly_income")
    occupation = F.lower(F.col("profile.occupation"))
    text_income = declared.isNotNull() & ~_parses(declared)
    kind = (
        F.when(text_income, "freelancer")
        .when(F.coalesce(occupation.contains("student"), F.lit(False)) | (resolved_income() < student_below), "student")
        .otherwise("salaried")
    )
    return (
        accounts.withColumn("earner_type", kind)
        .select(
            "user_id",
            "earner_type",
            ((F.col("earner_type") == "freelancer") | F.coalesce(occupation.contains("freelanc"), F.lit(False))).alias(
                "is_freelancer"
            ),
            *keep,
        )
    )


def signed_seed_amount(amount: Column, type_: Column) -> Column:
    """Parsed amount (0 when it does not parse); negative for type ``expense``, else positive."""
    parsed = F.coalesce(parse_plain_decimal(amount), F.lit(0).cast("decimal(18,2)"))
    return F.when(type_ == "expense", -F.abs(parsed)).otherwise(F.abs(parsed)).cast("decimal(18,2)")


def flatten_accounts(accounts: DataFrame, default: int = DEFAULT_MONTHLY_INCOME) -> DataFrame:
    """One ledger row per seed transaction, with profile fields repeated and signs applied."""
    declared = F.col("profile.monthly_income")
    rows = accounts.select(
        "user_id",
        F.col("profile.age").alias("age"),
        F.col("profile.occupation").alias("occupation"),
        resolved_income(default).alias("monthly_income"),
        (declared.isNotNull() & ~_parses(declared)).alias("is_variable_income"),
        F.coalesce(F.col("profile.persona_label"), F.lit("base_template")).alias("persona_label"),
        F.posexplode("transactions").alias("txn_index", "t"),
    )
    return rows.select(
        "user_id",
        F.col("txn_index").cast("int").alias("txn_index"),
        "age",
        "occupation",
        "monthly_income",
        "is_variable_income",
        F.col("t.date").alias("date"),
        signed_seed_amount(F.col("t.amount"), F.col("t.type")).alias("amount"),
        F.col("t.type").alias("type"),
        F.col("t.category").alias("category"),
        F.col("t.merchant").alias("merchant"),
        F.col("t.payment_mode").alias("payment_mode"),
        F.coalesce(F.col("t.recurring"), F.lit(False)).alias("recurring"),
        F.col("t.day_type").alias("day_type"),
        "persona_label",
    )


COMBINED_COLUMNS = (
    "source",
    "txn_id",
    "user_id",
    "txn_index",
    "date",
    "amount",
    "type",
    "category",
    "merchant",
    "payment_mode",
    "monthly_income",
    "is_variable_income",
)


def combined_ledger(accounts: DataFrame, raw: DataFrame, default: int = DEFAULT_MONTHLY_INCOME) -> DataFrame:
    """Bag union of flattened seed rows and exported ledger rows (repeats kept).

    Ledger rows get the seed sign rule, ``is_variable_income`` from the
    user's freelancer flag (false without an account) and their own
    truncated income, or the declared income when they carry none.
    """
    seed = flatten_accounts(accounts, default).select(
        F.lit("account").alias("source"),
        F.lit(None).cast("bigint").alias("txn_id"),
        *[c for c in COMBINED_COLUMNS if c not in ("source", "txn_id")],
    )
    people = earner_types(accounts.withColumn("_declared", resolved_income(default)), "_declared")
    ledger_rows = raw.join(people, "user_id", "left").select(
        F.lit("ledger").alias("source"),
        "txn_id",
        "user_id",
        F.lit(None).cast("int").alias("txn_index"),
        "date",
        signed_seed_amount(F.col("amount"), F.col("type")).alias("amount"),
        "type",
        "category",
        "merchant",
        "payment_mode",
        F.coalesce(_trunc_long(F.col("monthly_income")), F.col("_declared")).alias("monthly_income"),
        F.coalesce(F.col("is_freelancer"), F.lit(False)).alias("is_variable_income"),
    )
    return seed.select(*COMBINED_COLUMNS).unionByName(ledger_rows.select(*COMBINED_COLUMNS))


def _month_sums(df: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """``df`` with its user-month's spend (``_spend``), income (``_income``) and last expense id (``_last_id``).

    Columns of ``targets`` (one row per user-month) come along.  The sums are
    stored before they are joined back: Spark then knows their size, and
    splits a month that holds a large share of all rows.
    """
    a = F.col("amount")
    sums = df.groupBy(*UM).agg(
        F.coalesce(F.sum(F.when(a < 0, -a)), F.lit(0)).alias("_spend"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).alias("_income"),
        F.max(F.when(a < 0, F.struct("date", "txn_id"))).alias("_last"),
    )
    sums = sums.select(*UM, "_spend", "_income", F.col("_last.txn_id").alias("_last_id"))
    if targets is not None:
        sums = sums.join(targets, UM, "left")
    return df.join(materialize(sums, "month-sums"), UM)


def scale_to_spend_floor(ledger: DataFrame, targets: DataFrame, floor: float = 0.5) -> DataFrame:
    """``ledger`` (rows of known users) with expenses of months under ``floor`` scaled up.

    Each expense becomes ``amount * target / max(ratio, 0.001)``, truncated
    toward zero, and at most -20.  Months without a target, income or spend,
    or at or above the floor, keep their amounts.
    """
    cols = ledger.columns
    rows = _month_sums(ledger.where(F.col("user_id").isNotNull()), targets.select(*UM, F.col("target").alias("_target")))
    ratio = F.col("_spend").cast("double") / F.col("_income").cast("double")
    scaled_month = (F.col("_income") > 0) & (F.col("_spend") > 0) & (ratio < floor) & F.col("_target").isNotNull()
    scaled = F.col("amount").cast("double") * F.col("_target") / F.greatest(ratio, F.lit(0.001))
    scaled = F.least(scaled.cast("bigint"), F.lit(-20))
    amount = F.when(scaled_month & (F.col("amount") < 0), scaled.cast("decimal(18,2)")).otherwise(F.col("amount"))
    return rows.withColumn("amount", amount.cast("decimal(18,2)")).select(*cols)


def spend_floor_scaling(ledger: DataFrame, targets: DataFrame, floor: float = 0.5) -> DataFrame:
    """``txn_id, user_id, year_month, amount`` after :func:`scale_to_spend_floor`."""
    return scale_to_spend_floor(ledger, targets, floor).select("txn_id", *UM, "amount")


def apply_period_index(ledger: DataFrame, factors: DataFrame) -> DataFrame:
    """``ledger`` with each expense multiplied by its month's price index (1 when absent), truncated."""
    # One row per calendar month: the factor table's size is fixed by the time span.
    f = F.broadcast(factors.select("year_month", F.col("factor").alias("_factor")))
    a = F.col("amount")
    adjusted = (a.cast("double") * F.coalesce(F.col("_factor"), F.lit(1.0))).cast("bigint").cast("decimal(18,2)")
    return ledger.join(f, "year_month", "left").withColumn(
        "amount", F.when(a < 0, adjusted).otherwise(a).cast("decimal(18,2)")
    ).select(*ledger.columns)


def period_index_adjustment(ledger: DataFrame, factors: DataFrame) -> DataFrame:
    """``txn_id, year_month, amount`` after :func:`apply_period_index`."""
    return apply_period_index(ledger, factors).select("txn_id", "year_month", "amount")


def cap_overspend(ledger: DataFrame) -> DataFrame:
    """``ledger`` (rows of known users) after one pass of capping overspending months.

    Where a month spends more than it earns, its last expense (latest date,
    then highest ``txn_id``) is shrunk by the excess, or dropped when that
    leaves it at or above zero.  A month may still overspend afterwards.
    """
    cols = ledger.columns
    rows = _month_sums(ledger.where(F.col("user_id").isNotNull()))
    excess = F.col("_spend") - F.col("_income")
    hit = (F.col("txn_id") == F.col("_last_id")) & (excess > 0)
    new_amount = (F.col("amount") + excess).cast("decimal(18,2)")
    return (
        rows.withColumn("_hit", hit)
        .withColumn("amount", F.when(F.col("_hit"), new_amount).otherwise(F.col("amount")))
        .where(~(F.col("_hit") & (F.col("amount") >= 0)))
        .select(*cols)
    )


def overspend_cap(ledger: DataFrame) -> DataFrame:
    """``txn_id, user_id, year_month, amount`` after :func:`cap_overspend`."""
    return cap_overspend(ledger).select("txn_id", *UM, "amount")


def attach_month_income(ledger: DataFrame) -> DataFrame:
    """``ledger`` (rows of known users) with ``monthly_income`` set to the month's actual income."""
    cols = [c for c in ledger.columns if c != "monthly_income"]
    rows = _month_sums(ledger.where(F.col("user_id").isNotNull()))
    return rows.withColumn("monthly_income", _trunc_long(F.col("_income"))).select(*cols, "monthly_income")


def month_income_attach(ledger: DataFrame) -> DataFrame:
    """``txn_id, monthly_income``: the user-month's income, truncated to whole units (0 if none)."""
    return attach_month_income(ledger).select("txn_id", "monthly_income")


def add_income_first_balance(ledger: DataFrame, earners: DataFrame) -> DataFrame:
    """``ledger`` (rows of known users) with a running balance that books a freelancer's income first.

    Order: month, priority (1 for a freelancer's rows with amount <= 0, else
    0), date, ``txn_id``.
    """
    cols = [c for c in ledger.columns if c != "running_balance"]
    rows = ledger.where(F.col("user_id").isNotNull()).join(
        earners.select("user_id", F.col("is_freelancer").alias("_freelancer")), "user_id", "left"
    )
    prio = F.when(F.coalesce(F.col("_freelancer"), F.lit(False)) & (F.col("amount") <= 0), 1).otherwise(0)
    rows = rows.drop("running_balance").withColumn("_prio", prio)
    return running_balance(rows, ("year_month", "_prio", "date", "txn_id")).select(*cols, "running_balance")


def income_first_balance(ledger: DataFrame, earners: DataFrame) -> DataFrame:
    """``txn_id, user_id, running_balance`` from :func:`add_income_first_balance`."""
    return add_income_first_balance(ledger, earners).select("txn_id", "user_id", "running_balance")


def assemble_ledger(
    accounts: DataFrame, raw: DataFrame, targets: DataFrame, factors: DataFrame, default: int = DEFAULT_MONTHLY_INCOME
) -> DataFrame:
    """A full raw ledger from account documents and exported rows.

    Flatten, resolve income, union, scale to the spend floor, apply the price
    index, cap overspend, stamp each row with its month's income and add the
    income-first balance.  Seed rows, which have no ``txn_id``, get a stable
    id hashed from (user, position) so every step has a unique tie-breaker.
    Rows without a real date or a user belong to no user-month: they pass
    through with their amount and no balance.  Repeated copies of one exported
    record count once.
    The combined table is checkpointed once so the month steps start from a
    short lineage.
    """
    from ledgerlens.functions import parse_iso_date

    combined = combined_ledger(accounts, raw, default)
    typed = combined.withColumns(
        {
            "txn_id": F.coalesce(F.col("txn_id"), F.xxhash64(F.lit("seed"), "user_id", "txn_index")),
            "date": parse_iso_date(F.col("date")),
        }
    ).withColumn("year_month", F.date_format("date", "yyyy-MM"))
    # Exported rows repeated with the same txn_id are copies of one record.
    typed = materialize(typed.dropDuplicates(["txn_id"]), "assembly")
    in_month = F.col("date").isNotNull() & F.col("user_id").isNotNull()
    step = scale_to_spend_floor(typed.where(in_month), targets)
    step = apply_period_index(step, factors)
    step = cap_overspend(step)
    step = attach_month_income(step)
    dated = add_income_first_balance(step, earner_types(accounts))
    return dated.unionByName(typed.where(~in_month), allowMissingColumns=True)


# --- The same results in plain SQL (DuckDB) --------------------------------

_PARSES = "regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?')"

ACCOUNT_CTES = f"""
acc AS (
  SELECT user_id, profile.age AS age, profile.occupation AS occupation, profile.monthly_income AS declared,
    profile.persona_label AS persona_label, transactions,
    coalesce({_PARSES.format(x="profile.monthly_income")}, false) AS declared_parses,
    list_filter(coalesce(transactions, []),
      lambda t: t.type = 'income' AND coalesce({_PARSES.format(x="t.amount")}, false)) AS seed_income_rows
  FROM accounts
),
income AS (
  SELECT *,
    CASE WHEN declared_parses THEN CAST(trunc(TRY_CAST(declared AS DECIMAL(38,6))) AS BIGINT)
         WHEN len(seed_income_rows) > 0
           THEN CAST(trunc(list_sum(list_transform(seed_income_rows, lambda t: TRY_CAST(t.amount AS DECIMAL(38,6))))) AS BIGINT)
         ELSE 30000 END AS monthly_income,
    CASE WHEN declared_parses THEN 'declared' WHEN len(seed_income_rows) > 0 THEN 'transactions'
         ELSE 'default' END AS income_source
  FROM acc
),
earners AS (
  SELECT *,
    CASE WHEN declared IS NOT NULL AND NOT declared_parses THEN 'freelancer'
         WHEN coalesce(contains(lower(occupation), 'student'), false) OR monthly_income < 20000 THEN 'student'
         ELSE 'salaried' END AS earner_type
  FROM income
),
people AS (
  SELECT *, earner_type = 'freelancer' OR coalesce(contains(lower(occupation), 'freelanc'), false) AS is_freelancer
  FROM earners
)"""

DECLARED_INCOME_SQL = f"WITH {ACCOUNT_CTES}\nSELECT user_id, monthly_income, income_source FROM people"
EARNER_TYPES_SQL = f"WITH {ACCOUNT_CTES}\nSELECT user_id, earner_type, is_freelancer FROM people"
_FLAT_CTES = f"""{ACCOUNT_CTES},
flat AS (
  SELECT user_id, age, occupation, monthly_income, declared, declared_parses, persona_label,
    generate_subscripts(transactions, 1) - 1 AS txn_index, unnest(transactions) AS t
  FROM people
),
seed_rows AS (
  SELECT user_id, CAST(txn_index AS INTEGER) AS txn_index, age, occupation, monthly_income,
    declared IS NOT NULL AND NOT declared_parses AS is_variable_income, t.date AS date,
    CAST(CASE WHEN t.type = 'expense' THEN -1 ELSE 1 END
         * abs(CASE WHEN coalesce({_PARSES.format(x="t.amount")}, false) THEN TRY_CAST(t.amount AS DECIMAL(18,2))
                    ELSE 0 END) AS DECIMAL(18,2)) AS amount,
    t.type AS type, t.category AS category, t.merchant AS merchant, t.payment_mode AS payment_mode,
    coalesce(t.recurring, false) AS recurring, t.day_type AS day_type,
    coalesce(persona_label, 'base_template') AS persona_label
  FROM flat
)"""

ACCOUNTS_FLATTEN_SQL = f"WITH {_FLAT_CTES}\nSELECT * FROM seed_rows"

COMBINED_LEDGER_SQL = f"""WITH {_FLAT_CTES}
SELECT 'account' AS source, CAST(NULL AS BIGINT) AS txn_id, user_id, txn_index, date, amount, type, category,
  merchant, payment_mode, monthly_income, is_variable_income
FROM seed_rows
UNION ALL
SELECT 'ledger', r.txn_id, r.user_id, CAST(NULL AS INTEGER), r.date,
  CAST(CASE WHEN r.type = 'expense' THEN -1 ELSE 1 END
       * abs(CASE WHEN coalesce({_PARSES.format(x="r.amount")}, false) THEN TRY_CAST(r.amount AS DECIMAL(18,2))
                  ELSE 0 END) AS DECIMAL(18,2)),
  r.type, r.category, r.merchant, r.payment_mode,
  coalesce(CAST(trunc(r.monthly_income) AS BIGINT), p.monthly_income), coalesce(p.is_freelancer, false)
FROM ledger_raw r LEFT JOIN people p USING (user_id)"""

_MONTH_CTES = LEDGER_CTES + """,
month_rows AS (
  SELECT *,
    coalesce(sum(-amount) FILTER (WHERE amount < 0) OVER (PARTITION BY user_id, year_month), 0) AS m_spend,
    coalesce(sum(amount) FILTER (WHERE amount > 0) OVER (PARTITION BY user_id, year_month), 0) AS m_income
  FROM ledger WHERE user_id IS NOT NULL
)"""

MONTH_INCOME_ATTACH_SQL = f"""WITH {_MONTH_CTES}
SELECT txn_id, CAST(trunc(m_income) AS BIGINT) AS monthly_income FROM month_rows"""

PERIOD_INDEX_ADJUSTMENT_SQL = f"""WITH {LEDGER_CTES}
SELECT l.txn_id, l.year_month,
  CASE WHEN l.amount < 0 THEN CAST(trunc(CAST(l.amount AS DOUBLE) * coalesce(f.factor, 1.0)) AS DECIMAL(18,2))
       ELSE l.amount END AS amount
FROM ledger l LEFT JOIN month_factors f USING (year_month)"""

OVERSPEND_CAP_SQL = f"""WITH {_MONTH_CTES},
last_ranked AS (
  SELECT *, amount < 0 AND row_number() OVER (
      PARTITION BY user_id, year_month, amount < 0 ORDER BY date DESC, txn_id DESC) = 1 AS is_last,
    m_spend - m_income AS excess
  FROM month_rows
),
capped AS (
  SELECT txn_id, user_id, year_month,
    CASE WHEN is_last AND excess > 0 THEN CAST(amount + excess AS DECIMAL(18,2)) ELSE amount END AS amount,
    is_last AND excess > 0 AS hit
  FROM last_ranked
)
SELECT txn_id, user_id, year_month, amount FROM capped WHERE NOT (hit AND amount >= 0)"""

SPEND_FLOOR_SCALING_SQL = f"""WITH {_MONTH_CTES},
joined AS (
  SELECT m.*, t.target, CAST(m_spend AS DOUBLE) / nullif(CAST(m_income AS DOUBLE), 0) AS ratio
  FROM month_rows m LEFT JOIN spend_targets t USING (user_id, year_month)
)
SELECT txn_id, user_id, year_month,
  CASE WHEN m_income > 0 AND m_spend > 0 AND ratio < 0.5 AND target IS NOT NULL AND amount < 0
       THEN CAST(least(trunc(CAST(amount AS DOUBLE) * target / greatest(ratio, 0.001)), -20) AS DECIMAL(18,2))
       ELSE amount END AS amount
FROM joined"""

INCOME_FIRST_BALANCE_SQL = f"""WITH {LEDGER_CTES}, {ACCOUNT_CTES}
SELECT l.txn_id, l.user_id,
  CAST(sum(l.amount) OVER (PARTITION BY l.user_id ORDER BY l.year_month,
    CASE WHEN coalesce(p.is_freelancer, false) AND l.amount <= 0 THEN 1 ELSE 0 END, l.date, l.txn_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_balance
FROM ledger l LEFT JOIN people p USING (user_id)
WHERE l.user_id IS NOT NULL"""
