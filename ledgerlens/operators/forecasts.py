"""Next-month forecasts: lag features, targets, a stable split and boosted trees.

The models are gradient-boosted trees, trained on labelled user-months
and applied to every user-month that has features.  The split hashes
``(seed, user_id, year_month)``, so it does not depend on partitioning or row
order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.boosting import BoostedTrees, Settings, fit, fit_together, load, predict_together, predicted, save
from ledgerlens.operators.features import UM
from ledgerlens.operators.patterns import by_month
from ledgerlens.operators.signals import SIGNAL_CTES
from ledgerlens.session import materialize

LAG_MEASURES = (
    "total_spending",
    "total_income",
    "savings_rate",
    "cash_vs_digital_ratio",
    "avg_weekend_fraction",
    "stat_spike_intensity",
)
LAGS = (1, 3, 6)
LAG1_FEATURES = tuple(f"{m}_lag1" for m in LAG_MEASURES)


def lag_features(signals: DataFrame, measures: Sequence[str] = LAG_MEASURES, lags: Sequence[int] = LAGS) -> DataFrame:
    """``<measure>_lagN``: the value N rows earlier in the user's month order (NULL before)."""
    w = by_month()
    cols = {f"{m}_lag{n}": F.lag(F.col(m).cast("double"), n).over(w) for m in measures for n in lags}
    return signals.withColumns(cols)


def next_month_targets(monthly: DataFrame) -> DataFrame:
    """Next row's spend and savings rate, and whether next spend exceeds this month's income."""
    w = by_month()
    nxt = F.lead(F.col("total_spending").cast("double")).over(w)
    return monthly.withColumns(
        {
            "target_next_spending": nxt,
            "target_next_savings_rate": F.lead(F.col("savings_rate").cast("double")).over(w),
            "overspend_risk": F.coalesce(nxt > F.col("total_income").cast("double"), F.lit(False)),
        }
    )


def labelled_rows(features: DataFrame) -> DataFrame:
    """Rows that a model can learn from: all lag-1 values and both targets are known."""
    return features.na.drop(subset=[*LAG1_FEATURES, "target_next_spending", "target_next_savings_rate"])


def training_split(features: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Eligible labelled rows (all lag-1 values and both targets) with a stable ``is_test`` flag.

    Raises ``ValueError`` when no row is eligible.
    """
    eligible = labelled_rows(features)
    if eligible.limit(1).count() == 0:
        raise ValueError("no labelled user-month has all lag-1 features and both targets")
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id"), F.col("year_month")), F.lit(10_000))
    return eligible.withColumn("is_test", bucket < int(round(test_fraction * 10_000)))


def training_rows(train: DataFrame, features: Sequence[str] = LAG1_FEATURES) -> DataFrame:
    """``train`` without the columns that no model learns from, stored, as each model reads it several times."""
    labels = [c for c in ("target_next_spending", "target_next_savings_rate", "overspend_risk") if c in train.columns]
    return materialize(train.select(*UM, *features, *labels), "training-rows")


def fit_regressor(
    train: DataFrame,
    label: str,
    features: Sequence[str] = LAG1_FEATURES,
    trees: int = 300,
    rate: float = 0.05,
    depth: int = 6,
    subsample: float = 1.0,
    feature_subset: float = 1.0,
    seed: int = 42,
) -> BoostedTrees:
    """Boosted regression trees (squared error) on ``features`` -> ``label``.

    Each tree learns from the shares ``subsample`` of the rows and ``feature_subset`` of the features.
    """
    settings = Settings(trees, rate, depth, subsample, feature_subset, seed=seed)
    return fit(train.select(*UM, *features, label), features, [label], settings)


def fit_spend_model(train: DataFrame, features: Sequence[str] = LAG1_FEATURES, seed: int = 42) -> BoostedTrees:
    """Next month's spend: 300 trees, rate 0.05, depth 6, row and feature sampling 0.9."""
    return fit_regressor(train, "target_next_spending", features, 300, 0.05, 6, 0.9, 0.9, seed)


def fit_savings_model(train: DataFrame, features: Sequence[str] = LAG1_FEATURES, seed: int = 42) -> BoostedTrees:
    """Next month's savings rate: 250 trees, rate 0.05, depth 5."""
    return fit_regressor(train, "target_next_savings_rate", features, 250, 0.05, 5, seed=seed)


@dataclass
class ConstantProbability:
    """Stand-in classifier for a training set holding a single class."""

    value: float


def fit_risk_model(train: DataFrame, features: Sequence[str] = LAG1_FEATURES, seed: int = 42, trees: int = 200) -> BoostedTrees | ConstantProbability:
    """Probability that next spend exceeds this income: boosted trees, rate 0.1, depth 5, log loss.

    A training set with one class yields a constant probability of 1 or 0.
    """
    classes = [r[0] for r in train.select("overspend_risk").distinct().limit(2).collect()]
    if len(classes) < 2:
        return ConstantProbability(1.0 if classes and classes[0] else 0.0)
    settings = Settings(trees, 0.1, 5, logistic=True, seed=seed)
    return fit(train.select(*UM, *features, F.col("overspend_risk").cast("int")), features, ["overspend_risk"], settings)


def apply_model(model: BoostedTrees, df: DataFrame, features: Sequence[str], output: str) -> DataFrame:
    """Add ``output`` from a fitted regressor, keeping the input columns."""
    return df.withColumn(output, predicted(model, features))


def apply_risk(model: BoostedTrees | ConstantProbability, df: DataFrame, features: Sequence[str]) -> DataFrame:
    constant = isinstance(model, ConstantProbability)
    return df.withColumn("overspend_risk_prob", F.lit(model.value) if constant else 1 / (1 + F.exp(-predicted(model, features))))


@dataclass
class ForecastModels:
    """The spend, savings and overspend-risk models of one training set."""

    spend: BoostedTrees
    savings: BoostedTrees
    risk: BoostedTrees | ConstantProbability

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows``, which hold all lag-1 values, with the three predictions."""
        out = apply_model(self.spend, rows, LAG1_FEATURES, "pred_next_spending")
        out = apply_model(self.savings, out, LAG1_FEATURES, "pred_next_savings")
        return apply_risk(self.risk, out, LAG1_FEATURES)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the models to ``folder``, which must not hold any yet."""
        save(spark, self.spend, f"{folder}/spend")
        save(spark, self.savings, f"{folder}/savings")
        constant = isinstance(self.risk, ConstantProbability)
        if not constant:
            save(spark, self.risk, f"{folder}/risk")
        # Without a row here, the risk has a model of its own.
        rows = [(self.risk.value,)] if constant else []
        spark.createDataFrame(rows, "probability double").write.parquet(f"{folder}/constant-risk")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForecastModels:
        constant = spark.read.parquet(f"{folder}/constant-risk").first()
        risk = ConstantProbability(constant[0]) if constant else load(spark, f"{folder}/risk")
        return cls(load(spark, f"{folder}/spend"), load(spark, f"{folder}/savings"), risk)


def fit_models(train: DataFrame) -> ForecastModels:
    """All three models, side by side where there are cores for them."""
    rows = training_rows(train)
    with ThreadPoolExecutor(max_workers=3) as pool:
        return ForecastModels(*pool.map(lambda learn: learn(rows), (fit_spend_model, fit_savings_model, fit_risk_model)))


def training_frame(signals: DataFrame) -> DataFrame:
    """Lag features joined with next-month targets, one row per signal row."""
    lags = lag_features(signals.select(*UM, *LAG_MEASURES))
    targets = next_month_targets(signals.select(*UM, "total_spending", "total_income", "savings_rate"))
    return lags.join(
        targets.select(*UM, "target_next_spending", "target_next_savings_rate", "overspend_risk"), UM
    )


def category_spend_frame(signals: DataFrame, shares: DataFrame) -> tuple[DataFrame, list[str]]:
    """Training frame plus, for every category by number, its spend in the row and in the user's next row.

    The category list is small (one entry per spending category).
    """
    categories = sorted(r[0] for r in shares.select("category").distinct().collect())
    spend = F.col("total_spend").cast("double")
    names = [f"cat_{i}" for i in range(len(categories))]
    frame = training_frame(signals)
    if categories:
        wide = shares.groupBy(*UM).agg(*(F.sum(F.when(F.col("category") == c, spend)).alias(n) for n, c in zip(names, categories)))
        frame = frame.join(wide, UM, "left").na.fill(0.0, names)
    w = by_month()
    return frame.withColumns({f"{n}_next": F.coalesce(F.lead(n).over(w), F.lit(0.0)) for n in names}), categories


def category_spend_models(split: DataFrame, categories: list[str], trees: int = 200) -> DataFrame:
    """One regressor per category (200 trees, rate 0.05, depth 5), all grown together; predictions for the test rows."""
    numbers = range(len(categories))
    features = [*LAG1_FEATURES, *(f"cat_{i}" for i in numbers)]
    model = fit_together(split.where(~F.col("is_test")), features, [f"cat_{i}_next" for i in numbers], trees, 0.05, 5)
    return predict_together(model, split.where("is_test"), UM, features, categories, "category", "pred_next_spend")


def latest_forecast(scored: DataFrame) -> DataFrame:
    """Each user's newest scored row."""
    w = Window.partitionBy("user_id").orderBy(F.col("year_month").desc())
    return scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def backtest(signals: DataFrame, months: int = 3, fit: Callable[[DataFrame], BoostedTrees] = fit_spend_model) -> DataFrame:
    """Each user's spend in the latest ``months`` months as a model would have predicted it a month before.

    The model of a month learns only from spend recorded for earlier months.  A month with nothing to learn from
    gives no rows.
    """
    w = by_month()
    following = signals.select(*UM, F.lead("year_month").over(w).alias("next_month"), F.lead("total_spending").over(w).alias("actual_spending"))
    rows = materialize(labelled_rows(training_frame(signals)).join(following, UM), "backtest-rows")
    latest = [r[0] for r in signals.select("year_month").distinct().orderBy(F.desc("year_month")).limit(months).collect()]

    def predict(month: str) -> DataFrame:
        known = rows.where(F.col("next_month") < month)
        count = known.count()
        due = rows.where(F.col("next_month") == month)
        found = apply_model(fit(known), due, LAG1_FEATURES, "pred_spending") if count else due.where("false").withColumn("pred_spending", F.lit(0.0))
        return found.select(
            "user_id",
            F.col("next_month").alias("year_month"),
            "pred_spending",
            F.col("actual_spending").cast("decimal(28,2)").alias("actual_spending"),
            F.lit(count).cast("bigint").alias("training_rows"),
        )

    if not latest:
        latest = [""]  # no months: an empty table with the same columns
    with ThreadPoolExecutor(max_workers=len(latest)) as pool:
        return reduce(DataFrame.unionByName, pool.map(predict, latest))


def backtest_quality(predictions: DataFrame) -> DataFrame:
    """RMSE and R2 of :func:`backtest` for each month; R2 is NULL where all users spent the same."""
    actual = F.col("actual_spending").cast("double")
    squares = F.sum((F.col("pred_spending") - actual) ** 2)
    spread = F.var_pop(actual) * F.count("*")
    return predictions.groupBy("year_month").agg(
        F.count("*").alias("rows"),
        F.sqrt(squares / F.count("*")).alias("rmse"),
        F.when(spread > 0, 1 - squares / spread).alias("r2"),
    )


def forecast_metrics(evaluated: DataFrame) -> DataFrame:
    """RMSE and R2 for spend and savings rate, accuracy for overspend risk.

    ``evaluated`` carries truths ``target_next_spending``,
    ``target_next_savings_rate``, ``overspend_risk`` and predictions
    ``pred_next_spending``, ``pred_next_savings``, ``pred_overspend_risk``.
    """
    def sq(a, b):
        return (F.col(a) - F.col(b)) * (F.col(a) - F.col(b))

    agg = evaluated.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sq("target_next_spending", "pred_next_spending")).alias("sse_s"),
        F.var_pop("target_next_spending").alias("var_s"),
        F.sum(sq("target_next_savings_rate", "pred_next_savings")).alias("sse_r"),
        F.var_pop("target_next_savings_rate").alias("var_r"),
        F.avg((F.col("overspend_risk") == F.col("pred_overspend_risk")).cast("double")).alias("acc"),
    )
    n = F.col("n")

    def rmse(sse):
        return F.sqrt(F.col(sse) / n)

    def r2(sse, var):
        sst = F.col(var) * n
        return F.when(sst != 0, F.lit(1.0) - F.col(sse) / sst)

    def row(target, metric, value):
        return F.struct(
            F.lit(target).alias("target"), F.lit(metric).alias("metric"), value.cast("double").alias("value")
        )

    rows = F.array(
        row("spending", "rmse", rmse("sse_s")),
        row("spending", "r2", r2("sse_s", "var_s")),
        row("savings_rate", "rmse", rmse("sse_r")),
        row("savings_rate", "r2", r2("sse_r", "var_r")),
        row("overspend_risk", "accuracy", F.col("acc")),
    )
    return agg.select(F.inline(rows), n.alias("rows")).select(
        "target", "metric", F.col("value").cast("double"), F.col("rows").cast("bigint")
    )


# --- The same results in plain SQL (DuckDB) --------------------------------

LAG_FEATURES_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month,
  {", ".join(f"CAST(lag({m}, {n}) OVER w AS DOUBLE) AS {m}_lag{n}" for m in LAG_MEASURES for n in LAGS)}
FROM signals WINDOW w AS (PARTITION BY user_id ORDER BY year_month)"""

NEXT_MONTH_TARGETS_SQL = f"""WITH {SIGNAL_CTES}
SELECT user_id, year_month, CAST(lead(total_spending) OVER w AS DOUBLE) AS target_next_spending,
  lead(savings_rate) OVER w AS target_next_savings_rate,
  coalesce(lead(total_spending) OVER w > total_income, false) AS overspend_risk
FROM monthly WINDOW w AS (PARTITION BY user_id ORDER BY year_month)"""
