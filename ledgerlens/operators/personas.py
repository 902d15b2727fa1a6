"""Personas: per-user feature vectors, standardisation, k-means and segment summaries.

Scale: vectors are one ``groupBy(user_id)`` over the monthly signal table (a
user has at most a few dozen rows there).  Standardisation needs one mean and
one standard deviation per feature: a one-row aggregate whose size is fixed
by the feature count.  k-means is MLlib's distributed implementation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.encoding import count_at_or_below
from ledgerlens.operators.signals import NUMERIC_SIGNAL_COLUMNS, SIGNAL_CTES

VECTOR_STATS = ("mean", "median", "std", "max")
EXCLUDED_FROM_VECTORS = (
    "week_id",
    "comp_prev_spending",
    "comp_prev_income",
    "comp_prev_cash_ratio",
    "comp_prev_weekend_share",
)
PROFILE_PATTERNS = (
    "total_spending",
    "savings_rate",
    "income_3m_cv",
    "stat_spike_intensity",
    "cash_vs_digital_ratio",
)
SEGMENT_METRICS = (
    ("total_spending_mean", "spend_level"),
    ("savings_rate_mean", "savings_level"),
    ("income_3m_cv_mean", "volatility_level"),
)

PARTITION_USERS = 10_000  # some 10 MB of vectors


def vector_source_columns(signals: DataFrame) -> list[str]:
    """Numeric, non-boolean signal columns that feed the vectors, in table order."""
    return [
        f.name
        for f in signals.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in EXCLUDED_FROM_VECTORS
    ]


def user_feature_vectors(signals: DataFrame) -> DataFrame:
    """Per user: mean, median, sample std and max of every numeric signal column.

    NULLs are skipped; a statistic with no value (or a std of one row) is 0.
    """
    aggs = []
    for c in vector_source_columns(signals):
        x = F.col(c).cast("double")
        for stat, fn in (("mean", F.avg), ("median", F.median), ("std", F.stddev_samp), ("max", F.max)):
            aggs.append(F.coalesce(fn(x), F.lit(0.0)).alias(f"{c}_{stat}"))
    return signals.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs)


def feature_columns(vectors: DataFrame) -> list[str]:
    return [c for c in vectors.columns if c != "user_id" and c.rsplit("_", 1)[-1] in VECTOR_STATS]


def standard_figures(vectors: DataFrame, columns: list[str]) -> list[tuple[float | None, float | None]]:
    """Each feature's mean and population std over users."""
    stats = vectors.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    return list(zip(stats[: len(columns)], stats[len(columns) :]))


def standardize(vectors: DataFrame, columns: list[str] | None = None, figures: list[tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Centre each feature on its mean over users and divide by its population std (0 if constant).

    ``figures`` are those of other users, such as the ones that a saved model learned from.
    """
    cols = columns or feature_columns(vectors)
    out = []
    for c, (mean, std) in zip(cols, figures or standard_figures(vectors, cols)):
        constant = std is None or std == 0 or mean is None
        out.append((F.lit(0.0) if constant else (F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    return vectors.select("user_id", *out)


def _nearest(cols: list[str], centers: list[list[float]]) -> Column:
    dists = [
        F.aggregate(
            F.array(*[(F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(cols, center)]),
            F.lit(0.0),
            lambda a, b: a + b,
        )
        for center in centers
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in reversed(list(enumerate(dists))):
        expr = F.when(d == best, F.lit(i)) if expr is None else F.when(d == best, F.lit(i)).otherwise(expr)
    return expr


def persona_clusters(
    vectors: DataFrame, k: int = 3, restarts: int = 10, seed: int = 42, max_iter: int = 300
) -> DataFrame:
    """``user_id, persona_cluster``: k-means on standardised vectors, best of ``restarts`` seeds.

    Clusters are numbered by ascending mean ``total_spending_mean`` of their
    members.  After MLlib's fit, assignments are refined with Lloyd steps
    until every user sits with its nearest cluster mean.
    """
    from ledgerlens.session import materialize

    cols = feature_columns(vectors)
    std = standardize(vectors, cols)
    # A fixed layout (hash of user_id into partitions by the number of users,
    # sorted within them) makes the seeded k-means|| starts independent of how
    # the input files happen to be listed.  Each restart passes over the data
    # dozens of times, so partitions are large enough to outweigh their tasks.
    stored = materialize(
        VectorAssembler(inputCols=cols, outputCol="features").transform(std).select("user_id", *cols, "features"), "persona-input"
    )
    data = (
        stored.repartition(stored.count() // PARTITION_USERS + 1, "user_id")
        .sortWithinPartitions("user_id")
        .cache()
    )
    data.count()  # fills the cache once for all restarts

    def start(i: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(data)

    # Each restart is a row of short jobs, so several run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        best_model = min(pool.map(start, range(restarts)), key=lambda model: model.summary.trainingCost)
    centers = [list(map(float, c)) for c in best_model.clusterCenters()]
    assigned = materialize(data.select("user_id", *cols).withColumn("_c", _nearest(cols, centers)), "persona-assign")
    data.unpersist()
    # The lower the squared distances, the higher this sum over clusters of size times squared mean.  Each step must
    # raise it, so that no assignment comes back and the loop ends.
    fit, before = 0.0, -1.0
    while fit > before:
        rows = assigned.groupBy("_c").agg(F.count("*").alias("_size"), *[F.avg(c).alias(c) for c in cols]).orderBy("_c").collect()
        before, fit = fit, sum(r["_size"] * sum(r[c] ** 2 for c in cols) for r in rows)
        new_centers = [[float(r[c]) for c in cols] for r in rows]
        ids = [r["_c"] for r in rows]
        moved = assigned.withColumn("_n", F.lit(ids).getItem(_nearest(cols, new_centers))) if ids else assigned
        changed = moved.where(F.col("_n") != F.col("_c")).limit(1).count()
        assigned = materialize(moved.select("user_id", *cols, F.col("_n").alias("_c")), "persona-assign")
        if changed == 0:
            break
    order = (
        assigned.select("user_id", "_c")
        .join(vectors.select("user_id", "total_spending_mean"), "user_id")
        .groupBy("_c")
        .agg(F.avg("total_spending_mean").alias("_spend"))
        .orderBy("_spend", "_c")
        .collect()
    )
    renumber = {r["_c"]: i for i, r in enumerate(order)}
    mapping = F.create_map(*[F.lit(x) for kv in renumber.items() for x in kv])
    return assigned.select("user_id", mapping[F.col("_c")].cast("int").alias("persona_cluster"))


@dataclass
class PersonaCentres:
    """What places a new vector among learned personas: features, their means and stds, and each persona's centre."""

    features: list[str]
    figures: list[tuple[float | None, float | None]]
    centres: dict[int, list[float]]

    @classmethod
    def of(cls, personas: DataFrame, vectors: DataFrame) -> PersonaCentres:
        """The mean standardised vector of every persona's users."""
        features = feature_columns(vectors)
        figures = standard_figures(vectors, features)
        members = personas.join(standardize(vectors, features, figures), "user_id")
        rows = members.groupBy("persona_cluster").agg(*[F.avg(c) for c in features]).collect()  # one row per persona
        return cls(features, figures, {r[0]: list(r[1:]) for r in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per feature to ``path``."""
        rows = [(i, f, *self.figures[i], {c: v[i] for c, v in self.centres.items()}) for i, f in enumerate(self.features)]
        spark.createDataFrame(rows, "position int, feature string, mean double, std double, centres map<int,double>").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PersonaCentres:
        rows = spark.read.parquet(path).orderBy("position").collect()
        return cls([r.feature for r in rows], [(r.mean, r.std) for r in rows], {c: [r.centres[c] for r in rows] for c in rows[0].centres})

    def distances(self, vectors: DataFrame, k: int = 3) -> DataFrame:
        """Per user ``distance_0`` to ``distance_<k-1>`` (NULL for a persona without users) and ``nearest_cluster``."""
        at = standardize(vectors, self.features, self.figures).select("user_id", F.array(*self.features).alias("at"))

        def distance(centre: list[float] | None) -> Column:
            if centre is None:
                return F.lit(None).cast("double")
            squares = F.zip_with("at", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
            return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))

        names = [f"distance_{c}" for c in range(k)]
        out = at.select("user_id", *(distance(self.centres.get(c)).alias(n) for c, n in enumerate(names)))
        least = F.array_min(F.array(*names))
        return out.withColumn("nearest_cluster", F.coalesce(*(F.when(_same_distance(F.col(n), least), c) for c, n in enumerate(names))))


def _same_distance(distance: Column, least: Column) -> Column:
    """Whether a distance exceeds the least one by no more than rounding can."""
    return distance - least < F.greatest(F.lit(1e-6), distance * 1e-6)


def assignment_check(personas: DataFrame, vectors: DataFrame, k: int = 3) -> DataFrame:
    """Per user, the distance to every persona's centre, the nearest one, and whether it is as near as the user's own."""
    distances = PersonaCentres.of(personas, vectors).distances(vectors, k)
    names = [f"distance_{c}" for c in range(k)]
    own = F.get(F.array(*names), F.col("persona_cluster"))
    return personas.join(distances, "user_id").select(
        "user_id", "persona_cluster", *names, "nearest_cluster", _same_distance(own, F.array_min(F.array(*names))).alias("is_nearest")
    )


def profile_columns(vectors: DataFrame) -> list[str]:
    """Vector columns summarised in persona profiles, grouped by the measure they describe."""
    vec = feature_columns(vectors)
    out: list[str] = []
    for p in PROFILE_PATTERNS:
        out += [c for c in vec if p in c and c not in out]
    return out


def persona_profiles(personas: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per cluster: member count and the 2-dp mean of the spend, savings, volatility, spike and cash columns."""
    cols = profile_columns(vectors)
    return (
        personas.join(vectors, "user_id")
        .groupBy("persona_cluster")
        .agg(F.count(F.lit(1)).alias("size"), *[F.round(F.avg(c), 2).alias(c) for c in cols])
    )


def _level(z: Column) -> Column:
    return F.when(z >= 0.5, "high").when(z <= -0.5, "low").otherwise("moderate")


def segment_descriptions(personas: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per cluster: id, label, spend / savings / volatility levels against all users, and a sentence."""
    metrics = [m for m, _ in SEGMENT_METRICS]
    overall = vectors.agg(
        *[F.avg(m).alias(f"g_{m}") for m in metrics], *[F.stddev_samp(m).alias(f"s_{m}") for m in metrics]
    ).first()
    per = personas.join(vectors, "user_id").groupBy("persona_cluster").agg(*[F.avg(m).alias(m) for m in metrics])
    levels = {}
    for m, name in SEGMENT_METRICS:
        std = overall[f"s_{m}"]
        if std is None or std == 0:
            levels[name] = F.lit("typical")
        else:
            levels[name] = _level((F.col(m) - F.lit(overall[f"g_{m}"])) / F.lit(std))
    cid = F.col("persona_cluster").cast("string")
    return per.withColumns(levels).select(
        "persona_cluster",
        F.concat(F.lit("cluster_"), cid).alias("segment_id"),
        F.concat(F.lit("Persona Cluster "), cid).alias("segment_label"),
        "spend_level",
        "savings_level",
        "volatility_level",
        F.format_string(
            "Users in this persona are %s spenders with %s savings rates and %s income volatility.",
            "spend_level",
            "savings_level",
            "volatility_level",
        ).alias("segment_description"),
    )


def peer_comparison(personas: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per user: cluster size and means, and the user's percentile within the cluster per metric.

    A percentile is 100 * (members with a value <= the user's) / cluster
    size.  The counts come from range-partitioned running counts, so a
    cluster holding most users is still spread over many tasks.
    """
    members = personas.join(vectors, "user_id").select(
        "user_id", "persona_cluster", "total_spending_mean", "savings_rate_mean", "income_3m_cv_mean"
    )
    clusters = members.groupBy("persona_cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.avg("total_spending_mean").alias("cluster_avg_spending"),
        (F.lit(100.0) * F.avg("savings_rate_mean")).alias("cluster_avg_savings_rate_pct"),
        F.avg("income_3m_cv_mean").alias("cluster_avg_income_volatility"),
    )
    ranked = members
    metrics = (
        ("total_spending_mean", "spending"),
        ("savings_rate_mean", "savings_rate"),
        ("income_3m_cv_mean", "income_volatility"),
    )
    for m, label in metrics:
        ranked = count_at_or_below(ranked, "persona_cluster", m, f"_le_{label}")
    # One row per cluster: its size is bounded by k.
    out = ranked.join(F.broadcast(clusters), "persona_cluster")
    return out.select(
        "user_id",
        "persona_cluster",
        "cluster_size",
        "cluster_avg_spending",
        "cluster_avg_savings_rate_pct",
        "cluster_avg_income_volatility",
        *[
            (F.lit(100.0) * F.col(f"_le_{label}") / F.col("cluster_size")).alias(
                f"user_{label}_percentile_in_cluster"
            )
            for _, label in metrics
        ],
    )


# --- The same results in plain SQL (DuckDB) --------------------------------

VECTOR_SOURCE_COLUMNS = tuple(c for c in NUMERIC_SIGNAL_COLUMNS if c not in EXCLUDED_FROM_VECTORS)


def _vector_aggs() -> str:
    parts = []
    for c in VECTOR_SOURCE_COLUMNS:
        x = f"CAST({c} AS DOUBLE)"
        parts += [
            f"coalesce(avg({x}), 0.0) AS {c}_mean",
            f"coalesce(median({x}), 0.0) AS {c}_median",
            f"coalesce(stddev_samp({x}), 0.0) AS {c}_std",
            f"coalesce(max({x}), 0.0) AS {c}_max",
        ]
    return ",\n    ".join(parts)


VECTOR_CTES = SIGNAL_CTES + f""",
vectors AS (
  SELECT user_id,
    {_vector_aggs()}
  FROM signals WHERE user_id IS NOT NULL GROUP BY user_id
)"""

USER_FEATURE_VECTORS_SQL = f"WITH {VECTOR_CTES}\nSELECT * FROM vectors"
