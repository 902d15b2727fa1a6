"""The whole chain from raw export to reports, as resumable stage tables.

Stages run in order and each is written as Parquet under ``work_dir``:
ledger -> daily -> monthly features and category shares -> signals ->
anomalies -> personas -> forecasts -> reports.  A stage whose ``_SUCCESS``
marker exists is read instead of rebuilt, so a stopped run resumes after its
last finished stage.  Every stage reads its inputs back from the written
tables, which cuts lineage between stages and lets executors be lost
without recomputing the chain from the raw export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    adjustment,
    anomalies,
    cleaning,
    features,
    forecasts,
    isolation_forest,
    personas,
    reports,
    signals,
)
from ledgerlens.plans import store
from ledgerlens.plans.batch import train_and_score
from ledgerlens.plans.context import Stages

STAGES = ("ledger", "daily", "monthly", "shares", "signals", "anomalies", "personas", "forecasts", "reports")


def _done(spark: SparkSession, path: str) -> bool:
    return store._exists(spark, f"{path}/_SUCCESS")


class Refresh:
    """One run of the chain over ``base_dir`` writing stages to ``work_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, work_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.work_dir = work_dir.rstrip("/")
        self.inputs = Stages(spark, base_dir)

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _write(self, name: str, build, partition_by: tuple[str, ...] = ()) -> None:
        if _done(self.spark, self.path(name)):
            return
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def run(self, stop_after: str | None = None) -> DataFrame:
        steps = [
            ("ledger", lambda: cleaning.clean_ledger(self.inputs.raw), ("year_month",)),
            ("daily", lambda: features.daily_features(self.table("ledger")), ()),
            ("monthly", lambda: features.monthly_features(self.table("ledger")), ()),
            ("shares", lambda: features.category_share(self.table("ledger")), ()),
            ("signals", lambda: signals.user_month_signals(self.table("monthly"), self.table("daily"), self.table("shares")), ()),
            ("anomalies", self._anomalies, ()),
            ("vectors", lambda: personas.user_feature_vectors(self.table("signals")), ()),
            ("personas", self._personas, ()),
            ("forecasts", self._forecasts, ()),
            ("reports", self._reports, ()),
        ]
        for name, build, part in steps:
            self._write(name, build, part)
            if stop_after == name:
                break
        return self.table(stop_after or "reports")

    def _anomalies(self) -> DataFrame:
        led = self.table("ledger")
        enc = anomalies.anomaly_feature_encoding(led).where(F.col("type") == "Expense")
        iso = isolation_forest.isolation_anomalies(enc, anomalies.ANOMALY_FEATURES)
        return anomalies.transaction_anomalies(led, anomalies.amount_spikes(led), iso)

    def _personas(self) -> DataFrame:
        vec = self.table("vectors")
        clusters = personas.persona_clusters(vec)
        seg = personas.segment_descriptions(clusters, vec)
        peers = personas.peer_comparison(clusters, vec).drop("persona_cluster")
        return clusters.join(seg, "persona_cluster").join(peers, "user_id")

    def _forecasts(self) -> DataFrame:
        scored, _ = train_and_score(self.table("signals"))
        return forecasts.latest_forecast(scored)

    def _reports(self) -> DataFrame:
        sig = self.table("signals")
        pers = self.table("personas")
        segments = pers.select("user_id", "persona_cluster", "segment_id", "segment_label", "segment_description")
        peers = pers.select("user_id", "persona_cluster", *[c for c in pers.columns if c.startswith(("cluster_", "user_"))])
        outlook = reports.forecast_outlook(self.table("forecasts"), self.table("monthly"))
        profiles = adjustment.declared_income(self.inputs.accounts).where(F.col("income_source") == "declared")
        declared = self.inputs.accounts.select(
            "user_id", F.col("profile.age").alias("age"), F.col("profile.occupation").alias("occupation")
        ).join(profiles.select("user_id", "monthly_income"), "user_id", "left")
        return reports.build_reports(
            sig, self.table("ledger"), self.table("daily"), self.table("anomalies"), segments, peers, outlook, declared
        )


def end_to_end_refresh(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run (or resume) the chain and return the reports table.

    Without ``work_dir`` the stages go to a folder under the session's
    checkpoint folder named by the inputs' fingerprint, so a rerun over the
    same export resumes where the previous one stopped.
    """
    if work_dir is None:
        work_dir = store.work_folder(spark, [f"{base_dir.rstrip('/')}/{t}.parquet" for t in ("ledger_raw", "accounts")], "refresh")
    return Refresh(spark, base_dir, work_dir).run()
