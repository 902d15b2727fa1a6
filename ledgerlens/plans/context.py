"""Lazily built stage DataFrames shared by the jobs of one run."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features, personas, signals
from ledgerlens.plans import store
from ledgerlens.sources import tables


class Stages:
    """The stage DataFrames of one ledger export, each built on first use.

    ``base_dir`` holds ``ledger_raw``, ``accounts``, ``month_factors``,
    ``spend_targets`` and ``signal_exports`` as ``<name>.parquet``.
    The ledger, feature and signal tables are stored on first use and read by
    every later job over the same export; the other properties are lazy plans.
    With ``before``, a timestamp with its time zone, they hold only what the
    ledger records received before that moment tell.
    """

    def __init__(self, spark: SparkSession, base_dir: str, before: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.before = before

    def path(self, name: str) -> str:
        return tables.table_path(self.base_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        rows = tables.read_ledger_raw(self.spark, self.path("ledger_raw"))
        return rows if self.before is None else rows.where(F.col("recorded_at") < F.lit(self.before).cast("timestamp"))

    @cached_property
    def accounts(self) -> DataFrame:
        return tables.read_accounts(self.spark, self.path("accounts"))

    @cached_property
    def month_factors(self) -> DataFrame:
        return tables.read_month_factors(self.spark, self.path("month_factors"))

    @cached_property
    def spend_targets(self) -> DataFrame:
        return tables.read_spend_targets(self.spark, self.path("spend_targets"))

    @cached_property
    def signal_exports(self) -> DataFrame:
        return tables.read_signal_exports(self.spark, self.path("signal_exports"))

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` made from the ledger export: built and written by the first job that needs it."""
        return store.stage(self.spark, name, [self.path("ledger_raw")], build, self.before)

    @cached_property
    def ledger(self) -> DataFrame:
        """The cleaned ledger with running balance."""
        return self.stored("ledger", lambda: cleaning.with_balance(self.ledger_nb))

    @cached_property
    def ledger_nb(self) -> DataFrame:
        """The cleaned ledger without running balance, which all feature stages read.

        A user's rows lie side by side in each file, which compresses them well, here and when later steps shuffle them.
        """
        return self.stored("ledger-rows", lambda: cleaning.clean_ledger(self.raw, balance=False).sortWithinPartitions("user_id", "date"))

    @cached_property
    def daily(self) -> DataFrame:
        return self.stored("daily", lambda: features.daily_features(self.ledger_nb))

    @cached_property
    def monthly_totals(self) -> DataFrame:
        return features.monthly_totals(self.ledger_nb)

    @cached_property
    def monthly(self) -> DataFrame:
        return self.stored("monthly", lambda: features.monthly_features(self.ledger_nb))

    @cached_property
    def shares(self) -> DataFrame:
        return self.stored("shares", lambda: features.category_share(self.ledger_nb))

    @cached_property
    def signals(self) -> DataFrame:
        """The signal table: every section of a report and every model reads it."""
        return self.stored("signals", lambda: signals.user_month_signals(self.monthly, self.daily, self.shares))

    @cached_property
    def vectors(self) -> DataFrame:
        return personas.user_feature_vectors(self.signals)
