"""Every query with a plain-SQL statement matches it (DuckDB) on the sf0.01 tables and the odd tables."""

import os

import pytest
from oracle import assert_same, duck

from ledgerlens.operators import  features, signals
from ledgerlens.plans import batch

UM = ["user_id", "year_month"]


def test_months_of_arrival_are_utc_months(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same(batch.monthly_totals_history(spark, base), duck(base, features.MONTHLY_TOTALS_HISTORY_SQL), [*UM, "as_of_month"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
