"""Trees that grow together: against single labels, planted signals and the test rows of a real ledger."""

import math
import os

import numpy as np
import pytest
from ledgerlens.plans import batch


def planted(spark, n=3_000):
    """Two labels that follow from two features, and one that is constant; made up for the test."""
    r = np.random.default_rng(1)
    a, b = r.integers(0, 10, n).astype(float), r.integers(0, 20, n) / 20
    rows = zip(range(n), a, b, 3 * (a > 4) + b, np.where(b > 0.5, a, -a), np.full(n, 7.0))
    return spark.createDataFrame([tuple(x.item() if hasattr(x, "item") else x for x in row) for row in rows], "id long, a double, b double, y double, z double, c double")


def test_every_test_row_gets_a_forecast_for_every_category(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = batch.category_spend_models(spark, base).toPandas()
    rows = batch.training_split(spark, base).where("is_test").count()
    categories = batch.category_share(spark, base).select("category").distinct().count()
    assert len(found) == rows * categories == len(found.drop_duplicates(["user_id", "year_month", "category"]))
    assert found["pred_next_spend"].map(math.isfinite).all()
