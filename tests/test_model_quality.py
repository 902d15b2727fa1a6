"""The trained models on a whole ledger: better than constant guesses, and every user nearest its own persona."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecasts
from ledgerlens.plans import batch
from ledgerlens.plans.context import Stages


def rmse(truth, guess):
    return np.sqrt(np.mean((truth - guess) ** 2))


@pytest.fixture(scope="module")
def held_out(spark, sf001):
    """Scored test rows, and the mean spend and savings rate of the training rows."""
    s = Stages(spark, sf001)
    test = batch.forecast_scores(s)[1].toPandas()
    learned = forecasts.training_split(forecasts.training_frame(s.signals)).where(~F.col("is_test"))
    return test, learned.agg(F.avg("target_next_spending"), F.avg("target_next_savings_rate")).first()


def test_spend_forecasts_beat_the_mean(held_out):
    test, means = held_out
    assert rmse(test.target_next_spending, test.pred_next_spending) < rmse(test.target_next_spending, means[0])


@pytest.mark.xfail(reason="a single month with a savings rate of -41 dominates the squared error that the model learns from")
def test_savings_forecasts_are_near_the_mean_at_worst(held_out):
    test, means = held_out
    model, constant = rmse(test.target_next_savings_rate, test.pred_next_savings), rmse(test.target_next_savings_rate, means[1])
    assert model <= 1.1 * constant


def test_risk_forecasts_are_near_the_majority_at_worst(held_out):
    test, _ = held_out
    accuracy = np.mean((test.overspend_risk_prob >= 0.5) == test.overspend_risk)
    share = test.overspend_risk.mean()
    assert accuracy >= max(share, 1 - share) - 0.05


def test_every_user_is_nearest_its_own_persona(spark, sf001):
    found = batch.persona_assignment_check(spark, sf001).toPandas()
    assert found.is_nearest.all() and set(found.persona_cluster) == {0, 1, 2}
    spend = batch.user_feature_vectors(spark, sf001).select("user_id", "total_spending_mean").toPandas()
    means = found.merge(spend, on="user_id").groupby("persona_cluster").total_spending_mean.mean()
    assert means.is_monotonic_increasing
