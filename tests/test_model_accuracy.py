"""Tests for the held-out accuracy of the full-size tree models."""

import numpy as np
import pytest

from feescope.plans import inputs, training
from feescope.schema import COST, MODEL_INPUTS


@pytest.fixture(scope="module")
def quotes(spark, medium_dir):
    return inputs.prepared(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def least_squares(spark, medium_dir):
    return training.linear_baseline_check(spark, medium_dir).first()


@pytest.mark.parametrize(
    "name", ["random_forest", "gradient_boosting", "subsampled_boosting"]
)
def test_full_size_model_outperforms_mean_and_linear_baselines(
    full_size_fits, quotes, least_squares, name
):
    train_costs = quotes[COST][~quotes.is_test]
    predictions = full_size_fits[name].result().toPandas().merge(quotes, on="quote_id")
    assert sorted(predictions.quote_id) == sorted(quotes.quote_id[quotes.is_test])
    assert (predictions.actual_cost_pct == predictions[COST]).all()

    error_norm = np.linalg.norm(predictions[COST] - predictions.pred_cost_pct)
    assert error_norm <= 0.9 * np.linalg.norm(predictions[COST] - train_costs.mean())
    assert (
        least_squares.n_train >= 10_000
        and error_norm / np.sqrt(len(predictions)) < least_squares.rmse_test
    )
    assert predictions.groupby(list(MODEL_INPUTS)).pred_cost_pct.nunique().max() == 1
    if name == "random_forest":
        assert predictions.pred_cost_pct.between(
            train_costs.min(), train_costs.max()
        ).all()


def test_boosted_model_outperforms_mean_baseline_on_temporal_holdout(full_size_fits):
    metrics = full_size_fits["temporal_holdout"].result().toPandas()
    boosted_error, naive_error = (
        np.sqrt(metrics.n_test @ metrics[name] ** 2)
        for name in ("boosted_rmse", "naive_rmse")
    )
    assert boosted_error <= 0.9 * naive_error


def test_retrained_model_outperforms_mean_baseline(full_size_fits):
    overall_metrics = (
        full_size_fits["retrain_after_release"]
        .result()
        .filter("destination_region IS NULL")
        .first()
    )
    assert overall_metrics.new_rmse <= 0.9 * overall_metrics.naive_rmse
