"""Check the least-squares jobs against NumPy fits on the dense design matrix."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from feescope.models.effects import cost_speed_drivers, firm_type_premium
from feescope.operators.preparation import prepare_quotes
from feescope.plans import inputs, market, training
from feescope.schema import CATEGORICALS, COST, NUMERICS
from tests.support import frame


@pytest.fixture(scope="module", params=["small_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def quotes(spark, folder) -> pd.DataFrame:
    return inputs.prepared(spark, folder).orderBy("quote_id").toPandas()


def build_design_matrix(quotes: pd.DataFrame) -> np.ndarray:
    return pd.get_dummies(quotes[[*NUMERICS, *CATEGORICALS]], drop_first=True).to_numpy(
        float
    )


def predict_least_squares(quotes: pd.DataFrame, is_train: pd.Series) -> np.ndarray:
    """Fit minimum-norm least squares on the training rows and return predictions for all quotes."""
    centred = build_design_matrix(quotes) - build_design_matrix(quotes)[is_train].mean(
        axis=0
    )
    costs = quotes[COST][is_train]
    coefficients = np.linalg.lstsq(centred[is_train], costs - costs.mean(), rcond=1e-9)[
        0
    ]
    return centred @ coefficients + costs.mean()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_held_out_predictions_match_numpy(spark, folder, quotes):
    result = training.linear_regression(spark, folder).orderBy("quote_id").toPandas()
    assert result.quote_id.tolist() == quotes.quote_id[quotes.is_test].tolist()
    expected = predict_least_squares(quotes, ~quotes.is_test)[quotes.is_test]
    np.testing.assert_allclose(result.pred_cost_pct, expected, atol=1e-8)


def test_baseline_metrics_match_numpy(spark, folder, quotes):
    is_test, costs = quotes.is_test, quotes[COST]
    errors = costs - predict_least_squares(quotes, ~is_test)
    assert training.linear_baseline_check(
        spark, folder
    ).first().asDict() == pytest.approx(
        {
            "n_train": (~is_test).sum(),
            "n_test": is_test.sum(),
            "n_features": build_design_matrix(quotes).shape[1],
            "rmse_train": rmse(errors[~is_test]),
            "rmse_test": rmse(errors[is_test]),
            "mae_test": errors[is_test].abs().mean(),
            "r2_train": 1 - rmse(errors[~is_test]) ** 2 / costs[~is_test].var(ddof=0),
            "r2_test": 1 - rmse(errors[is_test]) ** 2 / costs[is_test].var(ddof=0),
            "naive_rmse_test": rmse(costs[is_test] - costs[~is_test].mean()),
        }
    )


def test_rolling_backtest_matches_eight_separate_fits(spark, folder, quotes):
    rows = training.rolling_linear_backtest(spark, folder).orderBy("period").collect()
    assert [row.period for row in rows] == sorted(set(quotes.period))[-8:]
    for row in rows:
        is_train = quotes.period < row.period
        is_test = quotes.period == row.period
        predicted = predict_least_squares(quotes, is_train)[is_test]
        costs = quotes[COST][is_test]
        errors = costs - predicted
        assert (row.n_train, row.n_test) == (is_train.sum(), is_test.sum())
        assert row[3:] == pytest.approx(
            (rmse(errors), errors.abs().mean(), predicted.mean(), costs.mean())
        )


def test_firm_type_premiums_match_fit_with_corridor_fixed_effects(
    spark, folder, quotes
):
    type_dummies = pd.get_dummies(quotes.firm_type, drop_first=True)
    design_matrix = pd.concat(
        [type_dummies, pd.get_dummies(quotes[["corridor", "payment_instrument"]])],
        axis=1,
    )
    effects = np.linalg.lstsq(design_matrix.to_numpy(float), quotes[COST], rcond=1e-9)[
        0
    ]
    result = market.firm_type_premium(spark, folder).orderBy("firm_type").toPandas()
    costs_by_type = quotes.groupby("firm_type")[COST]
    assert result.n_quotes.tolist() == costs_by_type.size().tolist()
    assert result.premium_pp[0] == 0
    np.testing.assert_allclose(result.mean_cost_pct, costs_by_type.mean())
    np.testing.assert_allclose(
        result.premium_pp[1:], effects[: type_dummies.shape[1]], atol=1e-8
    )


def test_cost_and_speed_effects_match_numpy(spark, folder, quotes):
    design_matrix = pd.get_dummies(
        quotes[[*NUMERICS, *CATEGORICALS]].drop(columns="speed_actual"), drop_first=True
    )
    is_fast = quotes.speed_actual.str.contains(
        "Less than one hour|Within minutes|Real time"
    )
    x = design_matrix.to_numpy(float)
    targets = np.column_stack([quotes[COST], 100 * is_fast])
    effects = np.linalg.lstsq(
        x - x.mean(axis=0), targets - targets.mean(axis=0), rcond=1e-9
    )[0]
    result = market.cost_speed_drivers(spark, folder).toPandas()
    assert result.feature_name.tolist() == design_matrix.columns.tolist()
    assert result.n_quotes.tolist() == [len(quotes)] * 2 + x[:, 2:].sum(axis=0).tolist()
    np.testing.assert_allclose(
        result[["cost_effect_pp", "fast_effect_pp"]], effects, atol=1e-7
    )
    assert (
        result.cheaper_is_faster.tolist()
        == (effects.round(6).prod(axis=1) < 0).tolist()
    )


def test_sensitivity_grid_matches_separate_audits(spark, folder):
    grid = {
        "min_volumes": (20, 50, 10**9),
        "held_out_pcts": (20, 30, 100),
        "seeds": (42, 43),
    }
    audits = {}
    for params in product((20, 50), (20, 30), (42, 43)):
        quotes = prepare_quotes(inputs.quotes(spark, folder), *params).toPandas()
        residuals = (quotes[COST] - predict_least_squares(quotes, ~quotes.is_test))[
            quotes.is_test
        ]
        audit = residuals.groupby(quotes.destination_region).agg(
            ["size", "mean", "median"]
        )
        audits |= {
            (*params, region): ((~quotes.is_test).sum(), *row)
            for region, *row in audit.itertuples()
        }
    rows = training.audit_sensitivity(spark, folder, **grid).collect()
    assert sorted(row[:4] for row in rows) == sorted(audits)
    for row in rows:
        means = [
            audit[2]
            for key, audit in audits.items()
            if key[3] == row.destination_region
        ]
        counts = (len(means), sum(round(mean, 6) > 0 for mean in means))
        assert row[4:] == pytest.approx((*audits[row[:4]], *counts), abs=1e-7)


def test_firm_type_collinear_with_corridor_does_not_affect_other_premiums(spark):
    collinear_row = {"firm_type": "Solo", "corridor": "own", "total_cost_raw": "30"}
    rows = [{}, {"firm_type": "Post", "total_cost_raw": "7"}, collinear_row] * 21
    premiums = (
        firm_type_premium(prepare_quotes(frame(spark, "quotes", rows)))
        .orderBy("firm_type")
        .collect()
    )
    assert [row.premium_pp for row in premiums[:2]] == [0, pytest.approx(2)]
    assert np.isfinite(premiums[2].premium_pp)
