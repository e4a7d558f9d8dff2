import math
from collections import Counter
from functools import cache
from itertools import permutations

import pytest

from feescope.operators.explanation import FACTORS, typical_quote
from feescope.operators.preparation import prepare_quotes
from feescope.plans import inputs, serving
from feescope.schema import MODEL_INPUTS, SERVICE
from tests.support import frame, read_stored_rows, walk_trees


def test_every_input_belongs_to_one_factor():
    assert sorted(name for names in FACTORS.values() for name in names) == sorted(
        MODEL_INPUTS
    )


def test_typical_quote_uses_numeric_means_and_categorical_modes(spark):
    rows = [
        {"firm_type": None, "send_amount_raw": "0"},
        {"firm_type": None},
        {"pickup_method": "Door"},
    ]
    baseline = typical_quote(prepare_quotes(frame(spark, "quotes", rows), min_quotes=1))
    assert baseline["log_send_usd"] == pytest.approx(2 / 3 * math.log(201))
    assert (baseline["firm_type"], baseline["pickup_method"]) == ("UNK", "Cash")


def brute_force_shapley_values(trees, baseline, service):
    @cache
    def predict(coalition: frozenset):
        return walk_trees(
            trees,
            baseline | {name: service[name] for f in coalition for name in FACTORS[f]},
        )

    contributions = Counter()
    for order in permutations(FACTORS):
        for i, factor in enumerate(order):
            marginal_contribution = predict(frozenset(order[: i + 1])) - predict(
                frozenset(order[:i])
            )
            contributions[factor] += marginal_contribution / math.factorial(
                len(FACTORS)
            )
    return dict(contributions)


def test_contributions_match_shapley_values_and_sum_to_prediction(spark, messy_dir):
    trees = [tree["nodes"] for tree in read_stored_rows(messy_dir, "model_trees")]
    baseline = typical_quote(inputs.prepared(spark, messy_dir))
    services = {
        tuple(row[name] for name in SERVICE): row.asDict()
        | {"log_send_usd": math.log(201)}
        for row in inputs.catalog(spark, messy_dir).collect()
    }
    explanations = serving.explain_service_price(spark, messy_dir).collect()
    assert Counter(row[: len(SERVICE)] for row in explanations) == Counter(
        list(services)
    )
    for row in explanations:
        service = services[row[: len(SERVICE)]]
        contributions = {factor: row[f"{factor}_pp"] for factor in FACTORS}
        assert row.pred_cost_pct == walk_trees(trees, service)
        assert row.base_pct + sum(contributions.values()) == pytest.approx(
            row.pred_cost_pct
        )
        assert contributions == pytest.approx(
            brute_force_shapley_values(trees, baseline, service), abs=1e-9
        )
