import random

import pytest

from feescope.models.ensemble import Node, TreeEnsemble
from feescope.models.features import FeatureSpace
from feescope.schema import CATEGORICALS, MODEL_INPUTS, NUMERICS
from feescope.sources.bundles import load_model
from feescope.sources.snapshots import SnapshotStore
from feescope.workspace import create_small_dataframe
from tests.support import walk_trees

LEVELS = ["", "UNK", "a", "a,b", "it's", "É"]
FEATURES = FeatureSpace(
    dict.fromkeys(CATEGORICALS, LEVELS), dict.fromkeys(CATEGORICALS, " ")
)
SCHEMA = ", ".join(
    f"{name} {'double' if name in NUMERICS else 'string'}" for name in MODEL_INPUTS
)


def random_tree(rng, depth):
    """Generate a tree with randomly ordered nodes and some out-of-range thresholds."""
    nodes, pending = [None], [(0, depth)]
    while pending:
        node_id, remaining_depth = pending.pop(rng.randrange(len(pending)))
        if remaining_depth == 0 or (remaining_depth < depth and rng.random() < 0.1):
            nodes[node_id] = Node(leaf_value=rng.randrange(-999, 999) / 64)
            continue
        name = rng.choice(
            [*NUMERICS, rng.choice(FEATURES.names), rng.choice(FEATURES.names)]
        )
        threshold = (
            float(rng.randrange(9))
            if name in NUMERICS
            else rng.choice([1.0, 1.0, 0.5, 0.0, 2.0])
        )
        children = rng.sample([len(nodes), len(nodes) + 1], 2)
        nodes[node_id] = Node(name, threshold, *children)
        nodes += [None, None]
        pending += [(child, remaining_depth - 1) for child in children]
    return nodes


@pytest.fixture(scope="module")
def model():
    rng = random.Random(3)
    depths = [0, 9, 1, 6, 8, 3]
    return TreeEnsemble(
        {10 * i: random_tree(rng, depth) for i, depth in enumerate(depths)}, FEATURES
    )


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    values = [*LEVELS, None, " ", "unseen"]
    records = [
        (rng.randrange(-2, 20) / 2, float(rng.randrange(9)), *rng.choices(values, k=9))
        for _ in range(600)
    ]
    return create_small_dataframe(spark, records, SCHEMA)


def to_stored_trees(model):
    return [[node._asdict() for node in nodes] for nodes in model.trees.values()]


def test_predictions_match_reference_tree_traversal(model, rows):
    assert max(len(nodes) for nodes in model.trees.values()) > 4 * 64
    trees = to_stored_trees(model)
    for row in model.predict(rows).collect():
        assert row.prediction == walk_trees(trees, row)


def test_error_curve_matches_staged_predictions(model, rows):
    curve = (
        model.error_curve(rows.selectExpr("*", "0D AS total_cost_pct"))
        .orderBy("n_trees")
        .collect()
    )
    assert [stage.tree_id for stage in curve] == list(model.trees)
    trees = to_stored_trees(model)
    inputs = rows.collect()
    for stage in curve:
        abs_errors = [abs(walk_trees(trees[: stage.n_trees], row)) for row in inputs]
        assert stage.mae == pytest.approx(sum(abs_errors) / len(abs_errors))


def test_null_numeric_input_yields_null_prediction(spark, model):
    assert (
        model.predict(create_small_dataframe(spark, [(None, 1.0, *"a" * 9)], SCHEMA))
        .first()
        .prediction
        is None
    )


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    stored = store.publish(model.to_tables(spark))
    loaded = load_model(spark, store.latest())
    assert (loaded.trees, loaded.features.names) == (model.trees, FEATURES.names)
    assert dict(stored["model_levels"].collect()) == dict.fromkeys(
        CATEGORICALS, [" ", *LEVELS]
    )


def test_rejects_unknown_features():
    with pytest.raises(ValueError, match="moon_phase"):
        FeatureSpace.from_names(["moon_phase"])
    tree = [Node("firm_type_x", 1.0, 1, 2), Node(leaf_value=0.0), Node(leaf_value=1.0)]
    with pytest.raises(ValueError, match="firm_type_x"):
        TreeEnsemble({0: tree}, FEATURES)
