import random
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from feescope.models.features import FeatureSpace
from feescope.operators import encoding
from feescope.operators.preparation import prepare_quotes
from feescope.workspace import materialize
from tests.support import assert_same_rows, frame, make_varied_quotes


def test_feature_vector_matches_stored_schema(prepared, features):
    dense = prepared.select(
        "quote_id", vector_to_array(features.vector()).alias("values")
    )
    exploded = dense.selectExpr(
        "quote_id", "posexplode(values) AS (feature_index, feature_value)"
    )
    schema = encoding.feature_schema(prepared)
    assert FeatureSpace.from_table(schema).names == features.names
    sparse = encoding.sparse_features(prepared, "quote_id", schema)
    assert_same_rows(
        exploded.filter("feature_index < 2 OR feature_value = 1"),
        sparse.drop("feature_name"),
    )


FIT_SCRIPT = """
import sys
from dataclasses import replace
from feescope.plans import training
from feescope.session import build_session

cores, folder = sys.argv[1:]
spark = build_session(f"local[{cores}]", {"spark.sql.shuffle.partitions": cores})
few = training.ModelSettings(subsampled=replace(training.STANDARD.subsampled, n_trees=4))
rows = training.subsampled_boosting(spark, folder, settings=few).collect()
print(*(row.pred_cost_pct for row in sorted(rows)))
"""


def test_seeded_subsampled_model_is_reproducible_across_core_counts(medium_dir):
    def fit_and_predict(cores: str) -> np.ndarray:
        command = [sys.executable, "-c", FIT_SCRIPT, cores, medium_dir]
        stdout = subprocess.check_output(
            command, cwd=Path(__file__).parents[1], timeout=600
        )
        return np.array(stdout.splitlines()[-1].split(), float)

    with ThreadPoolExecutor(2) as pool:
        two_core_predictions, four_core_predictions = pool.map(fit_and_predict, "24")
    assert len(set(two_core_predictions)) > 100
    np.testing.assert_allclose(two_core_predictions, four_core_predictions)


def drop_cached_blocks(spark) -> int:
    """Simulate executor loss by evicting all cached RDD blocks, forcing recomputation."""
    jsc = spark.sparkContext._jsc
    cached_rdd_ids = list(jsc.getPersistentRDDs())
    for rdd_id in cached_rdd_ids:
        jsc.sc().env().blockManager().master().removeRdd(rdd_id, False)
    return len(cached_rdd_ids)


@pytest.fixture(scope="module")
def varied(spark):
    return materialize(
        prepare_quotes(frame(spark, "quotes", make_varied_quotes(600))).coalesce(1)
    )
