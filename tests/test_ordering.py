import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number

from feescope.operators import distribution, ordering
from feescope.workspace import create_small_dataframe
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    column,
    physical_plan,
    settings,
)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "spread": [rng.gauss(0, 5) for _ in range(301)],
        "tied": [2.5] * 200 + [float(rng.randrange(6)) for _ in range(100)],
        "single": [-7.0],
        "zeros": [0.0, -0.0, 1.0],
        None: [1.0, 2.0, 4.0, 10.0],
    }


@pytest.fixture
def values(spark, groups):
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in [*group_values, None]
    ]
    return create_small_dataframe(spark, rows, "g string, x double").repartition(5)


def test_quantiles_match_numpy(either_size, values, groups):
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    grouped = distribution.build_frequency_table(values, ["g"], col("x")).groupBy("g")
    moments = (distribution.count(), distribution.mean(), distribution.sample_std())
    rows = grouped.agg(*moments, *map(distribution.quantile, probabilities)).collect()
    assert len(rows) == len(groups)
    for group, n, mean, std, *quantiles in rows:
        group_values = groups[group]
        assert (n, mean) == (len(group_values), pytest.approx(np.mean(group_values)))
        assert std == (pytest.approx(np.std(group_values, ddof=1)) if n > 1 else None)
        assert quantiles == pytest.approx(np.quantile(group_values, probabilities))


@pytest.mark.parametrize("keys", [["g"], []])
def test_with_row_number_matches_window_function(either_size, values, keys):
    distinct_df = values.distinct()
    order_by = [desc("x"), col("g")]
    expected_df = distinct_df.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_same_rows(
        ordering.with_row_number(distinct_df, keys, order_by, "n"), expected_df
    )


def test_with_row_number_avoids_single_partition_for_large_group(spark, values):
    with settings(spark, LARGE_SCALE_CONF):
        plan = physical_plan(
            ordering.with_row_number(values.distinct(), [], ["x", "g"], "n")
        )
    assert "SinglePartition" not in plan


def test_latest_row_per_key_breaks_ties_by_lowest_id(spark):
    rows = [
        (None, "b", 2**63 - 1),
        (None, "b", -(2**63)),
        (None, "a", -5),
        ("k", "a", 7),
        ("k", "c", 9),
    ]
    df = create_small_dataframe(spark, rows, "key string, period string, id long")
    latest_df = ordering.get_max_row_per_key(
        df, ["key"], ordering.latest_then_lowest_id_order("period", "id")
    )
    assert set(latest_df.collect()) == {(None, "b", -(2**63)), ("k", "c", 9)}


def test_run_number_increments_when_value_changes(spark):
    df = create_small_dataframe(
        spark,
        [("k", *pair) for pair in enumerate("aabaa")],
        "g string, t int, v string",
    )
    assert column(ordering.with_run_number(df, ["g"], "t", "v"), "run", "t") == [
        1,
        1,
        2,
        3,
        3,
    ]
