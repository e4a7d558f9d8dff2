import pytest
from pyspark.sql import functions as F

from feescope.operators import joins
from feescope.workspace import create_small_dataframe
from tests.support import LARGE_SCALE_CONF, assert_same_rows, physical_plan, settings


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 300 + [None] * 100 + ["lonely", "cold", "cold", "twice"]
    return create_small_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], "key string, id long"
    )


@pytest.fixture
def lookup(spark):
    entries = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("cold", 4),
        ("twice", 5),
        ("twice", 5),
        ("unused", 6),
    ]
    return create_small_dataframe(spark, entries, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_join_lookup_matches_native_join(either_size, rows, lookup, how, nulls_match):
    right_df = lookup.withColumnRenamed("key", "other")
    condition = (
        rows.key.eqNullSafe(right_df.other)
        if nulls_match
        else rows.key == right_df.other
    )
    joined_df = joins.join_lookup(
        rows, lookup, ["key"], how, spread_by=["id"], nulls_match=nulls_match
    )
    assert_same_rows(joined_df, rows.join(right_df, condition, how).drop("other"))


@pytest.mark.parametrize(
    ("threshold", "join"), [("1k", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_join_strategy_depends_on_measured_lookup_size(
    spark, rows, lookup, threshold, join
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert join in physical_plan(
            joins.join_lookup(rows, lookup, ["key"], spread_by=None)
        )


def test_salting_splits_skewed_keys_and_replicates_only_their_lookup_rows(
    spark, rows, lookup
):
    with settings(spark, LARGE_SCALE_CONF):
        salted_df, replicated_df = joins.salt_skewed_keys(
            rows, lookup, ["key"], ["id"], max_salts=32
        )
    assert (
        salted_df.groupBy("key", joins.SALT).count().agg(F.max("count")).first()[0] < 60
    )
    lookup_counts = dict(replicated_df.groupBy("key").count().collect())
    assert lookup_counts == {"hot": 30, None: 3, "cold": 1, "twice": 2, "unused": 1}


def test_join_preserves_rows_when_skewed_keys_exceed_salting_limit(
    spark, rows, lookup, monkeypatch
):
    expected_df = joins.join_lookup(
        rows, lookup, ["key"], spread_by=["id"], nulls_match=True
    )
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 1)
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            joins.join_lookup(
                rows, lookup, ["key"], spread_by=["id"], nulls_match=True
            ),
            expected_df,
        )
