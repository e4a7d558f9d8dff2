from pyspark.sql.functions import lit, nullif

from feescope.llm.screening import FILTER_BITS_SETTING, split_by_bloom_filter
from feescope.workspace import materialize_with_size
from tests.support import LARGE_SCALE_CONF, settings


def run_screening(df, lookup_df) -> list[list]:
    return [
        [row.key for row in split_df.collect()]
        for split_df in split_by_bloom_filter(
            df, materialize_with_size(lookup_df), ["key"]
        )
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = nullif("id", lit(0))
    df = spark.range(160_000).select(key.cast("int").alias("key"))
    with settings(spark, LARGE_SCALE_CONF):
        candidates, unmatched = run_screening(
            df, spark.range(0, 160_000, 10).select(key.alias("key"))
        )
    assert set(candidates) >= {None, *range(10, 160_000, 10)}
    assert len(candidates) + len(unmatched) == len({*candidates, *unmatched}) == 160_000
    assert len(unmatched) > 0.96 * 144_000


def test_bloom_filter_is_skipped_above_size_limit(spark):
    df = spark.range(10_000).toDF("key")
    with settings(spark, LARGE_SCALE_CONF | {FILTER_BITS_SETTING: "32768"}):
        candidates, unmatched = run_screening(df, df.filter("key < 5000"))
    assert (len(candidates), unmatched) == (10_000, [])


def test_empty_lookup_returns_no_candidates(spark):
    df = spark.range(3).toDF("key")
    with settings(spark, LARGE_SCALE_CONF):
        assert run_screening(df, df.filter("key < 0")) == [[], [0, 1, 2]]
