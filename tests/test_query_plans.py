"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from feescope.operators import comparison
from feescope.plans import audit, catalog, features, inputs, intake, market, serving
from feescope.sources.bundles import load_model
from feescope.sources.tables import read_table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    physical_plan,
    settings,
    make_varied_quotes,
    write_tables,
)


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "job", [intake.prepare_training_quotes, audit.flag_overpriced_quotes]
)
def test_quotes_are_prepared_and_scored_without_shuffle(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert "Exchange" not in get_plan_operators(result_df)
    assert "note" not in physical_plan(result_df)


@pytest.mark.parametrize(
    "job",
    [
        audit.overpriced_firms,
        audit.fairness_by_income,
        catalog.catalog_backfill,
        market.corridor_competition,
        serving.cheapest_firm_by_amount,
        serving.explain_service_price,
    ],
)
def test_no_cross_join_single_partition_or_repeated_scoring(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython", physical_plan(result_df)
    )
    assert get_plan_operators(result_df).count("ArrowEvalPython") <= 1


def test_catalog_pushes_down_period_filter_and_shuffles_once(spark, small_dir):
    services_df = inputs.catalog(spark, small_dir)
    assert re.search(r"PushedFilters: .*In\(period", physical_plan(services_df))
    assert get_plan_operators(services_df).count("Exchange") == 1


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir):
    model = load_model(spark, small_dir)
    valid_requests_df = comparison.valid_requests(
        read_table(spark, small_dir, "requests")
    )
    banded_requests_df = model.with_amount_band(valid_requests_df, "amount_usd")
    eligible_df = comparison.find_eligible_services(
        banded_requests_df, inputs.catalog(spark, small_dir), model
    )
    assert (
        get_plan_operators(comparison.rank_services(eligible_df, 30)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_stage_counts_uses_single_scan(spark, small_dir):
    assert get_plan_operators(intake.stage_counts(spark, small_dir)).count("Scan") == 1


def test_design_matrix_joins_quotes_once_without_sorting(spark, tmp_path):
    write_tables(tmp_path, quotes=make_varied_quotes(100))
    matrix_df = features.design_matrix(spark, tmp_path)
    assert "total_cost_raw" not in physical_plan(matrix_df)
    expected = inputs.prepared(spark, tmp_path).toArrow()
    with settings(spark, LARGE_SCALE_CONF):
        prepared_df = inputs.prepared(spark, tmp_path)
        assert "Sort" not in get_plan_operators(prepared_df)
        assert_same_rows(prepared_df, expected)


def test_quotes_are_not_shuffled_when_packed_firm_counts_can_be_broadcast(
    spark, tmp_path
):
    # Synthetic corridors with gaps, spanning more periods than the 64 bits of a long.
    quotes = [
        {
            "corridor": f"C{corridor}",
            "period": f"{2000 + n // 4}_{n % 4 + 1}Q",
            "firm": firm,
        }
        for corridor in range(12)
        for n in range(70)
        for firm in [None, "A", "B", "A", "C"][: (corridor + n) % 6]
    ]
    write_tables(
        tmp_path,
        quotes=[*quotes, {"corridor": "C0", "period": None}, {"corridor": "thin"}],
    )
    expected = inputs.prepared(spark, tmp_path).toArrow()
    assert expected.num_rows == len(quotes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        prepared_df = inputs.prepared(spark, tmp_path)
        assert "Exchange" not in get_plan_operators(prepared_df)
        assert_same_rows(prepared_df, expected)
