import math

import pytest

from feescope.models.ensemble import Node, TreeEnsemble
from feescope.models.features import FeatureSpace
from feescope.operators import comparison, routes
from feescope.operators.catalog import build_catalog
from feescope.workspace import materialize
from tests.support import column, frame


def stump(feature, threshold, below_value, else_value):
    return [
        Node(feature, threshold, 1, 2),
        Node(leaf_value=below_value),
        Node(leaf_value=else_value),
    ]


@pytest.fixture(scope="module")
def model():
    """Predict 3 % for apps and 5 % for agents; for banks, 10 % below $1,000 and 1 % otherwise."""
    bank_nodes = stump("firm_type_Bank", 1.0, 0.0, None)[:2] + [
        Node("log_send_usd", math.log1p(1000), 3, 4)
    ]
    trees = {
        0: stump("firm_type_Agent", 1.0, 3.0, 5.0),
        1: [*bank_nodes, Node(leaf_value=7.0), Node(leaf_value=-2.0)],
    }
    return TreeEnsemble(
        trees, FeatureSpace.from_names(["firm_type_Agent", "firm_type_Bank"])
    )


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        {
            "firm": "Appy",
            "firm_type": "App",
            "speed_actual": "Next working day",
            "pickup_method": None,
        },
        {"firm": "Kiosk", "firm_type": "Agent", "speed_actual": "Within minutes"},
        {"firm": "Vault", "firm_type": "Bank", "speed_actual": "Same day"},
    ]
    ties = [("Z", "first"), ("A", "second"), ("B", "second"), ("A", None)]
    rows += [
        {"destination_name": "Tieland", "firm": firm, "corridor": corridor}
        for firm, corridor in ties
    ]
    return materialize(build_catalog(frame(spark, "quotes", rows)))


def valid(spark, *rows):
    return comparison.valid_requests(frame(spark, "requests", rows))


def test_request_validation_applies_defaults_and_reports_first_error(spark):
    rows = [
        {},
        {"source_name": None, "amount_usd": 1.0},
        {"amount_usd": math.nan, "speed": "?"},
        {"amount_usd": 10.0, "speed": "Any", "top_n": 0},
        {"amount_usd": 10_000.0, "top_n": 31},
        {"request_id": 1},
    ]
    validated = comparison.validate_requests(frame(spark, "requests", rows)).orderBy(
        "request_id"
    )
    assert [row[3:] for row in validated.collect()] == [
        (200.0, "any", 10, "valid"),
        (1.0, "any", 10, "missing_country"),
        (None, "?", 10, "bad_amount"),
        (10.0, "Any", 0, "bad_speed"),
        (10_000.0, "any", 31, "bad_top_n"),
    ]


def test_comparison_ranks_services_with_fee_payout_and_price_band(
    spark, catalog, model
):
    result = comparison.compare_services(valid(spark, {}), catalog, model).orderBy(
        "rank"
    )
    assert result.select(
        "firm", "pickup_as", "cost_usd", "receive_usd", "price_band"
    ).collect() == [
        ("Appy", "UNK", 6.0, 194.0, "best"),
        ("Kiosk", "Cash", 10.0, 190.0, "mid"),
        ("Vault", "Cash", 20.0, 180.0, "high"),
    ]


def test_breaks_ties_by_corridor_then_firm_with_nulls_last(spark, catalog, model):
    result = comparison.compare_services(
        valid(spark, {"destination_name": "Tieland"}), catalog, model
    )
    assert column(result, "firm", "rank") == ["Z", "A", "B", "A"]


def test_summaries_include_requests_with_no_fast_or_matching_service(
    spark, catalog, model
):
    other_routes = [{"destination_name": "Tieland"}, {"source_name": "?"}]
    requests = valid(
        spark, {}, {"speed": "same_day"}, {"speed": "one_hour"}, *other_routes
    )
    summaries = comparison.summarize_requests(requests, catalog, model).orderBy(
        "request_id"
    )
    columns = (
        "n_services",
        "cheapest_firm",
        "cheapest_fast_firm",
        "savings_usd",
        "target_gap_pp",
    )
    assert summaries.select(*columns).collect() == [
        (3, "Appy", "Kiosk", 6.0, None),
        (2, "Kiosk", "Kiosk", 5.0, 2.0),
        (0, None, None, None, None),
        (4, "Z", None, 0.0, 7.0),
        (0, None, None, None, None),
    ]
    expected = (
        1,
        "Appy — cash → unk (next working day)",
        "Kiosk — cash → cash",
        "3.00%",
        "$6.00 fee",
    )
    assert comparison.build_captions(summaries).first() == expected


def test_amount_equal_to_threshold_falls_in_upper_band(spark, catalog, model):
    requests = valid(spark, {"amount_usd": 999.99}, {"amount_usd": 1000.0})
    summaries = comparison.summarize_requests(requests, catalog, model)
    assert column(summaries, "cheapest_firm", "request_id") == ["Appy", "Vault"]


def test_cheapest_firm_ranges_cover_all_amounts(catalog, model):
    ranges = routes.cheapest_firm_by_amount(
        catalog.filter("destination_name = 'Bland'"), model
    )
    assert {row[2:] for row in ranges.collect()} == {
        (50, 950, "Appy", 3, 3),
        (1000, 10_000, "Vault", 1, 1),
    }


def test_amount_independent_model_has_single_band(spark, catalog):
    constant_model = TreeEnsemble(
        {0: [Node(leaf_value=-1.0)]}, FeatureSpace.from_names([])
    )
    prices = comparison.price_services(
        valid(spark, {"amount_usd": 500.0}), catalog, constant_model
    )
    assert [row[-3:] for row in prices.collect()] == [(-1.0, -5.0, 505.0)] * 3
    assert {
        row.cost_ratio
        for row in routes.amount_regressivity(catalog, constant_model).collect()
    } == {None}
