"""Small test cases with hand-computed expected results. All prices and firms are synthetic."""

from datetime import date, datetime

from pyspark.sql.functions import col
from pytest import approx

from feescope.models import effects
from feescope.models.ensemble import Node, TreeEnsemble
from feescope.models.features import FeatureSpace
from feescope.operators import (
    catalog,
    comparison,
    encoding,
    ingest,
    market,
    offers,
    profiling,
    routes,
)
from feescope.operators.preparation import prepare_quotes
from feescope.schema import CATEGORICALS, SERVICE, SHEET_HEADERS
from feescope.workspace import create_small_dataframe
from tests.support import frame

# Predicts 2 % for a post office and 6 % for any other firm.
MODEL = TreeEnsemble(
    {
        0: [
            Node("firm_type_Post", 1.0, 1, 2),
            Node(leaf_value=6.0),
            Node(leaf_value=2.0),
        ]
    },
    FeatureSpace.from_names(["firm_type_Post"]),
)
POST = {"firm": "Mail", "firm_type": "Post", "speed_actual": "3-5 days"}


def quotes(spark, columns: str, *rows):
    names = [{"cost": "total_cost_raw"}.get(name, name) for name in columns.split()]
    string_rows = (
        [None if value is None else str(value) for value in row] for row in rows
    )
    return frame(
        spark, "quotes", [dict(zip(names, row, strict=True)) for row in string_rows]
    )


def prepared(spark, columns: str, *rows):
    return prepare_quotes(quotes(spark, columns, *rows), min_quotes=1)


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect()), key=str) == [
        approx(row) for row in sorted(expected, key=str)
    ]


def test_export_file_audit(spark):
    header = ",".join(SHEET_HEADERS.values())
    record = ",".join(["x"] * 18)
    # The short record and the header with "company" are intentionally malformed.
    files = {
        "a": [header, record, "x,x", record],
        "b": [header.replace("firm,", "company,"), record],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    a, b = sorted(
        ingest.audit_files(
            ingest.validate_lines(frame(spark, "export_lines", lines))
        ).collect()
    )
    assert (a.usable, a[3:], b.usable, b[3:]) == (True, (3, 1, 2), False, (1, 0, 0))
    assert not a.bad_headers and "firm" in b.bad_headers


def test_conflicting_service_quotes(spark):
    rows = [
        ("Q1", "slow"),
        ("Q2", "fast"),
        ("Q2", None),
        ("Q2", "fast"),
        ("Q1", "slow"),
    ]
    conflicts = profiling.conflicting_service_quotes(
        quotes(spark, "period speed_actual", *rows)
    )
    assert_rows(conflicts.drop(*SERVICE), ("Q2", 3, 2, 2, "fast"))


def test_unseen_levels(spark):
    default_quote = frame(spark, "quotes", [{}]).first()
    known_levels = [(name, [default_quote[name]]) for name in CATEGORICALS]
    result = encoding.unseen_levels(
        quotes(spark, "firm_type", ["Bank"], ["Post"], ["Post"], [None]),
        frame(spark, "offers", [{"offer_id": 1, "firm_type": "Post"}] * 2),
        create_small_dataframe(
            spark, known_levels, "input_column string, levels array<string>"
        ),
    )
    assert_rows(result, ("firm_type", "Post", 2, 1), ("firm_type", "UNK", 1, 0))


def test_catalog_backfill(spark):
    history = quotes(
        spark, "period firm", ("Q1", "A"), ("Q2", "B"), ("Q3", "B"), ("Q3", "C")
    )
    expected = [
        ("Q1", "Aland", 1, 1, 1, 1),
        ("Q2", "Aland", 2, 2, 1, 1),
        ("Q3", "Aland", 2, 2, 1, 2),
    ]
    assert_rows(catalog.backfill(history, n_periods=2), *expected)


def test_defunct_firms(spark):
    rows = [("Q1", "x", "A"), ("Q2", "x", "A"), ("Q3", "y", "A"), ("Q1", "y", "B")]
    result = catalog.defunct_firms(
        quotes(spark, "period corridor firm", *rows), n_periods=1
    )
    assert_rows(
        result,
        ("x", "A", "Q1", "Q2", 2, True, False),
        ("y", "B", "Q1", "Q1", 1, False, True),
    )


def test_savings_and_unserved_demand(spark):
    services = catalog.build_catalog(frame(spark, "quotes", [{}, POST]))
    request_rows = [
        {"amount_usd": 100.0},
        {"amount_usd": 300.0, "speed": "same_day"},
        {"speed": "one_hour"},
    ]
    requests = frame(spark, "requests", [*request_rows, {"source_name": "Nowhere"}])
    valid_requests = comparison.valid_requests(requests, "requested_at")
    savings = comparison.savings_by_route(
        comparison.summarize_requests(valid_requests, services, MODEL)
    )
    assert_rows(savings, ("Aland", "Bland", date(2025, 2, 1), 2, 1, 400, 20, 2, 0.5))
    unserved = comparison.unserved_demand(valid_requests, services)
    assert_rows(
        unserved, ("Aland", "Bland", 3, 0, 1, 200), ("Nowhere", "Bland", 1, 1, 0, 200)
    )


def test_route_price_board(spark):
    board = routes.build_price_board(
        catalog.build_catalog(frame(spark, "quotes", [{}, POST])), MODEL
    )
    assert_rows(
        board.select(
            "speed",
            "n_services",
            "cheapest_firm",
            "cheapest_pct",
            "avg_pct",
            "dearest_pct",
        ),
        ("any", 2, "Mail", 2, 4, 6),
        ("same_day", 1, "Acme Pay", 6, 6, 6),
        ("one_hour", 0, None, None, None, None),
    )


def test_predict_fair_price(spark):
    competition = catalog.latest_competition(frame(spark, "quotes", [{}, POST]))
    offer_rows = [
        POST | {"send_amount_raw": "?"},
        {"corridor": "new"},
        {"send_amount_raw": "-1"},
    ]
    assert_rows(
        offers.predict_fair_price(
            frame(spark, "offers", offer_rows), competition, MODEL
        ),
        (1, "AAABBB", "Mail", 200, 2, 2),
        (2, "new", "Acme Pay", 200, 5, 6),
        (3, "AAABBB", "Acme Pay", -1, 2, None),
    )


def test_as_of_join_of_offers_to_quoted_prices(spark):
    history = quotes(
        spark,
        "period cost",
        ("2024_2Q", 1),
        ("2024_3Q", 2),
        ("2024_3Q", 4),
        ("2025_2Q", 9),
    )
    assert_rows(
        offers.join_quoted_prices_as_of(
            frame(spark, "offers", [{}, {"seen_at": datetime(2020, 1, 1)}]), history
        ),
        (1, "user", "2025_1Q", 5, "2024_3Q", 2, 2, 3, 4, True),
        (2, "user", "2020_1Q", 5, None, 0, None, None, None, None),
    )


def test_firm_price_effects(spark):
    """Corridor y costs 10 more than x, and within y firm B costs 2 less than A. The overall mean is 11.5."""
    rows = [("A", "x", 5), ("A", "y", 15), ("B", "y", 13), ("B", "y", 13)]
    a, b = sorted(
        effects.firm_price_effects(
            prepared(spark, "firm corridor cost", *rows)
        ).collect()
    )
    assert (a[1:4], b[1:4]) == ((2, 2, 10), (2, 1, 13))
    assert (a.adjusted_cost_pct, b.adjusted_cost_pct) == approx((12.5, 10.5), abs=1e-3)


def test_cost_by_category(spark):
    result = market.cost_by_category(
        prepared(spark, "firm_type cost", *zip("AAAB", (3, 4, 8, 1)))
    )
    by_type = result.filter(col("input_column") == "firm_type").drop("input_column")
    assert_rows(by_type, ("A", 3, 5, 4, 1, 1), ("B", 1, 1, 1, 1, 0))


def test_channel_cost_ranking(spark):
    rows = [
        ("Cash", "A", 2),
        ("Cash", "B", 6),
        ("Door", "A", 4),
        ("Phone", "A", 9),
        ("Phone", "A", 7),
    ]
    result = market.channel_cost_ranking(
        prepared(spark, "pickup_method firm cost", *rows)
    )
    expected = [("Cash", 2, 2, 4, 1), ("Door", 1, 1, 4, 1), ("Phone", 2, 1, 8, 3)]
    assert_rows(
        result.drop("corridor", "payment_instrument", "sending_location"), *expected
    )


def test_target_progress(spark):
    rows = [("East", "x", 3), ("East", "y", 5), ("West", "x", 1), ("West", "z", 99)]
    assert_rows(
        market.target_progress(
            quotes(spark, "destination_region corridor cost", *rows)
        ).drop("period"),
        ("East", 2, 1, 4, 2, 1),
        ("West", 1, 1, 1, 1, 1),
        (None, 3, 2, 3, 2, 1),
    )


def test_corridor_competition_and_cheapest_firm_turnover(spark):
    rows = [
        ("Q1", "A", 2),
        ("Q1", "B", 4),
        ("Q2", "A", 1),
        ("Q4", "B", 3),
        ("Q4", "C", 5),
    ]
    competition = market.corridor_competition(
        quotes(spark, "period firm cost", *rows)
    ).drop("corridor")
    expected = [
        ("Q1", 2, 3, None, None, None),
        ("Q2", 1, 1, "Q1", 0, 1),
        ("Q4", 2, 4, "Q2", 2, 1),
    ]
    assert_rows(competition, *expected)
    turnover = market.cheapest_firm_turnover(prepared(spark, "period firm cost", *rows))
    assert_rows(turnover, ("AAABBB", 3, 2, 1, 2, "B"))
