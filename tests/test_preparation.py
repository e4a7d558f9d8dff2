import pytest

from feescope.operators import encoding, preparation, profiling
from feescope.schema import MissingColumnsError
from feescope.workspace import create_small_dataframe
from tests.support import column, frame


def test_clean_target_keeps_costs_from_0_to_50(spark):
    costs = [None, "..", "5%", "5d", "nan", "-0.01", "0", " 5 ", "1e1", "50", "50.01"]
    clean_df = preparation.clean_target(
        frame(spark, "quotes", [{"total_cost_raw": cost} for cost in costs])
    )
    assert column(clean_df, "total_cost_pct", "quote_id") == [0, 5, 10, 50]


def test_drops_corridors_with_fewer_than_20_quotes(either_size, spark):
    quotes_df = frame(
        spark,
        "quotes",
        [{"corridor": c} for c in ["thin"] * 19 + ["busy"] * 20 + [None] * 25],
    )
    for filtered_df in (
        preparation.drop_low_volume_corridors(quotes_df),
        preparation.prepare_quotes(quotes_df),
    ):
        assert column(filtered_df, "corridor", "quote_id") == ["busy"] * 20


def test_volume_and_firm_counts_include_quotes_dropped_downstream(spark):
    rows = [
        {"firm": "A"},
        {"firm": "A"},
        {"firm": None},
        {"firm": None, "period": "2020_1Q"},
    ]
    rows += [
        {"firm": "B", "send_amount_raw": "-1"},
        {"firm": "C", "total_cost_raw": "51"},
    ]
    rows += [{"period": None}] * 15
    prepared_df = preparation.prepare_quotes(frame(spark, "quotes", rows))
    assert column(prepared_df, "corridor_firm_count", "quote_id") == [2, 2, 2, 0]


def test_rejected_quotes_report_first_applicable_reason(spark):
    rows_by_reason = {
        "cost_missing": {"total_cost_raw": None, "corridor": None},
        "cost_not_number": {"total_cost_raw": ""},
        "cost_negative": {"total_cost_raw": "-0.01"},
        "cost_too_high": {"total_cost_raw": "50.01", "period": None},
        "corridor_missing": {"corridor": None, "period": None},
        "corridor_thin": {"corridor": "thin", "period": None},
        "period_missing": {"period": None, "send_amount_raw": "-1"},
        "amount_unusable": {"send_amount_raw": "-1"},
    }
    quotes_df = frame(
        spark, "quotes", [*rows_by_reason.values(), *[{"send_amount_raw": "$5"}] * 20]
    )
    assert column(preparation.rejected_quotes(quotes_df), "reason", "quote_id") == list(
        rows_by_reason
    )


def test_missing_columns_error_lists_column_names(spark):
    quotes_df = frame(spark, "quotes", [{}]).drop("firm", "total_cost_raw", "note")
    with pytest.raises(
        MissingColumnsError,
        match="quotes lacks required columns: firm, total_cost_raw$",
    ):
        preparation.prepare_quotes(quotes_df)


def test_summaries_handle_empty_input(spark):
    empty_df = frame(spark, "quotes", [])
    assert [row[1:] for row in preparation.stage_counts(empty_df).collect()] == [
        (0, 0)
    ] * 6
    assert preparation.target_summary(empty_df).collect() == [(0, 0, None, None)]


def test_drops_only_all_null_columns(spark):
    df = create_small_dataframe(
        spark,
        [(None, "", None), (None, None, 1)],
        "`a.b` string, blank string, one int",
    )
    result_df, profile_df = profiling.drop_empty_columns(df)
    assert (result_df.columns, result_df.count()) == (["blank", "one"], 2)
    assert set(profile_df.collect()) == {
        ("a.b", 2, 0, True),
        ("blank", 2, 1, False),
        ("one", 2, 1, False),
    }


def test_first_values_skip_nulls(spark):
    quotes_df = frame(
        spark, "quotes", [{"firm_type": value} for value in (None, "x", "a")]
    )
    assert profiling.corridor_first_values(quotes_df).first().firm_type == "x"


def test_reference_level_is_first_in_code_point_order(spark):
    firm_types = ["cash", None, "Bank,Post", "..", "\U0001f4b8", "ｚ"]
    prepared_df = preparation.prepare_quotes(
        frame(spark, "quotes", [{"firm_type": t} for t in firm_types]), 1
    )
    features_df = encoding.feature_schema(prepared_df).dropna(subset="feature_index")
    levels = ["Bank,Post", "UNK", "cash", "ｚ", "\U0001f4b8"]
    expected_names = [
        "log_send_usd",
        "corridor_firm_count",
        *(f"firm_type_{level}" for level in levels),
    ]
    assert sorted(
        features_df.select("feature_index", "feature_name").collect()
    ) == list(enumerate(expected_names))


def test_correlation_is_omitted_for_constant_features_or_costs(spark):
    def compute_correlations(costs):
        rows = [
            {"firm_type": "AB"[i % 2], "total_cost_raw": costs[i % 2]}
            for i in range(30)
        ]
        prepared_df = preparation.prepare_quotes(
            frame(spark, "quotes", rows).repartition(7)
        )
        return encoding.feature_correlation(prepared_df).collect()

    assert compute_correlations(["7.3", "0.1"]) == [
        (1, "firm_type_B", pytest.approx(-1), pytest.approx(1))
    ]
    assert compute_correlations(["0.1", "0.1"]) == []
