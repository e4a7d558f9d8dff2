"""Check that the sketch-based jobs match exact results within their documented error bounds."""

import math

import pytest

from feescope.operators import estimates
from feescope.plans import audit, catalog, market
from feescope.plans.common_sql import CLEAN, SCORED
from feescope.schema import SERVICE
from tests.support import frame, run_sql, read_stored_rows


@pytest.fixture(params=["supplied", "messy"])
def folder(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.01")


def assert_near_quantiles(values, estimates_by_quantile):
    sorted_values, n = sorted(values), len(values)
    for quantile, estimate in estimates_by_quantile.items():
        min_rank = math.floor((quantile - 0.001) * n)
        max_rank = math.ceil((quantile + 0.001) * n) + 1
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, n) - 1]
        )


def test_residual_quartiles(spark, folder):
    query = f"WITH RECURSIVE {SCORED} SELECT destination_region, list(residual) FROM residuals GROUP BY 1"
    exact = dict(row.values() for row in run_sql(folder, query).to_pylist())
    rows = audit.approx_residual_quartiles(spark, folder).collect()
    assert {row.destination_region: row.n_quotes for row in rows} == {
        k: len(v) for k, v in exact.items()
    }
    for row in rows:
        residuals = exact[row.destination_region]
        assert row.mean_residual == pytest.approx(sum(residuals) / len(residuals))
        assert_near_quantiles(residuals, {0.25: row.q1, 0.5: row.q2, 0.75: row.q3})


def test_cost_quantiles(spark, folder):
    query = f"""WITH {CLEAN}
        SELECT period, coalesce(source_region, 'UNK') AS region, list(total_cost_pct) AS costs
        FROM clean WHERE period IS NOT NULL GROUP BY ROLLUP (period, region)"""
    exact = {
        (row["period"], row["region"]): row["costs"]
        for row in run_sql(folder, query).to_pylist()
    }
    rows = market.approx_cost_quantiles(spark, folder).collect()
    assert {row[:2]: row.n_quotes for row in rows} == {
        key: len(costs) for key, costs in exact.items()
    }
    for row in rows:
        assert_near_quantiles(
            exact[row[:2]], {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}
        )


def test_trailing_coverage(either_size, spark, folder):
    quotes = read_stored_rows(folder, "quotes")
    periods = sorted({quote["period"] for quote in quotes} - {None})
    rows = catalog.approx_survey_coverage(spark, folder).orderBy("period").collect()
    assert [row.period for row in rows] == periods
    for i, row in enumerate(rows):
        window = periods[max(i - 7, 0) : i + 1]
        window_quotes = [quote for quote in quotes if quote["period"] in window]
        assert (row.first_period, row.n_quotes) == (window[0], len(window_quotes))
        exact = [
            len({tuple(quote[name] for name in SERVICE) for quote in window_quotes})
        ]
        exact += [
            len({quote[name] for quote in window_quotes} - {None})
            for name in ("firm", "corridor")
        ]
        assert list(row[3:]) == pytest.approx(exact, rel=0.05, abs=2)


def test_coverage_distinguishes_nulls_from_empty_strings(spark):
    null_key = dict.fromkeys(SERVICE)
    rows = [null_key | {name: ""} for name in SERVICE] + [
        null_key | {"period": "2020_1Q"}
    ]
    coverage = estimates.trailing_coverage(frame(spark, "quotes", rows)).orderBy(
        "period"
    )
    assert [row[3:] for row in coverage.collect()] == [(1, 0, 0), (6, 1, 1)]
