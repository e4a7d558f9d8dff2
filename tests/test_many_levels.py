"""Check that model fitting handles a dirty categorical column with thousands of distinct values."""

import numpy as np
import pytest
from feescope.models.effects import firm_type_premium
from feescope.operators.preparation import prepare_quotes
from feescope.sources.bundles import load_model
from feescope.workspace import materialize
from tests.support import LARGE_SCALE_CONF, frame, settings


@pytest.fixture(scope="module")
def dirty(spark):
    """Return quotes with 3,000 synthetic firm types. The last in sort order is frequent and costs 20 points more."""
    rng = np.random.default_rng(0)
    rows = [
        {
            "firm_type": f"type {n:04d}",
            "total_cost_raw": str(5 + rng.random() + 20 * (n == 2999)),
        }
        for n in [*range(3000), *range(3000), *[2999] * 500]
    ]
    return materialize(prepare_quotes(frame(spark, "quotes", rows)))


@pytest.fixture
def collected_sizes(spark, dirty, monkeypatch):
    """Record the row count of each collected Arrow table, using a config where nothing can be broadcast."""
    row_counts = []
    original_to_arrow = type(dirty).toArrow

    def to_arrow_spy(df):
        row_counts.append(len(table := original_to_arrow(df)))
        return table

    monkeypatch.setattr(type(dirty), "toArrow", to_arrow_spy)
    with settings(spark, LARGE_SCALE_CONF):
        yield row_counts


def test_premiums_collect_only_per_level_aggregates(dirty, collected_sizes):
    premiums = firm_type_premium(dirty).orderBy("firm_type").toPandas()
    assert max(collected_sizes) <= len(premiums) + 2
    expected = premiums.mean_cost_pct - premiums.mean_cost_pct[0]
    np.testing.assert_allclose(premiums.premium_pp, expected, atol=1e-8)


def test_premiums_with_46_firm_types_and_46_instruments(spark):
    rows = [
        {
            "firm_type": f"type {t:02d}",
            "payment_instrument": f"way {i}",
            "corridor": f"corridor {(t * i) % 5}",
            "total_cost_raw": str(t / 4 + i / 8 + (t * i) % 5),
        }
        for t in range(46)
        for i in range(46)
    ]
    premiums = (
        firm_type_premium(prepare_quotes(frame(spark, "quotes", rows)))
        .orderBy("firm_type")
        .toPandas()
    )
    np.testing.assert_allclose(premiums.premium_pp, np.arange(46) / 4, atol=1e-9)
