"""Tests for publishing and serving an updated catalog without retraining."""

import shutil

import pytest

from feescope.plans import catalog, serving, streams
from feescope.plans.options import Options
from feescope.sources.bundles import MODEL_TABLES
from tests.support import assert_same_rows, read_stored_rows, write_tables


@pytest.fixture
def data(tmp_path, small_dir):
    """Create a data directory with one synthetic firm each in the quotes, the release and the offers."""
    data_dir = tmp_path / "data"
    released_quote = {"quote_id": 9, "firm": "Released", "period": "2025_2Q"}
    write_tables(
        data_dir,
        quotes=[{}],
        quote_updates=[released_quote],
        offers=[{"firm": "Offered"}],
        requests=[{}],
    )
    for name in MODEL_TABLES:
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    return data_dir


def collect_firms(ranked_df) -> set[str]:
    return {row.firm for row in ranked_df.collect()}


def test_released_service_is_served_using_only_published_bundle(spark, data, tmp_path):
    assert collect_firms(serving.rank_published_services(spark, data, tmp_path)) == {
        "Acme Pay"
    }
    ranked_df = serving.refresh_publish_and_serve(spark, data, tmp_path)
    expected = {
        ("Acme Pay", "survey", False),
        ("Released", "survey", True),
        ("Offered", "user", True),
    }
    assert set(ranked_df.select("firm", "origin", "newly_listed").collect()) == expected
    assert_same_rows(
        serving.refresh_publish_and_serve(spark, data, tmp_path), ranked_df
    )

    write_tables(tmp_path / "desk", requests=[{}])
    assert_same_rows(
        serving.rank_published_services(spark, tmp_path / "desk", tmp_path), ranked_df
    )
    assert (
        serving.serve_published_bundle(spark, tmp_path / "desk", tmp_path)
        .first()
        .n_services
        == 3
    )
    for name in MODEL_TABLES:
        assert read_stored_rows(
            max(tmp_path.glob("bundle/v*")), name
        ) == read_stored_rows(data, name)


def test_shorter_lookback_window_drops_older_service(spark, data):
    ranked_df = serving.refresh_publish_and_serve(
        spark, data, options=Options(n_periods=1)
    )
    assert collect_firms(ranked_df) == {"Released", "Offered"}


def test_stored_and_streamed_catalogs_can_be_served(spark, data, tmp_path):
    catalog.refresh_service_catalog(spark, data, tmp_path)
    assert collect_firms(serving.serve_stored_catalog(spark, data, tmp_path)) == {
        "Acme Pay",
        "Released",
    }
    streams.stream_service_catalog(spark, data, tmp_path)
    assert collect_firms(serving.serve_streamed_catalog(spark, data, tmp_path)) == {
        "Acme Pay"
    }
