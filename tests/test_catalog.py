import pytest

from feescope.operators import catalog
from feescope.operators.release import Release
from feescope.plans import catalog as jobs
from feescope.schema import SERVICE, MissingColumnsError
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import read_table
from tests.support import assert_same_rows, frame


def build_catalog_rows(spark, rows, *columns):
    return set(
        catalog.build_catalog(frame(spark, "quotes", rows)).select(*columns).collect()
    )


def test_window_covers_latest_eight_available_periods(spark):
    periods = [f"{year}_2Q" for year in range(2010, 2020)]
    quotes = frame(spark, "quotes", [{"period": period} for period in [*periods, None]])
    assert catalog.collect_recent_periods(quotes) == periods[:1:-1]
    assert (
        catalog.collect_recent_periods(quotes.filter("period < '2013'"))
        == periods[2::-1]
    )


def test_deduplicates_services_by_latest_period_then_lowest_quote_id(spark):
    rows = [
        {"period": "2024_4Q", "speed_actual": "old"},
        {"speed_actual": "first"},
        {"speed_actual": "next"},
    ]
    assert build_catalog_rows(spark, rows, "speed_actual") == {("first",)}


def test_excludes_service_when_latest_quote_is_incomplete(spark):
    assert (
        build_catalog_rows(
            spark, [{"period": "2024_4Q"}, {"destination_name": None}], "firm"
        )
        == set()
    )


def test_firm_count_defaults_to_five_but_preserves_zero(spark):
    old = {"period": "2024_4Q"}
    rows = [old | {"corridor": "nameless"}, {"corridor": "nameless", "firm": None}]
    rows += [
        old | {"corridor": "gone"},
        {"corridor": None},
        {"corridor": "live", "total_cost_raw": "junk"},
    ]
    expected = {("gone", 5), ("nameless", 0), (None, 5), ("live", 1)}
    assert (
        build_catalog_rows(spark, rows, "corridor", "corridor_firm_count") == expected
    )


def test_catalog_is_empty_when_all_periods_are_null(spark):
    empty_catalog = catalog.build_catalog(frame(spark, "quotes", [{"period": None}]))
    assert catalog.coverage(empty_catalog).collect() == [(0, 0, 0, 0, 0)]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="source_code"):
        catalog.build_catalog(frame(spark, "quotes", [{}]).drop("source_code"))


def test_service_falls_back_to_older_quote_after_restatement(spark):
    rows = [
        {"firm": "A"},
        {"firm": "A", "period": "2024_4Q", "speed_actual": None},
        {"firm": "B"},
    ]
    quotes = frame(spark, "quotes", [*rows, {"firm": "C", "corridor": None}])
    updates = frame(
        spark,
        "quote_updates",
        [{"quote_id": 1, "firm": "D"}, {"quote_id": 3, "period": None}],
    )
    new_catalog = catalog.build_catalog(Release(updates).apply_to(quotes))
    changes = catalog.compare_catalogs(catalog.build_catalog(quotes), new_catalog)
    expected = {"A": "changed", "B": "removed", "C": "unchanged", "D": "added"}
    assert dict(changes.select("firm", "outcome").collect()) == expected
    assert_same_rows(catalog.apply_changes(changes), new_catalog)


def test_rebuild_fully_replaces_stored_catalog(spark, small_dir, messy_dir, tmp_path):
    jobs.build_service_catalog(spark, small_dir, tmp_path)
    jobs.build_service_catalog(spark, messy_dir, tmp_path)
    stored = SnapshotStore(spark, f"{tmp_path}/catalog").read("catalog")
    assert_same_rows(
        stored, catalog.build_catalog(spark.read.parquet(f"{messy_dir}/quotes.parquet"))
    )


@pytest.mark.parametrize(
    "job", [jobs.refresh_service_catalog, jobs.extend_catalog_with_offers]
)
def test_catalog_update_is_idempotent(spark, messy_dir, tmp_path, job):
    store = SnapshotStore(spark, f"{tmp_path}/catalog")
    report = job(spark, messy_dir, tmp_path)
    first_snapshot = store.read("catalog")
    assert_same_rows(job(spark, messy_dir, tmp_path), report)
    assert_same_rows(store.read("catalog"), first_snapshot)


def test_offers_and_release_can_be_applied_in_either_order(spark, messy_dir, tmp_path):
    offered = jobs.extend_catalog_with_offers(spark, messy_dir, tmp_path / "a").dropna(
        subset="offer_id"
    )
    report = jobs.refresh_service_catalog(spark, messy_dir, tmp_path / "a")
    assert_same_rows(
        jobs.refresh_service_catalog(spark, messy_dir, tmp_path / "b"), report
    )
    stored = read_table(spark, tmp_path / "a", "catalog")
    assert_same_rows(
        jobs.extend_catalog_with_offers(spark, messy_dir, tmp_path / "b"), stored
    )
    assert set(offered.select(*SERVICE).collect()) < set(
        stored.select(*SERVICE).collect()
    )
