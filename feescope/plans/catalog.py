"""Jobs that build, maintain and report on the service catalog."""

from pyspark.sql import DataFrame, SparkSession

from feescope.operators import catalog, estimates, firm_matching
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import has_table, read_table
from feescope.workspace import materialize


def _get_catalog_store(spark: SparkSession, output_dir: str | None) -> SnapshotStore:
    return SnapshotStore(
        spark, f"{inputs.resolve_output_folder(spark, output_dir)}/catalog"
    )


def _read_stored_tables(store: SnapshotStore) -> dict[str, DataFrame]:
    """Read the latest snapshot's ``catalog`` and, if present, its ``latest_offers`` and refreshed
    ``competition``. Storing them together lets offers and releases be applied in either order.
    """
    spark, version = store.spark, store.latest()
    names = ("catalog", "latest_offers", "competition") if version else ()
    return {
        name: read_table(spark, version, name)
        for name in names
        if has_table(spark, version, name)
    }


def _publish(
    store: SnapshotStore, services: DataFrame, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    if "latest_offers" in tables:
        services = catalog.extend_with_offers(
            services, tables["latest_offers"], tables["competition"]
        )
    return store.publish(tables | {"catalog": services})


def build_service_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Publish the latest quote for each service in the last eight quarters as the catalog."""
    services = inputs.catalog(spark, data_dir, options)
    return _get_catalog_store(spark, output_dir).publish({"catalog": services})[
        "catalog"
    ]


def refresh_service_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Apply a release to the stored catalog and report added, removed and changed services.

    Changes are relative to the catalog built from the quotes before the release, so a rerun gives the
    same report. Offer-only services remain in the catalog but are excluded from the report.
    """
    store = _get_catalog_store(spark, output_dir)
    old_catalog = inputs.catalog(spark, data_dir, options)
    if store.latest() is None:
        old_catalog = store.publish({"catalog": old_catalog})["catalog"]
    merged = inputs.read_merged_quotes(spark, data_dir, catalog.QUOTE_COLUMNS)
    changes = catalog.compare_catalogs(
        old_catalog, catalog.build_catalog(merged, options.n_periods)
    )
    tables = _read_stored_tables(store) | {
        "competition": catalog.latest_competition(merged),
        "changes": changes,
    }
    return _publish(store, catalog.apply_changes(changes), tables)["changes"]


def _extend_stored_catalog(
    store: SnapshotStore, data_dir: str, offers: DataFrame, options: Options
) -> DataFrame:
    tables = _read_stored_tables(store)
    quotes = inputs.quotes(store.spark, data_dir)
    if "catalog" not in tables:
        tables = store.publish(
            {"catalog": catalog.build_catalog(quotes, options.n_periods)}
        )
    if "competition" not in tables:
        tables["competition"] = materialize(catalog.latest_competition(quotes))
    latest_offers = catalog.latest_offers(offers)
    if "latest_offers" in tables:
        latest_offers = catalog.latest_offers(
            latest_offers.unionByName(tables["latest_offers"])
        )
    tables["latest_offers"] = materialize(latest_offers)
    return _publish(store, catalog.surveyed_services(tables["catalog"]), tables)[
        "catalog"
    ]


def extend_catalog_with_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Add services that appear only in published or user-reported offers to the stored catalog."""
    return _extend_stored_catalog(
        _get_catalog_store(spark, output_dir),
        data_dir,
        read_table(spark, data_dir, "offers"),
        options,
    )


def extend_catalog_with_matched_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Extend the catalog after correcting free-text firm names, so typos do not add duplicate services."""
    offers = read_table(spark, data_dir, "offers")
    corrected = firm_matching.with_matched_firms(
        offers, match_offer_firms(spark, data_dir, options=options)
    )
    return _extend_stored_catalog(
        _get_catalog_store(spark, output_dir), data_dir, corrected, options
    )


def match_offer_firms(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Fuzzy-match free-text firm names in offers to quoted firms to avoid duplicates when merging."""
    offers = read_table(spark, data_dir, "offers")
    quotes = inputs.quotes(spark, data_dir)
    return firm_matching.match_firms(offers, quotes, options.min_typo_length)


def recent_periods(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """List the quarters in the catalog's lookback window with their quote counts."""
    return catalog.recent_periods(inputs.quotes(spark, data_dir), options.n_periods)


def recent_window_summary(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Report the quarter range and total quote count of the catalog's lookback window."""
    return catalog.window_summary(inputs.quotes(spark, data_dir), options.n_periods)


def latest_service_quote(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Return the latest quote for each recent service, including those too incomplete for the catalog."""
    quotes = inputs.quotes(spark, data_dir)
    periods = catalog.collect_recent_periods(quotes, options.n_periods)
    return catalog.latest_service_quotes(catalog.filter_by_periods(quotes, periods))


def latest_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the firms per corridor in the latest quarter, as used to price services and offers."""
    return catalog.latest_competition(inputs.quotes(spark, data_dir))


def catalog_coverage(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Count the services, countries, corridors and firms in the catalog."""
    return catalog.coverage(inputs.catalog(spark, data_dir, options))


def source_countries(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """List the available source countries in menu order."""
    return catalog.source_countries(inputs.catalog(spark, data_dir, options))


def reachable_destinations(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """List each source country's destinations with at least one service, in menu order."""
    return catalog.reachable_destinations(inputs.catalog(spark, data_dir, options))


def catalog_backfill(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Backfill each source country's catalog coverage as of every past quarter."""
    return catalog.backfill(inputs.quotes(spark, data_dir), options.n_periods)


def defunct_firms(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """List each corridor's firms that have no quotes in the eight-quarter lookback window."""
    return catalog.defunct_firms(inputs.quotes(spark, data_dir), options.n_periods)


def approx_survey_coverage(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate distinct service, firm and corridor counts per eight-quarter window, within 5%."""
    return estimates.trailing_coverage(
        inputs.quotes(spark, data_dir), options.n_periods
    )
