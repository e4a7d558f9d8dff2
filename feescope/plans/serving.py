"""Serving jobs that score services and offers with the deployed model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feescope.models.ensemble import TreeEnsemble
from feescope.operators import catalog as services
from feescope.operators import comparison, explanation, offers, routes
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.schema import SERVICE
from feescope.sources.bundles import (
    Bundle,
    load_bundle,
    load_model,
    publish_bundle,
    stored_model_tables,
)
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import read_table, write_table
from feescope.workspace import materialize


def _load_catalog_and_model(
    spark: SparkSession, data_dir: str, options: Options
) -> tuple[DataFrame, TreeEnsemble]:
    # Load the model first to fail fast if it is missing, before reading any quotes.
    model = load_model(spark, data_dir)
    return inputs.catalog(spark, data_dir, options), model


def _read_valid_requests(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    return comparison.valid_requests(read_table(spark, data_dir, "requests"), *kept)


def _build_request_summaries(
    spark: SparkSession, data_dir: str, options: Options, *kept: str
) -> DataFrame:
    valid_requests = _read_valid_requests(spark, data_dir, *kept)
    return comparison.summarize_requests(
        valid_requests, *_load_catalog_and_model(spark, data_dir, options)
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the comparison form's defaults and limits to requests and report any rejection reason."""
    return comparison.validate_requests(read_table(spark, data_dir, "requests"))


def price_services(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Predict the cost, fee and payout of every service for each request's route and amount."""
    valid_requests = _read_valid_requests(spark, data_dir)
    return comparison.price_services(
        valid_requests, *_load_catalog_and_model(spark, data_dir, options)
    )


def compare_services(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Rank the cheapest services for each request, with fee, payout and price band."""
    valid_requests = _read_valid_requests(spark, data_dir)
    return comparison.compare_services(
        valid_requests, *_load_catalog_and_model(spark, data_dir, options)
    )


def comparison_table(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Format each request's ranking for display, with prices as percentage and dollar strings."""
    return comparison.format_comparison(
        compare_services(spark, data_dir, options=options)
    )


def compare_services_summary(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Return each request's cheapest service, cheapest fast service, savings and gap to the 3% target."""
    return _build_request_summaries(spark, data_dir, options).select(
        "request_id",
        "n_services",
        "cheapest_firm",
        "cheapest_pct",
        "cheapest_usd",
        "cheapest_fast_firm",
        "cheapest_fast_pct",
        "cheapest_fast_usd",
        "avg_pct",
        "savings_usd",
        "meets_target",
        "target_gap_pp",
    )


def comparison_captions(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Build display captions for each request's cheapest service and cheapest fast service."""
    return comparison.build_captions(_build_request_summaries(spark, data_dir, options))


def savings_by_route(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Aggregate the savings from choosing the cheapest service by route and month."""
    return comparison.savings_by_route(
        _build_request_summaries(spark, data_dir, options, "requested_at")
    )


def unserved_demand(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Return the routes with requests that match no service."""
    valid_requests = _read_valid_requests(spark, data_dir)
    return comparison.unserved_demand(
        valid_requests, inputs.catalog(spark, data_dir, options)
    )


def route_price_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Write each route's minimum and average price for sending $200 to ``route_price_board``."""
    board = routes.build_price_board(*_load_catalog_and_model(spark, data_dir, options))
    return write_table(
        board, inputs.resolve_output_folder(spark, output_dir), "route_price_board"
    )


def amount_regressivity(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Compare the percentage cost of sending $200 versus $500 on each route."""
    return routes.amount_regressivity(
        *_load_catalog_and_model(spark, data_dir, options)
    )


def cheapest_firm_by_amount(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Return the cheapest firm for each route and amount range."""
    return routes.cheapest_firm_by_amount(
        *_load_catalog_and_model(spark, data_dir, options)
    )


def speed_premium_by_competition(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Summarize the price premium for fast services by number of competing firms."""
    return routes.speed_premium_by_competition(
        *_load_catalog_and_model(spark, data_dir, options)
    )


def competition_feature_skew(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Measure training-serving skew in each corridor's firm count and its effect on predicted prices."""
    catalog, model = _load_catalog_and_model(spark, data_dir, options)
    return routes.competition_feature_skew(
        catalog, inputs.prepared(spark, data_dir, options), model
    )


def explain_service_price(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Attribute each service's predicted price to amount, competition, firm type, channel and geography."""
    catalog, model = _load_catalog_and_model(spark, data_dir, options)
    baseline_quote = explanation.typical_quote(
        inputs.prepared(spark, data_dir, options)
    )
    return explanation.explain_prices(catalog, model, baseline_quote)


def predict_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fair price of every offer in batch, including unseen feature combinations."""
    model = load_model(spark, data_dir)
    competition = services.latest_competition(inputs.quotes(spark, data_dir))
    return offers.predict_fair_price(
        read_table(spark, data_dir, "offers"), competition, model
    )


def answer_from_bundle(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the cheapest service and savings for each valid request, using only a published bundle."""
    valid_requests = comparison.valid_requests(requests)
    return comparison.summarize_requests(
        valid_requests, bundle.catalog, bundle.model
    ).select(
        "request_id",
        "amount_usd",
        "n_services",
        "cheapest_firm",
        "cheapest_pct",
        "avg_pct",
        "savings_usd",
    )


def serve_published_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
    fallbacks: Sequence[str] = (),
) -> DataFrame:
    """Serve requests from the bundle in ``output_dir``, without reading quotes or training.

    If there is no complete bundle there, try the ``fallbacks`` locations in order. If none is found,
    first publish the deployed model with a newly built catalog.
    """
    bundle = _load_or_publish_bundle(
        spark,
        data_dir,
        inputs.resolve_output_folder(spark, output_dir),
        options,
        fallbacks,
    )
    return answer_from_bundle(read_table(spark, data_dir, "requests"), bundle)


def rank_from_bundle(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Rank the services for each valid request, using only a published bundle.

    The ``origin`` and ``newly_listed`` columns are included if the bundle's catalog has them.
    """
    optional_columns = [
        name for name in ("origin", "newly_listed") if name in bundle.catalog.columns
    ]
    service_columns = (*SERVICE, "firm_type", "speed_actual", *optional_columns)
    return comparison.top_services(
        comparison.valid_requests(requests),
        bundle.catalog,
        bundle.model,
        service_columns,
    )


def rank_published_services(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
    fallbacks: Sequence[str] = (),
) -> DataFrame:
    """Rank the services for each request, using the same bundle as ``serve_published_bundle``."""
    bundle = _load_or_publish_bundle(
        spark,
        data_dir,
        inputs.resolve_output_folder(spark, output_dir),
        options,
        fallbacks,
    )
    return rank_from_bundle(read_table(spark, data_dir, "requests"), bundle)


def refresh_publish_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Refresh the catalog with a release and external offers, then serve it without retraining.

    The bundle is republished with the new catalog and reloaded to rank the services for each request.
    """
    folder = inputs.resolve_output_folder(spark, output_dir)
    requests, external_offers = (
        read_table(spark, data_dir, name) for name in ("requests", "offers")
    )
    current_bundle = _load_or_publish_bundle(spark, data_dir, folder, options)
    merged_quotes = inputs.read_merged_quotes(spark, data_dir, services.QUOTE_COLUMNS)
    survey_catalog = materialize(
        services.build_catalog(merged_quotes, options.n_periods)
    )
    competition = services.latest_competition(merged_quotes)
    extended_catalog = services.extend_with_offers(
        survey_catalog, services.latest_offers(external_offers), competition
    )
    flagged_catalog = services.mark_newly_listed(
        extended_catalog, inputs.catalog(spark, data_dir, options)
    )
    return rank_from_bundle(
        requests, _republish_bundle(current_bundle.folder, flagged_catalog, folder)
    )


def serve_stored_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the built, refreshed or extended catalog in ``output_dir`` and rank services from it."""
    return _serve_catalog(
        spark, data_dir, inputs.resolve_output_folder(spark, output_dir), "catalog"
    )


def serve_streamed_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the streaming job's catalog in ``output_dir`` and rank services from it."""
    return _serve_catalog(
        spark, data_dir, inputs.resolve_output_folder(spark, output_dir), "live_catalog"
    )


def _serve_catalog(
    spark: SparkSession, data_dir: str, folder: str, kept_as: str
) -> DataFrame:
    catalog = SnapshotStore(spark, f"{folder}/{kept_as}").read("catalog")
    model_folder = SnapshotStore(spark, f"{folder}/bundle").latest() or data_dir
    requests = read_table(spark, data_dir, "requests")
    return rank_from_bundle(requests, _republish_bundle(model_folder, catalog, folder))


def _load_or_publish_bundle(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    options: Options,
    fallbacks: Sequence[str] = (),
) -> Bundle:
    try:
        return load_bundle(spark, [f"{folder}/bundle", *fallbacks])
    except FileNotFoundError:
        return _republish_bundle(
            data_dir, inputs.catalog(spark, data_dir, options), folder
        )


def _republish_bundle(model_folder: str, catalog: DataFrame, folder: str) -> Bundle:
    """Publish ``catalog`` with the unchanged model from ``model_folder``, then reload the bundle."""
    spark = catalog.sparkSession
    location = f"{folder}/bundle"
    publish_bundle(location, stored_model_tables(spark, model_folder), catalog)
    return load_bundle(spark, [location])
