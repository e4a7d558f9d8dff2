"""Streaming jobs. Each processes all available files, stops, and returns its output table.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from feescope.operators.catalog import latest_competition
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.sources.bundles import load_model
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import stream_table
from feescope.streaming import offers, quotes, releases, requests
from feescope.streaming.sinks import run_available_now


def stream_service_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Incrementally update the service catalog from the quote stream, including late-arriving quotes."""
    folder = f"{inputs.resolve_output_folder(spark, output_dir)}/live_catalog"
    run_available_now(
        quotes.maintain_catalog(
            stream_table(spark, data_dir, "quotes"), folder, options.n_periods
        )
    )
    return SnapshotStore(spark, folder).read("catalog")


def stream_corridor_competition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each corridor's firm counts and training eligibility from the quote stream."""
    folder = f"{inputs.resolve_output_folder(spark, output_dir)}/live_competition"
    run_available_now(
        quotes.maintain_competition(stream_table(spark, data_dir, "quotes"), folder)
    )
    return SnapshotStore(spark, folder).read("competition")


def stream_release_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update quarterly costs by region from a release's new and restated quotes."""
    folder = f"{inputs.resolve_output_folder(spark, output_dir)}/live_costs"
    update_stream = stream_table(spark, data_dir, "quote_updates")
    run_available_now(
        releases.maintain_costs(update_stream, inputs.quotes(spark, data_dir), folder)
    )
    return SnapshotStore(spark, folder).read("costs").drop("cost_sum")


def stream_compare_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Process each incoming comparison request exactly once."""
    folder = f"{inputs.resolve_output_folder(spark, output_dir)}/live_answers"
    request_stream = stream_table(spark, data_dir, "requests")
    model = load_model(spark, data_dir)
    run_available_now(
        requests.answer_requests(
            request_stream, inputs.catalog(spark, data_dir, options), model, folder
        )
    )
    return SnapshotStore(spark, folder).read("answers")


def stream_overpriced_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming offer that costs more than 1.25 times its predicted fair price."""
    folder = f"{inputs.resolve_output_folder(spark, output_dir)}/live_alerts"
    offer_stream = stream_table(spark, data_dir, "offers")
    model = load_model(spark, data_dir)
    competition = latest_competition(inputs.quotes(spark, data_dir))
    run_available_now(offers.alert_overpriced(offer_stream, competition, model, folder))
    return SnapshotStore(spark, folder).read("alerts")


def stream_residual_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor drift in the deployed model's residuals on incoming offers, by week and destination region."""
    folder = f"{inputs.resolve_output_folder(spark, output_dir)}/live_residuals"
    offer_stream = stream_table(spark, data_dir, "offers")
    model = load_model(spark, data_dir)
    competition = latest_competition(inputs.quotes(spark, data_dir))
    run_available_now(
        offers.monitor_residuals(offer_stream, competition, model, folder)
    )
    return SnapshotStore(spark, folder).read("weekly_residuals")
