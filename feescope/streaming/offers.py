"""Streaming jobs that score incoming offers against the served model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, trunc
from pyspark.sql.streaming import DataStreamWriter

from feescope.functions.errors import residual
from feescope.functions.quotes import has_usable_cost, fill_unknown
from feescope.models.ensemble import TreeEnsemble
from feescope.operators.offers import PRICING_COLUMNS, overpriced_offers, score_offers
from feescope.schema import select_required
from feescope.sources.snapshots import Tables
from feescope.sources.tables import read_table
from feescope.streaming.sinks import append_batches, deduplicate_stream, fold_batches
from feescope.workspace import (
    materialize,
    materialize_with_size,
    create_small_dataframe,
)

_ALERTS_SCHEMA = (
    "offer_id long, origin string, corridor string, firm string, "
    "actual_cost_pct double, predicted_fair_cost_pct double"
)
_WEEKS_SCHEMA = "week_start date, destination_region string, n_offers long, mean_residual double, rmse double"


def _deduplicate_usable_offers(offers: DataFrame, *extra_columns: str) -> DataFrame:
    selected_df = select_required(
        offers, (*PRICING_COLUMNS, "total_cost_raw", *extra_columns), "offers"
    )
    return deduplicate_stream(selected_df.filter(has_usable_cost()))


def alert_overpriced(
    offers: DataFrame, competition: DataFrame, model: TreeEnsemble, folder: str
) -> DataStreamWriter:
    """Write one row per overpriced offer to ``alerts``."""
    competition_lookup = materialize_with_size(competition)

    def build_alerts(batch: DataFrame) -> DataFrame:
        return overpriced_offers(score_offers(batch, competition_lookup, model))

    return append_batches(
        _deduplicate_usable_offers(offers, "origin", "firm"),
        folder,
        "alerts",
        _ALERTS_SCHEMA,
        build_alerts,
    )


def monitor_residuals(
    offers: DataFrame, competition: DataFrame, model: TreeEnsemble, folder: str
) -> DataStreamWriter:
    """Maintain ``weekly_residuals``: the model's mean residual and RMSE by region and ``seen_at`` week."""
    competition_lookup = materialize_with_size(competition)

    def merge_batch(previous_path: str, batch: DataFrame) -> Tables:
        # Treat each offer as a partial aggregate with a count of 1 so it can merge with the stored aggregates.
        batch_metrics = score_offers(
            materialize(batch), competition_lookup, model
        ).select(
            trunc(col("seen_at").cast("date"), "week").alias("week_start"),
            fill_unknown("destination_region").alias("destination_region"),
            lit(1).alias("n_offers"),
            residual().alias("mean_residual"),
            F.abs(residual()).alias("rmse"),
        )
        n_offers = col("n_offers")
        weekly_metrics = (
            read_table(offers.sparkSession, previous_path, "weekly_residuals")
            .unionByName(batch_metrics)
            .groupBy("week_start", "destination_region")
            .agg(
                F.sum(n_offers).alias("n_offers"),
                (F.sum(n_offers * col("mean_residual")) / F.sum(n_offers)).alias(
                    "mean_residual"
                ),
                sqrt(
                    F.sum(n_offers * col("rmse") * col("rmse")) / F.sum(n_offers)
                ).alias("rmse"),
            )
        )
        return {"weekly_residuals": weekly_metrics}

    initial_tables = {
        "weekly_residuals": create_small_dataframe(
            offers.sparkSession, [], _WEEKS_SCHEMA
        )
    }
    return fold_batches(
        _deduplicate_usable_offers(offers, "seen_at"),
        folder,
        merge_batch,
        initial_tables,
    )
