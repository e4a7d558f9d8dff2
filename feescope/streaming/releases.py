"""Streaming job that maintains cost aggregates as a release upserts quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from feescope.functions.quotes import fill_unknown
from feescope.operators.joins import join_lookup
from feescope.operators.preparation import clean_target
from feescope.operators.release import get_latest_versions
from feescope.schema import COST, select_required
from feescope.sources.parts import Parts, partition_table
from feescope.sources.snapshots import Tables
from feescope.sources.tables import read_table
from feescope.streaming.sinks import fold_batches
from feescope.workspace import materialize, materialize_with_size

_GROUP_KEYS = ("period", "destination_region")
_QUOTE_COLUMNS = ("quote_id", *_GROUP_KEYS, "total_cost_raw")


def _compute_cost_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return each version's signed contribution to its group. Costs are decimal so retractions are exact."""
    return (
        clean_target(versions)
        .dropna(subset="period")
        .select(
            "period",
            fill_unknown("destination_region").alias("destination_region"),
            lit(sign).alias("n_quotes"),
            (sign * isnotnull("update_id").cast("int")).alias("n_from_release"),
            (sign * col(COST)).cast("decimal(28, 18)").alias("cost_sum"),
        )
    )


def _aggregate_costs(contributions: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("n_quotes", "n_from_release", "cost_sum")
    )
    return (
        contributions.groupBy(*_GROUP_KEYS)
        .agg(*totals)
        .filter(col("n_quotes") > 0)
        .withColumn("mean_cost_pct", col("cost_sum").cast("double") / col("n_quotes"))
    )


def maintain_costs(
    updates: DataFrame, quotes: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain ``costs``: count and mean cost by period and region over the latest quote versions.

    The quote table is read once, and the required columns are stored hash-partitioned by id. Each batch
    reads only the partitions for its ids, retracts the previous versions of those quotes and adds the
    latest ones, so stale and duplicate updates have no net effect.
    """
    spark = updates.sparkSession
    updates = select_required(updates, (*_QUOTE_COLUMNS, "update_id"), "quote_updates")
    base_quotes = select_required(quotes, _QUOTE_COLUMNS, "quotes")
    base_quotes = base_quotes.withColumn("update_id", lit(None).cast("long"))

    def merge_batch(previous_path: str, batch: DataFrame) -> Tables:
        originals_table, updates_table = (
            Parts.stored(spark, previous_path, name)
            for name in ("originals", "applied_updates")
        )
        quote_ids = materialize_with_size(batch.select("quote_id").distinct())
        affected_partitions = updates_table.touched_by(quote_ids.frame)
        previous_updates = updates_table.read(affected_partitions)
        history = originals_table.read(affected_partitions).unionByName(
            previous_updates
        )
        old_versions = materialize(
            get_latest_versions(
                join_lookup(
                    history, quote_ids, ["quote_id"], "left_semi", spread_by=None
                )
            )
        )
        deltas = _compute_cost_deltas(old_versions, -1).union(
            _compute_cost_deltas(
                get_latest_versions(old_versions.unionByName(batch)), 1
            )
        )
        return {
            "originals": originals_table.unchanged(),
            "applied_updates": updates_table.replacing(
                affected_partitions,
                get_latest_versions(previous_updates.unionByName(batch)),
            ),
            "costs": _aggregate_costs(
                read_table(spark, previous_path, "costs")
                .drop("mean_cost_pct")
                .unionByName(deltas)
            ),
        }

    initial_tables = {
        "originals": partition_table(base_quotes, ["quote_id"]),
        "applied_updates": partition_table(base_quotes.limit(0), ["quote_id"]),
        "costs": _aggregate_costs(_compute_cost_deltas(base_quotes, 1)),
    }
    return fold_batches(updates, folder, merge_batch, initial_tables)
