"""Streaming jobs that update the catalog and the competition feature from incoming quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from feescope.operators import catalog
from feescope.operators.preparation import clean_target, with_eligibility
from feescope.schema import SERVICE_DESCRIPTION, select_required
from feescope.sources.parts import Parts, partition_table
from feescope.sources.snapshots import Tables
from feescope.sources.tables import read_table
from feescope.streaming.sinks import deduplicate_stream, fold_batches
from feescope.workspace import materialize, create_small_dataframe

_COMPETITION_SCHEMA = "corridor string, period string, n_quotes long, corridor_firm_count long, eligible boolean"


def maintain_catalog(
    quotes: DataFrame, folder: str, n_periods: int = catalog.RECENT_PERIODS
) -> DataStreamWriter:
    """Incrementally maintain ``catalog`` so it matches a full rebuild over all quotes received.

    The period window only moves forward, so the only state needed is the window and each service's
    latest quote within it. That also determines competition: any firm quoted in the latest period
    has a service whose latest quote is from that period. Tables are partitioned by corridor, and
    a batch rewrites only the partitions of its quotes unless it advances the window.
    """
    spark = quotes.sparkSession
    quotes = select_required(quotes, catalog.QUOTE_COLUMNS, "quotes")

    def merge_batch(previous_path: str, batch: DataFrame) -> Tables:
        quotes_table, catalog_table = (
            Parts.stored(spark, previous_path, name)
            for name in ("newest_quotes", "catalog")
        )
        previous_periods = read_table(spark, previous_path, "window")
        window = catalog.collect_recent_periods(
            previous_periods.union(batch.select("period")), n_periods
        )
        batch = catalog.filter_by_periods(batch, window)
        affected_partitions = quotes_table.touched_by(batch)
        if window != catalog.collect_recent_periods(previous_periods, n_periods):
            affected_partitions |= set(quotes_table.paths)
        candidates = catalog.filter_by_periods(
            quotes_table.read(affected_partitions), window
        ).unionByName(batch)
        latest_quotes = materialize(catalog.latest_service_quotes(candidates))
        competition = catalog.latest_competition(latest_quotes, window)
        return {
            "window": create_small_dataframe(
                spark, [(period,) for period in window], "period string"
            ),
            "newest_quotes": quotes_table.replacing(affected_partitions, latest_quotes),
            "catalog": catalog_table.replacing(
                affected_partitions,
                catalog.build_catalog_rows(latest_quotes, competition),
            ),
        }

    empty_df = create_small_dataframe(spark, [], quotes.schema.toDDL())
    null_firm_count = lit(None).cast("long").alias("corridor_firm_count")
    initial_tables = {
        "window": empty_df.select("period"),
        "newest_quotes": partition_table(empty_df, ["corridor"]),
        "catalog": partition_table(
            empty_df.select(*SERVICE_DESCRIPTION, null_firm_count), ["corridor"]
        ),
    }
    return fold_batches(quotes, folder, merge_batch, initial_tables)


def maintain_competition(quotes: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain ``competition``: clean quote count, distinct firms and eligibility by corridor and period.

    Previously seen firms are tracked in the state store. Each batch contains only increments: one
    per quote, and one per firm that is new to its corridor and period.
    """
    group_keys = ["corridor", "period"]
    quotes = select_required(quotes, (*group_keys, "firm", "total_cost_raw"), "quotes")
    clean_df = (
        clean_target(quotes).dropna(subset=group_keys).select(*group_keys, "firm")
    )

    def build_deltas(df: DataFrame, n_quotes: int, n_firms: int) -> DataFrame:
        return df.select(
            *group_keys,
            lit(n_quotes).alias("n_quotes"),
            lit(n_firms).alias("corridor_firm_count")
        )

    def merge_batch(previous_path: str, batch: DataFrame) -> Tables:
        previous_df = read_table(quotes.sparkSession, previous_path, "competition")
        grouped_counts = (
            previous_df.drop("eligible").unionByName(batch).groupBy(*group_keys)
        )
        totals = (
            F.sum(name).alias(name) for name in ("n_quotes", "corridor_firm_count")
        )
        return {"competition": with_eligibility(grouped_counts.agg(*totals))}

    deltas = build_deltas(clean_df, 1, 0).union(
        build_deltas(deduplicate_stream(clean_df.dropna()), 0, 1)
    )
    initial_tables = {
        "competition": create_small_dataframe(
            quotes.sparkSession, [], _COMPETITION_SCHEMA
        )
    }
    return fold_batches(deltas, folder, merge_batch, initial_tables)
