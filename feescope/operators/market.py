"""Price and competition metrics computed from observed quotes, without a model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    rank,
    struct,
    when,
)

from feescope.functions.pricing import is_high_cost, meets_target
from feescope.operators import distribution
from feescope.operators.encoding import LEVEL_KEY, unpivot_categoricals
from feescope.operators.ordering import with_run_number
from feescope.operators.preparation import clean_target, fill_categoricals
from feescope.schema import CHANNEL, COST, select_required


def cost_by_category(prepared: DataFrame) -> DataFrame:
    """Compute the mean cost, exact median cost and low- and high-cost quote counts per category level."""
    cost = col("value")
    return (
        distribution.build_frequency_table(
            unpivot_categoricals(prepared, COST), LEVEL_KEY, col(COST)
        )
        .groupBy(*LEVEL_KEY)
        .agg(
            distribution.count().alias("n_quotes"),
            distribution.mean().alias("mean_cost_pct"),
            distribution.quantile(0.5).alias("median_cost_pct"),
            distribution.count(meets_target(cost)).alias("n_low"),
            distribution.count(is_high_cost(cost)).alias("n_high"),
        )
    )


def channel_cost_ranking(prepared: DataFrame) -> DataFrame:
    """Rank each corridor's channels (payment, sending and pickup method) by exact median cost."""
    keys = ["corridor", *CHANNEL]
    medians = (
        distribution.build_frequency_table(prepared, keys, col(COST))
        .groupBy(*keys)
        .agg(distribution.quantile(0.5).alias("median_cost_pct"))
    )
    counts = prepared.groupBy(*keys).agg(
        count("*").alias("n_quotes"), count_distinct("firm").alias("n_firms")
    )
    # Each window partition has one row per channel, regardless of the corridor's quote count.
    cost_window = Window.partitionBy("corridor").orderBy(F.round("median_cost_pct", 6))
    return counts.join(medians, keys).withColumn(
        "rank", rank().over(cost_window).cast("long")
    )


def target_progress(quotes: DataFrame) -> DataFrame:
    """Count quotes and corridors meeting the cost target per quarter, by region and overall (null region)."""
    keys = ("period", "destination_region")
    quotes = select_required(quotes, (*keys, "corridor", "total_cost_raw"), "quotes")
    corridor_stats = (
        fill_categoricals(clean_target(quotes).dropna(subset="period"))
        .groupBy(*keys, "corridor")
        .agg(
            count("*").alias("n"),
            count_if(meets_target(col(COST))).alias("meeting"),
            F.sum(COST).alias("cost"),
        )
    )
    return corridor_stats.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("n").alias("n_quotes"),
        F.sum("meeting").alias("n_meeting"),
        (F.sum("cost") / F.sum("n")).alias("mean_cost_pct"),
        count_distinct("corridor").alias("n_corridors"),
        count_distinct(when(col("meeting") > 0, col("corridor"))).alias(
            "n_corridors_meeting"
        ),
    )


def corridor_competition(quotes: DataFrame) -> DataFrame:
    """Compute the firm count, entries, exits and mean cost per corridor and quoted period.

    A firm is retained if it was last seen in the corridor's previous period, so counting firms by
    last-seen period avoids comparing sets of firms.
    """
    quotes = select_required(
        quotes, ("corridor", "period", "firm", "total_cost_raw"), "quotes"
    )
    firm_window = Window.partitionBy("corridor", "firm").orderBy("period")
    cohorts = (
        clean_target(quotes)
        .dropna(subset=["corridor", "period"])
        .groupBy("corridor", "period", "firm")
        .agg(count("*").alias("n"), F.sum(COST).alias("cost"))
        .withColumn("last_seen", lag("period").over(firm_window))
        .groupBy("corridor", "period", "last_seen")
        .agg(
            count("firm").alias("n_firms"),
            F.sum("n").alias("n"),
            F.sum("cost").alias("cost"),
        )
    )
    corridor_window = Window.partitionBy("corridor").orderBy("period")
    n_retained = when(
        col("newest.last_seen") == col("previous_period"), col("newest.n_firms")
    )
    n_retained = when(isnotnull("previous_period"), coalesce(n_retained, lit(0)))
    n_firms = col("corridor_firm_count")
    return (
        cohorts.groupBy("corridor", "period")
        .agg(
            F.sum("n_firms").alias("corridor_firm_count"),
            (F.sum("cost") / F.sum("n")).alias("mean_cost_pct"),
            F.max(struct("last_seen", "n_firms")).alias("newest"),
        )
        .withColumns(
            {
                "previous_period": lag("period").over(corridor_window),
                "n_before": lag(n_firms).over(corridor_window),
            }
        )
        .withColumns(
            {"n_entered": n_firms - n_retained, "n_left": col("n_before") - n_retained}
        )
        .drop("newest", "n_before")
    )


def cheapest_firm_turnover(prepared: DataFrame) -> DataFrame:
    """Measure how often each corridor's cheapest firm changes between consecutive quoted periods."""
    cheapest_firms = (
        prepared.dropna(subset="firm")
        .groupBy("corridor", "period")
        .agg(F.min(struct(COST, "firm"))["firm"].alias("winner"))
    )
    return (
        with_run_number(cheapest_firms, ["corridor"], "period", "winner")
        .groupBy("corridor", "run", "winner")
        .count()
        .groupBy("corridor")
        .agg(
            F.sum("count").alias("n_periods"),
            count_distinct("winner").alias("n_winners"),
            (count("*") - 1).alias("n_changes"),
            F.max("count").alias("longest_run"),
            max_by("winner", "run").alias("latest_winner"),
        )
    )
