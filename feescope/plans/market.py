"""Jobs that analyze observed prices and competition."""

from pyspark.sql import DataFrame, SparkSession

from feescope.models import effects
from feescope.operators import estimates, market, offers
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.sources.tables import read_table


def cost_by_category(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Compare cost across firm types, channels, speeds, regions and income groups."""
    return market.cost_by_category(inputs.prepared(spark, data_dir, options))


def channel_cost_ranking(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Rank each corridor's channels (payment instrument, sending location, pickup method) by median cost."""
    return market.channel_cost_ranking(inputs.prepared(spark, data_dir, options))


def target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each destination region's quarterly progress toward the 3% cost target."""
    return market.target_progress(inputs.quotes(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cost quantiles by quarter and source region, with at most 0.1% rank error."""
    return estimates.cost_quantiles(inputs.quotes(spark, data_dir))


def corridor_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report firm count, entries, exits and mean cost per corridor and quarter."""
    return market.corridor_competition(inputs.quotes(spark, data_dir))


def cheapest_firm_turnover(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Measure how often each corridor's cheapest firm changes, to gauge how soon recommendations go stale."""
    return market.cheapest_firm_turnover(inputs.prepared(spark, data_dir, options))


def firm_type_premium(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate each firm type's cost premium, controlling for corridor and payment instrument."""
    return effects.firm_type_premium(inputs.prepared(spark, data_dir, options))


def cost_speed_drivers(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Test whether the firm types, channels and locations that lower cost also increase transfer speed."""
    return effects.cost_speed_drivers(
        inputs.materialize_prepared_quotes(inputs.quotes(spark, data_dir), options)
    )


def firm_price_effects(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate each firm's price level, controlling for corridor effects."""
    return effects.firm_price_effects(inputs.prepared(spark, data_dir, options))


def offer_vs_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to the latest quoted prices for the same service as of the offer's quarter."""
    return offers.join_quoted_prices_as_of(
        read_table(spark, data_dir, "offers"), inputs.quotes(spark, data_dir)
    )
