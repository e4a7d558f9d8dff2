"""Jobs that encode and analyze model features."""

from pyspark.sql import DataFrame, SparkSession

from feescope.operators import encoding, offers
from feescope.operators.catalog import latest_competition
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.schema import COST, MODEL_INPUTS
from feescope.sources.tables import read_table, write_table
from feescope.workspace import store


def feature_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS
) -> DataFrame:
    """Derive the categorical levels and feature order, and write them to ``feature_schema``."""
    schema_df = encoding.feature_schema(inputs.prepared(spark, data_dir, options))
    return write_table(
        schema_df, inputs.resolve_output_folder(spark, output_dir), "feature_schema"
    )


def design_matrix(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Encode the prepared quotes as a sparse matrix, with one row per quote and active feature."""
    prepared_df = inputs.prepared(spark, data_dir, options)
    prepared_df = store(prepared_df.select("quote_id", COST, *MODEL_INPUTS), "prepared")
    return encoding.sparse_features(
        prepared_df, "quote_id", encoding.feature_schema(prepared_df)
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each offer using the served model's feature list, to inspect the model's inputs."""
    deduped_df = offers.deduplicate_offers(
        read_table(spark, data_dir, "offers"), *offers.PRICING_COLUMNS
    )
    inputs_df = offers.with_model_inputs(
        deduped_df, latest_competition(inputs.quotes(spark, data_dir))
    )
    return encoding.sparse_features(
        inputs_df, "offer_id", read_table(spark, data_dir, "model_features")
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Rank the 15 features most strongly correlated with cost."""
    return encoding.feature_correlation(inputs.prepared(spark, data_dir, options))


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen levels in quotes and offers, which the served model silently treats as the baseline."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("quotes", "offers", "model_levels")
    )
    return encoding.unseen_levels(*tables)
