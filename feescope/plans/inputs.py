"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feescope.operators.catalog import build_catalog
from feescope.operators.preparation import prepare_quotes
from feescope.operators.release import Release
from feescope.plans.options import DEFAULTS, Options
from feescope.schema import select_required
from feescope.sources.bundles import load_model
from feescope.sources.tables import read_table
from feescope.workspace import new_temp_path, store


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def read_merged_quotes(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the given quote columns after upserting the release in ``quote_updates``."""
    updates_df = read_table(spark, data_dir, "quote_updates")
    release = Release(
        select_required(updates_df, ("update_id", *columns), "quote_updates")
    )
    return release.apply_to(select_required(quotes(spark, data_dir), columns, "quotes"))


def prepared(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    return _prepare(quotes(spark, data_dir), options)


def materialize_prepared_quotes(
    raw_quotes_df: DataFrame, options: Options
) -> DataFrame:
    """Prepare and materialize quotes for jobs that scan them repeatedly. Reads the raw quotes twice."""
    return store(_prepare(raw_quotes_df, options), "prepared")


def scored(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the prepared quotes with the served model's prediction."""
    return load_model(spark, data_dir).predict(prepared(spark, data_dir, options))


def catalog(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    return build_catalog(quotes(spark, data_dir), options.n_periods)


def _prepare(raw_quotes_df: DataFrame, options: Options) -> DataFrame:
    return prepare_quotes(
        raw_quotes_df, options.min_quotes, options.held_out_pct, options.seed
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return str(output_dir).rstrip("/") if output_dir else new_temp_path(spark, "output")
