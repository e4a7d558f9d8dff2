"""Persistence for models and serving bundles, which package a model, its features and a catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feescope.models.ensemble import MAX_NODES, TreeEnsemble
from feescope.models.features import FeatureSpace
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import has_table, resolve_table_folder, read_table

MODEL_TABLES = ("model_trees", "model_features", "model_levels")
BUNDLE_TABLES = (*MODEL_TABLES, "catalog")


@dataclass(frozen=True)
class Bundle:
    folder: str
    model: TreeEnsemble
    catalog: DataFrame


def load_model(
    spark: SparkSession, folder: str, max_nodes: int = MAX_NODES
) -> TreeEnsemble:
    """Load the boosting model from the tables in ``folder`` or from its published ``model`` snapshot."""
    folder = resolve_table_folder(spark, folder, "model_trees", published_as="model")
    features = FeatureSpace.from_table(read_table(spark, folder, "model_features"))
    return TreeEnsemble.from_table(
        read_table(spark, folder, "model_trees"), features, max_nodes
    )


def stored_model_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the model tables, resolving ``folder`` the same way as ``load_model``."""
    folder = resolve_table_folder(spark, folder, "model_trees", published_as="model")
    return {name: read_table(spark, folder, name) for name in MODEL_TABLES}


def publish_bundle(
    location: str, model_tables: Mapping[str, DataFrame], catalog: DataFrame
) -> None:
    """Publish the model tables and catalog atomically, so readers never see mixed versions."""
    SnapshotStore(catalog.sparkSession, location).publish(
        {**model_tables, "catalog": catalog}
    )


def load_bundle(
    spark: SparkSession, locations: Sequence[str], max_nodes: int = MAX_NODES
) -> Bundle:
    """Load the first complete bundle found in ``locations``."""
    for location in locations:
        folder = SnapshotStore(spark, location).latest()
        if folder and all(has_table(spark, folder, name) for name in BUNDLE_TABLES):
            return Bundle(
                folder,
                load_model(spark, folder, max_nodes),
                read_table(spark, folder, "catalog"),
            )
    raise FileNotFoundError(
        f"no complete bundle of {', '.join(BUNDLE_TABLES)} at any of: {', '.join(map(str, locations))}"
    )
