"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from feescope.operators.joins import join_lookup
from feescope.workspace import (
    SizedFrame,
    materialize,
    materialize_with_size,
    rows_per_task,
)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the (node, other) edges with its ``component_id``, the smallest reachable node.

    Each iteration merges every node into its first neighbour under a random ordering, which removes
    a constant fraction of the nodes (Lacki et al., "Connected components at scale via local
    contractions", 2018). Once the remaining edges fit in one task, union-find completes the labelling.
    """
    edges_df = materialize(edges_df.select("node", "other"))
    contractions: list[SizedFrame] = []
    while True:
        contractions.append(
            materialize_with_size(_select_leaders(edges_df, seed=len(contractions)))
        )
        remaining_edges = materialize_with_size(
            _contract_edges(edges_df, contractions[-1])
        )
        edges_df = remaining_edges.frame
        if remaining_edges.n_rows <= rows_per_task(edges_df.sparkSession):
            break

    labels_df = edges_df.repartition(1).mapInArrow(
        _label_components_locally, "node long, label long"
    )
    for contraction in reversed(contractions):
        leader_labels_df = labels_df.withColumnRenamed("node", "leader")
        joined_df = join_lookup(
            contraction.frame, leader_labels_df, ["leader"], "left", spread_by=["node"]
        )
        labels_df = joined_df.select("node", coalesce("label", "leader").alias("label"))
    labels_df = materialize(labels_df)
    component_ids_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component_id")
    )
    return join_lookup(
        labels_df, component_ids_df, ["label"], spread_by=["node"]
    ).select("node", "component_id")


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's root using in-memory union-find. ``left`` and ``right`` are 0-based edge endpoints."""
    parents = np.arange(n_nodes, dtype=np.int32)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parents


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = explode(array("node", "other"))
    candidates_df = edges_df.withColumn("choice", endpoints).select(
        endpoints.alias("node"), "choice"
    )
    return candidates_df.groupBy("node").agg(
        min_by("choice", xxhash64("choice", lit(seed))).alias("leader")
    )


def _contract_edges(edges_df: DataFrame, leaders: SizedFrame) -> DataFrame:
    for _ in range(2):
        joined_df = join_lookup(edges_df, leaders, ["node"], spread_by=["other"])
        edges_df = joined_df.select(
            col("other").alias("node"), col("leader").alias("other")
        )
    canonical_df = edges_df.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return canonical_df.filter(col("node") != col("other")).distinct()


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["node"], batch["other"]]) for batch in batches]:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {"node": nodes, "label": nodes[union_find(len(nodes), left, right)]}
        )
