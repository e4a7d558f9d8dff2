"""Near-duplicate embedding detection using cross-polytope LSH with exact candidate verification."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    floor,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from feescope.llm.buckets import Verify, find_links_within_buckets, link_matrix_to_pairs
from feescope.llm.components import connected_components
from feescope.llm.cross_polytope import CrossPolytope, probes_collide, normalize_rows
from feescope.operators.joins import join_lookup
from feescope.workspace import materialize, materialize_with_size, store

MIN_COSINE = 0.93
RECALL = 0.999
PART_SIZE = 512

# Buckets larger than this are checked for a clique, whose members can skip pairwise comparison.
_DENSE_BUCKET_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9

# Two hashes of (label, embedding) that together form the key for exact deduplication.
_CONTENT_HASH_COLUMNS = ("content_high", "content_low")


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``min_cosine``. There are no false positives, and a pair exactly at the threshold is
    found with probability ``recall``. n_links is a vector's neighbour count, component_id is the
    smallest vec_id in its connected component, and kept marks the vector with that id. Identical
    vectors are deduplicated before comparison and always linked. Dense clusters of near-duplicates
    are verified against a single pivot instead of pairwise.

    A row has no links if its id, label or vector is null, or the vector is empty, all zeros, or has a
    null or non-finite element. Duplicate rows are all returned and count as each other's neighbours.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite
        & exists("embedding", lambda x: x != 0)
        & isnotnull("label")
        & isnotnull("vec_id")
    )
    hash_columns = (
        when(is_valid, xxhash64(lit(name), "label", "embedding")).alias(name)
        for name in _CONTENT_HASH_COLUMNS
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), "embedding", "label", *hash_columns
    )
    distinct_vectors = store(
        rows.dropna(subset=list(_CONTENT_HASH_COLUMNS))
        .groupBy(
            *_CONTENT_HASH_COLUMNS, xxhash64("label", size("embedding")).alias("space")
        )
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("weight"),
            first("embedding").alias("embedding"),
        ),
        "vectors",
    )

    links = materialize(
        _find_similarity_links(distinct_vectors, min_cosine, recall, part_size)
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = link_counts.join(connected_components(links), "node")
    groups = join_lookup(
        distinct_vectors, linked_nodes, ["node"], "left", spread_by=None
    ).select(
        *_CONTENT_HASH_COLUMNS,
        (coalesce("n_links", lit(0)) + col("weight") - 1).alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )
    annotated_rows = join_lookup(
        rows,
        groups.filter(col("n_links") > 0),
        _CONTENT_HASH_COLUMNS,
        "left",
        spread_by=["vec_id"],
    )
    component_id = coalesce("component_id", "vec_id")
    return annotated_rows.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_similarity_links(
    vectors: DataFrame, min_cosine: float, recall: float, part_size: int
) -> DataFrame:
    """Link similar vectors, shuffling them only to buckets with a primary probe and at least two members."""
    space_stats = vectors.groupBy("space").agg(
        count("*").alias("n"), F.max(size("embedding")).alias("size")
    )
    n_vectors, dimension = space_stats.agg(F.max("n"), F.max("size")).first()
    hashing = CrossPolytope.tuned(n_vectors or 0, dimension or 0, min_cosine, recall)
    hashed = store(
        vectors.drop(*_CONTENT_HASH_COLUMNS).withColumn(
            "cells", _compute_lsh_cells(col("embedding"), hashing)
        ),
        "cells",
    )

    probes = hashed.select(
        "node", "space", posexplode("cells").alias("slot", "cell")
    ).select(
        "node",
        "slot",
        xxhash64("space", floor(col("slot") / hashing.probes), "cell").alias("bucket"),
    )
    is_primary_probe = col("slot") % hashing.probes == 0
    candidate_buckets = materialize_with_size(
        probes.groupBy("bucket")
        .agg(
            bool_or(is_primary_probe).alias("is_home"),
            count("*").alias("n"),
            F.min("node").alias("first"),
        )
        .filter(col("is_home") & (col("n") > 1))
        .select(
            "bucket", when(col("n") > _DENSE_BUCKET_SIZE, col("first")).alias("pivot")
        )
    )
    candidates = materialize(
        join_lookup(probes, candidate_buckets, ["bucket"], spread_by=["node"])
    )

    cliques = materialize_with_size(
        _assign_cliques(
            candidates.dropna().select("node", "pivot").distinct(), hashed, min_cosine
        )
    )
    pivot_cliques = join_lookup(
        candidate_buckets.frame.dropna(),
        cliques.frame.toDF("pivot", "weight", "ruling"),
        ["pivot"],
        spread_by=None,
    )
    members = join_lookup(
        candidates,
        pivot_cliques.select("bucket", "ruling"),
        ["bucket"],
        "left",
        spread_by=["node"],
    )
    members = join_lookup(members, cliques, ["node"], "left", spread_by=None).select(
        "bucket", "node", "slot", "clique", expr("(clique = ruling) IS TRUE AS passive")
    )
    clique_totals = cliques.frame.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("weight").alias("total")
    )
    clique_links = join_lookup(
        cliques.frame, clique_totals, ["clique"], spread_by=["node"]
    )
    verifier_factory = partial(_build_verifier, hashing, min_cosine)
    pairwise_links = find_links_within_buckets(
        materialize(members), verifier_factory, part_size, details=hashed
    )
    return pairwise_links.union(
        clique_links.select("node", "other", col("total") - col("weight"))
    )


def _assign_cliques(
    node_pivots: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return node, weight and ``clique``, the smallest dense-bucket pivot within half the threshold
    angle of the node. By the triangle inequality, all vectors in a clique are linked to each other.
    """

    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.multiply(
                *np.split(_to_normalized_matrix(pa.concat_arrays([left, right])), 2)
            ).sum(axis=1)
        )

    pivots = vectors.select("node", "space", "embedding").toDF(
        "pivot", "space", "centre"
    )
    pivots = join_lookup(
        pivots,
        node_pivots.select("pivot").distinct(),
        ["pivot"],
        "left_semi",
        spread_by=None,
    )
    candidates = join_lookup(vectors, node_pivots, ["node"], spread_by=None)
    return (
        join_lookup(candidates, pivots, ["pivot", "space"], spread_by=["node"])
        .filter(
            cosine("embedding", "centre")
            >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        .groupBy("node", "weight")
        .agg(F.min("pivot").alias("clique"))
    )


def _compute_lsh_cells(vectors: Column, hashing: CrossPolytope) -> Column:
    @arrow_udf("array<int>")
    def cross_polytope_cells(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        cells = np.empty((len(batch), hashing.tables, hashing.probes), np.int32)
        for length in np.unique(lengths):
            cells[lengths == length] = hashing.cells(
                _to_normalized_matrix(batch.filter(lengths == length))
            )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * cells[0].size, cells.ravel()
        )

    return cross_polytope_cells(vectors)


def _build_verifier(
    hashing: CrossPolytope, min_cosine: float, batch: pa.RecordBatch
) -> Verify:
    """Build a verifier that emits each matching pair once, even if it collides in several buckets.

    A pair is emitted in the first hash table where it collides, in the lowest primary cell that both
    vectors probe. Each task can determine this locally from the two vectors' cells.
    """
    vectors = _to_normalized_matrix(batch["embedding"])
    spaces = batch["space"].to_numpy()
    cells = (
        batch["cells"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), hashing.tables, hashing.probes)
    )
    tables, probes = np.divmod(batch["slot"].to_numpy(), hashing.probes)
    in_clique = np.asarray(batch["clique"].is_valid())
    cliques = batch["clique"].fill_null(0).to_numpy()

    def verify(left: slice, right: slice) -> np.ndarray:
        pairs = link_matrix_to_pairs(
            vectors[left] @ vectors[right].T >= min_cosine, left, right
        )
        if not pairs.size:
            return pairs
        table = tables[left.start]
        same_clique = in_clique[pairs].all(axis=0) & np.equal(*cliques[pairs])
        pairs = pairs[
            :,
            (probes[pairs] == 0).any(axis=0) & np.equal(*spaces[pairs]) & ~same_clique,
        ]
        for earlier_table in range(table):
            pairs = pairs[:, ~probes_collide(*cells[pairs, earlier_table])]
        probed_cells = cells[pairs, table]
        primary_cells = probed_cells[..., :1]
        current_cell = cells[left.start, table, probes[left.start]]
        return pairs[
            :,
            ~(
                (primary_cells < current_cell) & (primary_cells == probed_cells[::-1])
            ).any(axis=(0, 2)),
        ]

    return verify


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one L2-normalized row per vector, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return normalize_rows(matrix)
