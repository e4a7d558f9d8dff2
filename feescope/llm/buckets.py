"""Self-join within hash buckets without emitting candidate pairs.

An oversized bucket is split into parts, and each pair of parts forms a *tile* that any task can process.
Instead of all verified pairs, a task emits one link and a match count per member, which is enough to
preserve the connected components.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from feescope.llm.components import union_find
from feescope.operators.joins import join_lookup

PART_SIZE = 1024

# A verifier takes a batch of members and returns a function that maps two row ranges to their
# matching pairs, in the format of ``link_matrix_to_pairs``.
Verify = Callable[[slice, slice], np.ndarray]
Verifier = Callable[[pa.RecordBatch], Verify]

_TILE = ("bucket", "low_part", "high_part")


def find_links_within_buckets(
    members_df: DataFrame,
    verifier: Verifier,
    part_size: int = PART_SIZE,
    details: DataFrame | None = None,
) -> DataFrame:
    """Verify each pair within a bucket once. ``members_df`` must have ``bucket`` and ``node`` columns.
    ``details`` may provide large per-node columns, which are joined as late as possible.

    Members marked ``passive`` are not compared with each other, so their cost scales linearly.
    Returns ``node``, ``other`` and ``n_links``. The (node, other) links form the same connected
    components as the verified pairs. A node's ``n_links`` values sum to its number of verified
    matches, or to their total ``weight`` if that column is present.
    """
    is_passive = col("passive") if "passive" in members_df.columns else lit(False)
    n_active, n_passive = (
        ceil(count_if(cond) / part_size).cast("int")
        for cond in (~is_passive, is_passive)
    )
    part_counts_df = members_df.groupBy("bucket").agg(
        n_active.alias("n_active"), n_passive.alias("n_passive")
    )
    split_buckets_df = part_counts_df.filter(
        (col("n_active") > 1) | (col("n_passive") > 0)
    )
    enriched_df = join_lookup(
        members_df, split_buckets_df, ["bucket"], "left", spread_by=["node"]
    )
    enriched_df = enriched_df.fillna({"n_active": 1, "n_passive": 0}).filter(
        col("n_active") > 0
    )
    if details is not None:
        enriched_df = enriched_df.join(details.hint("merge"), "node")

    n_active = col("n_active")
    n_passive = col("n_passive")
    node_hash = F.hash("node")
    part = when(is_passive, n_active + pmod(node_hash, n_passive)).otherwise(
        pmod(node_hash, n_active)
    )
    last_partner = n_active + when(is_passive, 0).otherwise(n_passive) - 1
    tiles_df = enriched_df.withColumn(
        "partner", explode(sequence(lit(0), last_partner))
    ).select(
        *enriched_df.drop("n_active", "n_passive", "passive").columns,
        least(part, "partner").alias("low_part"),
        greatest(part, "partner").alias("high_part"),
        (part > col("partner")).alias("in_high_part"),
    )
    sorted_df = tiles_df.repartition(*_TILE).sortWithinPartitions(
        *_TILE, "in_high_part"
    )
    return sorted_df.mapInArrow(
        partial(_link_tiles, verifier), "node long, other long, n_links long"
    )


def link_matrix_to_pairs(
    link_matrix: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Convert a link matrix between two row ranges to row index pairs, keeping those with left < right."""
    pairs = np.array(link_matrix.nonzero(), np.int32)
    pairs[0] += left.start
    pairs[1] += right.start
    return pairs[:, pairs[0] < pairs[1]]


def _link_tiles(
    verifier: Verifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_tiles(batches):
        if not (pairs := list(_verified_pairs(batch, verifier(batch)))):
            continue
        nodes, first_rows, row_to_node = np.unique(
            batch["node"], return_index=True, return_inverse=True
        )
        left, right = row_to_node.astype(np.int32)[np.hstack(pairs)]
        has_weight = "weight" in batch.column_names
        weights = (
            batch["weight"].to_numpy()[first_rows]
            if has_weight
            else np.ones(len(nodes))
        )
        n_links = sum(
            np.bincount(src, weights[dst], len(nodes))
            for src, dst in ((left, right), (right, left))
        )
        roots = nodes[union_find(len(nodes), left, right)]
        links = pa.record_batch(
            {"node": nodes, "other": roots, "n_links": n_links.astype(np.int64)}
        )
        yield links.filter(n_links > 0)


def _verified_pairs(batch: pa.RecordBatch, verify: Verify) -> Iterator[np.ndarray]:
    """Yield the row indices of the verified pairs in each tile, skipping tiles with no matches."""
    starts = _tile_starts(batch)
    ends = np.append(starts[1:], len(batch))
    n_high = np.add.reduceat(np.asarray(batch["in_high_part"]), starts, dtype=np.int64)
    diagonal_mask = (batch["low_part"].to_numpy() == batch["high_part"].to_numpy())[
        starts
    ]
    tiles = np.column_stack([starts, ends - n_high, ends, diagonal_mask])[
        ends - starts > 1
    ]
    for start, middle, end, is_diagonal in tiles.tolist():
        low = slice(start, middle)
        high = slice(start if is_diagonal else middle, end)
        if low.start < low.stop and high.start < high.stop:
            if (pairs := verify(low, high)).size:
                yield pairs


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(rows)[-1]
        if last_start:
            yield rows[:last_start]
        pending = [rows[last_start:]]
    yield from pending


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name] for name in _TILE])
    return np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
