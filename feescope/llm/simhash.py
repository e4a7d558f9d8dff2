"""Detect near-duplicate documents using SimHash fingerprints bucketed by Golay-code keys."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, coalesce, col, count, explode

from feescope.llm.buckets import (
    PART_SIZE,
    Verify,
    find_links_within_buckets,
    link_matrix_to_pairs,
)
from feescope.llm.columns import stash_columns, restore_with_results
from feescope.llm.components import connected_components
from feescope.llm.golay import GUARANTEED_DISTANCE, error_patterns, fuzzy_keys
from feescope.llm.screening import split_by_bloom_filter
from feescope.operators.joins import join_lookup
from feescope.workspace import materialize, materialize_with_size

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the doc_id, fingerprint and component_id of every row.

    All fingerprint pairs within Hamming distance ``max_distance`` are linked, and ``component_id`` is
    the smallest doc_id in the connected component. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. Duplicate rows are preserved. A row with a null doc_id creates no links;
    it gets the component of an identical fingerprint, or null if there is none.
    Columns other than doc_id and text are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = materialize(
        documents.select(
            col("doc_id").cast("long"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group to a single row with the smallest doc_id, preserving all columns.

    Rows with a null doc_id cannot be distinguished, so all of them are retained.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    duplicates = materialize_with_size(
        groups.groupBy("doc_id")
        .agg(
            count("*").alias("n_rows"),
            bool_or(col("doc_id") == col("component_id")).alias("stays"),
        )
        .filter(~col("stays") | (col("n_rows") > 1))
        .drop("n_rows")
    )
    candidates, unmatched = split_by_bloom_filter(
        stash_columns(documents, doc_id=col("doc_id")), duplicates, ["doc_id"]
    )
    deduplicated = join_lookup(
        candidates, duplicates, ["doc_id"], "left_anti", spread_by=None
    ).unionByName(unmatched)
    if (
        repeated_canonical_ids := materialize_with_size(
            duplicates.frame.filter("stays")
        )
    ).n_rows:
        canonical_rows = join_lookup(
            candidates, repeated_canonical_ids, ["doc_id"], "left_semi", spread_by=None
        )
        deduplicated = deduplicated.unionByName(
            canonical_rows.dropDuplicates(["doc_id"])
        )
    return restore_with_results(deduplicated, documents)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Add component_id to materialized (doc_id, fingerprint) rows, comparing only distinct fingerprints."""
    if not 0 <= max_distance <= GUARANTEED_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {GUARANTEED_DISTANCE}, or links would be missed"
        )

    def make_verifier(batch: pa.RecordBatch) -> Verify:
        bits = batch["fingerprint"].to_numpy().view(np.uint64)
        return lambda a, b: link_matrix_to_pairs(
            np.bitwise_count(bits[a, None] ^ bits[b]) <= max_distance, a, b
        )

    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    )
    bucket_members = nodes.select(
        "*", explode(_golay_keys(col("fingerprint"))).alias("bucket")
    )
    components = connected_components(
        find_links_within_buckets(bucket_members, make_verifier, part_size)
    )
    component_lookup = join_lookup(
        nodes, components, ["node"], "left", spread_by=None
    ).select("fingerprint", coalesce("component_id", "node").alias("component_id"))
    grouped = join_lookup(
        fingerprints, component_lookup, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words is treated as
    a single shingle; a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _golay_keys(fingerprints: Column) -> Column:
    patterns = error_patterns()

    @arrow_udf("array<int>")
    def golay_keys(batch: pa.Array) -> pa.Array:
        keys = fuzzy_keys(batch.to_numpy(), patterns).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum((keys >= 0).sum(axis=1))), keys[keys >= 0]
        )

    return golay_keys(fingerprints)
