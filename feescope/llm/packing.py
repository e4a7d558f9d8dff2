"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram alone (Krell et al., "Efficient sequence packing
without cross-contamination", 2021), so its size depends on the sequence length rather than the corpus
size. Chunks are then assigned to slots by their rank among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from feescope.llm.tokens import ChunkingTokenizer
from feescope.workspace import create_small_dataframe, store

SEQUENCE_LENGTH = 2048


class Pattern(NamedTuple):
    """A packing layout shared by ``n_sequences`` sequences, with ``runs`` of (chunk length, repeats)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    def extended(self, length: int, repeats: int, n_sequences: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.filled + length * repeats, tuple(runs.items()), n_sequences)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk to a sequence.

    Returns one row per chunk with doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    Each document is encoded as its token IDs followed by ``end_id``. Only documents longer than
    ``sequence_length`` are split, into full-length chunks and a remainder. Sequences are numbered from 0
    and filled contiguously from offset 0. The result is independent of input partitioning.

    Null or empty text is encoded as ``end_id`` alone. All rows are packed, including duplicates and rows
    with a null doc_id. Columns other than doc_id and text are ignored. Empty input produces empty output.
    """
    tokenizer = ChunkingTokenizer(tokenizer_file, end_id)
    chunks = store(tokenizer.cut(documents, sequence_length), "pieces")
    # Safe to collect: there is at most one row per possible length.
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = _build_slot_ranges(
        chunks.sparkSession, shortest_pack_first(histogram, sequence_length)
    )
    rank_in_run = col("rank") - col("first_rank")
    return (
        _rank_within_length(chunks, histogram)
        .join(broadcast(slots), "length")
        .filter((rank_in_run >= 0) & (rank_in_run < col("n_pieces")))
        .select(
            "doc_id",
            "start",
            "length",
            tokenizer.unpack(col("packed_ids")).alias("ids"),
            "doc_tokens",
            (col("first_sequence") + floor(rank_in_run / col("repeats"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + rank_in_run % col("repeats") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate chunks into one row per sequence with sequence_id, n_tokens, ids, doc_ids and offsets.

    ``ids`` is padded to ``sequence_length``, unless its length is already a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(
            flatten("pieces.ids"), array_repeat(lit(pad_id), padding.cast("int"))
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunk lengths in descending order to the least-filled sequences, one pattern at a time.

    When no existing sequence has room, each new sequence takes as many chunks of the current length as
    fit, as if sequences were created one at a time. This prevents a very common length from leaving them
    mostly empty. Each length adds at most two patterns.
    """
    patterns: list[Pattern] = []
    empty = Pattern(0, (), 0)

    def push_nonempty(*candidates: Pattern) -> None:
        for pattern in candidates:
            if pattern.filled and pattern.n_sequences:
                heapq.heappush(patterns, pattern)

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_unassigned, shortest.n_sequences)
            unchanged = shortest._replace(n_sequences=shortest.n_sequences - n_assigned)
            push_nonempty(shortest.extended(length, 1, n_assigned), unchanged)
            n_unassigned -= n_assigned
        n_full, remainder = divmod(n_unassigned, capacity // length)
        push_nonempty(
            empty.extended(length, capacity // length, n_full),
            empty.extended(length, remainder, 1),
        )
    return sorted(patterns, reverse=True)


def _build_slot_ranges(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table of the chunk rank range assigned to each run of each pattern.

    For capacity c, there are at most 2c patterns with fewer than sqrt(2c) runs each, regardless of
    corpus size.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            n_chunks = repeats * pattern.n_sequences
            rows.append(
                (length, next_rank[length], n_chunks, repeats, first_sequence, offset)
            )
            next_rank[length] += n_chunks
            offset += length * repeats
        first_sequence += pattern.n_sequences
    columns = (
        "length",
        "first_rank",
        "n_pieces",
        "repeats",
        "first_sequence",
        "first_offset",
    )
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} long" for name in columns)
    )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among chunks of the same length.

    The n chunks of each length are ranked in sqrt(n) hash buckets of about sqrt(n) rows each.
    """
    counts = create_small_dataframe(
        chunks.sparkSession, list(histogram.items()), "length long, n long"
    )
    bucket = pmod(xxhash64("doc_id", "start"), ceil(sqrt("n")))
    bucketed = chunks.join(broadcast(counts), "length").withColumn("lot", bucket)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    row_num = row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "start", "packed_ids")
    )
    return bucketed.join(offsets.hint("shuffle_hash"), ["length", "lot"]).withColumn(
        "rank", col("before") + row_num - 1
    )
