"""Convert chat logs to training text using built-in Spark SQL functions.

A service that logs the full conversation on every request produces many snapshots, each a prefix of
the next. Each turn gets a rolling prefix hash; a conversation is a snapshot if its full hash matches
a proper prefix of another conversation. Only hashes are shuffled to detect these snapshots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    isnull,
    length,
    lit,
    md5,
    replace,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from feescope.llm.columns import let
from feescope.operators.joins import join_lookup
from feescope.operators.ordering import running_totals, with_row_number
from feescope.workspace import materialize

TURNS_PER_PART = 1000

_TURN_KEY = ("conv_id", "turn", "digest")
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style turn format: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from (conv_id, turn, role, text) rows, dropping proper prefixes of others.

    Returns conv_id, part, n_turns, n_copies, text and loss_spans. Loss spans are 0-based, half-open code
    point ranges covering the trained role's messages and their closing markers. Identical conversations
    are deduplicated to the smallest conv_id and counted in n_copies. Each conversation is one row with
    part 0 unless it exceeds ``turns_per_part``, in which case its parts concatenate to the full text.

    Turn numbers are used only for ordering, with nulls last and ties broken by hash. Duplicate rows
    count once. A null role defaults to "unknown" and a null text to an empty string. Template markers
    inside a turn are escaped by inserting a space. Rows with a null conv_id are dropped, other columns
    are ignored, and empty input produces empty output.
    """
    messages_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    messages_df = messages_df.withColumn(
        "digest", unhex(md5(concat_ws(":", length("role"), "role", "text")))
    )
    hashed_df = _with_prefix_hashes(messages_df.select(*_TURN_KEY).distinct())

    def get_part_index(position: Column) -> Column:
        return floor((position - 1) / turns_per_part)

    overflow_df = hashed_df.select(
        *_TURN_KEY, get_part_index(col("position")).alias("part")
    ).filter(col("part") > 0)
    chunked_df = join_lookup(
        messages_df, overflow_df, _TURN_KEY, "left", spread_by=None, nulls_match=True
    ).fillna({"part": 0})
    retained_parts_df = _drop_prefix_conversations(hashed_df).withColumn(
        "part", explode(sequence(lit(0), get_part_index(col("n_turns"))))
    )
    message = struct(
        isnull("turn").alias("unnumbered"), "turn", "digest", "role", "text"
    )
    # Aggregate before joining so heavily duplicated rows are combined map-side. The join reuses this shuffle.
    grouped_df = chunked_df.groupBy("conv_id", "part").agg(
        sort_array(collect_set(message)).alias("messages")
    )
    deduplicated_df = join_lookup(
        grouped_df, retained_parts_df, ["conv_id", "part"], spread_by=None
    )
    return deduplicated_df.select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        inline(array(_render_messages(template))),
    )


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Add ``position``, the hash of the preceding turns (``before``) and the conversation hash (``whole``).

    A prefix hash is the sum of the 92-bit hashes of its (position, digest) pairs. Running sums can be
    computed in slices, so prefix hashes are exact even for conversations too large for one task.
    """
    numbered_df = with_row_number(
        turns_df, ["conv_id"], [asc_nulls_last("turn"), "digest"], "position"
    )
    high, low = (xxhash64(lit(salt), "position", "digest") for salt in (0, 1))
    turn_hash = high.cast("decimal(19, 0)") * (1 << 28) + shiftrightunsigned(low, 36)
    prefix_sums_df = running_totals(numbered_df, ["conv_id"], ["position"], turn_hash)
    return materialize(
        prefix_sums_df.withColumnsRenamed(
            {"preceding": "before", "group_total": "whole"}
        )
    )


def _drop_prefix_conversations(hashed_df: DataFrame) -> DataFrame:
    """Anti-join conversations to prefixes, deduplicating both sides so a common prefix is not a hot key."""
    conversations_df = hashed_df.groupBy("conv_id", "whole").agg(
        count("*").alias("n_turns")
    )
    distinct_df = conversations_df.groupBy("whole", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefixes_df = hashed_df.select(
        col("before").alias("whole"), (col("position") - 1).alias("n_turns")
    )
    return distinct_df.join(
        prefixes_df.distinct().hint("merge"), ["whole", "n_turns"], "left_anti"
    ).drop("whole")


def _render_messages(template: ChatTemplate) -> Column:
    def escape_markers(text: Column) -> Column:
        for marker in (template.opening, template.closing):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def format_turn(message: Column) -> Column:
        return struct(
            concat(
                lit(template.opening), escape_markers(message["role"]), lit("\n")
            ).alias("head"),
            concat(escape_markers(message["text"]), lit(template.closing)).alias(
                "body"
            ),
            (message["role"] == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    def render_turns(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(turn["head"], turn["body"], lit("\n"))
        )
        initial_acc = struct(
            lit(0).alias("length"), array().cast(_SPANS_SCHEMA).alias("spans")
        )
        spans = aggregate(turns, initial_acc, accumulate_spans)["spans"]
        return struct(concat_ws("", lines).alias("text"), spans.alias("loss_spans"))

    return let(transform("messages", format_turn), render_turns)
