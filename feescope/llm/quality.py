"""Quality rules: per-document text statistics and per-host boilerplate line removal.

Boilerplate such as menus, disclaimers and signatures is detected by its document frequency within a
host. Only line hashes are shuffled for counting. This module uses only built-in Spark SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feescope.llm.columns import (
    let,
    stash_columns,
    sequence_up_to,
    restore_with_results,
)
from feescope.llm.screening import split_by_bloom_filter
from feescope.operators.joins import join_lookup
from feescope.workspace import materialize, materialize_with_size, store

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The content hash distinguishes rows with a duplicate or null doc_id.
_DOCUMENT_KEY = ("doc_id", "content")


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than ``max_line_documents`` distinct texts of its host and
    in more than ``max_line_share`` of them. The share threshold protects short lines, which recur by
    chance on a large host, so it does not apply to lines with at least ``long_line_words`` words.

    To pass, a document must have at least ``min_words`` words before and after line removal, have at
    most ``max_repeat_pct`` percent repeated words, and retain at least ``min_left_pct`` percent of its words.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.002
    min_words: int = 20
    max_repeat_pct: int = 30
    min_left_pct: int = 25
    long_line_words: int = REPEAT_WINDOW


def apply_quality_rules(
    documents: DataFrame, limits: QualityLimits = QualityLimits(), host: str = "source"
) -> DataFrame:
    """Remove each host's frequent lines from ``text`` and add quality flags, without dropping rows.

    Adds the ``STATISTICS`` of the original text, base_failed (too short or too repetitive),
    n_lines_removed, n_words_removed, depleted (too few words remain) and kept (neither flag is set).

    Line comparison ignores case, whitespace and numeric values; blank lines are never removed.
    Exact copies of a text, including duplicate rows, count as one document and get the same flags,
    so a duplicated article is not treated as boilerplate. A null text stays null, counts as empty
    and fails. Null hosts are grouped as one host, and doc_id may be null. Other columns are preserved
    unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    rows = stash_columns(
        documents,
        doc_id=col("doc_id"),
        host=xxhash64(host),
        content=xxhash64(host, "text"),
        text=col("text"),
    )
    removals = materialize_with_size(_find_lines_to_remove(rows, limits))
    # Use a generator so the statistics are computed only once, regardless of predicate pushdown.
    stats = inline(array(text_statistics(col("text"))))
    candidates, unmatched = (
        df.select("*", stats)
        for df in split_by_bloom_filter(rows, removals, _DOCUMENT_KEY)
    )
    with_removals = join_lookup(
        candidates, removals, _DOCUMENT_KEY, "left", spread_by=None, nulls_match=True
    )
    with_removals = with_removals.unionByName(unmatched, allowMissingColumns=True)

    n_words = col("n_words")
    n_removed = coalesce("n_words_removed", lit(0))
    n_left = n_words - n_removed
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_pct * n_words
    base_failed = (n_words < limits.min_words) | too_repetitive
    depleted = (n_removed > 0) & (
        (n_left < limits.min_words) | (100 * n_left < limits.min_left_pct * n_words)
    )
    return restore_with_results(
        with_removals,
        documents,
        text=when(
            n_removed > 0, _remove_lines(col("text"), col("positions"))
        ).otherwise(col("text")),
        **{name: col(name) for name in STATISTICS},
        base_failed=base_failed,
        n_lines_removed=coalesce(array_size("positions"), lit(0)).cast("long"),
        n_words_removed=n_removed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def text_statistics(text: Column) -> Column:
    """Return a ``STATISTICS`` struct counting words, word characters, symbols, duplicate lines and repeated words."""
    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_statistics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL)),
            let(non_blank_lines, _count_duplicates),
            _count_repeated_words(words),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    return let(_words(text), compute_statistics)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes equal n-grams adjacent."""
    starts = sequence_up_to(size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        """Index each word directly: inside a lambda, ``slice`` would copy all words for every n-gram."""
        return [get(words, start + (offset - 1)) for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    # If all hashes are distinct, no n-gram repeats, so most texts skip the sort.
    return when(let(hashes, _count_duplicates) == 0, 0).otherwise(
        let(
            let(
                sort_array(transform(starts, build_ngram_struct)), find_repeated_starts
            ),
            count_covered_words,
        )
    )


def _find_lines_to_remove(rows: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the line ``positions`` and ``n_words_removed`` for each document with frequent lines."""
    exploded = rows.select(
        *_DOCUMENT_KEY, "host", posexplode(split("text", "\n")).alias("position", "raw")
    )
    hashed = exploded.select(
        *_DOCUMENT_KEY,
        "host",
        "position",
        inline(array(let(_words(col("raw")), _line_signature))),
    )
    lines = store(hashed.filter(col("n_words") > 0), "lines")
    boilerplate = join_lookup(
        lines,
        _find_frequent_lines(lines, limits),
        ["host", "line"],
        "left_semi",
        spread_by=_DOCUMENT_KEY,
    )
    removals = boilerplate.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("position", "n_words")).alias("lines")
    )
    n_words = aggregate("lines.n_words", lit(0).cast("long"), lambda acc, n: acc + n)
    return removals.withColumns(
        {"positions": col("lines.position"), "n_words_removed": n_words}
    ).drop("lines")


def _line_signature(words: Column) -> Column:
    normalised = regexp_replace(lower(concat_ws(" ", words)), "[0-9]+", "0")
    return struct(xxhash64(normalised).alias("line"), size(words).alias("n_words"))


def _find_frequent_lines(lines: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the (host, line) pairs that exceed the frequency thresholds.

    Distinct counts are partitioned by content first, so large hosts and common lines do not cause skew.
    """
    host_sizes = lines.groupBy("host").agg(count_distinct("content").alias("host_size"))
    counts = lines.groupBy("host", "line", "n_words").agg(
        count_distinct("content").alias("n_documents")
    )
    repeated = materialize(
        counts.filter(col("n_documents") > limits.max_line_documents)
    )
    with_host_size = join_lookup(repeated, host_sizes, ["host"], spread_by=["line"])
    exceeds_share = col("n_documents") > limits.max_line_share * col("host_size")
    is_long = col("n_words") >= limits.long_line_words
    return with_host_size.filter(is_long | exceeds_share).select("host", "line")


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return concat_ws(
            "\n", transform(remaining_positions, lambda position: lines[position])
        )

    return let(split(text, "\n"), join_remaining_lines)
