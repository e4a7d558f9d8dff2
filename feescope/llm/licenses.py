"""Detect licenses by Dice similarity of word bigrams, using built-in Spark SQL functions.

A license may be all or a small part of a document, with arbitrary line wrapping. Text is therefore split
into *segments* at line and sentence boundaries, and each span of consecutive segments is a candidate
*passage*. Bigram sets of sizes a and b have a Dice coefficient of at most 2 min(a, b) / (a + b), so a
passage is only compared with templates of compatible size and is not extended once it is too large to
match any template.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    min_by,
    replace,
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
from feescope.llm.license_templates import CATEGORIES, TEMPLATES, Template
from feescope.operators.joins import join_lookup
from feescope.workspace import create_small_dataframe

MIN_DICE = 0.8

# The content hash distinguishes rows with a duplicate or null doc_id.
_DOCUMENT_KEY = ("doc_id", "content")

_SENTENCE_BOUNDARY = r"[.!?]\s++(?!\d)|\n"

_RUN_SCHEMA = (
    "struct<first: int, seen: array<string>, ends: array<struct<last: int, size: int>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add each row's detected ``licenses`` and the license, category and dice of its strictest match.

    Each passage is matched to its most similar template if the score is at least ``min_dice``. Ties are
    broken by stricter category, then by license ID. Matching ignores case, punctuation, whitespace, URLs
    and the "licence"/"license" spelling difference. Templates with fewer than two words never match.
    When overlapping passages match similar templates, the match with the most shared bigrams above the
    threshold is kept, so the first two clauses of BSD-3-Clause are not also reported as BSD-2-Clause.

    Rows without a match, including those with null or empty text, get an empty ``licenses`` array and
    nulls in the other result columns. Duplicate rows are preserved, and doc_id may be null. Input columns
    are preserved unless a result column has the same name. Empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    spark = documents.sparkSession
    records = [
        (i, *template, -CATEGORIES.index(template.category))
        for i, template in enumerate(templates)
    ]
    schema = "template int, license string, category string, text string, leniency int"
    templates_df = create_small_dataframe(spark, records, schema)
    templates_df = templates_df.withColumn(
        "wording", let(_words(col("text")), _bigrams)
    ).drop("text")
    template_bigrams = [
        bigrams
        for _, bigrams in sorted(templates_df.select("template", "wording").collect())
    ]
    conflicts = create_small_dataframe(
        spark,
        _find_conflicting_templates(template_bigrams, min_dice),
        "template int, rivals array<int>",
    )

    docs = stash_columns(
        documents, doc_id=col("doc_id"), content=xxhash64("text"), text=col("text")
    )
    n_shared = size(array_intersect("bigrams", "wording"))
    n_total = col("size") + size("wording")
    matches = (
        _extract_candidate_passages(docs, template_bigrams, min_dice)
        # Safe to broadcast: the templates are an in-memory list whose size is independent of the corpus.
        .join(broadcast(_explode_by_passage_size(templates_df, min_dice)), "size")
        .withColumn("dice", 2 * n_shared / n_total)
        .filter(col("dice") >= min_dice)
        .withColumn("spare", (col("dice") - min_dice) * n_total / 2)
        .withColumn(
            "match",
            struct("leniency", (-col("dice")).alias("distance"), "license", "category"),
        )
    )
    best_match = min_by(
        struct("match", "template", "spare"), struct("match.distance", "match")
    )
    matches = matches.groupBy(*_DOCUMENT_KEY, "first", "last").agg(
        best_match.alias("closest")
    )
    doc_licenses = (
        _select_best_matches(
            matches.select(*_DOCUMENT_KEY, "first", "last", "closest.*"), conflicts
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.min("match").alias("match"),
            sort_array(collect_set("match.license")).alias("licenses"),
        )
    )
    return restore_with_results(
        join_lookup(
            docs, doc_licenses, _DOCUMENT_KEY, "left", spread_by=None, nulls_match=True
        ),
        documents,
        license=col("match.license"),
        category=col("match.category"),
        dice=-col("match.distance"),
        licenses=coalesce("licenses", array()),
    )


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]++|https?://\S++"), "")


def _bigrams(words: Column) -> Column:
    pairs = transform(
        sequence_up_to(size(words) - 1),
        lambda i: concat_ws(" ", words[i - 1], words[i]),
    )
    return array_distinct(pairs)


def _extract_candidate_passages(
    docs: DataFrame, template_bigrams: list[list[str]], min_dice: float
) -> DataFrame:
    """Return the segment range, distinct bigrams and bigram count of each passage with a prefilter keyword.

    Passages never start or end with a segment that contributes no template bigram, since such a segment
    can only lower the score.
    """
    keywords = _select_prefilter_words(template_bigrams, min_dice)
    vocabulary = sorted(set().union(*template_bigrams))
    max_size = math.ceil(
        max(map(len, template_bigrams), default=0) * (2 - min_dice) / min_dice
    )

    def has_keyword(words: Column) -> Column:
        return exists(words, lambda word: word.isin(keywords))

    def build_runs(words: Column) -> Column:
        def build_segment(tokens: Column, i: Column) -> Column:
            """Build a segment struct. ``linked`` includes the boundary bigram with the previous segment."""
            prev_word = array_compact(array(element_at(get(words, i - 1), -1)))
            return let(
                let(concat(prev_word, tokens), _bigrams),
                lambda bigrams: to_struct(tokens, bigrams),
            )

        return let(
            transform(words, build_segment),
            lambda segments: _build_passage_runs(segments, max_size),
        )

    def to_struct(words: Column, bigrams: Column) -> Column:
        has_template_bigram = exists(bigrams, lambda bigram: bigram.isin(vocabulary))
        return struct(
            words.alias("words"),
            bigrams.alias("linked"),
            has_template_bigram.alias("useful"),
        )

    segment_words = F.filter(
        transform(split("text", _SENTENCE_BOUNDARY), _words),
        lambda words: size(words) > 0,
    )
    keyword_mask = transform("seen", lambda bigram: has_keyword(split(bigram, " ")))
    ends = let(
        array_position(keyword_mask, True),
        lambda pos: F.filter("ends", lambda end: pos.between(1, end["size"])),
    )
    return (
        docs.filter(has_keyword(_words(col("text"))))
        .select(*_DOCUMENT_KEY, inline(let(segment_words, build_runs)))
        .select(*_DOCUMENT_KEY, "first", "seen", inline(ends))
        .select(
            *_DOCUMENT_KEY,
            "first",
            "last",
            "size",
            F.slice("seen", 1, col("size")).alias("bigrams")
        )
    )


def _build_passage_runs(segments: Column, max_size: int) -> Column:
    """Accumulate the distinct bigrams (``seen``) and passage ``ends`` for each start segment ``first``.

    The passage ending at segment ``last`` consists of the first ``size`` bigrams in ``seen``.
    """
    max_index = size(segments) - 1

    def build_run(first: Column, seen: Column, ends: Column) -> Column:
        return struct(first.alias("first"), seen.alias("seen"), ends.alias("ends"))

    def build_end(last: Column, seen: Column) -> Column:
        return array(struct(last.alias("last"), size(seen).alias("size")))

    def extend_run(acc: Column, i: Column) -> Column:
        def update_run(seen: Column) -> Column:
            is_passage_end = segments[i]["useful"] & (size(seen) > size(acc["seen"]))
            ends = when(
                is_passage_end, concat(acc["ends"], build_end(i, seen))
            ).otherwise(acc["ends"])
            return build_run(acc["first"], seen, ends)

        merged_bigrams = array_union(acc["seen"], segments[i]["linked"])
        return when(size(acc["seen"]) > max_size, acc).otherwise(
            let(merged_bigrams, update_run)
        )

    def accumulate_run(first: Column) -> Column:
        def get_next_indices(n: Column) -> Column:
            return transform(sequence_up_to(n), lambda step: first + step)

        def finalize_run(acc: Column) -> Column:
            """Extend the run past the lookahead window if it is still within ``max_size``.

            This only happens when segments repeat. Skip the extension if the first segment itself repeats
            within the window, since every longer passage then has the same bigrams as one starting later.
            """
            later_bigrams = flatten(
                transform(lookahead, lambda i: get_segment_bigrams(first + 1, i))
            )
            can_extend = (first + max_size < max_index) & (
                size(acc["seen"]) <= max_size
            )
            should_extend = can_extend & (
                size(array_except(acc["seen"], later_bigrams)) > 0
            )
            remaining = F.filter(
                get_next_indices(max_index - first), lambda i: i > first + max_size
            )
            return when(should_extend, aggregate(remaining, acc, extend_run)).otherwise(
                acc
            )

        lookahead = get_next_indices(least(max_index - first, lit(max_size)))
        initial = let(
            _bigrams(segments[first]["words"]),
            lambda seen: build_run(first, seen, build_end(first, seen)),
        )
        return aggregate(lookahead, initial.cast(_RUN_SCHEMA), extend_run, finalize_run)

    def get_segment_bigrams(first: Column, i: Column) -> Column:
        return when(i == first, _bigrams(segments[i]["words"])).otherwise(
            segments[i]["linked"]
        )

    indices = transform(segments, lambda _, i: i)
    start_indices = F.filter(
        indices, lambda i: segments[i]["useful"] | get(segments, i + 1)["useful"]
    )
    return transform(start_indices, accumulate_run)


def _select_best_matches(matches: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Greedily select matches in descending order of their margin above the threshold (``spare``).

    A match is skipped if it overlaps an already selected match with a conflicting template. Each group of
    overlapping passages (``stretch``) is resolved independently.
    """

    def add_if_no_conflict(selected: Column, candidate: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            overlaps = (other["first"] <= candidate["last"]) & (
                candidate["first"] <= other["last"]
            )
            return overlaps & array_contains(other["rivals"], candidate["template"])

        return when(exists(selected, conflicts_with), selected).otherwise(
            concat(selected, array(candidate))
        )

    same_start_window = Window.partitionBy(*_DOCUMENT_KEY, "first", "template").orderBy(
        "last"
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("first", "last")
    starts_group = col("first") > F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_match = struct(
        (-col("spare")).alias("rank"), "match", "first", "last", "template", "rivals"
    )
    return (
        matches.withColumn(
            "diluted", col("spare") < F.max("spare").over(same_start_window)
        )
        .filter(~col("diluted"))
        .withColumn("opens", starts_group)
        .withColumn("stretch", count_if("opens").over(doc_window))
        .join(broadcast(conflicts), "template")
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(sort_array(collect_list(ranked_match)).alias("ranked"))
        .select(
            *_DOCUMENT_KEY,
            inline(aggregate("ranked", F.slice("ranked", 1, 0), add_if_no_conflict))
        )
    )


def _find_conflicting_templates(
    template_bigrams: list[list[str]], min_dice: float
) -> list[tuple[int, list[int]]]:
    """Return each template's index with the indices of its conflicting templates.

    Two templates conflict if their shared bigrams are enough to match the shorter one.
    """
    bigram_sets = list(map(set, template_bigrams))

    def is_conflict(a: set[str], b: set[str]) -> bool:
        n_shared = len(a & b)
        return (
            n_shared > 0 and 2 * n_shared / (n_shared + min(len(a), len(b))) >= min_dice
        )

    return [
        (i, [j for j, b in enumerate(bigram_sets) if is_conflict(a, b)])
        for i, a in enumerate(bigram_sets)
    ]


def _explode_by_passage_size(templates_df: DataFrame, min_dice: float) -> DataFrame:
    """Explode each template into one row per passage size that could match it."""
    template_size = size("wording")
    exploded = templates_df.withColumn(
        "size", explode(sequence_up_to(ceil(template_size * 2 / min_dice).cast("int")))
    )
    return exploded.filter(
        2 * least(template_size, col("size")) / (template_size + col("size"))
        >= min_dice
    )


def _select_prefilter_words(
    template_bigrams: list[list[str]], min_dice: float
) -> list[str]:
    """Select keywords for a lossless prefilter: every matching passage contains at least one.

    For each template, add its longest words until too few uncovered bigrams remain to reach ``min_dice``.
    """
    keywords: set[str] = set()
    for bigrams in sorted(template_bigrams, key=len):
        uncovered = [
            pair for pair in map(str.split, bigrams) if keywords.isdisjoint(pair)
        ]
        while (
            uncovered
            and 2 * len(uncovered) / (len(uncovered) + len(bigrams)) >= min_dice
        ):
            keywords.add(max((word for pair in uncovered for word in pair), key=len))
            uncovered = [pair for pair in uncovered if keywords.isdisjoint(pair)]
    return sorted(keywords)
