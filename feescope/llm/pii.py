"""Replace PII and credentials with realistic surrogates.

Mentions are detected once and materialized. Surrogates are then generated for the distinct entities,
checked against each other and against all original values in the corpus, and regenerated on collision.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feescope.llm.columns import stash_columns, restore_with_results
from feescope.llm.entities import EntityFinder
from feescope.llm.screening import split_by_bloom_filter
from feescope.llm.surrogates import generate_surrogate, match_original_format
from feescope.operators.joins import join_lookup
from feescope.workspace import SizedFrame, materialize, materialize_with_size

_ENTITY_KEY = ("kind", "value")
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"

# The content hash distinguishes rows with a duplicate or null doc_id.
_DOCUMENT_KEY = ("doc_id", "content")

# Number of candidates generated per entity in each pass. Nearly all entities are assigned in the first.
_CANDIDATES_PER_PASS = (2, 6, 24, 16, 16, 32, 32, 64)


def replace_personal_data(
    documents: DataFrame, key: bytes, more_given_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, adding ``n_replaced`` and their ``spans`` in the new text.

    Covers names, street and e-mail addresses, phone, card, bank-account and social-security numbers,
    network addresses, passwords and access keys. Each entity maps to one surrogate across the corpus,
    regardless of case or punctuation. Surrogates are unique and never equal an original value.
    Output is deterministic for a given ``key`` and corpus. Keep the key secret: it can be used to test
    guesses at the original values. The original values are also written to the shared folder.

    Texts without mentions, including null and empty ones, are unchanged and have no spans. All rows are
    returned, including duplicates, and doc_id may be null. Other columns are preserved unless an output
    column has the same name.
    """
    rows = stash_columns(
        documents, doc_id=col("doc_id"), content=xxhash64("text"), text=col("text")
    )
    detected = _detect_mentions(col("text"), dict(more_given_names or {}))
    mentions = materialize(rows.select(*_DOCUMENT_KEY, inline(detected)))
    surrogates = assign_surrogates(
        materialize_with_size(mentions.select(*_ENTITY_KEY).distinct()), key
    )
    edits = materialize_with_size(
        join_lookup(
            mentions, surrogates, _ENTITY_KEY, spread_by=[*_DOCUMENT_KEY, "start"]
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(struct("start", "end", "kind", "surrogate"))).alias(
                "edits"
            )
        )
    )
    candidates, unmatched = split_by_bloom_filter(rows, edits, _DOCUMENT_KEY)
    with_edits = join_lookup(
        candidates, edits, _DOCUMENT_KEY, "left", spread_by=None, nulls_match=True
    )
    with_edits = with_edits.unionByName(unmatched, allowMissingColumns=True)
    # Only texts with edits are sent to Python.
    rewritten = _rewrite_text(when(col("edits").isNotNull(), col("text")), col("edits"))
    return restore_with_results(
        with_edits.withColumn("new", rewritten),
        documents,
        text=coalesce("new.text", "text"),
        n_replaced=size("new.spans").cast("long"),
        spans=col("new.spans"),
    )


def assign_surrogates(entities: SizedFrame, key: bytes) -> DataFrame:
    """Assign each distinct (kind, value) row a unique ``surrogate`` that matches no original value.

    In each pass, every unassigned entity picks its first unused candidate. If several entities pick
    the same one, it is assigned to the smallest (kind, value) and the others retry in the next pass.
    """
    unassigned = entities
    used_values = entities.frame.select(col("value").alias("surrogate"))
    assignments, first_attempt = [], 0
    for n_candidates in _CANDIDATES_PER_PASS:
        candidates = _generate_candidates(
            key, range(first_attempt, first_attempt + n_candidates)
        )
        assigned = materialize(
            unassigned.frame.select(
                *_ENTITY_KEY, posexplode(candidates).alias("attempt", "surrogate")
            )
            .join(used_values.hint("merge"), "surrogate", "left_anti")
            .groupBy(*_ENTITY_KEY)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("surrogate")
            .agg(F.min(struct(*_ENTITY_KEY)).alias("winner"))
            .select("winner.*", "surrogate")
        )
        assignments.append(assigned)
        unassigned = materialize_with_size(
            unassigned.frame.join(
                assigned.hint("merge"), list(_ENTITY_KEY), "left_anti"
            )
        )
        if not unassigned.n_rows:
            return reduce(DataFrame.union, assignments)
        used_values = used_values.union(assigned.select("surrogate"))
        first_attempt = first_attempt + n_candidates
    raise ValueError(
        f"no unused surrogates are left for {unassigned.n_rows:,} entities"
    )


def _detect_mentions(text: Column, more_given_names: Mapping[str, str]) -> Column:
    return_type = DataType.fromDDL(
        "array<struct<start: int, end: int, kind: string, value: string>>"
    )

    @arrow_udf(return_type)
    def find_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = EntityFinder(more_given_names)
        for texts in batches:
            yield pa.array(
                [list(map(vars, mentions)) for mentions in finder.find(texts)],
                to_arrow_type(return_type),
            )

    return find_entities(text)


def _generate_candidates(key: bytes, attempts: range) -> Column:
    @arrow_udf("array<string>")
    def draw_surrogates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
        candidates = [
            [generate_surrogate(key, *entity, attempt) for attempt in attempts]
            for entity in entities
        ]
        return pa.array(candidates, pa.list_(pa.string()))

    return draw_surrogates(*_ENTITY_KEY)


def _rewrite_text(text: Column, edits: Column) -> Column:
    return_type = DataType.fromDDL(f"struct<text: string, spans: {_SPANS_SCHEMA}>")

    @arrow_udf(return_type)
    def write_surrogates(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_apply_edits, texts.to_pylist(), edit_lists.to_pylist())),
            to_arrow_type(return_type),
        )

    return write_surrogates(text, edits)


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple[int, int, str]]]:
    if not edits:
        return None, []
    parts, spans, cursor, offset = [], [], 0, 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        kind = edit["kind"]
        surrogate = match_original_format(text[start:end], kind, edit["surrogate"])
        parts += (text[cursor:start], surrogate)
        spans.append((start + offset, start + offset + len(surrogate), kind))
        cursor = end
        offset = offset + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
