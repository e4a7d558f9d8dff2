"""Synthetic documents and shared helpers for the corpus operator tests."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feescope.workspace import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE İ ß\u00a0ǅ 梦 😀\x00",
    "a\n \n  b ",
    "x ",
]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """content host line position positions n_words kept spans edits new start end kind value
    size bigrams license match rule verdict path node bucket part fingerprint component_id length offset
    ids rank digest weight n_links _salt _block _bitmap _carried_0 dotted.name""".split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "site"
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return documents_from_rows(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def documents_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_other_columns_kept(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that, of the columns added by ``with_clashing_columns``, exactly ``output_columns`` were overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CLASHING_NAMES if row[name] != "mine"} == set(
        output_columns
    )


def prose(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def naive_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component (naive reference implementation)."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
