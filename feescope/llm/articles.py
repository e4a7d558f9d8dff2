"""Main text extraction from web pages using a graphical model over the DOM tree.

A node is labelled positive if it contains main text. Pairwise potentials link each node to its parent,
so a short line between paragraphs is kept while a long line in a sidebar is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from feescope.llm.columns import stash_columns, restore_with_results
from feescope.llm.dom import TEXT, Page, parse_page
from feescope.llm.page_features import node_features
from feescope.llm.tree_field import Trees, fit_weights
from feescope.llm.words import slice_by_size
from feescope.workspace import collect_at_most, create_small_dataframe

MAX_TRAINING_PAGES = 2000
MODEL_SCHEMA = "feature string, own double, joint double"

# Features are crosses of a few node properties; a trained model has several hundred.
_MAX_FEATURES = 1_000_000


@dataclass(frozen=True)
class ContentModel:
    """Content extraction model. ``weights`` has unary and pairwise rows, with one column per feature."""

    features: list[str]
    weights: np.ndarray

    def marginals(self, pages: list[Page]) -> list[np.ndarray]:
        """Return each node's probability of containing main text, per page. Unseen features have weight 0."""
        feature_lists = pa.array(
            [names for page in pages for names in node_features(page)],
            pa.list_(pa.string()),
        )
        feature_ids = (
            pc.index_in(feature_lists.values, pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        potentials = np.pad(self.weights, ((0, 0), (0, 1)))[
            :, feature_ids.reshape(len(feature_lists), -1)
        ].sum(axis=2)
        trees = Trees([[node.parent for node in page.nodes] for page in pages])
        return np.split(trees.marginals(*potentials)[0], trees.starts[1:-1])

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            list(zip(self.features, *self.weights.tolist(), strict=True)),
            MODEL_SCHEMA,
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ContentModel":
        rows = collect_at_most(model_df, _MAX_FEATURES, "content features")
        return cls(
            [row.feature for row in rows],
            np.array([(row.own, row.joint) for row in rows]).T,
        )


def fit_content_model(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train on pages whose ``html`` marks the main text with ``dom.LABEL_ATTRIBUTE``.

    Spark parses a hash-based sample of at most ``max_pages`` pages, and the model is fitted on the driver.
    Null pages are skipped. Raises ValueError if no pages remain.
    """
    sample_df = (
        labelled_df.select("html").dropna().orderBy(xxhash64("html")).limit(max_pages)
    )
    schema = "parents array<int>, features array<array<string>>, labels array<boolean>"
    examples = sample_df.mapInArrow(_build_training_examples, schema).toArrow()
    if not examples.num_rows:
        raise ValueError("a content model needs at least one labelled page")
    labels = pc.list_flatten(examples["labels"]).to_numpy()
    features = (
        pc.list_flatten(examples["features"], recursive=True)
        .combine_chunks()
        .dictionary_encode()
    )
    feature_ids = features.indices.to_numpy().reshape(len(labels), -1)
    weights = fit_weights(Trees(examples["parents"].to_pylist()), feature_ids, labels)
    return ContentModel(features.dictionary.to_pylist(), weights)


def extract_main_text(
    pages_df: DataFrame, model: ContentModel, min_marginal: float = 0.5
) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and ``n_chars``, its code point count.

    Blocks with a marginal of at least ``min_marginal`` are joined in document order, with character
    references decoded and whitespace collapsed. Null, empty and textless pages produce an empty string,
    and malformed HTML is parsed on a best-effort basis. Rows are processed independently, including duplicates.
    Other columns are preserved unless an output column has the same name. Empty input produces empty output.
    """

    def iter_main_texts(htmls: pa.Array) -> Iterator[str]:
        for chunk in slice_by_size(htmls, pc.binary_length(htmls).to_numpy(), 1 << 20):
            parsed_pages = [parse_page(html) for html in chunk.to_pylist()]
            for page, marginals in zip(
                parsed_pages, model.marginals(parsed_pages), strict=True
            ):
                content_nodes = (
                    page.nodes[index]
                    for index in np.flatnonzero(marginals >= min_marginal)
                )
                yield " ".join(node.text for node in content_nodes if node.tag == TEXT)

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(list(iter_main_texts(htmls.fill_null(""))), pa.string())

    extracted_df = stash_columns(pages_df, text=extract(col("html").cast("string")))
    return restore_with_results(
        extracted_df, pages_df, text=col("text"), n_chars=length("text").cast("long")
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        parents = pa.array(
            [[node.parent for node in page.nodes] for page in pages],
            pa.list_(pa.int32()),
        )
        columns = [
            parents,
            pa.array(map(node_features, pages)),
            pa.array(map(_extract_labels, pages)),
        ]
        yield pa.record_batch(columns, names=["parents", "features", "labels"])


def _extract_labels(page: Page) -> list[bool]:
    labels = [node.tag == TEXT and node.is_main for node in page.nodes]
    for index in range(len(labels) - 1, 0, -1):
        labels[page.nodes[index].parent] |= labels[index]
    return labels
