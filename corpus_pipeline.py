"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory.
All stages except the last preserve their input columns, regardless of name, and update ``n_chars``
when the text changes. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feescope.llm import jobs
from feescope.llm.columns import stash_columns, restore_with_results
from feescope.llm.pii import replace_personal_data
from feescope.llm.quality import apply_quality_rules
from feescope.llm.simhash import drop_near_duplicates
from feescope.sources.tables import read_table
from feescope.workspace import store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents that pass the quality rules, with per-source boilerplate lines removed.

    Null and empty texts are dropped. Null sources are grouped as one source, a null doc_id has no
    effect, and duplicate rows are kept or dropped together.
    """
    return _with_updated_text(
        apply_quality_rules(_isolate_document_columns(docs, "source")).filter("kept"),
        docs,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows are kept once, and all rows with a null doc_id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogate values, keeping every document.

    Null and empty texts are unchanged. Duplicate rows and rows with a null doc_id get no special handling.
    """
    return _with_updated_text(
        replace_personal_data(
            _isolate_document_columns(docs), jobs.get_surrogate_key(spark)
        ),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a training sequence.

    A null or empty text yields only the end-of-document id. Every row is packed, including duplicates and
    rows with a null doc_id. Columns other than doc_id and text are ignored.
    """
    return jobs.packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _isolate_document_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's input columns and stash the originals so results cannot overwrite them."""
    return stash_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", *extra_columns)}
    )


def _with_updated_text(transformed_df: DataFrame, docs: DataFrame) -> DataFrame:
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length("text").cast(docs.schema["n_chars"].dataType)
    return restore_with_results(transformed_df, docs, **updates)
