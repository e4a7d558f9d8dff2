"""Job entry points that run each corpus operator on a data directory with production parameters."""

import os
import warnings
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, lpad

from feescope.llm import (
    articles,
    chats,
    embeddings,
    licenses,
    packing,
    pii,
    quality,
    simhash,
    urls,
)
from feescope.llm.pieces import PieceCodec
from feescope.sources.tables import read_table
from feescope.workspace import create_small_dataframe

URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.feescope.surrogateSecret"


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the ``labelled_pages`` table."""
    model = articles.fit_content_model(read_table(spark, data_dir, "labelled_pages"))
    return articles.extract_main_text(read_table(spark, data_dir, "pages"), model).drop(
        "html"
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    codec = PieceCodec(spark, model_file or _resolve_tokenizer_path(PIECE_MODEL))
    return codec.encode_documents(read_table(spark, data_dir, "documents"))


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked according to ``URL_RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, urls.RULE_SCHEMA)
    ).drop("url")


def find_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, matching only within its label."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(documents).drop("text")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, per-source boilerplate removal counts and filter result."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return quality.apply_quality_rules(documents).drop("text", "source")


def replace_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, returning the text and the replacement spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(documents, get_surrogate_key(spark))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of another."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def pack_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    return packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).drop("ids")


def packing_manifest(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packed chunks with ``ids_crc32``, the CRC-32 of their token ids as little-endian uint32."""
    tokenizer_path = tokenizer_file or _resolve_tokenizer_path(PACKING_VOCABULARY)
    chunks = packing.pack_documents(documents, tokenizer_path, END_OF_DOCUMENT)
    checksum = _crc32(col("ids")).alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Read the secret key from ``SURROGATE_KEY_SETTING``, or warn and fall back to a public default."""
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so surrogates are drawn with a public key"
        )
    return (key or "public").encode()


def _resolve_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder of {name}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _crc32(ids: Column) -> Column:
    @arrow_udf("long")
    def ids_crc32(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(token_ids.values.to_numpy().astype("<u4"))
                for token_ids in batch
            ],
            pa.int64(),
        )

    return ids_crc32(ids)
