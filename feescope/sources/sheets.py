"""Readers for price sheets in the publisher's format: source headers, no ids, and null placeholders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from feescope.functions.records import null_if_missing, split_record, unquote
from feescope.operators.joins import join_lookup
from feescope.operators.ordering import running_totals
from feescope.schema import SHEET_HEADERS, SHEET_NULLS, MissingColumnsError
from feescope.sources.csv_records import FILE_BLOCK_KEY, MAX_RECORD_BYTES, read_records
from feescope.workspace import materialize


class BrokenSheetError(ValueError):
    """Raised when a sheet has malformed records or inconsistent headers."""


def read_sheet(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    id_column: str | None = None,
    null_values: tuple[str, ...] = SHEET_NULLS,
) -> DataFrame:
    """Read CSV or Parquet files that share a schema as raw quotes, ignoring extra columns.

    Without an ``id_column``, rows are numbered from 1 in file order. If any record is malformed, a
    ``BrokenSheetError`` identifies the first one; use ``read_sheet_with_rejects`` to get such
    records separately instead. For deliveries with mixed schemas, use ``operators.ingest``.
    """
    if file_format != "csv":
        return _to_raw_quotes(
            _select_sheet_rows(spark.read.load(str(path), file_format), id_column),
            null_values,
        )
    quotes, rejected_df = read_sheet_with_rejects(spark, path, id_column, null_values)
    n_rejected, first_reject = rejected_df.agg(
        count("*"), F.min(struct("file_path", "line_no", "reason"))
    ).first()
    if n_rejected:
        raise BrokenSheetError(
            f"{n_rejected:,} records of the sheet cannot be read; "
            f"the first is at line {first_reject.line_no:,} of {first_reject.file_path}: {first_reject.reason}"
        )
    return quotes


def read_sheet_with_rejects(
    spark: SparkSession,
    path: str,
    id_column: str | None = None,
    null_values: tuple[str, ...] = SHEET_NULLS,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return valid CSV records as raw quotes, and rejected records with their location and ``reason``.

    Record boundaries are ambiguous after a truncated quoted field, so the rest of that file is
    rejected too. Raises if a file's header differs from the first file's.
    """
    raw_records = read_records(spark, str(path), max_record_bytes)
    # The generator blocks predicate pushdown, so Spark does not re-split each record for every filter.
    fields = explode(array(when(~col("unclosed"), split_record(col("text")))))
    records = raw_records.withColumn("fields", fields)
    header_fields = transform("fields", lambda field: unquote(field)).alias("titles")
    headers = materialize(
        records.filter(col("line_no") == 1).select("file_path", header_fields)
    )
    expected_header = headers.agg(min_by("titles", "file_path")).first()[0] or []
    positions = _get_column_positions(expected_header, id_column)
    matching_headers = headers.filter(col("titles") == lit(expected_header))
    if (
        mismatch := raw_records.select("file_path")
        .distinct()
        .join(matching_headers, "file_path", "left_anti")
        .first()
    ):
        raise BrokenSheetError(
            f"{mismatch.file_path} is not laid out like the other files of the sheet"
        )

    has_wrong_field_count = size("fields") != len(expected_header)
    reject_reason = when(isnull("fields"), "bad_quoting").when(
        has_wrong_field_count, "wrong_field_count"
    )
    data_rows = records.filter(col("line_no") > 1).withColumn("reason", reject_reason)
    columns = {
        name: unquote(get("fields", position)) for name, position in positions.items()
    }
    valid_df = data_rows.filter(isnull("reason")).withColumns(
        {"quote_id": col("record_no")} | columns
    )
    rejected_df = data_rows.dropna(subset="reason").select(
        "file_path", "line_no", "text", "reason"
    )
    return _to_raw_quotes(valid_df, null_values), rejected_df


def _get_column_positions(
    source_columns: Sequence[str], id_column: str | None
) -> dict[str, int]:
    """Map each required column to its index in the sheet's header."""
    headers = ({"quote_id": id_column} if id_column else {}) | SHEET_HEADERS
    if missing := [
        header for header in headers.values() if header not in source_columns
    ]:
        raise MissingColumnsError(
            f"the sheet lacks required columns: {', '.join(missing)}"
        )
    return {name: source_columns.index(header) for name, header in headers.items()}


def _to_raw_quotes(df: DataFrame, null_values: tuple[str, ...]) -> DataFrame:
    columns = (
        null_if_missing(col(name), null_values).alias(name) for name in SHEET_HEADERS
    )
    return df.select(col("quote_id").cast("long"), *columns)


def _select_sheet_rows(sheet: DataFrame, id_column: str | None) -> DataFrame:
    columns = (
        col(f"`{sheet.columns[position]}`").cast("string").alias(name)
        for name, position in _get_column_positions(sheet.columns, id_column).items()
    )
    df = sheet.select(*(f"_metadata.{field}" for field in FILE_BLOCK_KEY), *columns)
    return df if id_column else _with_row_ids(df)


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add deterministic row ids that depend only on the files, not on how Spark partitions them.

    ``monotonically_increasing_id`` is consecutive within a block, so each block only needs an offset.
    """
    df = materialize(df.withColumn("counter", monotonically_increasing_id()))
    blocks = df.groupBy(*FILE_BLOCK_KEY).agg(
        count("*").alias("n"), F.min("counter").alias("first")
    )
    offsets = running_totals(blocks, [], FILE_BLOCK_KEY, col("n"))
    offsets = offsets.select(
        *FILE_BLOCK_KEY, (col("preceding") + 1 - col("first")).alias("shift")
    )
    joined_df = join_lookup(df, offsets, FILE_BLOCK_KEY, spread_by=["counter"])
    return joined_df.withColumn("quote_id", col("counter") + col("shift"))
