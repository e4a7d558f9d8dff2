"""Ingest CSV exports, provided as one row per record of each file.

Every file has its own header. Each header is parsed into a compact layout that is joined to the
file's records, so a large file is never shuffled into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    transform,
    when,
)

from feescope.functions.numbers import parse_number
from feescope.functions.quotes import send_amount
from feescope.functions.records import null_if_missing, split_record, unquote
from feescope.operators.joins import join_lookup
from feescope.schema import COST, SHEET_HEADERS, TABLE_SCHEMAS, select_required

_HEADER_LINE = 1
_LINE_COLUMNS = TABLE_SCHEMAS["export_lines"].fieldNames()
_SORTED_HEADERS = sorted(SHEET_HEADERS.values())


def _parse_file_layouts(lines: DataFrame) -> DataFrame:
    """Return field count, required column positions and invalid headers per file with a parsable header."""
    names = col("names")

    def is_missing_or_duplicated(header: Column) -> Column:
        return array_size(F.filter(names, lambda name: name == header)) != 1

    positions = transform(
        lit(list(SHEET_HEADERS.values())),
        lambda header: array_position(names, header).cast("int") - 1,
    )
    return (
        lines.filter(col("line_no") == _HEADER_LINE)
        .groupBy("file_name")
        .agg(min_by("line_text", "line_id").alias("header"))
        .select(
            "file_name", transform(split_record(col("header")), unquote).alias("names")
        )
        .dropna(subset="names")
        .select(
            "file_name",
            array_size(names).alias("width"),
            positions.alias("positions"),
            array_join(
                F.filter(lit(_SORTED_HEADERS), is_missing_or_duplicated), "|"
            ).alias("bad_headers"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split each line into fields and validate it against its file's header.

    Adds ``is_record`` (the line is not the header), ``usable`` (the header contains every required
    column exactly once) and ``defect`` (the line-level validation error, or null).
    """
    lines = select_required(lines, _LINE_COLUMNS, "export_lines")
    defect = (
        when(col("line_text") == "", "empty_line")
        .when(isnull("fields"), "bad_quoting")
        .when(~array_size("fields").eqNullSafe(col("width")), "wrong_field_count")
    )
    bad_headers = coalesce("bad_headers", lit("|".join(_SORTED_HEADERS)))
    # The generator blocks predicate pushdown, so Spark does not re-split the line for each filter.
    fields = explode(array(split_record(col("line_text"))))
    return (
        join_lookup(
            lines,
            _parse_file_layouts(lines),
            ["file_name"],
            "left",
            spread_by=["line_id"],
        )
        .withColumn("fields", fields)
        .withColumn("bad_headers", nullif(bad_headers, lit("")))
        .withColumns(
            {
                "is_record": col("line_no") != _HEADER_LINE,
                "usable": isnull("bad_headers"),
                "defect": defect,
            }
        )
    )


def _is_accepted() -> Column:
    return col("is_record") & col("usable") & isnull("defect")


def accepted_quotes(validated: DataFrame) -> DataFrame:
    """Parse valid records from usable files into typed quotes. Text is never trimmed."""
    raw_quotes = validated.filter(_is_accepted()).select(
        "line_id",
        "file_name",
        *(
            get("fields", col("positions")[i]).alias(name)
            for i, name in enumerate(SHEET_HEADERS)
        ),
    )
    return (
        raw_quotes.withColumns(
            {name: null_if_missing(unquote(col(name))) for name in SHEET_HEADERS}
        )
        .withColumns(
            {"send_amount": send_amount(), COST: parse_number(col("total_cost_raw"))}
        )
        .drop("send_amount_raw", "total_cost_raw")
    )


def refused_lines(validated: DataFrame) -> DataFrame:
    """Return rejected records unchanged, with the rejection reason."""
    reason = when(col("usable"), col("defect")).otherwise("unusable_header")
    rejected = validated.filter(col("is_record") & ~_is_accepted())
    return rejected.select(*_LINE_COLUMNS, reason.alias("reason"))


def audit_files(validated: DataFrame) -> DataFrame:
    """Report whether each file is usable, its invalid headers and total/malformed/accepted record counts."""
    return validated.groupBy("file_name", "usable", "bad_headers").agg(
        count_if("is_record").alias("n_lines"),
        count_if(col("is_record") & isnotnull("defect")).alias("n_malformed"),
        count_if(_is_accepted()).alias("n_accepted"),
    )
