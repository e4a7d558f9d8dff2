"""Parallel CSV record reader that supports quoted fields spanning multiple lines.

Spark's multiline reader uses one task per file, and an unclosed quote consumes all subsequent records.
This module reads files line by line instead. A line starts a record if an even number of quotes precedes
it, which is derived from per-block quote counts. Only multiline records are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    rtrim,
    shiftright,
    sort_array,
    struct,
    when,
)

from feescope.operators.joins import join_lookup
from feescope.operators.ordering import running_totals
from feescope.workspace import store

# Identifies a file split, which a single task reads sequentially.
FILE_BLOCK_KEY = ("file_path", "file_block_start")

MAX_RECORD_BYTES = 16 << 20


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return the file_path, line_no, record_no and text of each record, without its line ending.

    Records are numbered from 1 across all files in path order; the first record of each file is its
    header and is not numbered. Blank lines are skipped. If a quote is not closed within
    ``max_record_bytes``, the lines after it are returned individually with ``unclosed`` set.
    """
    lines = _read_lines_with_positions(spark, path)
    record_key = ["file_path", "span"]
    multiline_df = lines.filter(col("inside") | col("flips"))
    too_long = F.sum(octet_length("text") + 1) > max_record_bytes
    spans = multiline_df.groupBy(*record_key).agg(
        ((count_if("flips") < 2) | too_long).alias("unclosed")
    )
    multiline_df = join_lookup(multiline_df, spans, record_key, spread_by=["line_no"])

    first_position = F.min(struct("line_no", "record_no")).alias("first")
    record_text = concat_ws(
        "\n", sort_array(collect_list(struct("line_no", "text")))["text"]
    )
    merged_df = (
        multiline_df.filter(~col("unclosed"))
        .groupBy(*record_key)
        .agg(first_position, record_text.alias("text"))
    )
    single_line_df = lines.filter(
        ~(col("inside") | col("flips") | col("text").isin("", "\r"))
    )
    output_columns = ("file_path", "line_no", "record_no", "text")
    # Trim only when needed: rtrim scans the whole string even if there is nothing to remove.
    trimmed = when(col("text").endswith("\r"), rtrim("text", lit("\r"))).otherwise(
        col("text")
    )
    return (
        multiline_df.filter("unclosed")
        .select(*output_columns, "unclosed")
        .union(single_line_df.select(*output_columns, lit(False)))
        .union(merged_df.select("file_path", "first.*", "text", lit(False)))
        .withColumn("text", trimmed)
    )


def _read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their numbers, whether they start ``inside`` quotes, and their multiline ``span``."""
    lines = store(_read_lines_with_counts(spark, path), "lines")
    has_even_parity = col("n_flips") % 2 == 0
    is_non_blank = ~col("text").isin("", "\r")
    blocks = lines.groupBy(*FILE_BLOCK_KEY).agg(
        *(
            F.min(name).alias(f"first_{name}")
            for name in ("n_lines", "n_flips", "n_even", "n_odd")
        ),
        count("*").alias("lines"),
        count_if("flips").alias("flipping"),
        count_if(is_non_blank & has_even_parity).alias("even"),
        count_if(is_non_blank & ~has_even_parity).alias("odd"),
    )
    for total_column, counter in (("lines", "n_lines"), ("flipping", "n_flips")):
        blocks = running_totals(
            blocks, FILE_BLOCK_KEY[:1], FILE_BLOCK_KEY[1:], col(total_column)
        )
        blocks = blocks.withColumn(
            f"{counter}_shift", col("preceding") - col(f"first_{counter}")
        )

    def count_outside_quotes(even_column: str, odd_column: str) -> Column:
        return when(col("n_flips_shift") % 2 == 0, col(even_column)).otherwise(
            col(odd_column)
        )

    n_headers = (col("file_block_start") == 0).cast("int")
    blocks = running_totals(
        blocks, [], FILE_BLOCK_KEY, count_outside_quotes("even", "odd") - n_headers
    )
    line_no = col("n_lines") + col("n_lines_shift") + 1
    n_quote_toggles = col("n_flips") + col("n_flips_shift")
    index_in_block = count_outside_quotes("n_even", "n_odd") - count_outside_quotes(
        "first_n_even", "first_n_odd"
    )
    return join_lookup(lines, blocks, FILE_BLOCK_KEY, spread_by=["n_lines"]).select(
        "file_path",
        line_no.alias("line_no"),
        when(line_no > 1, col("preceding") + index_in_block + 1 - n_headers).alias(
            "record_no"
        ),
        "text",
        "flips",
        (n_quote_toggles % 2 == 1).alias("inside"),
        shiftright(n_quote_toggles, 1).alias("span"),
    )


def _read_lines_with_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, setting ``flips`` on those with an odd number of quotes. Each line gets per-task counts
    of the preceding lines, flips, and non-blank lines at even and at odd quote parity.
    """

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, 1), np.int64)
        for batch in batches:
            quote_toggles = pc.count_substring(batch["text"], '"').to_numpy() % 2
            is_non_blank = ~np.asarray(pc.is_in(batch["text"], pa.array(["", "\r"])))
            is_odd = (totals[1] + quote_toggles.cumsum() - quote_toggles) % 2 == 1
            increments = np.stack(
                [
                    np.ones(len(batch), np.int64),
                    quote_toggles,
                    is_non_blank & ~is_odd,
                    is_non_blank & is_odd,
                ]
            )
            cumulative = totals + increments.cumsum(axis=1)
            names = [
                *batch.column_names,
                "flips",
                "n_lines",
                "n_flips",
                "n_even",
                "n_odd",
            ]
            yield pa.record_batch(
                [*batch.columns, quote_toggles == 1, *(cumulative - increments)],
                names=names,
            )
            totals = cumulative[:, -1:]

    # Replace invalid UTF-8 bytes with U+FFFD, matching Spark's CSV reader.
    text = make_valid_utf8("value").alias("text")
    lines = spark.read.text(path, lineSep="\n").select(
        *(f"_metadata.{name}" for name in FILE_BLOCK_KEY), text
    )
    counters_ddl = "flips boolean, n_lines long, n_flips long, n_even long, n_odd long"
    return lines.mapInArrow(
        add_running_counts,
        f"file_path string, file_block_start long, text string, {counters_ddl}",
    )
