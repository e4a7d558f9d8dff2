"""Strict parsing of a single CSV record (RFC 4180) stored in a string column.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Export schemas
vary between files, and truncated records must be rejected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from feescope.schema import SHEET_NULLS

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the record is malformed."""
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(is_plain, split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Remove CSV quoting from a field returned by ``split_record``."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column, null_values: tuple[str, ...] = SHEET_NULLS) -> Column:
    """Replace the missing-value placeholders used in sheets with null."""
    return when(~text.isin(*null_values), text)
