"""Normalization and fuzzy matching keys for firm names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    concat_ws,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    trim,
    xxhash64,
)

# Maps lowercase accented Latin letters to the base letter of their NFD decomposition.
_ACCENT_TO_BASE_LETTER = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter and letter.islower()
}


def normalize_name(name: Column) -> Column:
    """Lowercase, strip accents and punctuation, and collapse whitespace. Return null if nothing remains."""
    unaccented = translate(
        lower(name),
        "".join(_ACCENT_TO_BASE_LETTER),
        "".join(_ACCENT_TO_BASE_LETTER.values()),
    )
    words = regexp_replace(
        regexp_replace(unaccented, r"[\p{Mn}'’]+", ""), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return nullif(trim(words), lit(""))


def extract_brand(normalized: Column) -> Column:
    """Return the first word of a name. Later words usually describe the type of firm."""
    return substring_index(normalized, " ", 1)


def sorted_words(normalized: Column) -> Column:
    """Sort the words of a name to build a matching key that ignores word order."""
    return concat_ws(" ", sort_array(split(normalized, " ")))


def typo_keys(normalized: Column) -> Column:
    """Return blocking keys: hashes of the name and of each single-character deletion.

    Names that differ by one insertion, deletion, substitution or adjacent transposition share a key.
    """

    def hash_deletion(position: Column) -> Column:
        return xxhash64(overlay(normalized, lit(""), position, 1))

    return array_distinct(
        transform(sequence(lit(1), length(normalized) + 1), hash_deletion)
    )


def is_one_typo_apart(left: Column, right: Column) -> Column:
    """Check whether two names differ by one edit, or by two edits that only reorder characters."""

    def sort_chars(name: Column) -> Column:
        return array_sort(split(name, ""))

    distance = levenshtein(left, right, 2)
    return (distance == 1) | ((distance == 2) & (sort_chars(left) == sort_chars(right)))
