"""Apply URL allowlists and blocklists of any size using built-in Spark SQL functions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
equi-joined to the rules on a 32-bit SHA-256 prefix, and matches are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from feescope.llm.columns import stash_columns, restore_with_results
from feescope.operators.joins import join_lookup
from feescope.workspace import materialize, materialize_with_size

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOCATION_KEY = ("host", "path")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the host and path parsed from ``url``, the matching ``rule`` and the ``verdict`` to every row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lowercased,
    and the path from there to ``?`` or ``#``. A rule (``RULE_SCHEMA``) matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    broken by the longer host, then by block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A rule with a
    null path matches all paths, a rule without a host is ignored, and any verdict but "allow" blocks.
    Duplicate rows are preserved, as are other columns unless an output column has the same name.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    rows = stash_columns(pages, host=_ascii_lower(host), path=path)
    rules = materialize(
        rules.select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
        ).filter(col("host") != "")
    )
    rule = concat("host", "path").alias("rule")
    priority = struct(length(rule), length("host"), rule, "verdict")
    rule_lookup = rules.select(
        _digest(col("host"), col("path")).alias("rule_digest"), priority.alias("best")
    )
    rule_lookup = materialize_with_size(
        rule_lookup.withColumn("prefix", substring("rule_digest", 1, prefix_bytes))
    )

    url_digests = _build_lookup_digests(rows, rules).withColumn(
        "prefix", substring("digest", 1, prefix_bytes)
    )
    best_matches = (
        join_lookup(url_digests, rule_lookup, ["prefix"], spread_by=_LOCATION_KEY)
        .filter(col("digest") == col("rule_digest"))
        .groupBy(*_LOCATION_KEY)
        .agg(F.max("best").alias("best"))
        .select(*_LOCATION_KEY, "best.rule", "best.verdict")
    )
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return restore_with_results(
        join_lookup(
            rows, best_matches, _LOCATION_KEY, "left", spread_by=hashable_columns
        ),
        pages,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def _build_lookup_digests(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash the host suffix and path prefix combinations of each distinct (host, path).

    Only label counts and path lengths that occur in the rules are tried. The number of these is bounded
    by the length of the longest rule, which caps the cost of a very long URL.
    """
    n_labels = F.size(split("host", r"\."))
    label_counts, path_lengths = rules.agg(
        collect_set(n_labels), collect_set(length("path"))
    ).first()

    def explode_sizes_up_to(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(
                lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
            )
        )

    host_suffix = expr("substring_index(host, '.', -labels)")
    path_prefix = left("path", col("length"))
    return (
        rows.select(*_LOCATION_KEY)
        .distinct()
        .withColumn("labels", explode_sizes_up_to(label_counts, n_labels))
        .withColumn("length", explode_sizes_up_to(path_lengths, length("path")))
        .select(*_LOCATION_KEY, _digest(host_suffix, path_prefix).alias("digest"))
    )


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of host and path, separated by ``?`` because neither URL part can contain it."""
    return unhex(sha2(concat_ws("?", host, path), 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
