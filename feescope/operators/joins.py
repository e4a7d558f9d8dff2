"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from feescope.workspace import (
    SizedFrame,
    materialize,
    max_splits,
    materialize_with_size,
    rows_per_task,
)

SALT = "_salt"

# Salt only this many of the most skewed keys, to bound the size of the broadcast key list. Any other
# key accounts for less than 1/10,000 of the load and is joined unsalted.
MAX_SALTED_KEYS = 10_000

# Maximum lookup size per task for a shuffle hash join.
_HASHED_BYTES_PER_TASK = 32 << 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None,
    nulls_match: bool = False,
    unique_keys: bool = False,
) -> DataFrame:
    """Join ``lookup`` onto ``df``; ``how`` is inner, left, left_semi or left_anti.

    The lookup's size is measured first. If it is under the session's broadcast threshold, ``df`` is
    not shuffled at all; AQE would switch to a broadcast join only after the shuffle write.
    Otherwise, skewed keys are salted with a hash of ``spread_by``, which should distinguish rows
    within a key. Pass None if each key can only have a few rows. A lookup with ``unique_keys``
    partitions evenly, which allows a shuffle hash join and avoids sorting ``df``.
    """
    if not isinstance(lookup, SizedFrame):
        lookup = materialize_with_size(lookup)
    if lookup.fits_broadcast:
        return equi_join(df, broadcast(lookup.frame), on, how, nulls_match)
    if spread_by is None:
        return equi_join(df, lookup.frame.hint("merge"), on, how, nulls_match)
    salted_df, salted_lookup = salt_skewed_keys(
        df, lookup.frame, on, spread_by, max_splits(df.sparkSession)
    )
    bytes_per_task = lookup.n_bytes / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_hint = (
        "shuffle_hash"
        if unique_keys and bytes_per_task <= _HASHED_BYTES_PER_TASK
        else "merge"
    )
    return equi_join(
        salted_df, salted_lookup.hint(join_hint), [*on, SALT], how, nulls_match
    ).drop(SALT)


def salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    max_salts: int,
    weight: Column | float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides, hashing a skewed key's rows across salts and replicating its lookup rows.

    A key is skewed if its join output exceeds the per-task row limit. Each row of ``df`` counts as
    ``weight`` rows, for inputs where one row represents several.
    """
    row_limit = rows_per_task(df.sparkSession)
    keys = df.select(*on, lit(weight).alias("_weight")).union(
        lookup.select(*on, lit(None))
    )
    n_rows = count("_weight")
    n_matches = count_if(isnull("_weight"))
    load = F.sum("_weight") * greatest(n_matches, lit(1.0))
    skewed_keys = materialize(
        keys.groupBy(*on)
        .agg(
            load.alias("_load"),
            least(ceil(load / row_limit), n_rows, lit(max_salts)).alias("_salts"),
        )
        .filter((col("_load") > row_limit) & (col("_salts") > 1))
        .orderBy(desc("_load"))
        .limit(MAX_SALTED_KEYS)
        .drop("_load")
    )
    n_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = equi_join(side, broadcast(skewed_keys), on, "left", nulls_match=True)
        return joined.withColumn(SALT, salt).drop("_salts")

    return (
        with_salt(df, pmod(xxhash64(*spread_by), n_salts)),
        with_salt(lookup, explode(sequence(lit(0), n_salts - 1))),
    )


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on shared column names, keeping the left side's join keys. Null-safe if ``nulls_match``."""
    if not nulls_match:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
