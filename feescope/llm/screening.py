"""Pre-filter join inputs with a Bloom filter to avoid shuffling rows that cannot match.

Spark applies a runtime Bloom filter to the input of an inner join, but not to that of an outer or
anti join, whose unmatched rows are still needed. This module lets those rows bypass the join instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from feescope.workspace import SizedFrame, materialize

FILTER_BITS_SETTING = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

# These values give a false positive rate of about 2.5%.
_BITS_PER_KEY, _PROBES = 8, 4

# Size of the bitmaps built by Spark's bitmap aggregate.
_BLOCK_BITS = 32_768


def split_by_bloom_filter(
    df: DataFrame, lookup: SizedFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that definitely do not.

    This scans ``df`` twice. Key comparison is null-safe. All rows are candidates if the lookup is small
    enough to broadcast, or if its Bloom filter would exceed the ``FILTER_BITS_SETTING`` limit.
    """
    n_blocks = max(1, math.ceil(lookup.n_rows * _BITS_PER_KEY / _BLOCK_BITS))
    if lookup.fits_broadcast or n_blocks * _BLOCK_BITS > int(
        df.sparkSession.conf.get(FILTER_BITS_SETTING)
    ):
        return df, df.filter(lit(False))

    # Cast the join keys to the lookup's types: equal numbers of different types hash differently.
    key_hash = xxhash64(
        *(col(name).cast(lookup.frame.schema[name].dataType) for name in on)
    )
    block_id = pmod(key_hash, lit(n_blocks))
    bit_positions = [
        pmod(xxhash64(key_hash, lit(probe)), lit(_BLOCK_BITS))
        for probe in range(_PROBES)
    ]
    set_bits = lookup.frame.select(
        block_id.alias("_block"), explode(array(*bit_positions)).alias("place")
    )
    blocks = materialize(
        set_bits.groupBy("_block").agg(bitmap_construct_agg("place").alias("_bitmap"))
    )
    conditions = [
        block_id == col("_block"),
        *(_is_bit_set(col("_bitmap"), position) for position in bit_positions),
    ]
    candidates, unmatched = (
        df.join(broadcast(blocks), conditions, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = substr(bitmap, (shiftright(position, 3) + 1).cast("int"), lit(1))
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    )
