"""Helpers for materializing and sizing intermediate results in the cluster's shared storage."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

ROWS_PER_TASK_SETTING = "spark.feescope.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task handles before the key is split as skewed."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def max_splits(spark: SparkSession) -> int:
    """Return the maximum useful splits for a skewed key: enough to fill all shuffle partitions evenly."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="feescope-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/feescope/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so readers benefit from column pruning."""
    path = new_temp_path(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= broadcast_limit(self.frame.sparkSession)


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Materialize ``df``, counting its rows and estimating its uncompressed size in the same pass."""
    row_size_sql = " + ".join(_byte_size_sql(field) for field in df.schema)
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            expr("count(*) AS n_rows"),
            expr(f"sum({row_size_sql}) AS n_bytes"),
        )
    )
    metrics = observation.get
    return SizedFrame(materialized_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def _byte_size_sql(field: StructField) -> str:
    column = "`" + field.name.replace("`", "``") + "`"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({column}), 0)"
    if (
        isinstance(field.dataType, ArrayType)
        and field.dataType.elementType == IntegerType()
    ):
        return f"32L + ceil(4.125D * coalesce(array_size({column}), 0))"  # 4 bytes + 1 null bit per element
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"32L + 2L * coalesce(octet_length(cast({column} AS string)), 0)"
    return "8L"


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect model parameters to the driver, raising instead of truncating above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"found more than {limit:,} {description}, the most that is supported"
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
