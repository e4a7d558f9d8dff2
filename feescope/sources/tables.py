"""Read and write named Parquet tables in a folder.

A table is either a source file or folder named ``<name>.parquet``, or a set of versions published by a
job under ``<name>``. This lets one job's output folder serve as the next job's input. If both exist,
the published table takes precedence: it was derived from the source table and is therefore newer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feescope.schema import TABLE_SCHEMAS
from feescope.sources import folders
from feescope.sources.parts import Parts
from feescope.sources.snapshots import SnapshotStore


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return folders.exists(spark, folders.table_path(folder, name))


def resolve_table_folder(
    spark: SparkSession, folder: str, name: str, published_as: str
) -> str:
    """Return the latest ``published_as`` snapshot folder, falling back to ``folder`` if it has the table."""
    if latest_path := SnapshotStore(
        spark, folders.child(folder, published_as)
    ).latest():
        return latest_path
    if has_table(spark, folder, name):
        return folder
    raise FileNotFoundError(f"required table {name} is missing from {folder}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying the declared types to its known columns.

    Declared columns missing from the files are omitted. Filling them with nulls would make a job
    return wrong results instead of failing.
    """
    folder = resolve_table_folder(spark, folder, name, published_as=name)
    if partitioned_table := Parts.stored(spark, folder, name):
        return partitioned_table.read()
    path = folders.table_path(folder, name)
    df = spark.read.parquet(path)
    declared_fields = {field.name: field for field in TABLE_SCHEMAS.get(name, [])}
    schema = StructType([declared_fields.get(field.name, field) for field in df.schema])
    return df if schema == df.schema else spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish ``df`` as the latest version of the table and return the stored result."""
    return SnapshotStore(df.sparkSession, folders.child(folder, name)).publish(
        {name: df}
    )[name]


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream a source table with its declared schema as files are added. The table may start empty.

    As in ``read_table``, declared columns missing from the existing files are omitted.
    """
    path, schema = folders.table_path(folder, name), TABLE_SCHEMAS[name]
    if not has_table(spark, folder, name):
        raise FileNotFoundError(f"nothing to stream at {path}")
    is_folder = folders.is_folder(spark, path)
    if not is_folder or any(folders.list_child_names(spark, path, "[!._]*")):
        existing_columns = spark.read.parquet(path).columns
        schema = StructType(
            [field for field in schema if field.name in existing_columns]
        )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file source rejects a single file's path but accepts a glob that matches it.
    return reader.parquet(
        path if is_folder else folders.table_path(folder, f"{{{name}}}")
    )
