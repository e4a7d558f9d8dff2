"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def child(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``. Avoids ``pathlib``, which collapses the double slash in a URL."""
    return f"{str(folder).rstrip('/')}/{name}"


def table_path(folder: str, name: str) -> str:
    return child(folder, f"{name}.parquet")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """List the entry names in ``folder`` that match a glob pattern; empty if the folder does not exist."""
    file_system, hadoop_path = _resolve(spark, child(folder, pattern))
    return (
        entry.getPath().getName() for entry in file_system.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()
