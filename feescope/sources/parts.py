"""Partitioned table storage in which each new version rewrites only the changed partitions.

A version contains the partitions it wrote and a manifest with the path of every current partition.
Unchanged partitions stay in the folders of earlier versions.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from feescope.sources import folders
from feescope.workspace import create_small_dataframe

_PART_COLUMN = "part_number"


@dataclass(frozen=True)
class Parts:
    """A table hash-partitioned on the ``by`` columns into ``n_parts`` partitions.

    ``paths`` maps each non-empty partition to its path, relative to the root folder of all versions.
    """

    spark: SparkSession
    schema: StructType
    by: Sequence[str] = ()
    n_parts: int = 1
    location: str = ""
    paths: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def stored(
        cls, spark: SparkSession, version_path: str, name: str
    ) -> "Parts | None":
        """Load the table from its manifest in ``version_path``, or return None if it has no manifest."""
        if not folders.exists(spark, _manifest_path(version_path, name)):
            return None
        manifest = json.loads(
            folders.read_text(spark, _manifest_path(version_path, name))
        )
        schema = StructType.fromJson(manifest["schema"])
        location = str(version_path).rsplit("/", 1)[0]
        return cls(
            spark,
            schema,
            manifest["by"],
            manifest["n_parts"],
            location,
            dict(manifest["paths"]),
        )

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected_paths = [
            path
            for part_id, path in self.paths.items()
            if partition_ids is None or part_id in partition_ids
        ]
        if not selected_paths:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.location}/{path}" for path in selected_paths)
        )

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the partition ids that the rows of ``df`` hash to. Collects at most ``n_parts`` ids."""
        return {part_id for [part_id] in df.select(self._number()).distinct().collect()}

    def replacing(
        self, partition_ids: Collection[int], df: DataFrame, into: int | None = None
    ) -> "Rewrite":
        """Plan to replace the given partitions with ``df``, hash-partitioned or all in partition ``into``."""
        part_id = self._number() if into is None else lit(into)
        return Rewrite(
            self,
            partition_ids,
            df.select(*self.schema.names, part_id.alias(_PART_COLUMN)),
        )

    def unchanged(self) -> "Rewrite":
        return Rewrite(self, (), None)

    def _number(self) -> Column:
        return pmod(xxhash64(*self.by), lit(self.n_parts))


@dataclass(frozen=True)
class Rewrite:
    """A pending change to a partitioned table, to be passed to ``SnapshotStore.publish``."""

    before: Parts
    numbers: Collection[int]
    rows: DataFrame | None

    def write(self, version_path: str, name: str) -> DataFrame:
        table = self.before
        path = folders.table_path(version_path, name)
        if self.rows is not None:
            # Rebalancing splits large partitions and coalesces small ones, keeping file sizes even.
            self.rows.hint("rebalance", _PART_COLUMN).write.partitionBy(
                _PART_COLUMN
            ).parquet(path)
        location, _ = version_path.rsplit("/", 1)
        paths = {
            part_id: part_path
            for part_id, part_path in table.paths.items()
            if part_id not in self.numbers
        }
        for part_name in folders.list_child_names(
            table.spark, path, f"{_PART_COLUMN}=*"
        ):
            paths[int(part_name.partition("=")[2])] = folders.child(
                path, part_name
            ).removeprefix(f"{location}/")
        metadata = {
            "schema": table.schema.jsonValue(),
            "by": table.by,
            "n_parts": table.n_parts,
        }
        manifest_json = json.dumps(metadata | {"paths": sorted(paths.items())})
        folders.write_text(
            table.spark, _manifest_path(version_path, name), manifest_json
        )
        return replace(table, location=location, paths=paths).read()


def partition_table(
    df: DataFrame, partition_keys: Sequence[str], n_partitions: int | None = None
) -> Rewrite:
    """Plan a new hash-partitioned table. The partition count defaults to ``spark.sql.shuffle.partitions``."""
    spark = df.sparkSession
    n_partitions = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Parts(spark, df.schema.toNullable(), partition_keys, n_partitions).replacing(
        (), df
    )


def read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, using its partition manifest if it has one."""
    table = Parts.stored(spark, folder, name)
    return (
        table.read() if table else spark.read.parquet(folders.table_path(folder, name))
    )


def _manifest_path(version_path: str, name: str) -> str:
    return folders.child(version_path, f"{name}.parts.json")
