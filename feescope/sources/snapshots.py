"""Versioned snapshots for replacing stored results safely under concurrent reads.

Parquet cannot be overwritten by a plan that reads it, and an interrupted overwrite loses the table.
Snapshots are therefore never overwritten or deleted: each is written to a new numbered folder and
becomes visible to readers as soon as its commit marker is created.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feescope.sources import folders
from feescope.sources.parts import Rewrite, read_stored_table

_MARKER = "_PUBLISHED"

# The contents of a version, keyed by table name: full tables or rewrites of partitioned tables.
Tables = Mapping[str, DataFrame | Rewrite]


def parse_version(folder: str) -> int:
    """Extract the version number from a snapshot folder path."""
    return int(folder.rpartition("/v")[2].partition("-")[0])


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshot versions under ``location``, each stored in a folder named ``v<number>-<attempt>``."""

    spark: SparkSession
    location: str

    def published(self, version: int | None = None) -> Iterator[str]:
        """Yield the folders of committed versions, newest first, optionally restricted to ``version``."""
        for _, name in sorted(self._attempts(version), reverse=True):
            folder = folders.child(self.location, name)
            if folders.exists(self.spark, folders.child(folder, _MARKER)):
                yield folder

    def find(self, version: int) -> str | None:
        return next(self.published(version), None)

    def latest(self) -> str | None:
        return next(self.published(), None)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed version."""
        folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"nothing has been published at {self.location}")
        return read_stored_table(self.spark, folder, name)

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder for ``version`` (default: the next one) and commit it unless the block raises."""
        if version is None:
            version = max((number for number, _ in self._attempts()), default=-1) + 1
        folder = folders.child(self.location, f"v{version:06d}-{uuid.uuid4().hex[:8]}")
        yield folder
        folders.write_text(self.spark, folders.child(folder, _MARKER), "")

    def publish(
        self, tables: Tables, version: int | None = None
    ) -> dict[str, DataFrame]:
        """Publish ``tables`` atomically as one version and return the stored tables."""
        stored_tables = {}
        with self.new_version(version) as folder:
            for name, table in tables.items():
                if isinstance(table, Rewrite):
                    stored_tables[name] = table.write(folder, name)
                else:
                    table.write.parquet(path := folders.table_path(folder, name))
                    stored_tables[name] = self.spark.read.schema(table.schema).parquet(
                        path
                    )
        return stored_tables

    def _attempts(self, version: int | None = None) -> list[tuple[int, str]]:
        pattern = "v*" if version is None else f"v{version:06d}-*"
        names = folders.list_child_names(self.spark, self.location, pattern)
        return [
            (int(match[1]), name)
            for name in names
            if (match := re.match(r"v(\d+)-", name))
        ]
