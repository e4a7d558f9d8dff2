"""Exactly-once building blocks for streams that must not drop late data.

Each stream stores its checkpoint and tables under one folder, and every micro-batch publishes one
version there. A stream restarted on the same folder resumes from its checkpoint. Writes are
idempotent: replaying an already published batch leaves the tables unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feescope.sources import folders
from feescope.sources.parts import Parts
from feescope.sources.snapshots import SnapshotStore, Tables, parse_version
from feescope.workspace import materialize

PARTS_PER_MERGE = 16


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, however late duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregate combines
    them map-side. Each batch has one timestamp, preserved on replay, so a row is new if its earliest
    and latest timestamps are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def append_batches(
    stream: DataFrame,
    folder: str,
    table_name: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Append each transformed batch to ``table_name`` as a new partition, with tiered compaction.

    Every 16th batch compacts the latest 16 partitions, every 256th also compacts the 16 resulting ones,
    and so on. Both the partition count and write amplification grow only logarithmically.
    """
    spark = stream.sparkSession

    def append_and_compact(previous_path: str, batch: DataFrame) -> Tables:
        table = Parts.stored(spark, previous_path, table_name)
        version = parse_version(previous_path) + 1
        compaction_span = 1
        while version % (compaction_span * PARTS_PER_MERGE) == 0:
            compaction_span *= PARTS_PER_MERGE
        partitions_to_compact = range(version - compaction_span + 1, version)
        df = table.read(partitions_to_compact).unionByName(
            transform(materialize(batch))
        )
        return {table_name: table.replacing(partitions_to_compact, df, into=version)}

    empty_table = Parts(spark, StructType.fromDDL(schema))
    return fold_batches(
        stream, folder, append_and_compact, {table_name: empty_table.unchanged()}
    )


def fold_batches(
    stream: DataFrame,
    folder: str,
    merge_batch: Callable[[str, DataFrame], Tables],
    initial_tables: Tables,
) -> DataStreamWriter:
    """Update tables incrementally from ``initial_tables``, publishing one version per batch.

    ``merge_batch`` receives the previous version's folder. Readers use ``SnapshotStore(spark, folder)``.
    """
    snapshots = SnapshotStore(stream.sparkSession, folder)
    if snapshots.latest() is None:
        snapshots.publish(initial_tables, version=0)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        """Idempotently publish batch n as version n + 1."""
        if snapshots.find(batch_id + 1):
            # Already published, but the batch must still be consumed for the state store to advance.
            batch.write.format("noop").mode("append").save()
        elif previous_path := snapshots.find(batch_id):
            snapshots.publish(merge_batch(previous_path, batch), batch_id + 1)
        else:
            raise FileNotFoundError(
                f"version {batch_id} at {folder} is needed to resume, but is gone"
            )

    checkpoint_path = folders.child(folder, "_progress")
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Use ``writer.start()`` to keep the query running."""
    writer.trigger(availableNow=True).start().awaitTermination()
