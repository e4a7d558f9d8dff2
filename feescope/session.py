"""SparkSession factory with recommended settings. The jobs also work with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lookup tables are checkpointed to measure their size; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Broadcast lookup tables to avoid shuffling the entire quotes table.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Quotes compress to about 30 bytes per row, so even small files are worth splitting into partitions.
    "spark.sql.files.openCostInBytes": "512k",
    # Scoring often follows a small shuffle, so limit partition coalescing to preserve parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries, so compiling generated code takes a significant share of the runtime.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state tracks every record received, so keep it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("feescope")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
