"""Spark session configuration tuned for this library's workloads."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only when the session is created.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column operation makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more classes than the default cache size of 100, and evicted classes must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without this, a long-running stream would fill the shared folder with checkpointed intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SQL_DEFAULTS = {
    # Weather documents and API responses grow more than tenfold when decoded, so input splits are kept small.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # A weather document can be several megabytes; the default batch size of 4096 rows would exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The streams accept arbitrarily late data, so their state is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` and the cluster configuration override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("regionrisk").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
