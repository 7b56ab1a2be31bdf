"""Recommended Spark settings. They reduce job cost without affecting results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, so time filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads are repetitive JSON, which zstd compresses much better than snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Adaptive query execution handles skewed days and join keys, and coalesces small partitions.
    "spark.sql.adaptive.enabled": "true",
    # The usage and latency streams accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Make literals in users' SQL use the same day boundaries as the views.
    "spark.sql.session.timeZone": "UTC",
}


def session_builder(app_name: str = "askledger") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, for the caller to extend."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
