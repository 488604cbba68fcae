"""A SparkSession configured for the quality model's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "qualimetry", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with AQE (partition coalescing and skew-join splitting) and UTC time.

    On a cluster leave ``master`` unset so spark-submit decides; set
    ``shuffle_partitions`` to the cluster's core count or more (AQE coalesces
    small partitions at run time).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streams remember every booking id; RocksDB keeps that on disk instead of the heap.
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
