"""Session settings the library's jobs are tuned for.

The jobs never create a session themselves; callers pass one. ``recommended_conf``
lists the settings that matter for them: adaptive execution (runtime broadcast of
small join sides, skew splitting for a hot player's partition, coalescing of tiny
shuffle partitions), a UTC session time zone for any timestamp rendering, and the
RocksDB state store for the streams.
"""

from pyspark.sql import SparkSession


RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (seen games, per-game scores) grows with the data: keep it in
    # RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict:
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so that a lost
    executor never takes the only copy with it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path
