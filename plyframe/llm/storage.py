"""Intermediate tables in the cluster's shared folder."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plyframe.session import checkpoint_dir


#: Rows sent to a Python worker at a time. Whole texts are long, and Spark and the worker
#: both hold a batch, so Spark's own 10,000 would take hundreds of megabytes.
BATCH_ROWS = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries started inside send at most ``BATCH_ROWS`` rows at a time to Python workers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has a column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as compressed Parquet below the checkpoint folder and read it back.

    Later steps then start from files every executor can reach: nothing is computed
    twice, and a lost executor costs only its running tasks. Each call takes a new
    folder, which stays until the checkpoint folder is cleaned.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
