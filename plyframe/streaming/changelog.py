"""Exactly-once publishing of streaming updates as a changelog table.

``foreachBatch`` writes each micro-batch's updated rows into its own
``batch=<id>`` folder with overwrite, so a batch that is retried after a
failure or replayed after a restart replaces exactly what it wrote before.
Readers take, per key, the row of the highest batch; a row whose ``_deleted``
flag is set withdraws an earlier answer for its key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


BATCH = "batch"
DELETED = "_deleted"


def batch_writer(path: str, prepare=None):
    """A ``foreachBatch`` function writing (optionally prepared) rows to ``path/batch=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df, batch_id) if prepare is not None else df
        if DELETED not in out.columns:
            out = out.withColumn(DELETED, F.lit(False))
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")
    return write


def ensure(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the changelog with an empty ``batch=-1`` so readers work before any batch."""
    empty = spark.createDataFrame([], T.StructType(
        schema.fields + [T.StructField(DELETED, T.BooleanType())]))
    empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}=-1")


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                before: int | None = None) -> DataFrame:
    """The newest row per key across all batches, withdrawn keys removed.

    ``schema`` is the published row layout (without the batch and deleted columns).
    ``before`` leaves out that batch and later ones: a replayed batch then sees what it
    saw the first time, not its own earlier output.
    """
    full = T.StructType(schema.fields + [T.StructField(DELETED, T.BooleanType()),
                                         T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.where(~F.col(DELETED)).select(*schema.fieldNames())
