"""Token counts of documents in flat token files, found by scanning for separators.

A flat token file is nothing but token ids of fixed width, document after document,
each closed by an end-of-document id; there is no index. Files follow each other in
order of their paths, and a document may run on from one to the next.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def token_blocks(spark: SparkSession, path: str, width: int, block_tokens: int) -> DataFrame:
    """``(file, block, tokens)``: each file in blocks of ``block_tokens`` ids, as bytes.

    Spark reads whole files, so each must stay below 2 GB. A file that ends inside an id
    is broken and fails the job.
    """
    size = block_tokens * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    whole = F.when(F.length("content") % width == 0, F.col("content")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), F.col("path"))).cast("binary"))
    starts = F.sequence(F.lit(0), F.greatest(F.floor((F.length("content") - 1) / size), F.lit(0)))
    return (files.where("length > 0")
            .select(F.col("path").alias("file"), F.posexplode(F.transform(starts, lambda k: F.substring(
                whole, (k * size + 1).cast("int"), F.lit(size)))).alias("block", "tokens")))


def _before(order: str, *groups: str) -> WindowSpec:
    return Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def document_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2,
                    block_tokens: int = 1 << 20) -> DataFrame:
    """``(document, tokens, file, position)`` for every document of the token files below ``path``.

    ``document`` numbers them from 0 in stream order, ``tokens`` counts its ids without
    the separator, ``file`` and ``position`` (ids from the file's start) tell where its
    separator stands. Ids after the last separator make one more document if there are
    any, with a null file and position. ``width`` is 2 or 4 bytes, little-endian.

    Each block is searched on its own by one vectorised comparison. What a block cannot
    know, the ids of a document that began earlier and the number of documents before
    it, comes from prefix sums: over the blocks of each file, then over one row per file.
    """
    kind = np.dtype({2: "<u2", 4: "<u4"}[width])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b.as_buffer(), kind) for b in batch.column(2)]
            ends = [np.flatnonzero(block == end_id) for block in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array(ends, pa.list_(pa.int64())),
                 pa.array([np.diff(e, prepend=-1) - 1 for e in ends], pa.list_(pa.int64()))],
                names=["file", "block", "size", "ends", "tokens"])

    found = token_blocks(spark, path, width, block_tokens).mapInArrow(
        scan, "file string, block int, size long, ends array<long>, tokens array<long>").checkpoint()
    sizes = (found.select("file", "block", "size", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
             .withColumn("base", F.coalesce(F.sum("size").over(_before("block", "file")), F.lit(0)))
             .withColumn("last", F.col("base") + F.col("last")))
    files = (sizes.groupBy("file").agg(F.sum("size").alias("size"), F.sum("n").alias("n"), F.max("last").alias("last"))
             .withColumn("file_base", F.coalesce(F.sum("size").over(_before("file")), F.lit(0)))
             .withColumn("file_first", F.coalesce(F.sum("n").over(_before("file")), F.lit(0)))
             .withColumn("last", F.col("file_base") + F.col("last"))
             .withColumn("file_open", F.coalesce(F.max("last").over(_before("file")), F.lit(-1))).checkpoint())
    last = F.coalesce(F.col("file_base") + F.max("last").over(_before("block", "file")), F.col("file_open"))
    placed = (sizes.join(files.select("file", "file_base", "file_first", "file_open"), "file")
              .select("file", "block",
                      (F.col("file_first") + F.coalesce(F.sum("n").over(_before("block", "file")), F.lit(0))).alias("first"),
                      (F.col("file_base") + F.col("base") - 1 - last).alias("begun")))
    documents = (found.select("file", "block", F.posexplode(F.arrays_zip("ends", "tokens")).alias("k", "document"))
                 .join(placed, ["file", "block"])
                 .select((F.col("first") + F.col("k")).alias("document"),
                         (F.col("document.tokens") + F.when(F.col("k") == 0, F.col("begun")).otherwise(0)).alias("tokens"),
                         "file", (F.col("block").cast("long") * block_tokens + F.col("document.ends")).alias("position")))
    rest = (files.agg(F.sum("n").alias("document"), (F.sum("size") - 1 - F.coalesce(F.max("last"), F.lit(-1))).alias("tokens"))
            .where("tokens > 0").select("document", "tokens", F.lit(None).cast("string").alias("file"),
                                        F.lit(None).cast("long").alias("position")))
    return documents.unionByName(rest)
