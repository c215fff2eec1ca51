"""Packing: concatenate the token ids of all documents and cut them into sequences.

The first pass encodes every document and notes where it starts within its partition.
Prefix sums over the partitions' totals, one row each, turn that into places in one
global stream. The second pass cuts every document where the fixed windows of the
stream end, each row on its own.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe.llm.storage import stored
from plyframe.llm.vocabulary import TextEncoder, as_bytes


#: Documents whose ids a task holds at a time.
SLICE = 500


def tokenized(docs: DataFrame, ranks_path: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, tokens, partition, start)``: ids with the end id, and the place in the partition.

    A null text counts as empty, so every row has at least its end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, partition, start = TextEncoder(ranks_path), as_bytes([end_id]), TaskContext.get().partitionId(), 0
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, whole.num_rows, SLICE)):
            ids = [encode(t.as_py() or "") + end for t in batch.column(1)]
            tokens = [len(x) // 4 for x in ids]
            starts = []
            for n in tokens:
                starts.append(start)
                start += n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(tokens, pa.int64()),
                 pa.array([partition] * len(ids), pa.int32()), pa.array(starts, pa.int64())],
                names=["doc_id", "ids", "tokens", "partition", "start"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, tokens long, partition int, start long")


def packed(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` ids; only the last one may be shorter.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Every document ends with ``end_id``; each id lies in
    exactly one piece and offsets leave no gap. Repeated rows are packed as often as
    they occur; null texts give just the end id.

    The partitions' places are sent to every task: two numbers per input partition,
    whatever their size, so the token ids themselves never move.
    """
    tokens = stored(tokenized(docs, ranks_path, end_id))
    totals = tokens.groupBy("partition").agg(F.sum("tokens").alias("total"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("partition", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    at, size = F.col("base") + F.col("start"), F.lit(length)

    def piece(k):
        low = F.greatest(k * size, at) - at
        high = F.least((k + 1) * size, at + F.col("tokens")) - at
        return F.struct(low.alias("start"), (high - low).alias("length"),
                        F.substring(F.col("ids"), (4 * low + 1).cast("int"), (4 * (high - low)).cast("int")).alias("ids"),
                        F.col("tokens").alias("doc_tokens"), k.alias("sequence_id"),
                        (at + low - k * size).alias("offset"))

    windows = F.sequence(F.floor(at / size), F.floor((at + F.col("tokens") - 1) / size))
    return (tokens.join(F.broadcast(offsets), "partition")
            .select("doc_id", F.explode(F.transform(windows, piece)).alias("piece")).select("doc_id", "piece.*"))
