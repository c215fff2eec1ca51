"""Continuous ingest of monthly payloads into the partitioned game store.

Each micro-batch parses its payloads, routes rejected ones to the quarantine,
and picks per player-month the newest accepted payload of the batch. A month is
rewritten only when that candidate is newer than the version recorded in the
month manifest (one row per player-month: fetch time and body), so the final store
is the newest accepted payload of every month whatever the batch split; of two
fetched at the same time the larger body counts. A batch that is replayed after a
restart compares with the manifest as it was before that batch, so it rewrites the
same partitions and records the same versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plyframe.plans.ingest import store_rows
from plyframe.sources import archives as a
from plyframe.sources.store import write_store
from plyframe.streaming.changelog import batch_writer, ensure, read_latest


MANIFEST_SCHEMA = T.StructType([
    T.StructField("player", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("body", T.StringType()),
])


def payload_ingest_stream(payloads: DataFrame, checkpoint: str, store_path: str,
                          manifest_path: str, quarantine_path: str) -> None:
    """Run the payload stream to the end of its input, keeping the store up to date."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = a.parse_payloads(batch).withColumn("month", a.month_key("url")).persist()
        a.payload_quarantine(parsed).write.mode("overwrite").parquet(
            f"{quarantine_path.rstrip('/')}/batch={batch_id}")
        best = (parsed.where(F.col("reason").isNull()).groupBy("player", "month")
                .agg(F.max_by(F.struct("fetched_at", "body", "games", "url"), F.struct("fetched_at", "body")).alias("_b"))
                .select("player", "month", "_b.*")).persist()
        known = read_latest(spark, manifest_path, MANIFEST_SCHEMA, ["player", "month"], before=batch_id)
        times = known.select("player", "month", F.col("fetched_at").alias("_at"))
        # Stored bodies are only read for months fetched at the very same time.
        level = best.join(times, ["player", "month"]).where(F.col("fetched_at").eqNullSafe(F.col("_at")))
        bodies = known.join(level.select("player", "month"), ["player", "month"], "left_semi").select(
            "player", "month", F.col("body").alias("_body"))
        newer = (best.join(times.withColumn("_known", F.lit(True)), ["player", "month"], "left")
                 .join(bodies, ["player", "month"], "left")
                 .where(F.col("_known").isNull() | (F.col("fetched_at") > F.col("_at"))
                        | (F.col("body") > F.col("_body"))))
        winners = newer.select(*best.columns, F.lit(None).cast("string").alias("reason"))
        winners = winners.persist()
        empties = winners.where(F.size("games") == 0).select("player", "month")
        write_store(store_rows(winners), store_path, empty_months=empties)
        batch_writer(manifest_path)(winners.select(*MANIFEST_SCHEMA.fieldNames()), batch_id)
        winners.unpersist()
        best.unpersist()
        parsed.unpersist()

    ensure(payloads.sparkSession, manifest_path, MANIFEST_SCHEMA)
    q = (payloads.writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
