"""Streams over the game store: daily counts, the new-game feed, latest ratings.

Each function takes a streaming DataFrame of store rows (for example
``spark.readStream.schema(TABLES["games"]).parquet(folder)``), a checkpoint
folder and an output folder, runs the query until the source has no more data
(``availableNow``), and can be rerun: state and progress live in the checkpoint,
so a restart resumes where the last committed batch ended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plyframe.functions.columns import game_class, own, utc_date
from plyframe.operators.games import played_games
from plyframe.streaming.changelog import batch_writer, ensure, read_latest


def _sides(rows: DataFrame, *fields) -> DataFrame:
    """Each row as (username, <fields>) for both sides, plus an owner marker row.

    The owner marker (``is_owner`` true, side columns null) records that the
    row's ``player`` owns an archive, which is what makes a name a tracked player.
    """
    white, black = F.col("white_username"), F.col("black_username")
    entries = F.array(
        F.struct(white.alias("username"), F.lit(False).alias("is_owner")),
        F.struct(F.when(~black.eqNullSafe(white), black).alias("username"), F.lit(False).alias("is_owner")),
        F.struct(F.col("player").alias("username"), F.lit(True).alias("is_owner")),
    )
    return (rows.select(*fields, F.explode(entries).alias("_e")).select("_e.username", "_e.is_owner", *fields)
            .where(F.col("username").isNotNull()))


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


DAILY_SCHEMA = T.StructType([T.StructField("username", T.StringType()),
                             T.StructField("uuid", T.StringType()),
                             T.StructField("day", T.DateType())])


def daily_games(rows: DataFrame, checkpoint: str, out: str) -> None:
    """Maintain, per (username, game), the UTC day of the game's largest end time.

    The state is one value per (username, uuid), so repeats and other owners'
    copies never count twice, however late they come; a later copy with a larger
    end time moves the game to its day. ``read_daily_games`` counts per day.
    """
    sides = (_sides(rows.where(F.col("uuid").isNotNull() & F.col("end_time").isNotNull()),
                    "uuid", "end_time")
             .select("username", F.when(~F.col("is_owner"), F.col("uuid")).alias("uuid"),
                     F.when(~F.col("is_owner"), F.col("end_time")).alias("end_time")))
    ensure(rows.sparkSession, out, DAILY_SCHEMA)
    days = (sides.groupBy("username", "uuid").agg(F.max("end_time").alias("end_time"))
            .select("username", "uuid", utc_date("end_time").alias("day")))
    _run(days.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint)


def read_daily_games(spark: SparkSession, out: str) -> DataFrame:
    """(player, day, games) for archive owners, from the maintained game days."""
    latest = read_latest(spark, out, DAILY_SCHEMA, ["username", "uuid"])
    owners = latest.where(F.col("uuid").isNull()).select("username")
    return (latest.where(F.col("uuid").isNotNull()).join(owners, "username", "left_semi")
            .groupBy(F.col("username").alias("player"), "day")
            .agg(F.count(F.lit(1)).alias("games")))


MERGED_FIELDS = {"end_time": T.LongType(), "time_class": T.StringType(), "time_control": T.StringType(),
                 "white_username": T.StringType(), "white_rating": T.LongType(),
                 "black_username": T.StringType(), "black_rating": T.LongType()}
MERGED_SCHEMA = T.StructType([T.StructField("uuid", T.StringType()), T.StructField("owner", T.StringType())]
                             + [T.StructField(name, kind) for name, kind in MERGED_FIELDS.items()])


def latest_rating(rows: DataFrame, checkpoint: str, out: str) -> None:
    """Maintain every game merged from all its copies so far, and the archive owners.

    The state per game is the largest non-null value of each field that a rating needs,
    so copies that lack or contradict a field give the same game in whatever order they
    come. ``read_latest_rating`` picks each player's latest game from it.
    """
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in MERGED_FIELDS.items()]
    entries = F.array(
        F.struct(F.col("uuid").alias("uuid"), F.lit(None).cast("string").alias("owner"), *MERGED_FIELDS),
        F.struct(F.lit(None).cast("string").alias("uuid"), F.col("player").alias("owner"), *empty))
    merged = (rows.select(F.explode(entries).alias("_e")).select("_e.*")
              .where(F.col("uuid").isNotNull() | F.col("owner").isNotNull())
              .groupBy("uuid", "owner").agg(*[F.max(name).alias(name) for name in MERGED_FIELDS]))
    ensure(rows.sparkSession, out, MERGED_SCHEMA)
    _run(merged.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint)


def read_latest_rating(spark: SparkSession, out: str) -> DataFrame:
    """(player, class, rating, as_of_end_time): own rating in the latest game that has one."""
    latest = read_latest(spark, out, MERGED_SCHEMA, ["uuid", "owner"])
    owners = latest.where(F.col("owner").isNotNull()).select(F.col("owner").alias("player"))
    games = latest.where(F.col("uuid").isNotNull()).withColumn("class", game_class()).where(F.col("class").isNotNull())
    rating = own("is_white", "white_rating", "black_rating")
    return (played_games(games, owners).where(rating.isNotNull()).groupBy("player", "class")
            .agg(F.max(F.struct("end_time", "uuid", rating.alias("rating"))).alias("_g"))
            .select("player", "class", F.col("_g.rating").alias("rating"), F.col("_g.end_time").alias("as_of_end_time")))


FEED_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("player", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("end_time", T.LongType()),
    T.StructField("white_username", T.StringType()), T.StructField("black_username", T.StringType())])


_FEED_ORDER = ["fetched_at", "player", "end_time", "white_username", "black_username"]


def new_game_feed(rows: DataFrame, checkpoint: str, out: str) -> None:
    """Append each game once, from its earliest copy, the first time any copy arrives.

    The state per game is its earliest copy and the times of the first and last batch that
    brought one. A game is new if both are the current batch, so a restart never emits a
    game twice. Nulls sort last.
    """
    ensure(rows.sparkSession, out, FEED_SCHEMA)
    order = F.struct(*[part for c in _FEED_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    now = F.current_timestamp()
    feed = (rows.where(F.col("uuid").isNotNull()).select("uuid", order.alias("copy"), now.alias("arrived"))
            .groupBy("uuid").agg(F.min("copy").alias("copy"), F.min("arrived").alias("first"), F.max("arrived").alias("last"))
            .where((F.col("first") == now) & (F.col("last") == now))
            .select("uuid", "copy.*").select(*FEED_SCHEMA.fieldNames()))
    _run(feed.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint)


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, FEED_SCHEMA, ["uuid"])
