"""Ratings worked out anew from all games, one rating period after the other.

Within a period every game counts with the ratings from the period's start, so a period is
one aggregation however many games it has, and only the periods follow one another.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.functions.columns import DRAW_RESULTS, game_class, utc_month
from plyframe.operators.games import as_views
from plyframe.session import checkpoint_dir


def rated_sides(games) -> DataFrame:
    """Both sides of every rated game of standard chess that has a result, an end and two different players."""
    white, black = F.col("white_result"), F.col("black_result")
    score = (F.when((white == "win") & ~F.coalesce(black == "win", F.lit(False)), 1.0)
             .when((black == "win") & ~F.coalesce(white == "win", F.lit(False)), 0.0).when(white.isin(DRAW_RESULTS), 0.5))
    found = as_views(games).distinct.where(F.col("rated") & (F.col("rules") == "chess") & score.isNotNull() & F.col("end_time").isNotNull()
                                           & (F.col("white_username") != F.col("black_username")))
    return found.select(
        utc_month("end_time").alias("month"), game_class(otherwise="unknown").alias("class"),
        F.explode(F.array(
            F.struct(F.col("white_username").alias("player"), F.col("black_username").alias("opponent"), score.alias("score")),
            F.struct(F.col("black_username").alias("player"), F.col("white_username").alias("opponent"), (1 - score).alias("score")),
        )).alias("side")).select("month", "class", "side.*")


def elo_replay(games, start: float = 1200.0, k: float = 20.0, full_weight: int = 30) -> DataFrame:
    """Every player's rating after each UTC month with rated games, per time class.

    A player starts at ``start``. A month adds ``k`` times the sum of score minus expected
    score over its games; with more than ``full_weight`` games, their mean counts as that many,
    so that a busy month can't throw a rating off. ``games`` counts the month's games.

    Each month writes its ratings and the state that the next one starts from below the
    checkpoint folder.
    """
    spark = as_views(games).games.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/ratings-{uuid.uuid4().hex}"
    pairs = _written(rated_sides(games).groupBy("month", "class", "player", "opponent")
                     .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("games")), f"{folder}/pairs")
    months = sorted(r.month for r in pairs.select("month").distinct().collect())
    ratings = spark.createDataFrame([], "class string, player string, rating double")
    for month in months:
        theirs = ratings.select("class", F.col("player").alias("opponent"), F.col("rating").alias("theirs"))
        now = (pairs.where(F.col("month") == month).join(theirs, ["class", "opponent"], "left")
               .join(ratings, ["class", "player"], "left"))
        mine = F.coalesce("rating", F.lit(start))
        expected = 1 / (1 + F.pow(F.lit(10.0), (F.coalesce("theirs", F.lit(start)) - mine) / 400))
        change = now.groupBy("class", "player").agg(
            F.sum("games").alias("games"), F.first(mine).alias("rating"),
            F.sum(F.col("score") - F.col("games") * expected).alias("surplus"))
        weight = k * F.least(F.lit(1.0), full_weight / F.col("games"))
        new = _written(change.select("class", "player", "games", (F.col("rating") + weight * F.col("surplus")).alias("rating")),
                       f"{folder}/months/month={month}")
        both = ratings.withColumnRenamed("rating", "old").join(new.drop("games"), ["class", "player"], "full")
        ratings = _written(both.select("class", "player", F.coalesce("rating", "old").alias("rating")), f"{folder}/state-{month}")
    columns = "class string, player string, games long, rating double, month string"
    found = spark.read.schema(columns).parquet(f"{folder}/months") if months else spark.createDataFrame([], columns)
    return found.select("player", "class", "month", "games", "rating")


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
