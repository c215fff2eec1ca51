"""Dashboard aggregates that accept small, bounded errors in exchange for fixed-size state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.columns import game_class, utc_month
from plyframe.operators.games import as_views
from plyframe.operators.ratings import player_view


def approx_distinct_opponents(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per player, an estimate of distinct opponents (HyperLogLog++, relative error ``rsd``).

    Each task keeps one fixed-size sketch per player, so a player with millions of
    opponents costs the same state as one with ten.
    """
    return (player_view(games).where(F.col("opponent").isNotNull())
            .groupBy("player")
            .agg(F.approx_count_distinct("opponent", rsd).alias("opponents")))


def approx_rating_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per class and UTC month: exact game count and approximate 10th/50th/90th own rating.

    ``percentile_approx`` returns ratings that occur in the group, with rank error
    at most ``n / accuracy``.
    """
    view = (player_view(games).where(F.col("your_rating").isNotNull())
            .select(game_class(otherwise="unknown").alias("class"),
                    utc_month("end_time").alias("month"), "your_rating"))
    q = F.percentile_approx("your_rating", [0.1, 0.5, 0.9], accuracy)
    return (view.groupBy("class", "month")
            .agg(F.count(F.lit(1)).alias("games"), q.alias("_q"))
            .select("class", "month", "games",
                    F.col("_q")[0].cast("long").alias("p10"),
                    F.col("_q")[1].cast("long").alias("p50"),
                    F.col("_q")[2].cast("long").alias("p90")))


def approx_opening_popularity(games: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Per UTC month, the openings played in at least ``min_share`` of the month's games.

    Counting per (month, opening) with map-side partial aggregation already reduces
    every task's output to one row per pair, which is as small as a sketch of the
    same pairs would be, so the counts reported are exact.
    """
    dg = as_views(games).with_text
    per = (dg.select(utc_month("end_time").alias("month"), "opening")
           .groupBy("month", "opening").agg(F.count(F.lit(1)).alias("games")))
    total = F.sum("games").over(Window.partitionBy("month"))
    return (per.withColumn("_total", total)
            .where(F.col("games") >= F.col("_total") * min_share)
            .select("month", "opening", "games"))
