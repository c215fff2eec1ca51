"""Opponent communities: connected components of the who-played-whom graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.operators.components import connected_components


def opponent_edges(games: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(a, b)``, a < b, between differing, non-null usernames."""
    return (games.where(F.col("white_username").isNotNull() & F.col("black_username").isNotNull()
                        & (F.col("white_username") != F.col("black_username")))
            .select(F.least("white_username", "black_username").alias("a"),
                    F.greatest("white_username", "black_username").alias("b"))
            .distinct())


def opponent_nodes(games: DataFrame) -> DataFrame:
    names = games.select(F.col("white_username").alias("username")).unionByName(
        games.select(F.col("black_username").alias("username")))
    return names.where(F.col("username").isNotNull()).distinct()


def opponent_components(games: DataFrame) -> DataFrame:
    """Each username with its component (smallest name reachable) and the component size.

    A pair that met a thousand times is one edge. Names that never met another
    player are components of their own. Sizes are counted first and joined back, one
    row per component.
    """
    grouped = connected_components(opponent_edges(games))
    labels = (opponent_nodes(games).join(grouped.withColumnRenamed("node", "username"), "username", "left")
              .select("username", F.coalesce("component", "username").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("username", "component", "size")
