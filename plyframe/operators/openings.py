"""Opening reports: one record per played game with text, counts, top-k and results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.columns import DRAW_RESULTS, own, utc_month
from plyframe.operators.games import as_views


def has_text(pgn="pgn"):
    c = F.col(pgn)
    return c.isNotNull() & (c != "")


def opening_records(games: DataFrame) -> DataFrame:
    """One record per (player, played game with text): both names, colour, ECO and Opening tags.

    Tags are those of the merged game text as written; a missing header is null.
    """
    views = as_views(games)
    view = views.played(views.with_text)
    return view.select(
        "player", "uuid", "url",
        F.col("white_username").alias("white"), F.col("black_username").alias("black"),
        "is_white", F.col("eco_tag").alias("eco"), "opening",
        own("is_white", "white_result", "black_result").alias("your_result"), "end_time",
    )


def opening_counts(records: DataFrame, key: str = "opening") -> DataFrame:
    """Games per (player, is_white, key); a null key is a group of its own."""
    return records.groupBy("player", "is_white", key).agg(F.count(F.lit(1)).alias("games"))


def top_k(counts: DataFrame, partition: list[str], count_col: str, name_col: str,
          k: int | None) -> DataFrame:
    """Rank rows per partition by count descending, then name ascending with null last.

    A rank filter over a window lets Spark keep only the top ``k`` per group before
    the final sort (a group limit), so no group is materialised whole.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(count_col).desc(),
                                               F.col(name_col).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def top_openings(games: DataFrame, k: int = 10, key: str = "opening") -> DataFrame:
    counts = opening_counts(opening_records(games), key)
    return top_k(counts, ["player", "is_white"], "games", key, k)


def opening_results(games: DataFrame, by_month: bool = False) -> DataFrame:
    """Per player, colour and opening: wins, draws, losses and the score share.

    With ``by_month`` the groups are also split by the UTC month of the game's end.
    """
    rec = opening_records(games)
    keys = ["player", "is_white", "opening"]
    if by_month:
        rec = rec.withColumn("month", utc_month("end_time"))
        keys.append("month")
    res = F.col("your_result")
    wins = F.count(F.when(res == "win", 1))
    draws = F.count(F.when(res.isin(DRAW_RESULTS), 1))
    losses = F.count(F.when(res.isNotNull() & (res != "win") & ~res.isin(DRAW_RESULTS), 1))
    out = rec.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"), wins.alias("wins"), draws.alias("draws"),
        losses.alias("losses"))
    decided = F.col("wins") + F.col("draws") + F.col("losses")
    return out.withColumn(
        "score", F.when(decided > 0, (F.col("wins") + F.col("draws") / 2) / decided))
