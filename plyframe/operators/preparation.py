"""Where a player's opening preparation ends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.operators.games import as_views


GROUP = ["player", "is_white", "opening"]


def opening_preparation(games, least_games: int = 2, least_share: float = 0.1) -> DataFrame:
    """Per player, colour and opening: at which ply how many games leave the usual moves.

    A game is compared with the player's games of the same colour and opening that have the
    same moves so far. Its next move is usual if at least ``least_games`` of them continue
    with it, and at least a share of ``least_share`` of those that go on. ``move_index`` is the
    first ply whose move isn't usual, whichever side made it; null if all are.

    Games with equal moves are counted together first, so a line that everybody plays is one
    row. What came before a move, colour and opening included, is known by a hash that grows
    along the line.
    """
    views = as_views(games)
    played = views.played(views.with_text.where(F.size("sans") > 0).select(
        "uuid", "white_username", "black_username", "opening", "sans"))
    lines = played.groupBy(*GROUP, "sans").agg(F.count(F.lit(1)).alias("games"))
    start = F.xxhash64("is_white", F.col("opening").isNull(), "opening")
    hashes = F.aggregate("sans", F.array(start), lambda known, san: F.concat(
        known, F.array(F.xxhash64(F.element_at(known, -1), san))))
    steps = (lines.select(*GROUP, "games", "sans", hashes.alias("hashes"))
             .select(*GROUP, "games", F.element_at("hashes", -1).alias("line"), F.posexplode(F.arrays_zip("sans", "hashes")).alias("at", "step"))
             .select(*GROUP, "games", "line", "at", F.col("step.sans").alias("san"), F.col("step.hashes").alias("before"))
             .where("san is not null"))  # the last hash has no move after it
    node = ["player", "at", "before"]
    moves = steps.groupBy(*node, "san").agg(F.sum("games").alias("n"))
    rare = (moves.join(moves.groupBy(*node).agg(F.sum("n").alias("all")), node)
            .where((F.col("n") < least_games) | (F.col("n") < least_share * F.col("all")))
            .select(*node, "san", F.col("at").alias("left_at")))
    left = steps.join(rare, [*node, "san"], "left").groupBy(*GROUP, "line").agg(
        F.min("left_at").alias("move_index"), F.first("games").alias("games"))
    return left.groupBy(*GROUP, F.col("move_index").cast("long").alias("move_index")).agg(F.sum("games").alias("games"))
