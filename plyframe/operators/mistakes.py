"""Plies, scores and first blunders.

The evaluation work is done per game, not per player: a game's moves meet a map of its
stored scores, and each ply finds its own score and that of the ply before in the map. A
player's view is then a sign flip, so a game between two tracked players is never scanned
twice. The first blunder for each colour is a per-game minimum. Moves come from the table
of parsed texts, which is bucketed by game, so only games without their text and scores
move.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.columns import game_class, score_cp
from plyframe.operators.games import as_views
from plyframe.operators.openings import opening_records


THRESHOLD_CP = 150


def plies_of(games: DataFrame, keep=()) -> DataFrame:
    """(uuid, move_index, san) for every main-line ply of games with their moves in ``sans``.

    Columns ``keep`` of the game are carried on every ply.
    """
    return (games.select("uuid", *keep, F.posexplode("sans").alias("move_index", "san"))
            .withColumn("move_index", F.col("move_index").cast("long")))


def explode_plies(games) -> DataFrame:
    return plies_of(as_views(games).with_text)


def best_scores(ply_scores: DataFrame) -> DataFrame:
    """One score per (uuid, move_index): highest depth, then latest, then largest value.

    A grouped ``max_by`` combines partially before the shuffle, so repeated or
    re-scored plies are reduced where they are read.
    """
    order = F.struct("depth", "scored_at", "score_value")
    return (ply_scores.groupBy("uuid", "move_index")
            .agg(F.max_by(F.struct("score_type", "score_value"), order).alias("_s"))
            .select("uuid", "move_index", "_s.score_type", "_s.score_value"))


def normalise_score(ply_scores: DataFrame) -> DataFrame:
    """Best score per ply in centipawns (mate as +/-2000) and in pawns."""
    s = best_scores(ply_scores).select("uuid", "move_index", score_cp().alias("cp"))
    return s.withColumn("pawns", F.col("cp") / 100.0)


def scores_by_game(ply_scores: DataFrame) -> DataFrame:
    """Per game, a map from ply to its normalised score.

    A game's map holds at most one entry per ply of that game, so it is bounded by
    the game's length however often the plies were scored.
    """
    s = normalise_score(ply_scores)
    return s.groupBy("uuid").agg(
        F.map_from_entries(F.collect_list(F.struct("move_index", "cp"))).alias("_cp"))


def scored_plies(games: DataFrame, ply_scores: DataFrame, keep=(), only_scored: bool = False) -> DataFrame:
    """Every ply with the score after it (``cp``), the one before (``prev_cp``) and White's drop.

    ``games`` has a row per game with its moves in ``sans``. A score is null if the ply has
    none, the drop is null if either score is. With ``only_scored``, games without any
    score are left out. The join never broadcasts: packed lists of moves and scores are many
    times larger in memory than their files.
    """
    scored = games.join(scores_by_game(ply_scores).hint("merge"), "uuid", "inner" if only_scored else "left")
    at = F.col("move_index")
    return (plies_of(scored, keep=("_cp", *keep))
            .withColumn("cp", F.try_element_at("_cp", at)).withColumn("prev_cp", F.try_element_at("_cp", at - 1)).drop("_cp")
            .withColumn("wdrop", F.col("prev_cp") - F.col("cp")))


def attach_evals(games, ply_scores: DataFrame) -> DataFrame:
    """Every ply with the normalised score of the position after it (null if unscored)."""
    return scored_plies(as_views(games).with_text, ply_scores).select("uuid", "move_index", "san", "cp")


def _flip(c, is_white="is_white"):
    return F.when(F.col(is_white), c).otherwise(-c)


def _player_sides(df: DataFrame, players: DataFrame) -> DataFrame:
    """Rows carrying white_username/black_username, once per tracked player on a side."""
    white = F.col("white_username")
    black = F.when(~F.col("black_username").eqNullSafe(white), F.col("black_username"))
    sides = df.withColumn("_side", F.explode(F.array(
        F.struct(white.alias("player"), F.lit(True).alias("is_white")),
        F.struct(black.alias("player"), F.lit(False).alias("is_white")))))
    sides = sides.select("_side.player", "_side.is_white", "*").drop("_side")
    return sides.where(F.col("player").isNotNull()).join(
        players.select("player"), "player", "left_semi")


def player_drops(drops: DataFrame) -> DataFrame:
    """Plies of played games in the player's view: ``my_cp``, ``prev_cp`` and ``drop_cp``."""
    return drops.select("*", _flip(F.col("cp")).alias("my_cp"), _flip(F.col("wdrop")).alias("drop_cp")).withColumn(
        "prev_cp", _flip(F.col("prev_cp"))).drop("cp", "wdrop")


def game_first_blunders(drops: DataFrame, threshold: int = THRESHOLD_CP) -> DataFrame:
    """Per game, the earliest ply whose drop reaches ``threshold`` for each colour.

    ``w`` is for the White player (White's drop), ``b`` for Black (the negated drop).
    """
    def first(cond, sign):
        return F.min(F.when(cond, F.struct(
            F.col("move_index"), F.col("san"), (F.col("prev_cp") * sign).alias("prev_cp"),
            (F.col("cp") * sign).alias("new_cp"), (F.col("wdrop") * sign).alias("drop_cp"))))

    keep = [c for c in ("url", "white_username", "black_username") if c in drops.columns]
    return (drops.where(F.abs("wdrop") >= threshold)
            .groupBy("uuid")
            .agg(first(F.col("wdrop") >= threshold, 1).alias("w"),
                 first(-F.col("wdrop") >= threshold, -1).alias("b"),
                 *[F.max(c).alias(c) for c in keep]))


def first_blunders(firsts: DataFrame, players: DataFrame) -> DataFrame:
    """One row per (player, game) with a first blunder in that player's view."""
    j = _player_sides(firsts, players)
    fb = F.when(F.col("is_white"), F.col("w")).otherwise(F.col("b"))
    return (j.select("player", "uuid", "url", "is_white", fb.alias("_f"))
            .where(F.col("_f").isNotNull())
            .select("player", "uuid", "url", "is_white", "_f.move_index", "_f.san",
                    "_f.prev_cp", "_f.new_cp", "_f.drop_cp"))


class Evaluated:
    """Shared building blocks of the blunder reports over one games and scores input."""

    def __init__(self, games, ply_scores: DataFrame, threshold: int = THRESHOLD_CP):
        self.threshold = threshold
        self.views, self.ply_scores = as_views(games), ply_scores
        self.players = self.views.players

    def player_drops(self, keep=(), only_scored: bool = False) -> DataFrame:
        """All plies in each player's view, with columns ``keep`` of the game.

        Who played is found on names alone; the moves then join by game.
        """
        games = self.views.with_text
        sides = _player_sides(games.select("uuid", "white_username", "black_username"), self.players)
        played = games.join(sides.select("uuid", "player", "is_white").hint("merge"), "uuid")
        return player_drops(scored_plies(played, self.ply_scores, ("player", "is_white", *keep), only_scored))

    def first_blunders(self) -> DataFrame:
        """First blunders; only scored games can have one, so only their moves are looked at."""
        drops = scored_plies(self.views.with_text, self.ply_scores, ("url", "white_username", "black_username"), True)
        return first_blunders(game_first_blunders(drops, self.threshold), self.players)


def mistake_records(first: DataFrame) -> DataFrame:
    """Mistake records in pawns: previous and new evaluation and the drop."""
    return first.select(
        "player", "uuid", "url", "is_white", "move_index", "san",
        (F.col("prev_cp") / 100.0).alias("prev_eval"),
        (F.col("new_cp") / 100.0).alias("new_eval"),
        (F.col("drop_cp") / 100.0).alias("delta"))


def mistake_counts(first: DataFrame) -> DataFrame:
    """Per (player, san): first blunders on the move and their mean drop in pawns."""
    return (first.groupBy("player", "san")
            .agg(F.count(F.lit(1)).alias("times"), F.sum("drop_cp").alias("_sum"))
            .select("player", "san", "times",
                    (F.col("_sum") / (F.col("times") * 100.0)).alias("avg_delta")))


def top_mistakes(counts: DataFrame, k: int | None = 15) -> DataFrame:
    w = Window.partitionBy("player").orderBy(F.col("times").desc(), F.col("san").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def blunder_timing(first: DataFrame) -> DataFrame:
    """First blunders per player by move number and by whose ply it was."""
    own_ply = F.when(F.col("is_white"), F.col("move_index") % 2 == 0).otherwise(
        F.col("move_index") % 2 == 1)
    return (first.select("player", (F.floor(F.col("move_index") / 2) + 1).cast("long")
                         .alias("move_number"), own_ply.alias("own_ply"))
            .groupBy("player", "move_number", "own_ply")
            .agg(F.count(F.lit(1)).alias("blunders")))


def blunder_rate_by_opening(games: DataFrame, ply_scores: DataFrame,
                            threshold: int = THRESHOLD_CP) -> DataFrame:
    """Share of each player's scored games, per opening, that contain a first blunder."""
    scored = ply_scores.select("uuid").distinct()
    views = as_views(games)
    rec = opening_records(views).join(scored, "uuid", "left_semi")
    blundered = (Evaluated(views, ply_scores, threshold).first_blunders()
                 .select("player", "uuid", F.lit(1).alias("_b")))
    return (rec.join(blundered, ["player", "uuid"], "left")
            .groupBy("player", "opening")
            .agg(F.count(F.lit(1)).alias("scored_games"),
                 F.count("_b").alias("blundered"))
            .withColumn("rate", F.col("blundered") / F.col("scored_games")))


def blunder_rate_by_time_class(games, ply_scores: DataFrame,
                               threshold: int = THRESHOLD_CP) -> DataFrame:
    """Share of each player's scored games, per resolved time class, with a first blunder.

    The class is the stated one, else ``rapid`` for a ``600*`` control, else ``unknown``.
    """
    views = as_views(games)
    scored = ply_scores.select("uuid").distinct()
    played = (views.played(views.with_text).join(scored, "uuid", "left_semi")
              .select("player", "uuid", game_class(otherwise="unknown").alias("class")))
    blundered = (Evaluated(views, ply_scores, threshold).first_blunders()
                 .select("player", "uuid", F.lit(1).alias("_b")))
    return (played.join(blundered, ["player", "uuid"], "left")
            .groupBy("player", "class")
            .agg(F.count(F.lit(1)).alias("scored_games"), F.count("_b").alias("blundered"))
            .withColumn("rate", F.col("blundered") / F.col("scored_games")))


def unscored_plies(games, ply_scores: DataFrame) -> DataFrame:
    """Plies with no stored non-null score, so a rerun scores only new work."""
    scored = (ply_scores.where(F.col("score_value").isNotNull())
              .select("uuid", "move_index").distinct())
    return plies_of(as_views(games).with_text).join(scored, ["uuid", "move_index"], "left_anti")
