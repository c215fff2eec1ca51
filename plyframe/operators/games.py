"""Game-level operators: merging archive copies and seeing games from a player's side.

A game between two tracked players sits in both owners' archives, and archives
are fetched more than once, so the store holds several copies of many games.
``dedupe_games`` merges them (one shuffle on ``uuid`` with map-side partial
aggregation, so a game repeated many times is pre-combined before it moves).
``played_games`` then gives one row per (tracked player, game actually played).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.functions.columns import game_class
from plyframe.functions.pgn import tag
from plyframe.operators.texts import parse_once
from plyframe.schemas import GAME_COLUMNS
from plyframe.session import checkpoint_dir


def dedupe_games(games: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per non-null ``uuid``; each field is its largest non-null value.

    With ``with_counts``, ``owners`` (distinct archive owners) and ``copies``
    (rows) are added. Downstream column pruning removes any field not used, so a
    caller that needs three columns shuffles three columns.
    """
    fields = [c for c in GAME_COLUMNS if c != "uuid" and c in games.columns]
    aggs = [F.max(c).alias(c) for c in fields]
    if with_counts:
        aggs += [F.count_distinct("player").alias("owners"), F.count(F.lit(1)).alias("copies")]
    return games.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(*aggs)


def player_set(games: DataFrame) -> DataFrame:
    """The distinct archive owners, as column ``player``."""
    return games.select("player").where(F.col("player").isNotNull()).distinct()


def played_games(games: DataFrame, players: DataFrame) -> DataFrame:
    """One row per (player, game) the player actually played, with ``is_white``.

    ``games`` is one row per game (e.g. from ``dedupe_games``); ``players`` has a
    ``player`` column. Names match exactly (case and spaces count). A game between
    two players of the set gives a row for each; a player on both sides of one game
    is counted once, as white. All game columns are carried, with ``opponent``.
    The semi-join is left to adaptive execution: a small player set is broadcast at
    run time, a large one is sort-merge joined with skew splitting for a hot player.
    """
    white = F.col("white_username")
    black = F.when(~F.col("black_username").eqNullSafe(white), F.col("black_username"))
    sides = games.withColumn(
        "_side",
        F.explode(F.array(
            F.struct(white.alias("player"), F.lit(True).alias("is_white"),
                     F.col("black_username").alias("opponent")),
            F.struct(black.alias("player"), F.lit(False).alias("is_white"),
                     white.alias("opponent")),
        )),
    ).where(F.col("_side.player").isNotNull())
    sides = sides.select("_side.player", "_side.is_white", "_side.opponent",
                         *[c for c in games.columns])
    return sides.join(players.select("player"), "player", "left_semi")


class GameViews:
    """The shared views of one games table: distinct games, the player set, played games.

    Reports built from the same store can share one instance, so the dedupe
    shuffle runs once. With ``materialize`` the distinct games and players are
    checkpointed to the session's checkpoint folder (a reliable, shared copy that
    also cuts the lineage every later job would otherwise recompute). ``texts`` is the
    table of parsed texts of (at least) these games, see ``operators.texts``; without it
    the texts are parsed when they are needed. ``with_text`` and ``players`` take stored
    results of the properties of these names.
    """

    def __init__(self, games: DataFrame, materialize: bool = False,
                 players: DataFrame | None = None, texts: DataFrame | None = None,
                 with_text: DataFrame | None = None):
        self.games = games
        self._materialize = materialize
        if materialize:
            checkpoint_dir(games.sparkSession)
        self._distinct = None
        self._players = players
        self._texts = texts
        self._with_text = with_text

    @property
    def distinct(self) -> DataFrame:
        """One row per game (``dedupe_games``). When materialized, the merged text is
        left out of the checkpoint: text-based reports use ``with_text`` instead."""
        if self._distinct is None:
            if self._materialize:
                self._distinct = dedupe_games(self.games.drop("pgn")).checkpoint()
            else:
                self._distinct = dedupe_games(self.games)
        return self._distinct

    @property
    def players(self) -> DataFrame:
        if self._players is None:
            p = player_set(self.games)
            self._players = p.checkpoint() if self._materialize else p
        return self._players

    @property
    def with_text(self) -> DataFrame:
        """Distinct games that have non-empty text, with what it says in place of the text:
        ``eco_tag``, ``opening`` and for every main-line ply ``sans`` and ``clocks_ms``."""
        if self._with_text is None:
            texts = parse_once(self.games) if self._texts is None else self._texts
            if self._materialize and self._texts is None:
                texts = texts.checkpoint()
            games = self.distinct if self._materialize else dedupe_games(self.games.drop("pgn"))
            self._with_text = games.join(texts.where("has_text").select(
                "uuid", "eco_tag", F.col("opening"), "sans", "clocks_ms"), "uuid")
        return self._with_text

    def played(self, distinct: DataFrame | None = None) -> DataFrame:
        return played_games(self.distinct if distinct is None else distinct, self.players)


def games_ending_since(games: DataFrame, since_epoch) -> GameViews:
    """Views of the games whose merged ``end_time`` is at least ``since_epoch``.

    A game qualifies when any copy ends at or after the cut, so every copy of the
    qualifying games is kept (the merge is unchanged) while the rest never reach
    the merge shuffle. The cut is a plain comparison on the stored column, so it
    reaches the Parquet scan, and the semi-join lets Spark prune the scan with a
    runtime filter. The player set still comes from the whole store.
    """
    recent = games.where(F.col("end_time") >= since_epoch).select("uuid")
    return GameViews(games.join(recent, "uuid", "left_semi"), players=player_set(games))


def as_views(games) -> GameViews:
    return games if isinstance(games, GameViews) else GameViews(games)


def colour_flag(games: DataFrame) -> DataFrame:
    """(player, uuid, is_white) for every tracked player's played game."""
    return as_views(games).played().select("player", "uuid", "is_white")


def colour_split(games: DataFrame) -> DataFrame:
    """Per player, games played as white and as black; players without games get zeros."""
    views = as_views(games)
    flags = colour_flag(views)
    counts = flags.groupBy("player").agg(
        F.count(F.when(F.col("is_white"), 1)).alias("as_white"),
        F.count(F.when(~F.col("is_white"), 1)).alias("as_black"),
    )
    return (views.players.join(counts, "player", "left")
            .select("player", F.coalesce("as_white", F.lit(0)).alias("as_white"),
                    F.coalesce("as_black", F.lit(0)).alias("as_black")))


def participant_filter(games: DataFrame, names: DataFrame) -> DataFrame:
    """Store rows (repeats kept) where either side's name is in ``names.name``."""
    names = names.select(F.col("name")).where(F.col("name").isNotNull()).distinct()
    white = games.join(names.withColumnRenamed("name", "white_username"), "white_username", "left_semi")
    black_only = (games.where(~F.col("white_username").eqNullSafe(F.col("black_username")))
                  .join(names.withColumnRenamed("name", "black_username"), "black_username", "left_semi")
                  .join(names.withColumnRenamed("name", "white_username"), "white_username", "left_anti"))
    return white.unionByName(black_only)


def tracked_names(players: DataFrame) -> DataFrame:
    return players.where(F.col("tracked")).select(F.col("username").alias("name"))


def has_pgn_counts(games: DataFrame) -> DataFrame:
    """Per owner, rows with game text and rows without (null or empty); repeats count."""
    has = F.col("pgn").isNotNull() & (F.col("pgn") != "")
    return games.groupBy("player").agg(
        F.count(F.when(has, 1)).alias("with_pgn"),
        F.count(F.when(~has | F.col("pgn").isNull(), 1)).alias("without_pgn"),
    )


def time_class_fallback(games: DataFrame) -> DataFrame:
    """Every row with its resolved ``class`` (stated class, else rapid for ``600*``)."""
    return games.select("uuid", "time_class", "time_control",
                        game_class().alias("class"))


def pgn_tag_columns(games: DataFrame) -> DataFrame:
    """ECO, Opening, TimeControl and WhiteElo tags of every row with a uuid."""
    elo = tag("pgn", "WhiteElo")
    return games.where(F.col("uuid").isNotNull()).select(
        "uuid", tag("pgn", "ECO").alias("eco"), tag("pgn", "Opening").alias("opening"),
        tag("pgn", "TimeControl").alias("time_control_tag"),
        F.when(elo.rlike("^[0-9]+$"), elo.try_cast("long")).alias("white_elo"))
