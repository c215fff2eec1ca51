"""Rating reports: rapid games from the player's side, the trend, daily and monthly views."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.columns import (
    cutoff_epoch, game_class, is_rapid, own, points, utc_date, utc_month,
)
from plyframe.operators.games import GameViews, as_views, games_ending_since, played_games
from plyframe.session import checkpoint_dir


def player_view(games) -> DataFrame:
    """Played games of every archive owner with own/opponent rating and result.

    ``games`` is a store table or a shared ``GameViews``.
    """
    view = as_views(games).played()
    return view.select(
        "*",
        own("is_white", "white_rating", "black_rating").alias("your_rating"),
        own("is_white", "black_rating", "white_rating").alias("opp_rating"),
        own("is_white", "white_result", "black_result").alias("your_result"),
        own("is_white", "black_result", "white_result").alias("opp_result"),
    )


def rapid_games(games: DataFrame) -> DataFrame:
    """Each owner's rapid games (stated class, or a ``600*`` control) from their side."""
    return (player_view(games)
            .where(is_rapid())
            .select("player", "uuid", "is_white", "end_time",
                    F.timestamp_seconds("end_time").alias("end_ts"),
                    "time_control", "your_rating", "opp_rating"))


def lookback_filter(games: DataFrame, as_of: dt.date | str | None = None,
                    days: int = 90) -> DataFrame:
    """Rapid games that ended at or after midnight UTC ``days`` before ``as_of``."""
    cut = cutoff_epoch(as_of, days)
    views = games if isinstance(games, GameViews) else games_ending_since(games, cut)
    return (rapid_games(views).where(F.col("end_time") >= cut)
            .select("player", "uuid", "end_time"))


def rating_trend(games: DataFrame, as_of: dt.date | str | None = None, days: int = 90) -> DataFrame:
    """Own rating after each rapid game since midnight UTC ``days`` before ``as_of``.

    There is no upper bound on the date. ``rank`` orders each player's rows by
    (end_time, uuid). Only games with a copy inside the window reach the game merge
    (``games_ending_since``), and the ranking is done per player and day
    (``rank_by_day``), so a very busy player is not ranked in one task. The merged rows are
    checkpointed, as ranking reads them twice.
    """
    cut = cutoff_epoch(as_of, days)
    views = games if isinstance(games, GameViews) else games_ending_since(games, cut)
    rows = (rapid_games(views)
            .where(F.col("end_time") >= cut)
            .select("player", "uuid", utc_date("end_time").alias("game_date"),
                    "end_time", "your_rating"))
    checkpoint_dir(rows.sparkSession)
    return rank_by_day(rows.checkpoint(), "player", "game_date", ["end_time", "uuid"])


def rank_by_day(rows: DataFrame, group: str, day: str, order: list[str]) -> DataFrame:
    """Number each group's rows from 1 in ``order`` (whose first column orders ``day``).

    Rows are ranked within (group, day) and shifted by the row count of the group's
    earlier days, taken from a small per-day count table. No task ever holds a
    whole group, so one very busy player is spread over as many tasks as days.
    """
    per_day = rows.groupBy(group, day).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(group, day, F.coalesce(F.sum("_n").over(before), F.lit(0))
                             .alias("_offset"))
    within = Window.partitionBy(group, day).orderBy(*order)
    return (rows.withColumn("_r", F.row_number().over(within))
            .join(offsets, [group, day])
            .select(*rows.columns, (F.col("_offset") + F.col("_r")).cast("int").alias("rank")))


def rating_daily_summary(games: DataFrame) -> DataFrame:
    """Per player, class and UTC day: games, first/last/min/max own rating.

    First and last come from ``min_by``/``max_by`` on (end_time, uuid), which
    aggregate partially on the map side like counts do.
    """
    view = player_view(games).select(
        "player", game_class().alias("class"), utc_date("end_time").alias("day"),
        "your_rating", F.struct("end_time", "uuid").alias("_order"))
    return view.groupBy("player", "class", "day").agg(
        F.count(F.lit(1)).alias("games"),
        F.min_by("your_rating", "_order").alias("first_rating"),
        F.max_by("your_rating", "_order").alias("last_rating"),
        F.min("your_rating").alias("min_rating"),
        F.max("your_rating").alias("max_rating"),
    )


def rating_monthly_change(games: DataFrame) -> DataFrame:
    """Per player and month of rapid play: last rating and change from the previous month."""
    rows = rapid_games(games).select(
        "player", utc_month("end_time").alias("month"), "your_rating",
        F.struct("end_time", "uuid").alias("_order"))
    monthly = rows.groupBy("player", "month").agg(
        F.count(F.lit(1)).alias("games"),
        F.max_by("your_rating", "_order").alias("end_rating"))
    w = Window.partitionBy("player").orderBy("month")
    return monthly.select(
        "player", "month", "games", "end_rating",
        (F.col("end_rating") - F.lag("end_rating").over(w)).alias("change"))


def rating_gap_outcomes(games: DataFrame, band_width: int = 100) -> DataFrame:
    """Per band of own minus opponent rating: games and mean score (win 1, draw 0.5)."""
    view = player_view(games).where(
        F.col("your_rating").isNotNull() & F.col("opp_rating").isNotNull())
    gap = F.col("your_rating") - F.col("opp_rating")
    return (view.select(
        (F.floor(gap / band_width) * band_width).cast("long").alias("band"),
        points("your_result", "opp_result").alias("points"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("games"), F.avg("points").alias("score")))


def player_summary(games: DataFrame, players: DataFrame) -> DataFrame:
    """One profile row per tracked registry player.

    Games, first and last UTC day, games as white, wins and the own rating of the
    latest rapid game; zero or null for a player without games.
    """
    tracked = players.where(F.col("tracked")).select(
        "player_id", "username", F.col("username").alias("player"))
    view = played_games(as_views(games).distinct, tracked.select("player").distinct())
    view = view.select(
        "player", "is_white", "end_time", "uuid",
        own("is_white", "white_result", "black_result").alias("your_result"),
        own("is_white", "white_rating", "black_rating").alias("your_rating"),
        is_rapid().alias("rapid"))
    stats = view.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        utc_date(F.min("end_time")).alias("first_day"),
        utc_date(F.max("end_time")).alias("last_day"),
        F.count(F.when(F.col("is_white"), 1)).alias("as_white"),
        F.count(F.when(F.col("your_result") == "win", 1)).alias("wins"),
        F.max_by("your_rating", F.when(F.col("rapid"), F.struct("end_time", "uuid")))
        .alias("rapid_rating"),
    )
    return tracked.join(stats, "player", "left").select(
        "player_id", "username",
        F.coalesce("games", F.lit(0)).alias("games"), "first_day", "last_day",
        F.coalesce("as_white", F.lit(0)).alias("as_white"),
        F.coalesce("wins", F.lit(0)).alias("wins"), "rapid_rating")


def activity_streaks(games: DataFrame) -> DataFrame:
    """Per player: active UTC days, the longest run of consecutive days and its start.

    Works on distinct (player, day) pairs, so the per-player window is bounded by
    the calendar, not by how many games a busy player has.
    """
    days = (player_view(games).where(F.col("end_time").isNotNull())
            .select("player", utc_date("end_time").alias("day")).distinct())
    w = Window.partitionBy("player").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("player", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start_day"))
    return runs.groupBy("player").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest"),
        F.min_by("start_day", F.struct((-F.col("length")).alias("l"), F.col("start_day").alias("s")))
        .alias("start_day"),
    )


def rating_forecast(games, horizon_days: int = 30, window_days: int = 180, min_span_days: int = 30,
                    damping_days: float = 60.0) -> DataFrame:
    """Per player, the rapid rating ``horizon_days`` after the last rapid game.

    The forecast starts at the mean rating of the last day played and follows the trend
    of the daily means over the last ``window_days``: a least-squares slope that fades,
    halving its effect when the days played span only ``damping_days``. Players whose
    days span less than ``min_span_days`` have no trend yet and keep their level, so a
    few games close together never project a jump. All sums aggregate partially, so a
    very busy player costs no more than any other.
    """
    days = (rapid_games(games).where(F.col("your_rating").isNotNull() & F.col("end_time").isNotNull())
            .groupBy("player", utc_date("end_time").alias("day"))
            .agg(F.avg("your_rating").alias("level"), F.count(F.lit(1)).alias("games")))
    last = days.groupBy("player").agg(F.max_by("level", "day").alias("last_level"), F.max("day").alias("last_day"),
                                      F.sum("games").alias("games"))
    recent = (days.drop("games").join(last, "player")
              .withColumn("x", -F.datediff("last_day", "day").cast("double")).where(F.col("x") >= -window_days))
    span = -F.min("x")
    trend = F.when(span >= min_span_days, F.regr_slope("level", "x") * span / (span + damping_days))
    fitted = recent.groupBy("player", "games", "last_day", "last_level").agg(
        F.coalesce(trend, F.lit(0.0)).alias("slope_per_day"))
    return fitted.select("player", "games", "last_day", F.col("last_level").alias("last_rating"), "slope_per_day",
                         F.date_add("last_day", horizon_days).alias("forecast_day"),
                         (F.col("last_level") + F.col("slope_per_day") * horizon_days).alias("forecast_rating"))
