"""Activity and store-quality reports over the game store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.functions.columns import game_class, utc_month
from plyframe.operators.games import as_views
from plyframe.operators.ratings import player_view


def time_class_mix(games: DataFrame) -> DataFrame:
    """Per player, UTC month and resolved class (``unknown`` when none): games played."""
    return (player_view(games)
            .select("player", utc_month("end_time").alias("month"),
                    game_class(otherwise="unknown").alias("class"))
            .groupBy("player", "month", "class").agg(F.count(F.lit(1)).alias("games")))


def monthly_active_players(games: DataFrame) -> DataFrame:
    """Per UTC month and class: distinct tracked players with a played game, and games."""
    return (player_view(games).where(F.col("end_time").isNotNull())
            .select("player", utc_month("end_time").alias("month"),
                    game_class(otherwise="unknown").alias("class"))
            .groupBy("month", "class")
            .agg(F.count_distinct("player").alias("players"), F.count(F.lit(1)).alias("games")))


def result_breakdown(games: DataFrame) -> DataFrame:
    """Per player and own result code (null its own group): games."""
    return (player_view(games).groupBy("player", F.col("your_result").alias("result"))
            .agg(F.count(F.lit(1)).alias("games")))


def head_to_head(games: DataFrame) -> DataFrame:
    """Per pair of usernames who met (smaller name first): games, each side's wins, draws."""
    dg = as_views(games).distinct.where(
        F.col("white_username").isNotNull() & F.col("black_username").isNotNull())
    a_is_white = F.col("white_username") <= F.col("black_username")
    a_result = F.when(a_is_white, F.col("white_result")).otherwise(F.col("black_result"))
    b_result = F.when(a_is_white, F.col("black_result")).otherwise(F.col("white_result"))
    return (dg.select(F.least("white_username", "black_username").alias("player_a"),
                      F.greatest("white_username", "black_username").alias("player_b"),
                      (a_result == "win").alias("_wa"), (b_result == "win").alias("_wb"))
            .groupBy("player_a", "player_b")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count(F.when(F.col("_wa"), 1)).alias("wins_a"),
                 F.count(F.when(F.col("_wb"), 1)).alias("wins_b"),
                 F.count(F.when(~F.coalesce(F.col("_wa"), F.lit(False))
                                & ~F.coalesce(F.col("_wb"), F.lit(False)), 1)).alias("draws")))


def late_arrivals(games: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Store rows stored more than ``max_lag_days`` after the game, or filed in another month."""
    lag = F.unix_micros("fetched_at") / 1_000_000 - F.col("end_time")
    wrong = utc_month("end_time", sep="_") != F.col("month")
    return (games.where(F.col("end_time").isNotNull())
            .where((lag > max_lag_days * 86400) | wrong)
            .select("player", "month", "uuid", "end_time", "fetched_at",
                    F.floor(lag / 86400).cast("long").alias("lag_days"),
                    wrong.alias("wrong_month")))


DEFECTS = ["null_uuid", "repeats", "no_pgn", "wrong_month", "not_participant", "null_class"]


def store_validation(games: DataFrame) -> DataFrame:
    """Per (player, month) of the store: rows and the count of each kind of defect.

    Exact repeats are found by grouping on every column (nulls compare equal),
    which pre-aggregates on the map side; the game text takes part as its SHA-256
    digest, so the text itself is not shuffled. Every other count is a flag
    summed per partition key in the same pass.
    """
    keyed = games.select(
        *[c for c in games.columns if c != "pgn"],
        F.sha2("pgn", 256).alias("_pgn_digest"),
        (F.col("pgn").isNull() | (F.col("pgn") == "")).alias("_no_pgn"))
    per_row = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def flagged(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    pgn_missing = F.col("_no_pgn")
    wrong = F.col("end_time").isNotNull() & (utc_month("end_time", sep="_") != F.col("month"))
    not_part = (~F.coalesce(F.col("player") == F.col("white_username"), F.lit(False))
                & ~F.coalesce(F.col("player") == F.col("black_username"), F.lit(False)))
    return per_row.groupBy("player", "month").agg(
        F.sum(n).alias("rows"),
        flagged(F.col("uuid").isNull()).alias("null_uuid"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeats"),
        flagged(pgn_missing).alias("no_pgn"),
        flagged(wrong).alias("wrong_month"),
        flagged(not_part).alias("not_participant"),
        flagged(F.col("time_class").isNull()).alias("null_class"),
    )


class StoreCheckFailed(RuntimeError):
    pass


def enforce_limits(report: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Raise ``StoreCheckFailed`` when any player-month exceeds a limit; else return ``report``.

    ``limits`` maps a defect column to the largest count allowed per player-month.
    Only the offending rows (at most a few per check) are brought to the driver.
    """
    for col, limit in limits.items():
        bad = report.where(F.col(col) > limit).select("player", "month", col).limit(5).collect()
        if bad:
            raise StoreCheckFailed(f"{col} above {limit}: " + ", ".join(
                f"{r['player']}/{r['month']}={r[col]}" for r in bad))
    return report


def write_defect_report(report: DataFrame, path: str, limits: dict[str, int] | None = None) -> None:
    """Write the defect report as Parquet, then fail if a caller-given limit is exceeded."""
    report.write.mode("overwrite").parquet(path)
    if limits:
        enforce_limits(report.sparkSession.read.parquet(path), limits)


def games_with_registry(games: DataFrame, players: DataFrame) -> DataFrame:
    """Registry ids of both sides of each distinct game, matched on player uuid."""
    reg = players.where(F.col("player_uuid").isNotNull()).groupBy("player_uuid").agg(
        F.min("player_id").alias("player_id"))
    dg = as_views(games).distinct.select("uuid", "white_uuid", "black_uuid")
    w = reg.select(F.col("player_uuid").alias("white_uuid"), F.col("player_id").alias("white_id"))
    b = reg.select(F.col("player_uuid").alias("black_uuid"), F.col("player_id").alias("black_id"))
    out = dg.join(w, "white_uuid", "left").join(b, "black_uuid", "left")
    known = (F.col("white_id").isNotNull().cast("int") + F.col("black_id").isNotNull().cast("int"))
    return out.select("uuid", "white_id", "black_id", known.alias("known_sides"))
