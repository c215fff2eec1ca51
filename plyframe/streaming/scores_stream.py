"""First blunders kept up to date as ply scores stream in, in any order.

The state of one game is its best score per ply (highest depth, then latest,
then largest value). Whenever a batch brings scores for a game, that game's
first blunder for each colour is derived again from its whole state, so a score
that fills a gap or re-scores a ply can move or withdraw an earlier answer. The
per-game results are joined to the static game store (who played which colour,
the move text) and published per (player, uuid); a game that lost its blunder
publishes a withdrawal.
"""

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from plyframe.functions.columns import MATE_CP
from plyframe.operators.games import GameViews, player_set
from plyframe.operators.mistakes import THRESHOLD_CP
from plyframe.session import checkpoint_dir
from plyframe.streaming.changelog import DELETED, batch_writer, ensure, read_latest


GAME_RESULT = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("w_move", T.LongType()), T.StructField("w_drop", T.LongType()),
    T.StructField("b_move", T.LongType()), T.StructField("b_drop", T.LongType()),
])

BLUNDER_SCHEMA = T.StructType([
    T.StructField("player", T.StringType()), T.StructField("uuid", T.StringType()),
    T.StructField("move_index", T.LongType()), T.StructField("san", T.StringType()),
    T.StructField("drop_cp", T.LongType()),
])


def _better(new, old):
    """Whether score row ``new`` beats ``old`` by (depth, scored_at, value), null lowest."""
    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[0], r[1], r[2]))
    return old is None or key(new) > key(old)


def _cp(score_type, value):
    if value is None:
        return None
    if score_type == "cp":
        return int(value)
    return MATE_CP if value > 0 else -MATE_CP


def first_drops(best: dict, threshold: int):
    """(w_move, w_drop, b_move, b_drop) of the earliest drop >= threshold per colour."""
    w = b = (None, None)
    for i in sorted(best):
        if i - 1 not in best:
            continue
        prev, cur = _cp(best[i - 1][3], best[i - 1][2]), _cp(best[i][3], best[i][2])
        if prev is None or cur is None:
            continue
        drop = prev - cur
        if w[0] is None and drop >= threshold:
            w = (i, drop)
        if b[0] is None and -drop >= threshold:
            b = (i, -drop)
        if w[0] is not None and b[0] is not None:
            break
    return w[0], w[1], b[0], b[1]


def _update_game(threshold):
    def update(key, batches, state):
        best = {int(k): tuple(v) for k, v in json.loads(state.get[0]).items()} if state.exists else {}
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                v = None if pd.isna(row.score_value) else int(row.score_value)
                at = None if pd.isna(row.scored_us) else int(row.scored_us)
                depth = None if pd.isna(row.depth) else int(row.depth)
                cand = (depth, at, v, row.score_type)
                i = int(row.move_index)
                if _better(cand, best.get(i)):
                    best[i] = cand
        state.update((json.dumps({str(k): list(v) for k, v in best.items()}),))
        w_move, w_drop, b_move, b_drop = first_drops(best, threshold)
        yield pd.DataFrame([{"uuid": key[0], "w_move": w_move, "w_drop": w_drop,
                             "b_move": b_move, "b_drop": b_drop}]).astype(
            {"w_move": "Int64", "w_drop": "Int64", "b_move": "Int64", "b_drop": "Int64"})
    return update


def first_blunders_stream(scores: DataFrame, games: DataFrame, checkpoint: str, out: str,
                          threshold: int = THRESHOLD_CP) -> None:
    """Run the score stream to the end of its input, publishing first blunders to ``out``.

    ``scores`` streams ply_scores rows; ``games`` is the static store table. Each batch
    merges and parses only the games it brings scores for; the set of players is taken
    from the whole store once.
    """
    checkpoint_dir(games.sparkSession)
    players = player_set(games).checkpoint()
    per_game = (scores.select("uuid", "move_index", "score_type", "score_value", "depth",
                              (F.unix_micros("scored_at")).alias("scored_us"))
                .groupBy("uuid")
                .applyInPandasWithState(_update_game(threshold), GAME_RESULT, "best string",
                                        "update", GroupStateTimeout.NoTimeout))

    write = batch_writer(out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Both are read several times: the state of a game and the store only once.
        results = batch.persist()
        brought = games.join(results.select("uuid").distinct(), "uuid", "left_semi").persist()
        views = GameViews(brought, players=players)
        j = results.join(views.played(views.with_text).select("player", "uuid", "is_white", "sans"), "uuid")
        move = F.when(F.col("is_white"), F.col("w_move")).otherwise(F.col("b_move"))
        drop = F.when(F.col("is_white"), F.col("w_drop")).otherwise(F.col("b_drop"))
        found = j.select("player", "uuid", move.alias("move_index"), F.get("sans", move).alias("san"), drop.alias("drop_cp"))
        write(found.withColumn(DELETED, F.col("san").isNull()), batch_id)
        brought.unpersist()
        results.unpersist()

    ensure(scores.sparkSession, out, BLUNDER_SCHEMA)
    q = (per_game.writeStream.outputMode("update")
         .foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_first_blunders(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, BLUNDER_SCHEMA, ["player", "uuid"])
