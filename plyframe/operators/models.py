"""Models learned from played games: the likely result, and the risk of a blunder.

Both hash their features, so any number of openings fits the same vector, and fit a
logistic regression with Spark ML over all training rows. Every fifth game, by a hash of
its id, is held out from training, so the returned predictions also tell how good they are.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.functions.columns import DRAW_RESULTS, game_class, own
from plyframe.operators.games import as_views
from plyframe.operators.mistakes import Evaluated
from plyframe.operators.training import time_control_ms
from plyframe.session import checkpoint_dir


HASHED = 1 << 12
RESULTS = ["loss", "draw", "win"]


def game_features(games) -> DataFrame:
    """What is known of a played game before its first move, and its opening, per player."""
    views = as_views(games)
    mine, theirs = own("is_white", "white_rating", "black_rating"), own("is_white", "black_rating", "white_rating")
    base, increment = time_control_ms()
    return views.played(views.with_text).select(
        "player", "uuid", own("is_white", "white_result", "black_result").alias("result"),
        ((mine - theirs) / 400.0).alias("rating_gap"), ((mine - 1500) / 400.0).alias("rating"),
        F.col("is_white").cast("string").alias("white"), game_class(otherwise="unknown").alias("class"),
        F.log1p((base + 40 * increment) / 60_000.0).alias("minutes"), F.coalesce("opening", F.lit("unknown")).alias("opening"),
        (F.pmod(F.xxhash64("uuid"), F.lit(5)) == 0).alias("held_out"))


def _fitted(rows: DataFrame, known, columns: list[str]) -> DataFrame | None:
    """``rows`` with ``probability``, learned from the known labels that are not held out.

    The rows are checkpointed, as fitting reads them several times.
    """
    checkpoint_dir(rows.sparkSession)
    hasher = FeatureHasher(inputCols=columns, outputCol="features", numFeatures=HASHED)
    hashed = hasher.transform(rows.fillna(0.0).checkpoint())
    training = hashed.where(known & ~F.col("held_out"))
    if training.select("label").distinct().limit(2).count() < 2:
        return None
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(training)
    return model.transform(hashed).withColumn("probability", vector_to_array("probability"))


def result_prediction(games) -> DataFrame:
    """Expected result of every played game for the player, from ratings, colour, class and opening.

    ``score`` is the chance of a win plus half that of a draw. No rows when the training
    games do not have at least two different results.
    """
    result = F.col("result")
    label = F.when(result == "win", 2.0).when(result.isin(DRAW_RESULTS), 1.0).when(result.isNotNull(), 0.0)
    rows = game_features(games).withColumn("label", label)
    known = F.col("result").isNotNull()
    found = _fitted(rows, known, ["rating_gap", "white", "class", "opening"])
    schema = "player string, uuid string, held_out boolean, result string, predicted string, score double"
    if found is None:
        return rows.sparkSession.createDataFrame([], schema)
    names, chance = F.array(*map(F.lit, RESULTS)), F.col("probability")
    return found.select(
        "player", "uuid", "held_out", F.when(known, F.get(names, F.col("label").cast("int"))).alias("result"),
        F.get(names, F.col("prediction").cast("int")).alias("predicted"),
        (F.coalesce(F.get(chance, F.lit(2)), F.lit(0.0)) + F.get(chance, F.lit(1)) / 2).alias("score"))


def blunder_risk(games, ply_scores: DataFrame) -> DataFrame:
    """Chance that a played game contains a first blunder in the player's view.

    Learned from the games that have scores; ``blundered`` is null for the others. No
    rows when the scored training games are all alike.
    """
    first = Evaluated(games, ply_scores).first_blunders().select("player", "uuid", F.lit(1.0).alias("_found"))
    scored = ply_scores.select("uuid").distinct().withColumn("_scored", F.lit(True))
    rows = (game_features(games).join(scored, "uuid", "left").join(first, ["player", "uuid"], "left")
            .withColumn("label", F.when(F.col("_scored"), F.coalesce("_found", F.lit(0.0)))))
    found = _fitted(rows, F.col("_scored"), ["rating_gap", "rating", "white", "class", "minutes", "opening"])
    if found is None:
        return rows.sparkSession.createDataFrame(
            [], "player string, uuid string, held_out boolean, blundered boolean, risk double")
    return found.select("player", "uuid", "held_out", F.when(F.col("_scored"), F.col("label") == 1).alias("blundered"),
                        F.get("probability", F.lit(1)).alias("risk"))
