"""Models beat a constant guess on games they have not seen."""

from pyspark.sql import functions as F

from plyframe.operators import models
from plyframe.schemas import TABLES

from test_edge_cases import game, scores
from test_plans import plan


def built(spark, n=400):
    """Made-up games: the higher rated side wins, and a low rated player blunders."""
    text = "1. e4 e5 2. Qh5 Nc6 *"
    games = game(spark, [("p", f"g{i}", "p", "x", text) for i in range(n)])
    number = F.substring("uuid", 2, 9).cast("long")
    rating = 1000 + number % 10 * 100
    return games.withColumns({"white_rating": rating, "black_rating": F.lit(1450).cast("long"),
                              "white_result": F.when(rating > 1450, "win").otherwise("resigned")})


def test_result_prediction(spark):
    rows = models.result_prediction(built(spark)).where("held_out").collect()
    assert len(rows) > 40 and sum(r.result == r.predicted for r in rows) > 0.9 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_blunder_risk(spark):
    known = scores(spark, [(f"g{i}", [0, 0, -300 if i % 10 < 5 else 0]) for i in range(0, 400) if i % 3])
    rows = models.blunder_risk(built(spark), known).collect()
    assert len(rows) == 400 and sum(r.blundered is None for r in rows) == 134
    seen = [r for r in rows if r.held_out and r.blundered is not None]
    assert sum((r.risk > 0.5) == r.blundered for r in seen) > 0.9 * len(seen) > 20


def test_predictions_read_no_game_again(spark):
    known = scores(spark, [(f"g{i}", [0, 0, -300 if i % 10 < 5 else 0]) for i in range(0, 400) if i % 3])
    for rows in (models.result_prediction(built(spark)), models.blunder_risk(built(spark), known)):
        assert "Exchange" not in plan(rows) and "Join" not in plan(rows)


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], TABLES["games"])
    assert models.result_prediction(none).count() == 0
    assert models.blunder_risk(none, spark.createDataFrame([], TABLES["ply_scores"])).count() == 0
