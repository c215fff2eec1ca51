"""Physical plans keep the properties the jobs are designed around."""

import contextlib
import io
import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from plyframe.operators.games import GameViews
from plyframe.plans import jobs

from conftest import data_root
from test_edge_cases import MOVES, game, scores


PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchange_inputs(text: str) -> list[str]:
    """The Input line of every Exchange node in a formatted plan."""
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b.split("Input", 1)[1].split("\n", 1)[0] for b in blocks
            if b.startswith("Exchange") and "Input" in b]


def test_trend_pushes_the_cut_and_stays_in_the_jvm(spark, monkeypatch):
    merged = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args: merged.append(plan(df)) or checkpoint(df, *args))
    ranked = plan(jobs.rating_trend_job(spark, data_root("sf0.01")))
    assert len(merged) == 1 and "GreaterThanOrEqual(end_time," in merged[0]
    assert merged[0].split("\n\n")[0].count("Scan parquet") <= 3 and "Scan parquet" not in ranked
    assert not any(n in merged[0] + ranked for n in PYTHON_NODES)


def test_opening_reports_never_shuffle_game_text(spark):
    for job in (jobs.opening_stats_job, jobs.opening_records_job, jobs.mistake_stats_job,
                jobs.explode_plies_job):
        text = plan(job(spark, data_root("sf0.01")))
        assert not any(n in text for n in PYTHON_NODES)
        assert all("pgn" not in line for line in exchange_inputs(text)), job.__name__


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.opening_stats_job(spark, data_root("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("tcn" not in s and "fen" not in s for s in schemas)


@pytest.fixture()
def no_broadcasts(spark):
    """Joins are planned as on tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


MOST_SCANS = {"opening_counts": 2, "explode_plies": 1, "first_blunder": 3, "blunder_rate_by_opening": 6,
              "position_explorer": 3, "time_pressure_mistakes": 5}


@pytest.mark.parametrize("name", MOST_SCANS)
def test_reports_on_large_tables_read_and_move_no_text(spark, no_broadcasts, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, data_root("sf0.001")))
    assert text.split("\n\n")[0].count("Scan ") <= MOST_SCANS[name]
    assert "pgn" not in text
    assert not any("sans" in line for line in exchange_inputs(text))


def uuid_broadcasts(df) -> int:
    return len(re.findall(r"\) BroadcastHashJoin[^\n]*\nLeft keys \[\d\]: \[uuid#", plan(df)))


def evaluated_game(spark, folder):
    games = game(spark, [("me", "a", "me", "x", MOVES)])
    views = GameViews(games)
    frames = {"players": views.players, "texts": views.with_text, "scores": scores(spark, [("a", [0, 0, -300, -300])])}
    for name, rows in frames.items():
        rows.write.parquet(f"{folder}/{name}")
    players, texts, known = (spark.read.parquet(f"{folder}/{name}") for name in frames)
    return GameViews(games, players=players, with_text=texts), known


def test_texts_are_parsed_without_splitting_tokens_or_joining_versions(spark):
    text = plan(GameViews(game(spark, [("me", "g", "me", "x", MOVES)])).with_text)
    assert "regexp_extract_all(" in text and "split(" not in text and "bit_xor(" not in text
