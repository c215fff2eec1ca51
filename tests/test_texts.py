"""Parsed game texts, the reports built on them and fetching, on rows made up for the tests."""

import os
import random
import socket
import urllib.error
import urllib.request
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plyframe.operators import texts as t
from plyframe.operators.elo import elo_replay
from plyframe.operators.games import GameViews, dedupe_games
from plyframe.operators.preparation import opening_preparation
from plyframe.schemas import TABLES

from test_edge_cases import game


A1 = '[Opening "Alpha"]\n\n1. e4 *'
A2 = '[Opening "Beta"]\n[Event "a {b"]\n\n1. d4 {[%clk 0:09:58]} (1. c4 {[%clk 0:00:01]}) d5 {book} {[%clk 0:01:00.5]} *'


def test_values_follow_the_largest_text(spark):
    rows = [("p", "a", "w", "b", A1), ("q", "a", "w", "b", A2), ("p", "b", "w", "b", None),
            ("q", "b", "w", "b", A1), ("p", "c", "w", "b", ""), ("q", "c", "w", "b", ""), ("q", "d", "w", "b", None)]
    games = game(spark, rows)
    assert {r.uuid: r.pgn for r in dedupe_games(games).collect()}["a"] == max(A1, A2)
    got = {r.uuid: (r.has_text, r.opening, r.sans, r.clocks_ms) for r in t.parsed_texts(games).collect()}
    assert got == {"a": (True, "Beta", ["d4", "d5"], [598_000, 60_500]), "b": (True, "Alpha", ["e4"], [None]),
                   "c": (False, None, [], []), "d": (False, None, [], [])}


def test_only_new_and_changed_texts_are_parsed(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "parsed")
    first = game(spark, [("p", "same", "w", "b", A1), ("p", "changed", "w", "b", A1), ("p", "gone", "w", "b", A1)])
    assert t.read_parsed_texts(spark, folder) is None
    t.update_parsed_texts(first, folder)
    # Rows marked in the stored result show what a rerun takes over.
    earlier = t.read_parsed_texts(spark, folder).withColumn("opening", F.lit("marked"))
    second = game(spark, [("p", "same", "w", "b", A1), ("q", "same", "w", "b", A1), ("p", "changed", "w", "b", A2), ("p", "new", "w", "b", A1)])
    assert {r.uuid: r.opening for r in t.parsed_texts(second, earlier).collect()} == {"same": "marked", "changed": "Beta", "new": "Alpha"}
    t.update_parsed_texts(second, folder)
    assert {r.uuid: r.opening for r in t.read_parsed_texts(spark, folder).collect()} == {"same": "Alpha", "changed": "Beta", "new": "Alpha"}
    stored = GameViews(second, texts=t.read_parsed_texts(spark, folder)).with_text
    assert {r.uuid: r.sans for r in stored.collect()} == {"same": ["e4"], "changed": ["d4", "d5"], "new": ["e4"]}


def test_possible_matches_miss_nothing(spark):
    rows = spark.range(5000).select(F.concat(F.lit("g"), "id").alias("uuid"))
    keys = rows.where("hash(uuid) % 10 = 0")
    found = t.possible_matches(rows, keys, bits=1 << 20).where("possible")
    assert keys.join(found, "uuid", "left_anti").count() == 0
    assert keys.count() <= found.count() < keys.count() + 50
    assert t.possible_matches(rows, keys.limit(0)).where("possible").count() == 0


def preparation_by_hand(lines):
    """{(player, is_white, opening): Counter of plies}, comparing every game with all others."""
    out = defaultdict(Counter)
    for group, moves in lines:
        left = None
        for i, san in enumerate(moves):
            others = [m[i] for g, m in lines if g == group and m[:i] == moves[:i] and len(m) > i]
            if others.count(san) < 2 or others.count(san) * 10 < len(others):
                left = i
                break
        out[group][left] += 1
    return out


def test_opening_preparation(spark):
    rng = random.Random(4)
    rows, lines = [], []
    for i in range(150):
        moves = [rng.choice(["e4", "e4", "e4", "d4"])] + [rng.choice(["a6", "a6", "b6", "c6", "Nf3"]) for _ in range(rng.randrange(4))]
        opening = rng.choice(["Alpha", None])
        text = (f'[Opening "{opening}"]\n\n' if opening else "") + " ".join(moves) + " *"
        rows.append(("me", f"g{i}", *(("me", "x") if i % 3 else ("x", "me")), text))
        lines.append((("me", bool(i % 3), opening), moves))
    rows.append(("me", "none", "me", "x", "*"))
    got = defaultdict(Counter)
    for r in opening_preparation(game(spark, rows)).collect():
        got[r.player, r.is_white, r.opening][r.move_index] += r.games
    assert got == preparation_by_hand(lines)


def test_elo_replay_matches_a_loop(spark):
    rng = random.Random(8)
    players, played = ["a", "b", "c", "d"], []
    for i in range(200):
        white, black = rng.sample(players, 2)
        played.append((f"g{i}", white, black, rng.choice([1.0, 0.5, 0.0]), rng.randrange(3)))
    codes = {1.0: ("win", "resigned"), 0.5: ("agreed", "agreed"), 0.0: ("timeout", "win")}
    games = game(spark, [("a", u, w, b, None) for u, w, b, _, _ in played]).drop("white_result", "black_result", "end_time", "rated", "rules", "time_class")
    values = spark.createDataFrame([(u, *codes[s], 1_704_067_200 + m * 31 * 86400, True, "chess", "blitz") for u, _, _, s, m in played],
                                   "uuid string, white_result string, black_result string, end_time long, rated boolean, rules string, time_class string")
    games = games.join(values, "uuid").select(*[f.name for f in TABLES["games"].fields])
    ratings, want = dict.fromkeys(players, 1200.0), {}
    for month in range(3):
        surplus, count = Counter(), Counter()
        for _, white, black, score, at in played:
            if at == month:
                expected = 1 / (1 + 10 ** ((ratings[black] - ratings[white]) / 400))
                surplus[white] += score - expected
                surplus[black] += expected - score
                count.update([white, black])
        for p in count:
            ratings[p] += 20 * min(1, 30 / count[p]) * surplus[p]
            want[p, f"2024-0{month + 1}"] = (count[p], pytest.approx(ratings[p]))
    assert {(r.player, r.month): (r.games, r.rating) for r in elo_replay(games).collect()} == want
    assert elo_replay(games.limit(0)).collect() == []


LINE = "1. e4 e5 2. Nf3 Nc6 *"


# Made-up answers of a remote service: a body, an HTTP error or an exception.
ANSWERS = {"https://h/ok": "{}", "https://h/500": 500, "https://h/slow": socket.timeout("timed out"),
           "https://h/refused": urllib.error.URLError(ConnectionRefusedError(111, "refused")), "https://h/cut": ConnectionResetError()}


class Answer:
    status = 200

    def __init__(self, body):
        self.body = body

    def read(self):
        return self.body.encode()

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False
