"""Hand-built inputs with known answers for the operators' corner cases."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plyframe.functions.columns import game_class
from plyframe.functions.pgn import clocked_line, main_line, tag
from plyframe.operators import mistakes as m
from plyframe.operators import ratings as r
from plyframe.operators.games import colour_flag
from plyframe.schemas import TABLES
from plyframe.sources import archives as a
from plyframe.sources.store import read_jsonl, read_store, write_jsonl, write_store
from plyframe.streaming.scores_stream import first_drops


MOVES = "1. e4 e5 2. Nf3 Nc6 3. Bc4 Bc5 4. O-O Nf6 *"
SANS = ["e4", "e5", "Nf3", "Nc6", "Bc4", "Bc5", "O-O", "Nf6"]


def game(spark, rows):
    """Store rows from (player, uuid, white, black, pgn) tuples; other fields null."""
    cols = [f.name for f in TABLES["games"].fields]
    full = []
    for player, uuid, white, black, pgn in rows:
        rec = dict.fromkeys(cols)
        rec.update(player=player, month="2024_01", uuid=uuid, white_username=white,
                   black_username=black, pgn=pgn, end_time=1704067200, url=f"u/{uuid}")
        full.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(full, TABLES["games"])


def scores(spark, rows):
    """ply_scores rows from (uuid, [score, ...]) with ints, None or 'M<n>' for mates."""
    out = []
    for uuid, values in rows:
        for i, v in enumerate(values):
            if isinstance(v, str):
                out.append((uuid, i, "mate", int(v[1:]), 12, None))
            else:
                out.append((uuid, i, "cp", v, 12, None))
    return spark.createDataFrame(out, TABLES["ply_scores"])


BLUNDER_CASES = [
    ("exact", True, [50, 50, -100], 2, 1.5),
    ("under", True, [50, 50, -99], None, None),
    ("black", False, [0, 200], 1, 2.0),
    ("ply0", True, [-500, -500], None, None),
    ("first", True, [0, 0, -200, -200, -900], 2, 2.0),
    ("slow", True, [0, -100, -200, -300], None, None),
    ("opponent", True, [30, 20, 25, -140], 3, 1.65),
    ("floats", True, [201, 201, 51], 2, 1.5),
    ("mate", True, [0, 0, "M-3"], 2, 20.0),
    ("mate0", True, [0, "M1", "M0"], 2, 40.0),
    ("gap", True, [100, None, -100], None, None),
]


def test_first_blunder_cases(spark):
    rows = [("me", c[0], "me" if c[1] else "them", "them" if c[1] else "me", MOVES)
            for c in BLUNDER_CASES]
    games = game(spark, rows)
    ev = m.Evaluated(games, scores(spark, [(c[0], c[2]) for c in BLUNDER_CASES]))
    got = {x.uuid: (x.move_index, x.delta) for x in
           m.mistake_records(ev.first_blunders()).where(F.col("player") == "me").collect()}
    for name, _, _, idx, delta in BLUNDER_CASES:
        if idx is None:
            assert name not in got, name
        else:
            assert got[name][0] == idx and abs(got[name][1] - delta) < 1e-9, (name, got[name])
            assert m.mistake_records(ev.first_blunders()).where(
                F.col("uuid") == name).select("san").first().san == SANS[idx]


def test_no_blunders_gives_empty_report_with_schema(spark):
    games = game(spark, [("me", "g", "me", "x", MOVES)])
    ev = m.Evaluated(games, scores(spark, [("g", [0, 0, 0])]))
    stats = m.top_mistakes(m.mistake_counts(ev.first_blunders()))
    assert stats.count() == 0
    assert stats.columns == ["player", "san", "times", "avg_delta", "rank"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-400, 400)), min_size=1, max_size=8))
def test_first_blunder_matches_sequential_scan(spark, values):
    games = game(spark, [("me", "g", "me", "x", MOVES), ("x", "g", "me", "x", MOVES)])
    ev = m.Evaluated(games, scores(spark, [("g", values)]))
    got = {x.player: (x.move_index, x.drop_cp) for x in ev.first_blunders().collect()}
    best = {i: (12, 0, v, "cp") for i, v in enumerate(values)}
    w_move, w_drop, b_move, b_drop = first_drops(best, 150)
    assert got.get("me") == ((w_move, w_drop) if w_move is not None else None)
    assert got.get("x") == ((b_move, b_drop) if b_move is not None else None)


def test_pgn_tags_and_main_line(spark):
    # Made-up game text for the test.
    pgn = '[ECOUrl "u"]\r\n[ECO "C50"]\r\n\r\n1. e4 {[%clk 0:09:58.1]} 1... e5 $1 2.Nf3!? ' \
          '(2. f4 exf4 (2... d5)) 2... Nc6 1-0\r\n'
    df = spark.createDataFrame([(pgn,), ('[Event "x"]\n\n1-0\n',), ("",), (None,)], "pgn string")
    got = df.select(tag("pgn", "ECO").alias("eco"), tag("pgn", "Opening").alias("op"),
                    main_line("pgn").alias("m")).collect()
    assert (got[0].eco, got[0].op, got[0].m) == ("C50", None, ["e4", "e5", "Nf3", "Nc6"])
    assert [g.m for g in got[1:]] == [[], [], []]


def test_text_with_awkward_headers_and_comments(spark):
    # Made-up game text for the test.
    pgn = ('[Event "Cup [A]"]\r\n[Opening ""]\n[ECO "B01 "]\n\n1. e4!{good} d5 {[%clk 0:09:58.4]} 2. exd5?! '
           '(2. e5 {[%clk 0:01:00]} (2. d4) c5) {a [%clk 0:09:50]} {[%clk 0:01:01]} Qxd5 $2 {a}1-0')
    row = spark.createDataFrame([(pgn,)], "pgn string").select(
        main_line("pgn").alias("sans"), tag("pgn", "Opening").alias("opening"), tag("pgn", "ECO").alias("eco"),
        tag("pgn", "Event").alias("event"), tag("pgn", "Site").alias("site"), clocked_line("pgn").alias("plies")).first()
    assert row.sans == ["e4", "d5", "exd5", "Qxd5"]
    assert (row.opening, row.eco, row.event, row.site) == ("", "B01 ", "Cup [A]", None)
    assert [tuple(p) for p in row.plies] == [("e4", None), ("d5", 598_400), ("exd5", 590_000), ("Qxd5", None)]


def test_clock_times_of_any_length_and_a_stray_at_sign(spark):
    # Made-up game text for the test, with a stray @ between moves.
    pgn = "1. e4 {[%clk 123:59:59.999]} e5 {[%clk 0:00:00.05]} 2. Nf3 @ Nc6 {[%clk 10:00:01]} 3. Bb5 {[%clk 1:10:00.7]} *"
    rows = spark.createDataFrame([(pgn,)], "pgn string").select(clocked_line("pgn").alias("plies"))
    assert [tuple(p) for p in rows.first().plies] == [
        ("e4", 446_399_999), ("e5", 50), ("Nf3", None), ("Nc6", 36_001_000), ("Bb5", 4_200_700)]


def test_payload_text_fields_must_be_text(spark):
    games = ['{"uuid": 5}', '{"time_class": {"a": 1}}', '{"white": {"username": true}}', '{"pgn": ["x"]}',
             '{"uuid": "a", "white": null, "eco": null, "extra": 7}']
    rows = [("u/2024/01", "p", None, 200, '{"games": [{}, %s]}' % g) for g in games]
    got = [r.reason for r in a.parse_payloads(spark.createDataFrame(rows, TABLES["archive_payloads"])).collect()]
    assert got == ["type"] * 4 + [None]
    index = [("p", None, '{"archives": [%s]}' % x) for x in ('"a", 5', '"a", "b"', 'null')]
    reasons = [r.reason for r in a.parse_index(spark.createDataFrame(index, TABLES["archive_index"])).collect()]
    assert reasons == ["json", None, "json"]


def test_forecast_needs_a_span(spark):
    day = 86400
    rows = ([("near", i, 1500 + 10 * i, i * 600) for i in range(2)]
            + [("steady", i, 1400 + i, i * day) for i in range(61)])
    games = spark.createDataFrame([(p, f"{p}{i}", p, "other", rating, at, "rapid") for p, i, rating, at in rows],
                                  "player string, uuid string, white_username string, black_username string, "
                                  "white_rating long, end_time long, time_class string")
    for field in TABLES["games"].fields:
        if field.name not in games.columns:
            games = games.withColumn(field.name, F.lit(None).cast(field.dataType))
    got = {x.player: x.forecast_rating for x in r.rating_forecast(games).collect()}
    assert got["near"] == 1505
    assert 1460 < got["steady"] < 1490


def test_time_class_fallback(spark):
    rows = [(None, "600"), (None, "600+5"), (None, "6000"), (None, "900+10"), (None, None),
            ("blitz", "600")]
    df = spark.createDataFrame(rows, "time_class string, time_control string")
    assert [x.c for x in df.select(game_class().alias("c")).collect()] == \
        ["rapid", "rapid", "rapid", None, None, "blitz"]


def test_lookback_boundary_and_participation(spark):
    base = game(spark, [("me", "a", "me", "x", None), ("me", "b", "me", "x", None),
                        ("me", "c", "me", "x", None), ("me", "d", "y", "z", None),
                        ("me", "e", "x", "me", None), ("you", "e", "x", "me", None)])
    ends = {"a": 1705363199, "b": 1705363200, "c": 1800000000, "d": 1705363200, "e": 1705363300}
    when = F.create_map(*[x for k, v in ends.items() for x in (F.lit(k), F.lit(v))])
    games = base.withColumn("end_time", when[F.col("uuid")]).withColumn("time_class", F.lit("rapid"))
    kept = sorted(x.uuid for x in r.lookback_filter(games, as_of="2024-04-15", days=90).collect())
    assert kept == ["b", "c", "e"]
    flags = sorted((x.player, x.uuid, x.is_white) for x in colour_flag(games).collect())
    assert ("me", "e", False) in flags and ("you", "e", False) not in flags
    assert not [f for f in flags if f[1] == "d"]
    assert len([f for f in flags if f[1] == "e"]) == 1


def test_last_n_is_string_order(spark):
    urls = [f"https://h/pub/player/p/games/{m}" for m in ("2023/09", "2024/01", "2023/12", "2023/02")]
    index = spark.createDataFrame([("p", None, json.dumps({"archives": urls}))], TABLES["archive_index"])
    got = sorted(x.url[-7:] for x in a.last_n_archives(index, 3).collect())
    assert got == ["2023/09", "2023/12", "2024/01"]


def test_payload_validation(spark):
    # Made-up payloads for the test, including a mistyped and a truncated body.
    ok = {"games": [{"uuid": "a", "white": {"rating": 1500}, "accuracies": {"white": 1}}]}
    typed = {"games": [{"uuid": "b", "white": {"rating": "1500"}}]}
    pretty = json.dumps({"games": [{"uuid": "c"}, {"uuid": "d"}]}, indent=2)
    rows = [("u1", "p", None, 200, json.dumps(ok)), ("u2", "p", None, 200, json.dumps(typed)),
            ("u3", "p", None, 200, '{"games": [{"uuid": '), ("u4", "p", None, 404, None),
            ("u5", "p", None, 200, pretty), ("u6", "p", None, 200, '{"games": []}')]
    parsed = a.parse_payloads(spark.createDataFrame(rows, TABLES["archive_payloads"]))
    reasons = {x.url: x.reason for x in parsed.collect()}
    assert reasons == {"u1": None, "u2": "type", "u3": "json", "u4": "status", "u5": None, "u6": None}
    games = {x.uuid: x for x in a.explode_games(parsed).collect()}
    assert sorted(games) == ["a", "c", "d"]
    assert games["a"].white.rating == 1500 and games["a"].pgn is None


def test_archive_files_scan(spark, scratch_dir):
    # Made-up archive files for the test: compact, pretty-printed, empty and one to ignore.
    files = {"games_p_2024_01_1.json": '{"games": [{"uuid": "a"}]}',
             "games_p_2024_02_1.json": json.dumps({"games": [{"uuid": "b"}, {"uuid": "c"}]}, indent=2),
             "games_p_2024_03_1.json": '{"games": []}',
             "other.json": '{"games": [{"uuid": "z"}]}'}
    for n, body in files.items():
        with open(os.path.join(scratch_dir, n), "w") as fh:
            fh.write(body)
    got = sorted(x.uuid for x in a.read_archive_files(spark, scratch_dir).collect())
    assert got == ["a", "b", "c"]
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with open(os.path.join(empty, "games_p_2024_04_1.json"), "w") as fh:
        fh.write('{"games": []}')
    assert a.read_archive_files(spark, empty).count() == 0


def test_store_replaces_only_written_months(spark, scratch_dir):
    games = game(spark, [("007", "a", "007", "x", None), ("007", "b", "007", "x", None)])
    games = games.withColumn("month", F.when(F.col("uuid") == "a", "2024_01").otherwise("2024_02"))
    store = os.path.join(scratch_dir, "store")
    write_store(games.drop("fetched_at"), store)
    again = games.where(F.col("uuid") == "a").withColumn("url", F.lit("new"))
    write_store(again.drop("fetched_at"), store)
    got = {(x.player, x.month, x.url) for x in read_store(spark, store).collect()}
    assert got == {("007", "2024_01", "new"), ("007", "2024_02", "u/b")}
    empty = spark.createDataFrame([("007", "2024_02")], "player string, month string")
    write_store(again.limit(0).drop("fetched_at"), store, empty_months=empty)
    got = {(x.player, x.month) for x in read_store(spark, store).collect()}
    assert got == {("007", "2024_01")}
    write_store(again.drop("fetched_at"), store)
    assert read_store(spark, store).count() == 1


def test_jsonl_keeps_nulls_and_empty_output(spark, scratch_dir):
    from plyframe.schemas import OPENING_RECORD

    rows = [("p", "u", None, "w", "b", True, None, "Italian Game")] * 2
    path = os.path.join(scratch_dir, "rec")
    write_jsonl(spark.createDataFrame(rows, OPENING_RECORD), path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"eco":null' in text
    assert read_jsonl(spark, path, OPENING_RECORD).count() == 2
    write_jsonl(spark.createDataFrame([], OPENING_RECORD), path)
    back = read_jsonl(spark, path, OPENING_RECORD)
    assert back.count() == 0 and back.columns == OPENING_RECORD.fieldNames()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(0, 5 * 86400), st.text("xyz", min_size=1, max_size=3)),
                min_size=1, max_size=40, unique_by=lambda t: (t[0], t[2])))
def test_rank_by_day_equals_a_group_wide_rank(spark, rows):
    from pyspark.sql import Window

    from plyframe.functions.columns import utc_date

    df = spark.createDataFrame(rows, "player string, end_time long, uuid string").withColumn(
        "day", utc_date("end_time"))
    got = {(x.player, x.uuid): x.rank for x in
           r.rank_by_day(df, "player", "day", ["end_time", "uuid"]).collect()}
    w = Window.partitionBy("player").orderBy("end_time", "uuid")
    want = {(x.player, x.uuid): x.rank for x in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_results_do_not_depend_on_partitioning_or_order(spark):
    from compare import assert_same
    from conftest import data_root

    from plyframe.operators import openings as o
    from plyframe.sources.tables import read_table

    games = read_table(spark, data_root("odd"), "games")
    scores = read_table(spark, data_root("odd"), "ply_scores")
    shuffled = games.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    scores2 = scores.repartition(5, F.rand(seed=7))
    cases = [
        (lambda g, s: r.rating_trend(g, as_of="2024-12-31")),
        (lambda g, s: o.top_openings(g, k=10)),
        (lambda g, s: m.top_mistakes(m.mistake_counts(m.Evaluated(g, s).first_blunders()))),
    ]
    for make in cases:
        assert_same(make(shuffled, scores2), make(games, scores).toPandas())
