"""Write paths: ingest and upsert reruns, quarantine, raw snapshots, defect limits."""

import json
import os

import pytest
from pyspark.sql import functions as F

from plyframe.operators.activity import StoreCheckFailed, store_validation, write_defect_report
from plyframe.schemas import STORE, TABLES
from plyframe.sources.store import read_snapshots, read_store, write_snapshots, write_store


BASE = "https://h/pub/player/p/games/"


def index_rows(spark, months):
    body = json.dumps({"archives": [BASE + m for m in months]})
    return spark.createDataFrame([("p", None, body)], TABLES["archive_index"])


def payload_rows(spark, rows):
    df = spark.createDataFrame(
        [(BASE + m, "p", at, status, body) for m, at, status, body in rows],
        "url string, player string, fetched_at string, status int, body string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def body(*uuids):
    return json.dumps({"games": [{"uuid": u, "white": {"username": "p"}} for u in uuids]})


def snapshot(spark, path):
    return sorted((r.player, r.month, r.uuid) for r in read_store(spark, path).collect())


def test_new_store_is_written_without_hadoop_and_replaced_by_month(spark, scratch_dir):
    # Made-up player names for the test, with characters that folder names must escape.
    players = ["007", "a/b=c%", "é [x]", "p q"]
    games = spark.createDataFrame([(p, f"2024_0{m}", f"{m}{i}") for p in players for m in (1, 2) for i in range(3)],
                                  "player string, month string, uuid string")
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORE.fields if f.name not in games.columns]
    games, store = games.select("*", *columns), os.path.join(scratch_dir, "store")
    write_store(games, store, rows_per_file=2)
    files = [f for _, _, names in os.walk(store) for f in names]
    # Hadoop would add a checksum file to each, at the cost of further processes.
    assert len(files) == 16 and all(f.startswith("part-") for f in files)
    assert snapshot(spark, store) == sorted((r.player, r.month, r.uuid) for r in games.collect())
    write_store(games.where("month = '2024_02' and uuid = '20'"), store)
    assert snapshot(spark, store) == sorted(
        (p, m, u) for p in players for m, u in (("2024_01", "10"), ("2024_01", "11"), ("2024_01", "12"), ("2024_02", "20")))


def test_months_that_a_store_lacks_are_written_without_hadoop(spark, scratch_dir):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORE.fields if f.name not in ("player", "month", "uuid")]
    store = os.path.join(scratch_dir, "store")

    def write(*rows):
        games = spark.createDataFrame(rows, "player string, month string, uuid string").select("*", *columns)
        write_store(games.repartition(3), store)

    write(("p", "2024_01", "a"), ("p", "2024_02", "b"))
    write(("p", "2024_02", "c"), ("p", "2024_03", "d"), ("p", "2024_03", "e"))
    assert snapshot(spark, store) == [("p", "2024_01", "a"), ("p", "2024_02", "c"), ("p", "2024_03", "d"), ("p", "2024_03", "e")]
    # Hadoop adds a checksum file to each that it writes.
    assert [m for m in (1, 2, 3) if any(f.endswith(".crc") for f in os.listdir(f"{store}/player=p/month=2024_0{m}"))] == [2]


def test_new_snapshots_are_written_without_hadoop_and_replaced_by_month(spark, scratch_dir):
    # Made-up player names and payload texts for the test.
    rows = [("a/b=c%", "2024_01", "one\ntwo\n"), ("é x", "2024_02", ""), ("007", "2024_02", "é")]
    snaps, out = spark.createDataFrame(rows, "player string, month string, body string"), os.path.join(scratch_dir, "snap")
    write_snapshots(snaps, out)
    # Hadoop would add a checksum file to each.
    assert [f for _, _, names in os.walk(out) for f in names] == ["part-00000.txt"] * 3
    assert sorted(map(tuple, read_snapshots(spark, out).collect())) == sorted(rows)
    write_snapshots(snaps.where("player = 'a/b=c%'").withColumn("body", F.lit("new")), out)
    assert sorted(map(tuple, read_snapshots(spark, out).collect())) == sorted([("a/b=c%", "2024_01", "new"), *rows[1:]])


def test_defect_report_fails_above_limit(spark, scratch_dir):
    cols = [f.name for f in TABLES["games"].fields]
    rec = dict.fromkeys(cols)
    rows = [tuple({**rec, "player": "p", "month": "2024_01", "uuid": None}[c] for c in cols)] * 2
    report = store_validation(spark.createDataFrame(rows, TABLES["games"]))
    assert report.first()["repeats"] == 1 and report.first()["null_uuid"] == 2
    write_defect_report(report, os.path.join(scratch_dir, "ok"), {"repeats": 1})
    with pytest.raises(StoreCheckFailed):
        write_defect_report(report, os.path.join(scratch_dir, "bad"), {"null_uuid": 1})


def test_reports_from_records_equal_direct_reports(spark, scratch_dir):
    from plyframe.operators.games import GameViews
    from plyframe.plans import report as rp
    from plyframe.schemas import MISTAKE_RECORD, OPENING_RECORD
    from plyframe.sources.store import read_jsonl
    from plyframe.sources.tables import read_table

    from compare import assert_same
    from conftest import data_root

    games = read_table(spark, data_root("sf0.001"), "games")
    scores = read_table(spark, data_root("sf0.001"), "ply_scores")
    views = GameViews(games, materialize=True)
    paths = rp.write_records(views, scores, scratch_dir)
    got = rp.build_reports_from_records(
        views, read_jsonl(spark, paths["openings"], OPENING_RECORD),
        read_jsonl(spark, paths["mistakes"], MISTAKE_RECORD), as_of="2024-12-31")
    want = rp.build_reports(games, scores, as_of="2024-12-31")
    for name in rp.REPORTS:
        assert_same(got[name], want[name].toPandas())


def test_full_report_on_known_games(spark, scratch_dir):
    from plyframe.plans.report import full_report

    # Made-up games for the test: p blunders at ply 2 of the first one.
    def played(uuid, white, black, opening, end):
        return {"uuid": uuid, "end_time": end, "time_class": "rapid", "rules": "chess",
                "pgn": f'[Opening "{opening}"]\n\n1. e4 e5 2. Qh5 Nc6 *', "white": {"username": white, "rating": 1500},
                "black": {"username": black, "rating": 1400}}

    games = [played("a", "p", "x", "Alpha", 1735000000), played("b", "p", "y", "Beta", 1735000100),
             played("c", "z", "p", "Alpha", 1735000200)]
    scores = spark.createDataFrame([("a", i, "cp", v, 12, None) for i, v in enumerate([0, 0, -300, -300])], TABLES["ply_scores"])
    root = os.path.join(scratch_dir, "out")
    counts = full_report(spark, index_rows(spark, ["2024/12"]),
                         payload_rows(spark, [("2024/12", "2025-01-01 00:00:00", 200, json.dumps({"games": games}))]),
                         scores, os.path.join(root, "store"), root, as_of="2024-12-31")
    assert {r.report: r.rows for r in counts.collect()} == {
        "rating_trend": 3, "white_openings": 2, "black_openings": 1, "mistakes": 1}
    mistake = spark.read.parquet(f"{root}/reports/mistakes").first()
    assert (mistake.player, mistake.san, mistake.times, mistake.avg_delta) == ("p", "Qh5", 1, 3.0)
