"""Streams reach the batch answer whatever the batch split, and resume after a restart."""

import os

from pyspark.sql import functions as F

from plyframe.operators import mistakes as m
from plyframe.schemas import TABLES
from plyframe.sources.store import read_store
from plyframe.streaming import games_stream as gs
from plyframe.streaming import payload_stream as ps
from plyframe.streaming import scores_stream as ss

from test_edge_cases import MOVES, game, scores
from test_plans import plan


def stage(df, folder, parts):
    """Append ``df`` to ``folder`` as one file per value of column ``_part``, in order."""
    for p in parts:
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def stream(spark, table, folder):
    return spark.readStream.schema(TABLES[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_daily_games_counts_each_game_once_across_restarts(spark, scratch_dir):
    rows = game(spark, [("me", "a", "me", "x", None), ("x", "a", "me", "x", None),
                        ("me", "b", "y", "me", None), ("me", "b", "y", "me", None),
                        ("x", "c", "x", "z", None)])
    rows = rows.withColumn("_part", F.when(F.col("uuid") == "b", 2).otherwise(1))
    src, ck, out = (os.path.join(scratch_dir, n) for n in ("src", "ck", "out"))
    stage(rows, src, [1])
    gs.daily_games(stream(spark, "games", src), ck, out)
    first = {(r.player, r.games) for r in gs.read_daily_games(spark, out).collect()}
    assert first == {("me", 1), ("x", 2)}
    stage(rows, src, [2])
    gs.daily_games(stream(spark, "games", src), ck, out)
    again = {(r.player, r.games) for r in gs.read_daily_games(spark, out).collect()}
    assert again == {("me", 2), ("x", 2)}


def test_new_game_feed_emits_once(spark, scratch_dir):
    rows = game(spark, [("me", "a", "me", "x", None), ("x", "a", "me", "x", None)])
    rows = rows.withColumn("fetched_at", F.when(F.col("player") == "x", F.lit("2024-02-01").cast("timestamp"))
                           .otherwise(F.lit("2024-03-01").cast("timestamp")))
    rows = rows.withColumn("_part", F.when(F.col("player") == "x", 1).otherwise(2))
    src, ck, out = (os.path.join(scratch_dir, n) for n in ("src", "ck", "out"))
    stage(rows, src, [1])
    gs.new_game_feed(stream(spark, "games", src), ck, out)
    stage(rows, src, [2])
    gs.new_game_feed(stream(spark, "games", src), ck, out)
    feed = gs.read_feed(spark, out).collect()
    assert [(r.uuid, r.player) for r in feed] == [("a", "x")]
    raw = spark.read.parquet(out).where(F.col("batch") >= 0)
    assert raw.count() == 1


def test_first_blunders_follow_rescores(spark, scratch_dir):
    games = game(spark, [("me", "g", "me", "x", MOVES)])
    first = scores(spark, [("g", [0, 0, -200])]).withColumn("_part", F.lit(1))
    # A deeper re-score of ply 2 removes the blunder; a later gap fill adds one at ply 4.
    later = scores(spark, [("g", [0, 0, -20, 0, -300])]).withColumn(
        "depth", F.lit(18)).withColumn("_part", F.lit(2))
    src, ck, out = (os.path.join(scratch_dir, n) for n in ("src", "ck", "out"))
    stage(first, src, [1])
    ss.first_blunders_stream(stream(spark, "ply_scores", src), games, ck, out)
    assert [(r.player, r.move_index) for r in ss.read_first_blunders(spark, out).collect()] == [("me", 2)]
    stage(later, src, [2])
    ss.first_blunders_stream(stream(spark, "ply_scores", src), games, ck, out)
    got = [(r.player, r.move_index, r.drop_cp) for r in ss.read_first_blunders(spark, out).collect()]
    batch = m.Evaluated(games, first.drop("_part").unionByName(later.drop("_part"))).first_blunders()
    assert got == [(r.player, r.move_index, r.drop_cp) for r in batch.collect()] == [("me", 4, 300)]


def test_payload_stream_keeps_newest_accepted_month(spark, scratch_dir):
    # Made-up payloads for the test; the third has a mistyped end_time.
    url = "https://h/pub/player/p/games/2024/01"
    rows = [(url, "p", "2024-02-01 00:00:00", 200, '{"games": [{"uuid": "old"}]}', 1),
            (url, "p", "2024-03-01 00:00:00", 200, '{"games": [{"uuid": "new"}]}', 1),
            (url, "p", "2024-04-01 00:00:00", 200, '{"games": [{"uuid": "x", "end_time": "bad"}]}', 2),
            (url, "p", "2024-01-01 00:00:00", 200, '{"games": [{"uuid": "older"}]}', 3)]
    df = spark.createDataFrame(rows, "url string, player string, fetched_at string, status int, "
                                     "body string, _part int").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp"))
    src, ck = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ck")
    store, manifest, quarantine = (os.path.join(scratch_dir, n) for n in ("store", "manifest", "q"))
    stage(df, src, [1, 2, 3])
    ps.payload_ingest_stream(stream(spark, "archive_payloads", src), ck, store, manifest, quarantine)
    assert [r.uuid for r in read_store(spark, store).collect()] == ["new"]
    assert spark.read.parquet(quarantine).where(F.col("reason") == "type").count() == 1


def payloads(spark, rows):
    df = spark.createDataFrame([("https://h/pub/player/p/games/2024/01", "p", at, 200, body, part) for at, body, part in rows],
                               "url string, player string, fetched_at string, status int, body string, _part int")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def test_payload_stream_survives_a_batch_that_fails_after_its_manifest(spark, scratch_dir):
    # Made-up payloads for the test.
    src, ck, store, manifest, q = (os.path.join(scratch_dir, n) for n in ("src", "ck", "store", "manifest", "q"))

    def run():
        ps.payload_ingest_stream(stream(spark, "archive_payloads", src), ck, store, manifest, q)

    df = payloads(spark, [("2024-03-01", '{"games": [{"uuid": "new"}]}', 1), ("2024-02-01", '{"games": [{"uuid": "old"}]}', 2)])
    stage(df, src, [1])
    run()
    for name in ("0", ".0.crc"):  # as if the run had ended before Spark noted the batch as done
        os.remove(os.path.join(ck, "commits", name))
    run()
    stage(df, src, [2])
    run()
    assert [r.uuid for r in read_store(spark, store).collect()] == ["new"]


def test_payload_stream_ties_do_not_depend_on_batches(spark, scratch_dir):
    # Made-up payloads fetched at the same moment.
    bodies = ['{"games": [{"uuid": "%s"}]}' % u for u in ("a", "c", "b")]
    for k, parts in enumerate([(1, 1, 1), (1, 2, 3), (3, 1, 2)]):
        src, ck, store, manifest, q = (os.path.join(scratch_dir, f"{n}{k}") for n in ("src", "ck", "store", "m", "q"))
        stage(payloads(spark, [("2024-03-01", b, part) for b, part in zip(bodies, parts)]), src, sorted(set(parts)))
        ps.payload_ingest_stream(stream(spark, "archive_payloads", src), ck, store, manifest, q)
        assert [r.uuid for r in read_store(spark, store).collect()] == ["c"]


def test_latest_rating_merges_copies_first(spark, scratch_dir):
    rows = game(spark, [("me", "a", "me", "x", None), ("x", "a", "me", "x", None)])
    rows = (rows.withColumn("time_control", F.lit("600"))
            .withColumn("time_class", F.when(F.col("player") == "x", "blitz"))
            .withColumn("white_rating", F.lit(1500).cast("long"))
            .withColumn("_part", F.when(F.col("player") == "me", 1).otherwise(2)))
    src, ck, out = (os.path.join(scratch_dir, n) for n in ("src", "ck", "out"))
    stage(rows, src, [1, 2])
    gs.latest_rating(stream(spark, "games", src), ck, out)
    assert [(r.player, r["class"], r.rating) for r in gs.read_latest_rating(spark, out).collect()] == [("me", "blitz", 1500)]


def test_new_game_feed_takes_the_earliest_copy_of_a_batch(spark, scratch_dir):
    rows = game(spark, [("x", "a", None, "x", None), ("me", "a", "me", "x", None), ("me", "a", None, "x", None)])
    rows = rows.withColumn("fetched_at", F.lit("2024-02-01").cast("timestamp")).withColumn("_part", F.lit(1))
    src, ck, out = (os.path.join(scratch_dir, n) for n in ("src", "ck", "out"))
    stage(rows, src, [1])
    gs.new_game_feed(stream(spark, "games", src), ck, out)
    assert [(r.uuid, r.player, r.white_username) for r in gs.read_feed(spark, out).collect()] == [("a", "me", "me")]


def test_new_game_feed_calls_no_python(spark, scratch_dir, monkeypatch):
    feeds = []
    monkeypatch.setattr(gs, "_run", lambda writer, checkpoint: feeds.append(writer._df))
    src, ck, out = (os.path.join(scratch_dir, n) for n in ("src", "ck", "out"))
    stage(game(spark, [("me", "a", "me", "x", None)]).withColumn("_part", F.lit(1)), src, [1])
    gs.new_game_feed(stream(spark, "games", src), ck, out)
    assert "Pandas" not in plan(feeds[0])
