"""The full report: ingest recent archives, enrich the store, write the four reports.

Reports are the rating trend, the white and black opening tables and the mistake
table. Each is written to its own Parquet folder, fully replacing older content,
including when a report is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.operators import mistakes as m
from plyframe.operators import openings as o
from plyframe.operators import ratings as r
from plyframe.operators.games import GameViews, as_views
from plyframe.plans.ingest import ingest_archives
from plyframe.schemas import MISTAKE_RECORD, OPENING_RECORD
from plyframe.sources.store import read_jsonl, read_store, write_jsonl, write_reports


REPORTS = ["rating_trend", "white_openings", "black_openings", "mistakes"]


def build_reports(games, ply_scores: DataFrame, as_of=None, days: int = 90,
                  top_openings: int = 10, top_mistakes: int = 15) -> dict[str, DataFrame]:
    """The four report frames over a games table (or shared ``GameViews``) and its scores."""
    games = as_views(games)
    trend = r.rating_trend(games, as_of=as_of, days=days)
    openings = o.top_openings(games, k=top_openings).select(
        "player", "is_white", "opening", "games", "rank")
    counts = m.mistake_counts(m.Evaluated(games, ply_scores).first_blunders())
    mistakes = m.top_mistakes(counts, k=top_mistakes).select(
        "player", "san", "times", "avg_delta", "rank")
    return {
        "rating_trend": trend,
        "white_openings": openings.where(F.col("is_white")).drop("is_white"),
        "black_openings": openings.where(~F.col("is_white")).drop("is_white"),
        "mistakes": mistakes,
    }


def build_reports_from_records(games, opening_records: DataFrame, mistake_records: DataFrame,
                               as_of=None, days: int = 90, top_openings: int = 10,
                               top_mistakes: int = 15) -> dict[str, DataFrame]:
    """The four reports, the opening and mistake ones from already written records."""
    trend = r.rating_trend(games, as_of=as_of, days=days)
    openings = o.top_k(o.opening_counts(opening_records), ["player", "is_white"], "games",
                       "opening", top_openings).select("player", "is_white", "opening", "games", "rank")
    first = mistake_records.withColumn("drop_cp", F.round(F.col("delta") * 100).cast("long"))
    mistakes = m.top_mistakes(m.mistake_counts(first), k=top_mistakes).select(
        "player", "san", "times", "avg_delta", "rank")
    return {
        "rating_trend": trend,
        "white_openings": openings.where(F.col("is_white")).drop("is_white"),
        "black_openings": openings.where(~F.col("is_white")).drop("is_white"),
        "mistakes": mistakes,
    }


def report_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(report, rows) read back from each written report folder."""
    frames = [spark.read.parquet(path).select(F.lit(name).alias("report"))
              for name, path in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    names = spark.createDataFrame([(n,) for n in paths], "report string")
    counts = out.groupBy("report").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "report", "left").select(
        "report", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def write_records(games, ply_scores: DataFrame, root: str) -> dict[str, str]:
    """Opening and mistake records as JSON Lines with nulls kept, replacing earlier files."""
    games = as_views(games)
    paths = {"openings": f"{root.rstrip('/')}/openings.jsonl",
             "mistakes": f"{root.rstrip('/')}/mistakes.jsonl"}
    write_jsonl(o.opening_records(games).select(*OPENING_RECORD.fieldNames()), paths["openings"])
    first = m.Evaluated(games, ply_scores).first_blunders()
    write_jsonl(m.mistake_records(first).select(*MISTAKE_RECORD.fieldNames()), paths["mistakes"])
    return paths


def full_report(spark: SparkSession, index: DataFrame, payloads: DataFrame,
                ply_scores: DataFrame, store_path: str, out_root: str, as_of=None,
                months: int | None = 3) -> DataFrame:
    """Ingest each player's last ``months`` archives into the store, then write every report.

    The store is read back from Parquet before enrichment, so the reports are built
    from what was durably written; its merged games are checkpointed once and
    shared, the opening and mistake records are written as JSON Lines, and the
    opening and mistake reports are aggregated from those records as read back.
    Returns (report, rows) read back from the report folders.
    """
    ingest_archives(index, payloads, store_path, f"{out_root.rstrip('/')}/quarantine", n=months)
    games = GameViews(read_store(spark, store_path), materialize=True)
    records = write_records(games, ply_scores, f"{out_root.rstrip('/')}/records")
    reports = build_reports_from_records(
        games, read_jsonl(spark, records["openings"], OPENING_RECORD),
        read_jsonl(spark, records["mistakes"], MISTAKE_RECORD), as_of=as_of)
    paths = write_reports(reports, f"{out_root.rstrip('/')}/reports")
    return report_row_counts(spark, paths)
