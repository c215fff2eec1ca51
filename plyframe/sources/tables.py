"""Readers for the Parquet tables under a data root, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from plyframe.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (games, players, archive_index, archive_payloads, ply_scores)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
