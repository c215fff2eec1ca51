"""Sinks and readers: the partitioned game store, JSON Lines records, reports, raw snapshots.

The game store is Parquet partitioned by ``player`` and ``month``; a write replaces
exactly the player-months it carries (dynamic partition overwrite), plus any month
declared as replaced even though the new batch has no rows for it.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plyframe.schemas import STORE
from plyframe.sources.files import is_local, open_folder


PARTITIONS = ["player", "month"]

# True on the one row that stands for a month without games; readers leave it out.
EMPTIED = "_emptied"


def write_store(rows: DataFrame, path: str, empty_months: DataFrame | None = None,
                rows_per_file: int = 500_000) -> None:
    """Write store rows, replacing only the (player, month) partitions they carry.

    ``empty_months`` (columns player, month) names months that are replaced by
    nothing: each gets a single marker row, written with the others in the same job,
    which ``read_store`` leaves out. Rows are rebalanced on (player, month): adaptive
    execution splits a very busy player-month over several writer tasks and merges
    small ones, and ``rows_per_file`` caps file size.

    In a local or mounted folder, months that the store lacks have nothing to replace, so
    their files are written in place. Should that be broken off, writing the same rows again
    replaces them.
    """
    rows = rows.select(*[f.name for f in STORE.fields], F.lit(None).cast("boolean").alias(EMPTIED))
    if empty_months is not None:
        markers = empty_months.select(*PARTITIONS).distinct().withColumn(EMPTIED, F.lit(True))
        rows = rows.unionByName(markers, allowMissingColumns=True)
    rows = rows.hint("rebalance", *PARTITIONS)
    if is_local(rows.sparkSession, path):
        is_new = _is_missing(path)
        rows = _write_new_months(rows, path, rows_per_file)
        if is_new:
            rows.write.format("noop").mode("overwrite").save()
            return
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", rows_per_file)
     .partitionBy(*PARTITIONS).parquet(path))


def _is_missing(path: str) -> bool:
    system, base = open_folder(path)
    return system.get_file_info(base).type == FileType.NotFound


def _folder(column: str, value: str | None) -> str:
    """The name Spark gives to the folder of a partition value."""
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "")
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _write_new_months(rows: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    """Write each player-month that the store at ``path`` lacks to its folder there.

    Returns the rows of all other months; the files are written as these are read. Spark's
    own writer creates files in a local folder through Hadoop, which without its native
    library starts a process for every file and folder; with a folder for each player and
    month that is nearly all of the time. Rows are sorted by every column and files carry
    the name of this write, so a task that runs twice writes the same files again, and
    tasks that share a month agree on whether it is new.
    """
    write = f"part-{uuid.uuid4().hex}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(path)
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            games, start = pa.table(batch).drop_columns(PARTITIONS), 0
            for values, same in groupby(zip(*(batch.column(name).to_pylist() for name in PARTITIONS))):
                end = start + sum(1 for _ in same)
                folder = "/".join([base, *map(_folder, PARTITIONS, values)])
                files = system.get_file_info(FileSelector(folder, allow_not_found=True))
                if any(not file.base_name.startswith((".", "_", write)) for file in files):
                    yield batch.slice(start, end - start)
                    start = end
                    continue
                system.create_dir(folder, recursive=True)
                for at in range(start, end, rows_per_file):
                    begun = f"{folder}/.{uuid.uuid4().hex}"
                    pq.write_table(games.slice(at, min(rows_per_file, end - at)), begun, filesystem=system, store_schema=False)
                    system.move(begun, f"{folder}/{write}-{task:05d}-{number:05d}-{at:05d}.parquet")
                start = end

    system, base = open_folder(path)
    system.create_dir(base, recursive=True)
    return rows.sortWithinPartitions(*rows.columns).mapInArrow(run, rows.schema)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with its explicit schema (partition values stay strings)."""
    schema = T.StructType([*STORE.fields, T.StructField(EMPTIED, T.BooleanType())])
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows.where(F.col(EMPTIED).isNull()).drop(EMPTIED)


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per line, every field present (null written as null), replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_reports(reports: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each report to ``root/<name>`` as Parquet, fully replacing older content."""
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write each payload body whole as text under ``player=<p>/month=<m>`` folders."""
    bodies = snapshots.select("body", *PARTITIONS).repartition(*PARTITIONS)
    if is_local(snapshots.sparkSession, path) and _is_missing(path):
        _write_new_snapshots(bodies, path)
        return
    (bodies.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).text(path))


def _write_new_snapshots(bodies: DataFrame, path: str) -> None:
    """Write one text file per player-month below the new folder ``path``, as ``_write_new_months`` does."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(path)
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ["body", *PARTITIONS])))
        for values, same in groupby(rows, key=lambda row: row[1:]):
            folder = "/".join([base, *map(_folder, PARTITIONS, values)])
            system.create_dir(folder, recursive=True)
            begun = f"{folder}/.{uuid.uuid4().hex}"
            with system.open_output_stream(begun) as out:
                for body, *_ in same:
                    out.write(f"{body or ''}\n".encode("utf-8"))
            system.move(begun, f"{folder}/part-00000.txt")
            yield pa.RecordBatch.from_arrays([pa.array([1], pa.int64())], names=["files"])

    system, base = open_folder(path)
    system.create_dir(base, recursive=True)
    bodies.sortWithinPartitions(*PARTITIONS).mapInArrow(run, "files long").write.format("noop").mode("overwrite").save()


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """(player, month, body) of written snapshots, each body as it was."""
    files = spark.read.schema("value string, player string, month string").text(path, wholetext=True)
    return files.select(*PARTITIONS, F.expr("left(value, char_length(value) - 1)").alias("body"))
