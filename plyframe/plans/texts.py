"""Merged games and parsed texts shared by all reports that one application runs."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.operators.games import GameViews
from plyframe.operators.texts import store_bucketed
from plyframe.session import checkpoint_dir


_STORED: dict[tuple, GameViews] = {}


def files_version(table: DataFrame) -> tuple[int, int]:
    """Number of the table's files and a hash of their names, sizes and times of change."""
    file = [F.col(f"_metadata.file_{part}").alias(part) for part in ("path", "size", "modification_time")]
    row = (table.select(*file).distinct().select(F.xxhash64("path", "size", "modification_time").alias("file"))
           .agg(F.count("file"), F.bit_xor("file")).first())
    return tuple(row)


def shared_views(*tables: DataFrame) -> GameViews:
    """Views of the games in all ``tables``, merged and with their texts parsed once per application.

    The games that have text are stored below the checkpoint folder, bucketed by game, when
    the first report needs them; later reports over the same files read that table. The
    tables must come from files.
    """
    games, rest = tables[0], tables[1:]
    for table in rest:
        games = games.unionByName(table)
    spark = games.sparkSession
    key = (spark.sparkContext.applicationId, *map(files_version, tables))
    if key not in _STORED:
        views = GameViews(games)
        path = f"{checkpoint_dir(spark).rstrip('/')}/parsed-{uuid.uuid4().hex}"
        _STORED[key] = GameViews(games, players=views.players.checkpoint(),
                                 with_text=store_bucketed(views.with_text.drop("tcn", "fen"), path))
    return _STORED[key]
