"""What the game texts say, worked out once: tags, moves and clock times of every game.

Reports join this small table instead of reading texts again. It keeps one row per game,
bucketed by game id, so joins and windows by game need no shuffle of it. A text never
moves to parse it; only where copies of a game carry different texts do these few meet, to
find the largest.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.functions.pgn import clocked_line, tag


PAGE = 32768  # bits of one bitmap


def possible_matches(rows: DataFrame, keys: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``rows`` with ``possible``: true if their uuid is in ``keys``, rarely true for another.

    Hashes of the keys set the bits of bitmaps with a fixed total size (8 MB by default).
    These are broadcast instead of the keys, so the rows stay where they are, however many
    keys there are.
    """
    slot = F.pmod(F.xxhash64("uuid"), F.lit(bits))
    page, bit = F.floor(slot / PAGE), F.pmod(slot, F.lit(PAGE))
    maps = (keys.select(page.alias("_page"), bit.alias("_bit")).groupBy("_page")
            .agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return (rows.join(F.broadcast(maps), page == F.col("_page"), "left")
            .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("possible")))


def text_versions(games: DataFrame) -> DataFrame:
    """Per game, how many different texts its copies have (``texts``) and a hash of them all (``version``)."""
    digest = F.when(F.col("pgn").isNotNull(), F.xxhash64("pgn"))
    each = games.where("uuid is not null").select("uuid", digest.alias("digest")).distinct()
    return each.groupBy("uuid").agg(F.count("digest").alias("texts"), F.coalesce(F.bit_xor("digest"), F.lit(0)).alias("version"))


def _values(pgn: Column) -> Column:
    plies = clocked_line(pgn)
    return F.struct((pgn != "").alias("has_text"), tag(pgn, "ECO").alias("eco_tag"), tag(pgn, "Opening").alias("opening"),
                    plies.alias("plies"))


def parse(games: DataFrame, mixed: DataFrame) -> DataFrame:
    """One row per game with the values of its largest text.

    Columns: uuid, has_text, eco_tag, opening, sans, clocks_ms. The lists have an entry for
    each main-line ply and are empty without text. ``mixed`` has the ids of all games whose
    copies have different texts; only their texts are compared.
    """
    pgn = F.col("pgn")
    rows = possible_matches(games.where("uuid is not null").select("uuid", "pgn"), mixed)
    order = F.when(pgn.isNotNull(), F.when(F.col("possible"), pgn).otherwise(""))
    best = rows.select("uuid", order.alias("_order"), F.when(pgn.isNotNull(), _values(pgn)).alias("_v")).groupBy("uuid").agg(
        F.max_by("_v", "_order").alias("_v"))
    return best.select(
        "uuid", F.coalesce("_v.has_text", F.lit(False)).alias("has_text"), "_v.eco_tag", "_v.opening",
        F.coalesce("_v.plies.san", F.array().cast("array<string>")).alias("sans"),
        F.coalesce("_v.plies.clock_ms", F.array().cast("array<long>")).alias("clocks_ms"))


def parse_once(games: DataFrame) -> DataFrame:
    """``parse`` of all games, for a result that no later run takes over."""
    return parse(games, text_versions(games).where("texts > 1"))


def parsed_texts(games: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``parse`` of all games, with the ``version`` of their texts.

    Rows of ``earlier``, a former result, are taken over where the texts are the same, so
    only games whose text is new or changed are parsed. Games that are gone go.
    """
    versions = text_versions(games)
    if earlier is None:
        return parse(games, versions.where("texts > 1")).join(versions.drop("texts"), "uuid")
    changed = versions.join(earlier, ["uuid", "version"], "left_anti")
    fresh = possible_matches(games, changed).where("possible").drop("possible")
    parsed = parse(fresh, changed.where("texts > 1")).join(changed.drop("texts"), "uuid")
    return parsed.unionByName(earlier.join(versions, ["uuid", "version"], "left_semi"))


def store_bucketed(rows: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Write ``rows`` to the new folder ``path``, bucketed by uuid, and read them back."""
    spark = rows.sparkSession
    name = f"plyframe_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), "uuid").option("path", path).saveAsTable(name)
    return spark.table(name)


def read_parsed_texts(spark: SparkSession, folder: str) -> DataFrame | None:
    """Result of the last finished run of ``update_parsed_texts``; None if there is none."""
    try:
        last = spark.read.schema("run long, buckets int, columns string").parquet(f"{folder}/finished").orderBy(F.desc("run")).first()
    except AnalysisException:
        return None
    name = f"plyframe_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({last.columns}) USING parquet CLUSTERED BY (uuid) INTO {last.buckets} BUCKETS "
              f"LOCATION '{folder}/run-{last.run}'")
    return spark.table(name)


def update_parsed_texts(games: DataFrame, folder: str) -> DataFrame:
    """Bring the table of parsed texts in ``folder`` up to date with ``games`` and return it.

    A run parses what is new or changed and writes a whole new table, which counts once it
    is finished; older ones stay until someone removes them.
    """
    spark, folder = games.sparkSession, folder.rstrip("/")
    earlier = read_parsed_texts(spark, folder)
    run = 1 if earlier is None else spark.read.parquet(f"{folder}/finished").agg(F.max("run")).first()[0] + 1
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = store_bucketed(parsed_texts(games, earlier), f"{folder}/run-{run}", buckets)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
    spark.createDataFrame([(run, buckets, columns)], "run long, buckets int, columns string").write.mode("append").parquet(
        f"{folder}/finished")
    return table
