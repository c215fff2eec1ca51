"""Archive-index and monthly-payload responses as typed tables.

Both are raw HTTP bodies landed in a table. They are parsed with the fixed
schemas and Spark's permissive JSON mode with a corrupt-record column, so one
bad body never fails a job: it is routed to a quarantine with a reason instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plyframe.functions.columns import month_key, utc_month
from plyframe.schemas import ARCHIVE, ARCHIVE_INDEX, GAME_COLUMNS


_CORRUPT = "_corrupt"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def _parse(body, schema: T.StructType):
    return F.from_json(body, _with_corrupt(schema),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})


def _is_json_object(body):
    return F.json_object_keys(body).isNotNull()


def _only_strings(fields: T.StructType) -> T.StructType:
    """The string fields of a game object as variants, which keep what kind of value they were."""
    kept = []
    for f in fields:
        if isinstance(f.dataType, T.StructType):
            kept.append(T.StructField(f.name, _only_strings(f.dataType)))
        elif isinstance(f.dataType, T.StringType):
            kept.append(T.StructField(f.name, T.VariantType()))
    return T.StructType(kept)


def _not_text(value):
    """Whether a variant holds something else than a string or null."""
    return ~F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def _mistyped_text(body):
    """Whether any string field of any game holds a number, boolean, list or object.

    ``from_json`` would take those as their text.
    """
    strings = _only_strings(ARCHIVE["games"].dataType.elementType)

    def wrong(game, fields):
        found = F.lit(False)
        for f in fields:
            value = game.getField(f.name)
            found = found | (wrong(value, f.dataType) if isinstance(f.dataType, T.StructType) else _not_text(value))
        return found

    games = F.from_json(body, T.StructType([T.StructField("games", T.ArrayType(strings))]))["games"]
    return F.coalesce(F.exists(games, lambda g: wrong(g, strings)), F.lit(False))


# Archive index ------------------------------------------------------------------

def parse_index(index: DataFrame) -> DataFrame:
    """Adds ``archives`` (array of URLs or null) and ``reason``.

    ``reason`` is ``json`` for a null body or one that is not ``{"archives": [strings]}``,
    ``empty`` for an empty list, ``unsorted`` for a list out of ascending string
    order (still usable), else null.
    """
    p = _parse(F.col("body"), ARCHIVE_INDEX)
    parsed = index.withColumn("_p", p)
    kinds = F.from_json("body", T.StructType([T.StructField("archives", T.ArrayType(T.VariantType()))]))["archives"]
    ok = (F.col("_p").isNotNull() & F.col(f"_p.{_CORRUPT}").isNull() & F.col("_p.archives").isNotNull()
          & ~F.coalesce(F.exists(kinds, lambda v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")) != "STRING"),
                        F.lit(False)))
    archives = F.when(ok, F.col("_p.archives"))
    reason = (F.when(~ok | F.col("body").isNull(), "json")
              .when(F.size(archives) == 0, "empty")
              .when(archives != F.array_sort(archives), "unsorted"))
    return parsed.select(*index.columns, archives.alias("archives"), reason.alias("reason"))


def index_quarantine(index: DataFrame) -> DataFrame:
    """Index responses that cannot be used as they are, with the first reason that applies."""
    return (parse_index(index).where(F.col("reason").isNotNull())
            .select("player", "fetched_at", "reason"))


def latest_index(index: DataFrame) -> DataFrame:
    """Per player, the index row with the latest ``fetched_at`` (ties: the largest body)."""
    latest = (index.groupBy("player")
              .agg(F.max(F.struct("fetched_at", "body")).alias("_l"))
              .select("player", "_l.fetched_at", "_l.body"))
    return parse_index(latest)


def archive_urls(index: DataFrame) -> DataFrame:
    """(player, url, month) for every distinct URL of each player's latest index.

    Unparsable bodies and empty lists give no rows.
    """
    return (latest_index(index)
            .select("player", F.explode(F.array_distinct("archives")).alias("url"))
            .withColumn("month", month_key("url")))


def last_n_archives(index: DataFrame, n: int | None = 3) -> DataFrame:
    """Per player, the ``n`` largest archive URLs in plain string order (None: all).

    ``rank`` 1 is the largest URL. This is the last ``n`` listed archives, not the
    last ``n`` calendar months.
    """
    if n is not None and n < 1:
        raise ValueError("n must be at least 1, or None for all archives")
    w = Window.partitionBy("player").orderBy(F.col("url").desc())
    ranked = archive_urls(index).withColumn("rank", F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def date_range_archives(index: DataFrame, from_month: str, to_month: str) -> DataFrame:
    """Listed archives whose ``YYYY_MM`` key lies in [from_month, to_month]."""
    return archive_urls(index).where(F.col("month").between(from_month, to_month))


def archive_refresh_plan(index: DataFrame, store: DataFrame, as_of=None) -> DataFrame:
    """Listed archives to fetch: months missing from the store, plus the current month.

    ``reason`` is ``current`` for the as-of month (UTC; today when None), else ``missing``.
    """
    if as_of is None:
        current = utc_month(F.unix_timestamp(), sep="_")
    else:
        current = F.lit(str(as_of)[:7].replace("-", "_"))
    stored = store.select("player", "month").distinct().withColumn("_stored", F.lit(True))
    urls = archive_urls(index).join(stored, ["player", "month"], "left")
    reason = F.when(F.col("month") == current, "current").when(F.col("_stored").isNull(), "missing")
    return (urls.select("player", "url", "month", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Monthly payloads ---------------------------------------------------------------

def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload row with ``games`` (typed array) when accepted, else a ``reason``.

    Accepted: status 200 and a body that is ``{"games": [...]}`` where every present
    field has its declared type (unknown keys dropped, missing keys null).
    Reasons: ``status`` (not 200 or no body), ``json`` (not a JSON object with a
    games array), ``type`` (a value of the wrong type, e.g. a rating as a string).
    """
    p = _parse(F.col("body"), ARCHIVE)
    parsed = payloads.withColumn("_p", F.when(F.col("status") == 200, p))
    corrupt = F.col(f"_p.{_CORRUPT}").isNotNull()
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200) | F.col("body").isNull(),
                     "status")
              .when(~_is_json_object(F.col("body")), "json")
              .when(corrupt | _mistyped_text(F.col("body")), "type")
              .when(F.col("_p.games").isNull(), "json"))
    return parsed.select(*payloads.columns,
                         F.when(reason.isNull(), F.col("_p.games")).alias("games"),
                         reason.alias("reason"))


def payload_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected payloads with their reason, body kept for a later retry."""
    return parsed.where(F.col("reason").isNotNull()).drop("games")


def explode_games(parsed: DataFrame, keep=("url", "player", "fetched_at")) -> DataFrame:
    """One row per game of each accepted payload, payload columns ``keep`` carried.

    When the payload's ``url`` is kept, the game's own ``url`` is named ``game_url``.
    """
    keep = [c for c in keep if c in parsed.columns]
    fields = [F.col(f"g.{f.name}").alias("game_url" if f.name in keep else f.name)
              for f in ARCHIVE["games"].dataType.elementType.fields]
    return (parsed.where(F.col("reason").isNull())
            .select(*keep, F.explode("games").alias("g"))
            .select(*keep, *fields))


def flatten_sides(games: DataFrame) -> DataFrame:
    """Nested ``white``/``black`` objects to ``white_x``/``black_x`` columns (``@id`` dropped)."""
    sides = [F.col(f"{side}.{f}").alias(f"{side}_{f}")
             for side in ("white", "black") for f in ("uuid", "username", "result", "rating")]
    others = [c for c in games.columns if c not in ("white", "black")]
    return games.select(*others, *sides)


def flat_games(parsed: DataFrame) -> DataFrame:
    """Accepted payload games in store layout: ``player``, ``month``, the game fields,
    then the payload's ``payload_url`` and ``fetched_at``."""
    g = flatten_sides(explode_games(parsed, keep=("player", "url", "fetched_at")))
    g = g.withColumnRenamed("url", "payload_url").withColumnRenamed("game_url", "url")
    return g.select("player", month_key("payload_url").alias("month"), *GAME_COLUMNS,
                    "payload_url", "fetched_at")


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per URL, the newest fetch (ties: status 200 first, then the largest body), with ``fetches``.

    A grouped max over a struct keeps this a single partial-aggregated shuffle.
    """
    order = F.struct(
        F.col("fetched_at"), (F.col("status") == 200).alias("ok"),
        F.col("body").isNotNull().alias("has_body"), F.col("body"),
        F.col("player"), F.col("status"))
    return (payloads.groupBy("url")
            .agg(F.max(order).alias("_l"), F.count(F.lit(1)).alias("fetches"))
            .select("url", "_l.player", "_l.fetched_at", "_l.status", "_l.body", "fetches"))


def accepted_latest(payloads: DataFrame) -> DataFrame:
    """The newest fetch of each URL, parsed; rejected ones keep their reason."""
    latest = latest_payloads(payloads).drop("fetches")
    return parse_payloads(latest).withColumn("month", month_key("url"))


# Archive files ------------------------------------------------------------------

def archive_files(payloads: DataFrame) -> DataFrame:
    """``payloads`` with a file ``name`` of its own for each: ``games_<player>_<YYYY_MM>_<n>.json``.

    ``n`` counts the payloads of a player and month from 1. Characters of a player's name
    that mean something in a path are written as %xx.
    """
    month = month_key("url")
    copy = F.row_number().over(Window.partitionBy("player", month).orderBy("fetched_at", "body"))
    name = F.concat_ws("_", F.lit("games"), F.url_encode("player"), F.url_encode(month), copy.cast("string"))
    return payloads.select("*", F.concat(name, F.lit(".json")).alias("name"))


def read_archive_files(spark, folder: str, names: str = "games_*.json") -> DataFrame:
    """One row per game object in every file of ``folder`` and below whose name matches ``names``.

    Files may be single-line or pretty-printed (``multiLine``); a file whose body
    does not match the fixed schema fails the read. ``file`` and ``path`` tell the file;
    repeats across files are kept, and ``{"games": []}`` yields nothing.
    """
    raw = (spark.read.schema(ARCHIVE).option("multiLine", True).option("mode", "FAILFAST")
           .option("pathGlobFilter", names).option("recursiveFileLookup", "true").json(folder))
    return (raw.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("path"),
                       F.explode("games").alias("g"))
            .select("file", "path", "g.*"))
