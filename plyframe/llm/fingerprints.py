"""Document fingerprints: weighted SimHash in SQL functions, and a search by Hamming radius."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BITS = 64


def with_fingerprints(docs: DataFrame, texts: list[str]) -> DataFrame:
    """``docs`` with ``<column>_print`` in place of each of the ``texts`` columns.

    The 64-bit SimHash of a whole text over its distinct words, as a signed long. Every
    word hashes to 64 signed votes that weigh as much as it has letters: long words tell
    texts apart, short ones are everywhere. A bit is set when over half the weight votes
    for it. Case and punctuation don't count. Texts that are null or have no word give 0.
    Repeated rows stay repeated.

    Words are exploded and summed up again within the task that reads a text; only one
    row of sums per text moves.
    """
    kept = ["_row", *[c for c in docs.columns if c not in texts]]
    words = F.array(*[F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(t, F.lit(""))), r"[^\p{L}\p{N}]+")), "")
                      for t in texts])
    terms = (docs.withColumn("_row", F.monotonically_increasing_id())
             .select(*kept, F.posexplode(words).alias("_text", "_words"))
             .select(*kept, "_text", F.explode_outer("_words").alias("_word"))
             .select(*kept, "_text", F.coalesce(F.xxhash64("_word"), F.lit(0)).alias("_hash"),
                     F.coalesce(F.char_length("_word"), F.lit(0)).cast("long").alias("_weight")))
    # Votes for bits k and k + 32 are summed side by side in one long.
    votes = [F.sum(F.col("_weight") * F.shiftrightunsigned("_hash", k).bitwiseAND(F.lit(0x0000000100000001))).alias(f"_v{k}")
             for k in range(BITS // 2)]
    sums = terms.groupBy(*kept, "_text").agg(F.sum("_weight").alias("_all"), *votes)
    value = F.lit(0).cast("long")
    for k in range(BITS // 2):
        low, high = F.col(f"_v{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{k}", 32)
        for bit, count in ((k, low), (k + 32, high)):
            value = value + F.when(2 * count > F.col("_all"), _bit(bit)).otherwise(0)
    found = sums.select(*kept, "_text", value.alias("_print"))
    return found.groupBy(*kept).agg(*[F.max(F.when(F.col("_text") == k, F.col("_print"))).alias(f"{t}_print")
                                      for k, t in enumerate(texts)]).drop("_row")


def _bit(k: int) -> Column:
    return F.lit(1 << k if k < 63 else -(1 << 63)).cast("long")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """``(query, fingerprint, bits)``: every distinct fingerprint within ``radius`` bits of each query.

    Both inputs hold a column ``fingerprint``; nulls match nothing. The 64 bits are cut
    into ``radius + spare`` blocks. At most ``radius`` of them can differ, so two near
    fingerprints agree on some ``spare`` blocks: there is one table per choice of
    those, with the chosen blocks moved to the front as the key, and each pair is taken
    from the first table where it meets.
    """
    blocks = radius + spare
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << b for b in range(low, high)) for low, high in zip(edges, edges[1:])]
    tables = [sum(masks[k] for k in chosen) for chosen in combinations(range(blocks), spare)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in tables]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        one = rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return one.select(name, F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in signed]))
                          .alias("table", "key"))

    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.array_position(F.transform(F.array(*[F.lit(m).cast("long") for m in signed]),
                                         lambda m: differ.bitwiseAND(m) == 0), True) - 1
    return (keyed(queries, "query").join(keyed(prints, "fingerprint"), ["table", "key"])
            .where((F.bit_count(differ) <= radius) & (F.col("table") == first))
            .select("query", "fingerprint", F.bit_count(differ).alias("bits")))


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """``docs`` with ``next_<column>`` from the document that follows by descending doc_id.

    After the last comes the first again; a single document follows itself. Rows without
    a doc_id come last, repeated ids in the order of ``columns``.

    Quantiles of the ids, as many as there are shuffle partitions, deal the documents
    into ranges of about equal size. The largest id of each range is also sent to the
    range above, whose last document it follows, so all texts move just once.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [1.0], 100 * ranges),
                    F.max("doc_id")).first()
    tops = sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])}) or [0]
    steps = 1 << len(tops).bit_length()
    bounds = F.array(*[F.lit(t).cast("long") for t in tops + [(1 << 63) - 1] * (steps - len(tops))])
    halves = F.array(*[F.lit(steps >> k) for k in range(1, steps.bit_length())])
    place = F.aggregate(halves, F.lit(0), lambda at, half: at + F.when(
        F.element_at(bounds, at + half) < F.col("doc_id"), half).otherwise(0))  # binary search
    top = F.element_at(bounds, F.col("_range") + 1) == F.col("doc_id")
    dealt = (docs.withColumn("_range", place)
             .withColumn("_to", F.explode(F.when(top, F.array(
                 F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                 F.struct(((F.col("_range") + 1) % len(tops)).alias("range"), F.lit(True).alias("guest"))))
                 .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")))))))
    order = Window.partitionBy("_to.range").orderBy(F.col("_to.guest"), F.col("doc_id").desc_nulls_last(), *columns)
    follow = dealt.select(*docs.columns, "_to", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return follow.where(~F.col("_to.guest")).drop("_to")


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by the start of ``following``, by code points."""
    text, following = F.coalesce(text, F.lit("")), F.coalesce(following, F.lit(""))
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))
