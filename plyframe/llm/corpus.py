"""Corpus jobs: each reads its table below ``root`` and applies one operator to all of it.

The operators return texts, spans and ids; the jobs reduce them to the columns a report
or a comparison between runs needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm import (bpe, fingerprints, html_text, language_id, licenses, packing, quality, simhash_dedup,
                          substring_dedup, toxicity, vocabulary, whitening)
from plyframe.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 ids, with a CRC-32 of its ids."""
    pieces = packing.packed(documents(spark, root), vocabulary.default_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, of the next one, and of a text made half of each, with their likeness."""
    docs = fingerprints.with_next(documents(spark, root).select("doc_id", "text"), ["text"])
    edited = docs.select("doc_id", "text", fingerprints.edited(F.col("text"), F.col("next_text")).alias("edited"))
    sized = edited.select("*", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                          F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    prints = fingerprints.with_fingerprints(sized, ["text", "edited"]).checkpoint()
    both = fingerprints.with_next(prints, ["text_print"])
    return both.select(
        "doc_id", "n_chars", "edited_sha256",
        simhash_dedup.hex_fingerprint(F.col("text_print")).alias("fingerprint"),
        simhash_dedup.hex_fingerprint(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text_print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("text_print"), F.col("next_text_print")).alias("near_next"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = simhash_dedup.near_duplicate_groups(documents(spark, root))
    return groups.withColumn("fingerprint", simhash_dedup.hex_fingerprint(F.col("fingerprint")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.with_quality(documents(spark, root).select("doc_id", "text")).select("doc_id", "quality.*")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document, with where the naming phrases stand."""
    docs = documents(spark, root).select("doc_id", "text")
    found = licenses.with_licenses(docs, licenses.templates(docs)).select("doc_id", "licenses.*")
    places, notices = F.col("places"), F.col("notices")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"), joined(places["label"]).alias("base_labels"),
        joined(F.concat(places["label"], notices["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = vocabulary.default_ranks()
    tokens = bpe.encode(documents(spark, root), ranks)
    return tokens.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"),
                         bpe.decimal_sha256(F.col("ids")).alias("ids_sha256"),
                         F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(root, "pages"))
    text = html_text.extracted(F.col("html"), html_text.tag_costs(pages))
    return (pages.select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that already occur in an earlier one."""
    return substring_dedup.without_repeats(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                        language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that are not held out."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    sample = toxicity.sampled(labels.where(~language_id.held_out(F.col("doc_id"))))  # bounded, so it can be broadcast
    model = toxicity.train(docs.join(F.broadcast(sample), "doc_id"))
    scored = docs.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every complete embedding, one row each."""
    vectors = whitening.usable(spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding"))
    model = whitening.fit(vectors)
    error = whitening.identity_error(vectors, model)
    shares = F.array(*[F.lit(share) for share in model.explained[:32]]).cast("array<double>")
    found = vectors.select("vec_id", whitening.whitened(F.col("embedding"), model).alias("found"))
    return (found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
