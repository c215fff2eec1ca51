"""From raw documents to packed training sequences, one stage after the other.

Every stage works on all documents that the one before it kept. All but the last return
the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm import language_id, packing, quality, simhash_dedup, substring_dedup, vocabulary
from plyframe.llm.corpus import documents
from plyframe.llm.storage import free_name, stored


#: Below this score a text is like none of the learned languages.
MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those written in no language that the labels cover.

    Without any labels, every document with letters stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(docs, "language")
    return (docs.withColumn(name, language_id.language(F.col("text"), model))
            .where((F.col(f"{name}.lang") != language_id.UNKNOWN) & (F.col(f"{name}.score") >= MIN_LANGUAGE_SCORE))
            .select(*docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules: too short, or repeating themselves."""
    name = free_name(docs, "quality")
    return quality.with_quality(docs, into=name).where(f"{name}.kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id if any has one."""
    return simhash_dedup.drop_near_duplicates(docs).select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that were nothing else go.

    If ids are missing or repeated, rows are told apart by their text too.
    """
    counts = free_name(docs, "removed_sentences"), free_name(docs, "removed_chars")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        cut = substring_dedup.without_repeats(docs, counts=counts)
    else:
        cut = substring_dedup.without_repeats(docs.withColumn("doc_id", simhash_dedup.row_id()), counts=counts)
        cut = cut.withColumn("doc_id", F.col("doc_id.doc_id"))
    return (cut.where(f"{counts[1]} = 0 or trim(text) != ''")
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 2048."""
    return packing.packed(docs, vocabulary.default_ranks())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` below ``sf_dir``; each result is stored and reread."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
