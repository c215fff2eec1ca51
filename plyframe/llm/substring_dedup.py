"""Removing passages that repeat anywhere in the corpus, by sliding runs of sentences.

Every run of consecutive sentences that is just long enough is hashed; equal hashes
meet in one global aggregation that keeps the first place of each run. Sentences
inside any other place of a repeated run are removed.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.llm.storage import free_name, stored


#: Where a sentence ends: closing punctuation with the white space after it, or a line end.
BREAK = re.compile(r"[.!?][\"')\]]*\s+|\n\s*")


def sentences(text: str) -> list[str]:
    """Pieces that add up to ``text``, each with the white space that follows it."""
    ends = [found.end() for found in BREAK.finditer(text)]
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)]) if a < b]


def runs(text: str, min_words: int) -> list[tuple[int, int, int]]:
    """``(first, last, hash)`` of the shortest runs with ``min_words`` words from and up to each sentence.

    Runs are taken in both directions, so that a shared passage is covered from its first
    sentence to its last whatever stands around it. Case and white space do not count.
    """
    words = [s.lower().split() for s in sentences(text)]
    spans, first, held = set(), 0, 0
    for last, found in enumerate(words):  # shortest runs up to `last`
        held += len(found)
        while held - len(words[first]) >= min_words:
            held -= len(words[first])
            first += 1
        if held >= min_words:
            spans.add((first, last))
    last, held = len(words) - 1, 0
    for first in range(len(words) - 1, -1, -1):  # shortest runs from `first`
        held += len(words[first])
        while held - len(words[last]) >= min_words:
            held -= len(words[last])
            last -= 1
        if held >= min_words:
            spans.add((first, last))
    flat = [" ".join(w) for w in words]
    return [(a, b, xxhash.xxh64_intdigest(" ".join(filter(None, flat[a:b + 1]))) - (1 << 63)) for a, b in sorted(spans)]


def sentence_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, first, last, hash)`` for every run of every document that has an id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if found := runs(text.as_py(), min_words):
                    first, last, hashes = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id.as_py()] * len(found), doc_id.type), pa.array(first, pa.int32()),
                         pa.array(last, pa.int32()), pa.array(hashes, pa.int64())],
                        names=["doc_id", "first", "last", "hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").where("doc_id is not null and text is not null")
            .mapInArrow(run, f"doc_id {kind}, first int, last int, hash long"))


def repeated_runs(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``(doc_id, first, last)``: sentences of each run that also occurs earlier.

    The first place of a run is the one with the smallest doc_id, then sentence. Only runs
    with a second place are kept, one row each, before they join back: a passage in a
    third of all documents then faces a single row, in a join that Spark can split.
    """
    found = stored(sentence_runs(docs, min_words))
    earliest = (found.groupBy("hash").agg(F.min(F.struct("doc_id", "first")).alias("origin"),
                                          F.max(F.struct("doc_id", "first")).alias("latest"))
                .where("origin != latest").select("hash", "origin").checkpoint())
    return (found.join(earliest, "hash").where(F.struct("doc_id", "first") != F.col("origin"))
            .select("doc_id", "first", "last"))


def without_repeats(docs: DataFrame, min_words: int = 25, counts: tuple[str, str] = ("removed_sentences", "removed_chars")) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and how many sentences and characters went.

    These two columns are called as ``counts`` says and replace those of ``docs`` with the
    same names.

    Sentences inside a run of at least ``min_words`` words that occurs earlier in the
    corpus go; the earliest copy and all other text stay as they are. A text that only
    repeats others becomes empty, a null one stays null. Rows without a doc_id are not
    compared. Repeated rows of one id count as one document and are cut alike.
    """
    cuts = repeated_runs(docs, min_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "last")).alias(spans_name := free_name(docs, "cuts")))

    @F.arrow_udf("struct<text: string, sentences: int>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, counts = [], []
        for text, found in zip(texts, spans):
            if not found.is_valid:
                out.append(None)
                counts.append(0)
                continue
            parts = sentences(text.as_py())
            gone = {k for span in found.as_py() for k in range(span["first"], span["last"] + 1)}
            out.append("".join(s for k, s in enumerate(parts) if k not in gone))
            counts.append(len(gone))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int32())],
                                          ["text", "sentences"])

    done = free_name(docs, "done")
    joined = docs.join(cuts, "doc_id", "left").withColumn(done, cut("text", spans_name))
    text = F.coalesce(f"{done}.text", "text")
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in counts],
        F.col(f"{done}.sentences").alias(counts[0]),
        F.coalesce(F.char_length("text") - F.char_length(text), F.lit(0)).alias(counts[1]))
