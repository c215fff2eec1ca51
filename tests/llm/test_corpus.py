"""What the corpus jobs return, against plain Python on rows made up for the tests."""

import hashlib
import os
import re
import zlib
from array import array

import pytest
import tiktoken
from pyspark.sql import functions as F

from plyframe.llm import corpus, vocabulary

from odd_rows import TEXTS, odd_documents


WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = odd_documents(spark).dropDuplicates(["doc_id"]).repartition(4)
    rows.write.parquet(f"{folder}/documents.parquet")
    labels = [(i * 10, i % 2, int(i % 3 == 0)) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "u", "<p>one é</p><p>two</p>"), (2, None, None)], "page_id long, url string, html string").write.parquet(
        f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in corpus.documents(spark, root).collect()}


@pytest.fixture(scope="module")
def encoder():
    path = vocabulary.default_ranks()
    return tiktoken.Encoding("test", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks(path), special_tokens={})


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_encoded_documents(spark, root, texts, encoder):
    got = by_id(corpus.encoded_documents(spark, root))
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        ids = encoder.encode_ordinary(text)
        assert (got[doc_id].n_tokens, got[doc_id].ids_sha256, got[doc_id].decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_letters_are_those_of_the_encoder(spark, tmp_path, encoder):
    # Every letter beyond Latin after an apostrophe, where being a letter decides on the cut.
    points = [*range(0x250, 0xD800, 7), *range(0xE000, 0x34000, 61), 0x333B6]
    rows = [(i, " ".join(f"s{chr(p)}'t" for p in points[i::20])) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(corpus.encoded_documents(spark, str(tmp_path)))
    for doc_id, text in rows:
        assert got[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, encoder.encode_ordinary(text))).encode()).hexdigest()


def test_packed_pieces(spark, root, texts, encoder):
    pieces = corpus.packed_pieces(spark, root).collect()
    ids = {doc_id: [*encoder.encode_ordinary(text), 1] for doc_id, text in texts.items()}
    assert sum(r.length for r in pieces) == sum(map(len, ids.values()))
    for r in pieces:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids[r.doc_id]), zlib.crc32(array("I", part).tobytes()))


def test_text_fingerprints(spark, root, texts):
    got, order = by_id(corpus.text_fingerprints(spark, root)), sorted(texts, reverse=True)
    for doc_id, after in zip(order, [*order[1:], order[0]]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[:len(text) - half] + texts[after][:half]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id].near_edited <= 1 and 0 <= got[doc_id].near_next <= 1
        assert edited != text or got[doc_id].near_edited == 1


def test_document_quality(spark, root, texts):
    got = by_id(corpus.document_quality(spark, root))
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w in set(windows[:3000]) if windows.count(w) > 1} if len(words) < 5000 else None
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if often is not None:
            assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)


def test_license_notices(spark, root, texts):
    got = by_id(corpus.license_notices(spark, root))
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase]
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


def test_scores_and_page_texts(spark, root, texts):
    for job in (corpus.document_languages, corpus.toxic_documents):
        got = by_id(job(spark, root))
        assert set(got) == set(texts) and all(0 <= r.score <= 1 for r in got.values())
        assert all(r.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, r in got.items())
    pages = {r.page_id: (r.url, r.text, r.n_chars) for r in corpus.page_texts(spark, root).collect()}
    assert pages == {1: ("u", "one é\ntwo", 9), 2: (None, "", 0)}
    groups = by_id(corpus.near_duplicates(spark, root).select("*", F.length("fingerprint").alias("size")))
    assert all(r.size == 16 and r.component_id <= doc_id for doc_id, r in groups.items())
