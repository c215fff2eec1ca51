"""Languages of held-out texts are predicted from a few labelled ones."""

import random

from pyspark.sql import functions as F

from plyframe.llm import language_id

from odd_rows import odd_documents


# Made-up languages: words built from different syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "ung", "eit", "ver", "ge"], "cc": ["ção", "ñe", "lha", "rio", "que"]}


def texts(lang, n, rng):
    for _ in range(n):
        yield " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 60)))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang in SYLLABLES for t in texts(lang, 60, rng))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~held), per_language=30, landmarks=20)
    assert model.languages == ["aa", "bb", "cc"]
    got = docs.where(held).select("lang", language_id.language(F.col("text"), model).alias("x")).collect()
    assert sum(r.lang == r.x.lang for r in got) >= 0.97 * len(got) > 20
    assert all(0 <= r.x.score <= 1 for r in got)


def test_gram_sets_do_not_depend_on_pieces():
    text = "Ab cé " * 400_000  # longer than one piece
    assert (language_id.gram_set(text) == language_id.gram_set("Ab cé " * 10)).all()
    assert language_id.gram_set("12 - 3") is None


def test_odd_rows(spark):
    docs = odd_documents(spark)
    model = language_id.train(docs)
    got = docs.select("text", language_id.language(F.col("text"), model).alias("x")).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.x.lang == "und") == (not any(c.isalpha() for c in r.text or "")), r.text
    nothing = language_id.train(docs.where("false"))
    assert {r.x.lang for r in docs.select(language_id.language(F.col("text"), nothing).alias("x")).collect()} == {"und"}
