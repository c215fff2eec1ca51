"""The pipeline keeps clean documents and drops or cuts the others, stage by stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plyframe.llm.storage import stored

from odd_rows import odd_documents


def prose(rng, n=120):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ne", "ra"], k=rng.randrange(2, 5))) +
                    ("." if i % 9 == 8 else "") for i in range(n))


def test_planted_cases(spark, scratch_dir):
    rng = random.Random(8)
    clean = {i: prose(rng) for i in range(30)}
    passage = prose(rng, 63)
    rows = clean | {40: clean[3], 41: clean[4] + " end", 42: "ka lo mi.", 43: "ka lo mi tu " * 60, 44: "12 34 " * 60, 45: None,
                    46: f"{prose(rng)}\n{passage}\n{prose(rng)}", 47: f"{prose(rng)}\n{passage}\n{prose(rng)}"}
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch_dir))
        assert docs.columns == columns, name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i: left.get(i) for i in clean} == clean
    assert set(left) == {*clean, 46, 47} and passage in left[46] and passage not in left[47]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_and_empty_tables(spark, scratch_dir, empty):
    docs = odd_documents(spark)
    clean = docs.limit(1).withColumns({"doc_id": F.lit(99), "text": F.lit(prose(random.Random(1)))})
    docs = docs.unionByName(clean.select([F.col(f.name).cast(f.dataType) for f in docs.schema])).where(str(not empty))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == (set() if empty else {99})


def test_columns_with_clashing_names_stay_as_they_are(spark, scratch_dir):
    theirs = {"quality": "q", "language": "l", "_language": "m", "removed_chars": "c", "removed_sentences": "s", "cuts": "u", "done": "d"}
    docs = spark.createDataFrame([(1, prose(random.Random(5)), "xx")], "doc_id long, text string, lang string").withColumns(
        {"n_chars": F.char_length("text").cast("long"), **{name: F.lit(value) for name, value in theirs.items()}})
    want = docs.first()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.first() == want, name


def test_missing_and_repeated_ids_keep_their_texts(spark, scratch_dir):
    rng = random.Random(3)
    texts = [prose(rng) for _ in range(6)]
    passage = prose(rng, 63)
    rows = [(None, texts[0]), (None, texts[1]), (7, f"{passage}\n{texts[2]}"), (8, f"{passage}\n{texts[3]}"), (8, texts[4]),
            (None, f"{passage}\n{texts[5]}")]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch_dir))
    assert {(r.doc_id, r.text) for r in docs.collect()} == {
        (None, texts[0]), (None, texts[1]), rows[2], (8, texts[3]), (8, texts[4]), (None, texts[5])}


def test_unlabelled_documents_stay(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "漢字", None), (3, "12 34 !", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch_dir).collect()} == {1, 2}
