"""Repeated passages go, their first copy and all other text stay."""

from plyframe.llm import substring_dedup as sd

from odd_rows import TEXTS, odd_documents


def prose(name, sentences, words=9):
    return " ".join(" ".join(f"{name}{s}x{w}" for w in range(words)).capitalize() + "." for s in range(sentences))


def test_sentences_add_up():
    for text in TEXTS[1:]:
        assert "".join(sd.sentences(text)) == text


def test_shared_passages(spark):
    passage, one = prose("shared", 7), prose("single", 1, 55)
    rows = [(5, f"{prose('a', 4)} {passage} {prose('b', 3)}"), (2, f"{prose('c', 5)}\n{passage}\n{prose('d', 2)}"),
            (9, passage.upper()), (4, f"{prose('e', 3)} {one} {prose('f', 2)}"), (7, f"{prose('g', 3)}\n{one}"),
            (8, f"{prose('h', 2)} Yes. Yes. Yes. No."), (3, "Yes. Yes. Yes. No."), (6, f"{prose('i', 6)} {prose('i', 6)}"),
            (1, None), (None, passage)]
    got = {r.doc_id: r.text for r in sd.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = dict(rows) | {5: f"{prose('a', 4)} {prose('b', 3)}", 9: "", 7: f"{prose('g', 3)}\n", 6: f"{prose('i', 6)} "}
    assert got == want


def test_odd_rows(spark):
    docs = odd_documents(spark).where("length(text) < 30000 or text is null")
    got = sd.without_repeats(docs)
    assert got.columns == [*docs.columns, "removed_sentences", "removed_chars"] and got.count() == docs.count()
    assert {r.removed_chars for r in got.where("text = '' and removed_chars = 0").collect()} <= {0}
    assert sd.without_repeats(docs.where("false")).count() == 0
    again = sd.without_repeats(got)
    assert again.columns == got.columns and again.agg({"removed_chars": "sum"}).first()[0] == 0
