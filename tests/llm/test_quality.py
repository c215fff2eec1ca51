"""Text measures equal their definitions; repetition equals a brute-force search."""

import random
import re
from collections import Counter

import numpy as np

from plyframe.llm import quality

from odd_rows import TEXTS, odd_documents


def plain(text, min_repeat):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    count = Counter(zip(words, words[1:], words[2:]))
    window = {k for i, g in enumerate(zip(words, words[1:], words[2:])) if count[g] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(window))


def test_measures_match_definition():
    for text in TEXTS:
        assert quality.measure(text, 10)[:5] == plain(text, 10), (text or "")[:50]


def test_longest_repeats_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        ids = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(0, 24))]
        n = len(ids)
        want = [max((k for j in range(n) if j != i for k in range(n - max(i, j) + 1) if ids[i:i + k] == ids[j:j + k]),
                    default=0) for i in range(n)]
        assert quality.longest_repeats(np.array(ids, np.int64)).tolist() == want


def test_verdicts(spark):
    fresh = " ".join(f"w{i}" for i in range(200))
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, fresh), (2, fresh[:100]), (3, f"{fresh} {passage} x {passage}"), (4, f"{passage} x {passage} y"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.quality.base_failed, r.quality.kept) for r in quality.with_quality(docs).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (False, False), 4: (True, False), 5: (True, False)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = quality.with_quality(docs, into="verdict")
    assert got.count() == docs.count() and got.columns == [*docs.columns, "verdict"]
    assert {r.quality for r in got.collect()} == {"theirs", None}
    assert quality.with_quality(docs).columns == docs.columns
    assert quality.with_quality(docs.where("false")).count() == 0
