"""Near-duplicate groups equal a brute-force comparison of every pair."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from plyframe.llm import simhash_dedup as sd


def plain_simhash(text, k=4):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", low) if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """doc_id -> smallest doc_id reachable; prints: [(doc_id, unsigned fingerprint)]."""
    comp = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= max_bits and comp[b] < comp[a]:
                    comp[a], changed = comp[b], True
    return comp


def test_simhash_matches_definition():
    for text in [None, "", " \n\t", "One", "a b c", "A b C d", "a b c d e f g " * 9, "é ü x\x1cy\vz ẞ K", "ABC ÄÖ " * 5]:
        assert sd.simhash(text) % 2**64 == plain_simhash(text), text


@pytest.mark.parametrize("group_rows", [100_000, 7])
def test_groups_match_brute_force(spark, group_rows):
    rng = random.Random(5)
    prints = [(i, rng.getrandbits(64)) for i in range(150)]
    for i in range(150, 400):  # a dense cluster, chains and loose neighbours
        base = prints[0 if i % 3 else rng.randrange(i)][1]
        for _ in range(rng.randrange(0, 6)):
            base ^= 1 << rng.randrange(64)
        prints.append((i, base))
    frame = spark.createDataFrame([(sd.signed(p),) for _, p in prints], "fingerprint long").distinct()
    links = sd.fingerprint_links(frame, 4, group_rows).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    comp = {sd.signed(p): sd.signed(p) for _, p in prints}
    for _ in comp:
        before = dict(comp)
        for a, b in links:
            comp[a] = comp[b] = min(comp[a], comp[b])
        if comp == before:
            break
    ours, theirs = {}, {}
    expected = plain_groups(prints, 4)
    for d, p in prints:
        ours.setdefault(comp[sd.signed(p)], set()).add(d)
        theirs.setdefault(expected[d], set()).add(d)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


def test_plan_covers_every_close_pair():
    import numpy as np
    for n in (0, 1, 1000, 10**7, 10**10):
        for max_bits in (0, 1, 3, 4, 6):
            plan = sd.search_plan(np.eye(64) * n / 2 + n / 4 - np.eye(64) * n / 4, n, max_bits)
            assert sum(t + 1 for _, t in plan) == max_bits + 1
            bits = [b for part, _ in plan for b in part]
            assert len(bits) == len(set(bits))


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, None, "x"), (3, "", "x"), (9, long, "x"), (7, long + " end", "x"), (7, long + " end", "x"),
            (1, "only this", None), (None, "only  THIS", "x"), (None, "alone here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in sd.near_duplicate_groups(docs).collect())
    assert got == [(-1, -1), (-1, 1), (1, 1), (3, 3), (5, 3), (7, 7), (7, 7), (9, 7)]
    kept = sd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, (r.text or "")[:10]) for r in kept.collect()) == [
        (-1, "alone here"), (1, "only this"), (3, ""), (7, long[:10])]
    assert sd.near_duplicate_groups(docs.where(F.lit(False))).count() == 0


def test_missing_and_repeated_ids_lose_no_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (4, texts[3]), (5, texts[3]),
            (None, texts[4]), (6, texts[4]), (4, texts[5])]
    kept = sd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(texts, [None, None, 4, 4, 6, 4]))
