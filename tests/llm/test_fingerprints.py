"""Fingerprints are stable and find each other; the radius search equals brute force."""

import random

from pyspark.sql import functions as F

from plyframe.llm import fingerprints as fp

from odd_rows import odd_documents


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_likeness_follows_shared_words(spark):
    rng = random.Random(2)
    words = [f"word{i:04d}" for i in range(3000)]
    base = rng.sample(words, 300)
    texts = [" ".join(base), " ".join(base).upper() + "!", " ".join(base[:270] + rng.sample(words, 30)),
             " ".join(base[:150] + rng.sample(words, 150)), " ".join(rng.sample(words, 300))]
    rows = fp.with_fingerprints(spark.createDataFrame(list(enumerate(texts)), "k int, text string"), ["text"])
    first = rows.where("k = 0").first().text_print
    near = {r.k: r.near for r in rows.select("k", fp.likeness(F.col("text_print"), F.lit(first)).alias("near")).collect()}
    assert near[0] == near[1] == 1 and near[2] > near[3] > near[4] and near[2] > 0.75


def test_radius_search_matches_brute_force(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(80)]
    for _ in range(200):
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randrange(0, 6)):
            value ^= 1 << bit
        prints.append(value)
    queries = prints[::7]
    frame = spark.createDataFrame([(signed(p),) for p in prints] + [(None,)], "fingerprint long")
    asked = spark.createDataFrame([(signed(p),) for p in queries] + [(None,)], "fingerprint long")
    for radius in (0, 3, 4):
        want = {(signed(q), signed(p), (p ^ q).bit_count()) for q in queries for p in prints if (p ^ q).bit_count() <= radius}
        got = [tuple(r) for r in fp.within_radius(asked, frame, radius).collect()]
        assert set(got) == want and len(got) == len(want)


def test_next_document_wraps_whatever_the_ranges(spark):
    ids = random.Random(6).sample(range(-500, 10**12), 200)
    docs = spark.createDataFrame([(i, f"t{i}", "x") for i in ids], "doc_id long, text string, guest string")
    order = sorted(ids, reverse=True)
    want = {i: f"t{n}" for i, n in zip(order, order[1:] + order[:1])}
    for ranges in (1, 2, 7, 300):
        got = fp.with_next(docs, ["text"], ranges).collect()
        assert {r.doc_id: r.next_text for r in got} == want and len(got) == 200
    alone = fp.with_next(docs.limit(1), ["text"]).first()
    assert alone.next_text == alone.text
    assert fp.with_next(docs.where("false"), ["text"]).count() == 0


def test_edited_counts_code_points(spark):
    rows = [("abcde", "XYZ", "abcXY"), ("🎉🎉🎉🎉", "é", "🎉🎉é"), ("a", "b", "a"), (None, "b", ""), ("abcd", None, "ab")]
    got = spark.createDataFrame(rows, "a string, b string, want string").select("want", fp.edited(F.col("a"), F.col("b")).alias("got"))
    assert all(r.want == r.got for r in got.collect())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = fp.with_fingerprints(docs.withColumn("copy", F.col("text")), ["text"]).collect()
    assert len(rows) == docs.count() == fp.with_next(docs, ["text"]).count()
    assert {r.text_print for r in rows if not (r.copy or "").strip()} == {0}
    assert len({(r.copy, r.text_print) for r in rows}) == len({r.copy for r in rows})
    assert fp.with_fingerprints(docs.where("false"), ["text"]).count() == 0


def test_votes_match_definition(spark):
    text = "The quick Brown fox, the lazy dog " * 3
    words = spark.createDataFrame([(w,) for w in {w.lower() for w in text.replace(",", "").split()}], "w string")
    hashes = [(r.h % 2**64, len(r.w)) for r in words.select("w", F.xxhash64("w").alias("h")).collect()]
    total = sum(n for _, n in hashes)
    want = sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes if h >> b & 1) > total)
    got = fp.with_fingerprints(spark.createDataFrame([(1, text)], "k int, text string"), ["text"]).first()
    assert got.text_print == signed(want)
