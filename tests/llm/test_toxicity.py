"""Toxic texts, made up for the test from harmless invented insults, are told apart by clauses."""

import random

from pyspark.sql import functions as F

from plyframe.llm import toxicity as t

from odd_rows import odd_documents


def test_composed_transducer_reads_like_its_parts():
    rng = random.Random(2)
    parts = [t.insults, t.threats, t.targets, t.negations, t.reports]
    for _ in range(500):
        states, joint = [0] * len(parts), 0
        for kind in rng.choices(range(6), k=rng.randrange(1, 12)):
            rules = [part[s].get(kind, part[s][t.OTHER]) for part, s in zip(parts, states)]
            states = [r[0] for r in rules]
            factor = 1.0
            for r in rules:
                factor *= r[1]
            joint, joint_factor, share, own = t.GRAMMAR[joint][kind]
            assert abs(joint_factor - factor) < 1e-12
            assert (share, own) == (sum(r[2] for r in rules), sum(r[3] for r in rules))


def test_clauses_are_judged_as_a_whole():
    model = t.Model({"blorp$": 4.0, "snarf": 2.0})
    worth = {text: sum(t.clause_worths(text, model)[0]) for text in [
        "what a blorp", "you blorp", "not a blorp", "not at all what I would call one blorp", "she said what a blorp",
        "snarfing", "snarf", "blorps", "kill time", "I will hurt you", "you. hurt", "Blorp! blorp"]}
    assert worth == {"what a blorp": 4.0, "you blorp": 5.0, "not a blorp": 2.0, "not at all what I would call one blorp": 4.0,
                     "she said what a blorp": 3.5, "snarfing": 2.0, "snarf": 0.0, "blorps": 0.0, "kill time": 0.0,
                     "I will hurt you": 6.0, "you. hurt": 0.0, "Blorp! blorp": 8.0}


def test_long_texts_are_read_whole():
    model = t.Model({"blorp$": 4.0})
    worths, words = t.clause_worths("one two three. " * 200_000 + "x" * 3_000_000 + " you " + "a " * 1_000_000 + "blorp", model)
    assert worths == [5.0] and words == 600_000 + 1 + 1 + 1_000_000 + 1


def made_up(count, seed):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "tu", "ne", "ra", "so", "vi"]
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(rng.randrange(20, 400))]
        toxic = int(i % 5 == 0)
        for _ in range(1 + len(words) // 40 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["blorp", "snarf", "grunk" + rng.choice(syllables) + rng.choice(syllables)])
        yield i, " ".join(words) + ".", toxic


def test_held_out_accuracy(spark):
    labelled = spark.createDataFrame(list(made_up(600, 1)), "doc_id long, text string, toxic int")
    sample = t.sampled(labelled, per_label=100)
    assert 150 < sample.count() < 260
    assert abs(sample.agg(F.sum("weight")).first()[0] - 600) < 120
    model = t.train(labelled.join(sample.drop("toxic"), "doc_id"))
    assert {"blorp$", "snarf$"} <= set(model.worth) and any(term.startswith("grunk") for term in model.worth)
    fresh = spark.createDataFrame(list(made_up(300, 9)), "doc_id long, text string, toxic int")
    wrong = fresh.where((t.toxicity(F.col("text"), model) >= 0.5) != (F.col("toxic") == 1)).count()
    assert wrong <= 9


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic")).unionByName(docs.select("doc_id", F.lit(1).alias("toxic")))
    for known in (labels, labels.where("toxic is null"), labels.where("false")):
        model = t.train(docs.join(t.sampled(known), "doc_id"))
        assert model.worth == {}
    got = [r[0] for r in docs.select(t.toxicity(F.col("text"), model)).collect()]
    assert len(got) == docs.count() and all(0 <= score < 0.5 for score in got)
