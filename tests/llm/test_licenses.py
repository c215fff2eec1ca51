"""Phrases and notices are found where a plain search finds them."""

import re

from plyframe.llm import licenses

from odd_rows import TEXTS, odd_documents


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_phrases_match_a_plain_search(spark):
    docs = odd_documents(spark)
    got = licenses.with_licenses(docs, licenses.templates(docs))
    assert got.count() == docs.count()
    for r in got.collect():
        tokens = words(r.text)
        want = sorted((label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(tokens))
                      if tokens[i:i + len(phrase.split())] == phrase.split())
        assert (r.licenses.n_words, sorted(tuple(p) for p in r.licenses.places)) == (len(tokens), want), r.text[:50]
    assert any(r.licenses.places for r in got.collect()) and len(TEXTS) > 5
    assert licenses.with_licenses(docs.where("false"), licenses.templates(docs.where("false"))).count() == 0


def test_notices_match_every_pair_above_the_containment(spark):
    lines = ["Permission is hereby granted, free of charge, to any person who gets a copy of this software", "all RIGHTS (are) reserved",
             "Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.", "rights reserved",
             "Redistribution and use in source and binary forms are permitted", "Permission is granted"]
    docs = spark.createDataFrame([(i, f"before\n{x}\nafter") for i, x in enumerate(lines)], "doc_id long, text string")
    found = licenses.templates(docs)
    got = {r.doc_id: {(n.label, round(n.share, 6)) for n in r.licenses.notices}
           for r in licenses.with_licenses(docs, found).collect()}
    for i, line in enumerate(lines):
        have = set(words(line))
        met = [(n["label"], have & set(n["tokens"]), len(n["tokens"])) for n in found.notices
               if len(have & set(n["tokens"])) >= 0.8 * len(n["tokens"])]
        assert got[i] == {(label, round(len(shared) / size, 6)) for label, shared, size in met if not any(
            shared <= other and (len(other), -n) > (len(shared), -size) for _, other, n in met)}, line
    assert {k: {label for label, _ in v} for k, v in got.items()} == {
        0: {"mit"}, 1: {"all-rights-reserved"}, 2: {"cc-by-nc"}, 3: {"gpl"}, 4: set(), 5: set(), 6: set()}


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.with_licenses(docs, licenses.templates(docs)).orderBy("doc_id").collect()
    return [{n.label for n in r.licenses.notices} for r in rows]


def test_every_notice_of_a_line_counts(spark):
    assert labels(spark, ["All rights reserved. Licensed under the Apache License, Version 2.0.", "Licensed under CC BY 4.0",
                          "Licensed under CC BY-SA 4.0"]) == [{"all-rights-reserved", "apache"}, {"cc-by"}, {"cc-by-sa"}]


def test_notices_run_across_lines_and_blocks(spark):
    bsd = (" * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
           "that the following conditions\n * are met:")
    far = "rights " + "word " * 20 + "all " + "word " * 20 + "reserved"
    both = "Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0"
    assert labels(spark, [bsd, far, both]) == [{"bsd"}, set(), {"cc-by", "cc-by-nc"}]
    edge = licenses.BLOCK
    texts = ["word " * before + "Licensed under\nCC BY-NC 4.0" + " word" * 300 for before in range(edge - 9, edge + 3)]
    assert labels(spark, texts) == [{"cc-by-nc"}] * len(texts)
