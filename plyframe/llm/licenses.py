"""Licence notices in documents: an exact set-similarity join of windows of words with notice templates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Phrases that name a licence outright.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Wording of common public notices, by label.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("all-rights-reserved", "All rights reserved"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and lower-case letters part words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text in order, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN), "")

#: Candidates are looked for in blocks of so many words, and the windows around each.
BLOCK = 256


@dataclass
class Templates:
    """Notices ready to join: ``tokens`` of each in order of how rare they are in the corpus.

    A notice is met by ``width`` words in a row, twice as many as it has itself.
    """

    vocabulary: list[str]
    notices: list[dict]


def templates(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8,
              text_col: str = "text") -> Templates:
    """Order the notices' words by the number of blocks of all ``docs`` that have them, rarest first.

    A text that holds at least ``containment`` of a notice's n distinct words, so at least
    ``need`` of them, must hold one of the notice's n - need + 1 rarest: its prefix. Only
    counts of the notices' own words reach the driver.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(notices)], "k int, text string")
    texts = {r.k: r.words for r in listed.select("k", words(F.col("text")).alias("words")).collect()}
    sets = {k: set(text) for k, text in texts.items()}
    known = sorted({w for s in sets.values() for w in s})
    around = 2 * max(map(len, texts.values()))
    counts = dict(docs.select(F.explode(blocks(F.col(text_col), around)).alias("block"))
                  .select(F.explode(F.array_intersect(_strings(known), F.col("block.words"))).alias("word"))
                  .groupBy("word").count().collect())
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    out = []
    for k, (label, _) in enumerate(notices):
        tokens = sorted(sets[k], key=order.index)
        need = max(1, -int(-containment * len(tokens) // 1))
        out.append({"label": label, "tokens": tokens, "need": need, "prefix": tokens[: len(tokens) - need + 1],
                    "width": 2 * len(texts[k])})
    return Templates(order, out)


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def blocks(text: Column, around: int) -> Column:
    """The words of a text in blocks of ``BLOCK``, each with ``around`` more words on both sides.

    Structs of ``words`` and ``own``, the place in ``words`` where the block itself starts.
    """
    def cut(tokens: Column) -> Column:
        def block(start: Column) -> Column:
            first = F.greatest(start - around, F.lit(0))
            return F.struct(F.slice(tokens, first + 1, start - first + BLOCK + around).alias("words"),
                            (start - first).alias("own"))
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0)), F.lit(BLOCK)), block)
    return F.transform(F.array(words(text)), cut)[0]


def notice_matches(text: Column, found: Templates) -> Column:
    """The notices that a text meets, wherever its lines end, as structs of ``label``, ``share`` and ``words``.

    A block of words keeps the notices' words it has, rarest first. A notice is a candidate
    if the block has enough such words, one of them from the notice's prefix, and enough
    words left on both sides from there on; then the overlap is counted in every window of
    the notice's width. A match goes only if a better one covers it with all of its words.
    """
    rows = F.array(*[F.struct(F.lit(n["label"]).alias("label"), _strings(n["tokens"]).alias("tokens"),
                              F.lit(n["need"]).alias("need"), _strings(n["prefix"]).alias("prefix"),
                              F.lit(n["width"]).alias("width"))
                     for n in found.notices])

    def reachable(notice: Column, block: Column) -> Column:
        def left(first: Column) -> Column:
            return F.least(F.size(notice["tokens"]) - F.array_position(notice["tokens"], first),
                           F.size(block) - F.array_position(block, first)) + 1
        return F.transform(F.slice(F.array_intersect(notice["prefix"], block), 1, 1), left)[0] >= notice["need"]

    def meets(notice: Column, block: Column) -> Column:
        return ((F.size(block) >= notice["need"]) & F.arrays_overlap(notice["prefix"], block) & reachable(notice, block)
                & (F.size(F.array_intersect(notice["tokens"], block)) >= notice["need"]))

    def windows(notice: Column, tokens: Column) -> Column:
        """Every window that starts with a word of the notice and has enough of them, up to the last new one.

        A window longer than the notice whose first word comes again is left to the one that starts later.
        """
        def of_hits(hits: Column) -> Column:
            def window(hit: Column, k: Column) -> Column:
                near = F.filter(F.slice(hits, k + 1, notice["width"]), lambda h: h["at"] < hit["at"] + notice["width"])

                def measured(near: Column) -> Column:
                    shared = F.array_distinct(near["word"])
                    last = F.array_position(near["word"], F.element_at(shared, -1)).cast("int")
                    end = near[last - 1]["at"]
                    again = F.array_contains(F.slice(near["word"], 2, last - 1), hit["word"])
                    return F.struct(notice["label"].alias("label"), (F.size(shared) / F.size(notice["tokens"])).alias("share"),
                                    F.size(shared).alias("words"), shared.alias("shared"), hit["at"].alias("start"),
                                    end.alias("end"), (again & (2 * (end - hit["at"] + 1) > notice["width"])).alias("loose"))
                return F.transform(F.array(near), measured)[0]
            return F.filter(F.transform(hits, window), lambda w: (w["words"] >= notice["need"]) & ~w["loose"])

        placed = F.transform(tokens, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
        return F.transform(F.array(F.filter(placed, lambda h: F.array_contains(notice["tokens"], h["word"]))), of_hits)[0]

    def covered(match: Column, other: Column) -> Column:
        better = (other["words"] > match["words"]) | (other["words"] == match["words"]) & (other["share"] > match["share"])
        return ((other["start"] <= match["start"]) & (match["end"] <= other["end"]) & better
                & (F.size(F.array_except(match["shared"], other["shared"])) == 0))

    def of_block(block: Column) -> Column:
        def best(met: Column) -> Column:
            own = F.filter(met, lambda m: (m["start"] >= block["own"]) & (m["start"] < block["own"] + BLOCK))
            return F.filter(own, lambda m: ~F.exists(met, lambda other: covered(m, other)))
        candidates = F.filter(rows, lambda n: meets(n, block["known"]))
        return F.transform(F.array(F.flatten(F.transform(candidates, lambda n: windows(n, block["words"])))), best)[0]

    some = F.transform(blocks(text, max(n["width"] for n in found.notices)), lambda b: F.struct(
        F.array_intersect(_strings(found.vocabulary), b["words"]).alias("known"), b["words"].alias("words"),
        b["own"].alias("own")))
    matches = F.flatten(F.transform(F.filter(some, lambda b: F.size(b["known"]) > 0), of_block))
    return F.array_distinct(F.transform(matches, lambda m: F.struct(m["label"], m["share"], m["words"])))


def phrase_places(text: Column) -> Column:
    """Every place where a phrase of ``PHRASES`` stands, as structs of ``label`` and ``at`` (words from 0)."""
    def found(tokens: Column) -> Column:
        def one(phrase: str, label: str) -> Column:
            parts = phrase.split()

            def here(at: Column) -> Column:
                same = [F.get(tokens, at + k) == part for k, part in enumerate(parts)]
                return F.coalesce(same[0] & same[1] & same[-1], F.lit(False))
            return F.transform(F.filter(F.sequence(F.lit(0), F.size(tokens)), here),
                               lambda at: F.struct(F.lit(label).alias("label"), at.cast("long").alias("at")))
        return F.concat(*[one(phrase, label) for phrase, label in PHRASES.items()])

    last_two = "|".join("(?:" + r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+".join(p.split()[-2:]) + ")" for p in PHRASES)
    none = F.array().cast("array<struct<label: string, at: bigint>>")
    return F.when(text.rlike("(?i)" + last_two), F.transform(F.array(words(text)), found)[0]).otherwise(none)


def with_licenses(docs: DataFrame, found: Templates, text_col: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, ``places`` of phrases and ``notices`` that it meets.

    Works on whole texts, row by row; a null text counts as empty and matches nothing. A
    column of ``docs`` called ``into`` is replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(into, F.struct(
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        phrase_places(text).alias("places"), notice_matches(text, found).alias("notices")))
