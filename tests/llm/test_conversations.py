"""Conversation repair against a brute-force search over all edits, on transcripts made up for the test."""

import hashlib
import heapq
import random
import re

from plyframe.llm import conversations as c


PATTERN = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id string, turn int, role string, text string, cost string, audit string"


def ordered(rows):
    def key(r):
        return (r[1] is not None, r[1] or 0, r[2] or "", hashlib.sha256((r[3] or "").encode()).digest())
    return sorted(rows, key=key)


def faults(rows):
    seen, out = set(), []
    for _, _, role, text in rows:
        role, text = role or "", text or ""
        visible = text.rstrip(c.SPACE)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen
                   else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows, found):
    """Cheapest edits by Dijkstra over whole edit sequences; the heap's order breaks ties by letters."""
    queue = [(0, "", 0, ())]
    done = set()
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        initials = "".join(r[:1] if r[:1] in ("s", "u", "a") else "x" for r, _ in kept)
        if at == len(rows) and PATTERN.fullmatch(initials):
            return cost, audit, kept
        state = (at, initials[-1:], "s" in initials)
        if state in done or not re.fullmatch(r"(s?(ua)*u?)?", initials):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            role, text = rows[at][2] or "", rows[at][3] or ""
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, kept))
            if found[at] in (None, "truncated"):
                more = int(found[at] == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, (*kept, (new, text))))


def expected(rows):
    rows = ordered(rows)
    found = faults(rows)
    turns = [r[1] for r in rows if r[1] is not None]
    initials = [(r[2] or "")[:1] for r in rows]
    cost, audit, kept = cheapest(rows, found)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def made_up_rows(count):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "and then", "", " \n", None, "Why?  ", "é漢🎉.", "Yes."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return [(f"c{i:03}", rng.choice([t, t, t + 1, None]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"Text {i} {t}.")
            for i in range(count) for t in range(rng.randrange(1, 8))]


def test_matches_a_brute_force_search(spark):
    rows = made_up_rows(250)
    turns = spark.createDataFrame([(*r, "theirs", "theirs") for r in rows], SCHEMA).repartition(7)
    got = {r.conv_id: tuple(r)[1:] for r in c.repair_report(turns).collect()}
    by_conv = {}
    for r in rows:
        by_conv.setdefault(r[0], []).append(r)
    assert set(got) == set(by_conv)
    for conv, own in by_conv.items():
        assert got[conv] == expected(own), own


def test_long_conversation_and_no_rows(spark):
    rows = [("long", t, "user" if t % 3 else "assistant", f"Turn {t}.", None, None) for t in range(30_000)]
    row = c.repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    n = {letter: row.audit.count(letter) for letter in "DIKR"}
    # Turns go a, u, u, a, u, u, ...: a missing user first, then one assistant in every other gap.
    assert row.cost == 2 * (n["R"] + n["I"]) + 3 * n["D"] == 20_002
    assert n["D"] + n["K"] + n["R"] == 30_000 and (row.gaps, row.blank, row.duplicate) == (0, 0, 0)
    assert c.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
