"""Repair of chat transcripts into an optional system turn and then user-assistant pairs.

Every conversation is a lattice: its columns lie between the turns, its rows are the
states of the pattern ``(s?(ua)+)?``, and its arcs are edits with whole costs. The cheapest
way through comes from the auction algorithm for shortest paths: nodes have prices, a path
grows along an arc that its price pays for exactly, and where none does it raises the price
of its last node and shrinks. Columns are settled from the last to the first, so a path ends
as soon as it meets a settled one. The converged prices make exactly the arcs of cheapest
repairs tight, and following the first letter of these gives the first repair in order.

Spark finds the faults and brings each conversation's turns together in order; a task then
reads them as a stream and keeps a byte and four prices for a turn, never its text.
"""

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe.llm.storage import stored


SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"  # in alphabetical order, which breaks ties
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
UNFINISHED = 1  # added for a truncated turn that stays

# Pattern states: nothing yet, after the system turn, after a user, after an assistant.
STATES = range(4)
EXPECTED = ["user", "user", "assistant", "user"]  # the role that can be inserted or given in each state
AFTER = [2, 2, 3, 2]  # and the state that follows
COMPLETE = (0, 3)


def _kept(state: int, initial: str) -> int | None:
    """State after a turn that keeps its role, or None where the role can't stand."""
    if initial == "s" and state == 0:
        return 1
    return AFTER[state] if initial == EXPECTED[state][0] else None


@lru_cache(maxsize=None)
def arcs(initial: str, doomed: bool, unfinished: bool) -> tuple:
    """By state, the edits before or at a turn: ``(letter, cost, next column?, next state)`` by letter.

    ``initial`` is s, u, a or anything else for another role; a ``doomed`` turn has to go.
    """
    out = []
    for state in STATES:
        found = [(DELETE, COST[DELETE], True, state), (INSERT, COST[INSERT], False, AFTER[state])]
        if not doomed:
            extra = UNFINISHED if unfinished else 0
            if (after := _kept(state, initial)) is not None:
                found.append((KEEP, COST[KEEP] + extra, True, after))
            found.append((REROLE, COST[REROLE] + extra, True, AFTER[state]))
        out.append(tuple(found))
    return tuple(out)


#: After the last turn, missing ones can only be inserted; a complete pattern ends there at no cost.
ENDING = tuple(((INSERT, COST[INSERT], False, AFTER[s]),) + ((("", 0, True, s),) if s in COMPLETE else ()) for s in STATES)


@lru_cache(maxsize=1 << 16)
def auction(edits: tuple, ahead: tuple) -> tuple:
    """Prices of a column's four nodes, given those of the settled column ``ahead``.

    The price of a settled node is the cost from it to the end. Prices start at the least
    one ahead, which no arc undercuts. Only differences between prices matter, so a long
    conversation meets few different columns.
    """
    price = [min(ahead)] * len(STATES)
    settled = [False] * len(STATES)

    def value(arc):
        return arc[1] + (ahead if arc[2] else price)[arc[3]]

    for origin in STATES:
        path = [origin]
        while not settled[origin]:
            last = path[-1]
            best = min(edits[last], key=value)
            if price[last] < value(best):
                price[last] = value(best)
                if last != origin:
                    path.pop()  # contract: the node before it looks for a cheaper arc
            elif best[2] or settled[best[3]]:
                for node in path:
                    settled[node] = True
            else:
                path.append(best[3])
    return tuple(price)


def repair(kinds: bytes | bytearray, legend: list[tuple]) -> tuple[int, str]:
    """Least cost and the first edits in order for turns given as indexes into ``legend``.

    ``legend`` holds the arguments of ``arcs``. The edits are one letter each.
    """
    columns = [arcs(*kind) for kind in legend]
    prices = array("q", auction(ENDING, (0, 1, 1, 0)))
    for kind in reversed(kinds):
        ahead = prices[-4:]
        least = min(ahead)
        prices.extend(p + least for p in auction(columns[kind], tuple(p - least for p in ahead)))
    state, letters = 0, []
    for at in range(len(kinds), -1, -1):  # the column before the first turn was settled last
        edits = columns[kinds[len(kinds) - at]] if at else ENDING
        here, ahead = prices[4 * at:4 * at + 4], prices[4 * at - 4:4 * at] if at else (0,) * 4
        onward = False
        while not onward:
            letter, _, onward, state = next(
                arc for arc in edits[state] if here[state] == arc[1] + (ahead if arc[2] else here)[arc[3]])
            letters.append(letter)
    return prices[-4], "".join(letters)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns of (conv_id, turn, role, text) with a ``digest`` of the text and their first fault.

    ``fault`` is 'blank' (no visible character), 'duplicate' (role and text seen earlier in
    the conversation), 'truncated' (the last visible character ends no sentence) or null.
    Nulls in role and text count as empty. Only digests of the texts move.
    """
    text = F.coalesce("text", F.lit(""))
    seen = F.rtrim(text, F.lit(SPACE))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), (seen == "").alias("blank"),
                        F.right(seen, F.lit(1)).isin(".", "!", "?").alias("ended"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("ended"), "truncated"))
    return rows.withColumn("copy", copy).select("conv_id", "turn", "role", "digest", "copy", fault.alias("fault"))


ORDER = ["turn", "role", "digest"]  # nulls come first


def plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the turns with that first fault, ``illegal`` the
    neighbours whose roles can't follow each other. ``cost`` and ``audit`` are those of the
    repair: one letter for each edit, in order. Turns with equal numbers go by role and a
    hash of the text; those without one come first.
    """
    kind = turns.schema["conv_id"].dataType
    faults = ["blank", "duplicate", "truncated"]
    names = ["gaps", *faults, "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished():
            distance = last - first + 1 - numbers if numbers else 0
            cost, audit = repair(kinds, list(legend))
            return (current, distance, *(found[f] for f in faults), illegal, cost, audit)

        def as_batch(rows, conv_type):
            columns = list(zip(*rows)) or [()] * (len(names) + 2)
            types = [conv_type, *[pa.int64()] * len(names), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["conv_id", *names, "audit"])

        legend: dict[tuple, int] = {}
        started, current, conv_type = False, None, None
        for batch in batches:
            conv_type, done = batch.schema.field(0).type, []
            for conv, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv != current:
                    if started:
                        done.append(finished())
                    started, current, kinds, before = True, conv, bytearray(), None
                    found, illegal = dict.fromkeys(faults, 0), 0
                    first = last = None
                    numbers = 0
                if fault:
                    found[fault] += 1
                illegal += before is not None and before + initial not in LEGAL
                before = initial
                if turn is not None and turn != last:
                    first, last, numbers = (turn if first is None else first), turn, numbers + 1
                usual = initial if initial in ("s", "u", "a") else "other"
                kinds.append(legend.setdefault((usual, fault in ("blank", "duplicate"), fault == "truncated"), len(legend)))
            yield as_batch(done, conv_type)
        if started:
            yield as_batch([finished()], conv_type)

    rows = with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "copy")
    schema = f"conv_id {kind.simpleString()}, " + ", ".join(f"{n} long" for n in names) + ", audit string"
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.left("role", F.lit(1)).alias("initial"),
                       "fault").mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, planned: DataFrame) -> DataFrame:
    """The turns that each conversation has after its repair, as (conv_id, at, edit, role, text).

    ``planned`` comes from ``plans(turns)``. Rows of a conversation stand together and in
    order within a partition. Inserted turns have an empty text.
    """
    kind = turns.schema["conv_id"].dataType
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    heads = planned.where("audit != ''").select("conv_id", "audit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited(stop_at_turn: bool):
            """Take insertions, up to the edit of the next turn or to the end."""
            nonlocal at, state
            while at < len(audit):
                letter = audit[at]
                if letter != INSERT and stop_at_turn:
                    return
                out.append((conv, at, letter, EXPECTED[state], ""))
                at, state = at + 1, AFTER[state]

        conv, audit, at, state, conv_type = None, "", 0, 0, None
        for batch in batches:
            conv_type, out = batch.schema.field(0).type, []
            for next_conv, head, role, body in zip(*(c.to_pylist() for c in batch.columns)):
                if head is not None:  # a plan comes before the turns of its conversation
                    edited(False)
                    conv, audit, at, state = next_conv, head, 0, 0
                    continue
                edited(True)
                letter = audit[at]
                if letter != DELETE:
                    after = AFTER[state] if letter == REROLE else _kept(state, role[:1])
                    out.append((conv, at, letter, EXPECTED[state] if letter == REROLE else role, body))
                    state = after
                at += 1
            yield _turn_batch(out, conv_type)
        if conv_type is not None:
            out = []
            edited(False)
            yield _turn_batch(out, conv_type)

    together = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("audit"), *ORDER)
    return together.select("conv_id", "audit", "role", "text").mapInArrow(
        run, f"conv_id {kind.simpleString()}, at long, edit string, role string, text string")


def _turn_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    types = [conv_type, pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)],
                                      names=["conv_id", "at", "edit", "role", "text"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every transcript, its ``role:text`` entries joined by line feeds.

    Takes the result of ``repaired_turns`` as it is: a conversation's rows in order.
    """
    kind = repaired.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_batch(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], conv_type), pa.array([r[1] for r in rows], pa.string())],
                                              names=["conv_id", "sha256"])

        conv, digest, conv_type = None, None, None
        for batch in batches:
            conv_type, done = batch.schema.field(0).type, []
            for next_conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or next_conv != conv:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = next_conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield as_batch(done)
        if digest is not None:
            yield as_batch([(conv, digest.hexdigest())])

    return repaired.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind.simpleString()}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``plans`` of all conversations with ``repaired_sha256``, the digest of the repaired transcript."""
    planned = stored(plans(turns))
    digests = transcript_digests(repaired_turns(turns, planned))
    empty = hashlib.sha256().hexdigest()
    return (planned.join(digests.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select(*planned.columns, F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256")))
