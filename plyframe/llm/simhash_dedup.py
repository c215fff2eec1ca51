"""SimHash near-duplicate groups, found by a generalised pigeonhole search.

Two fingerprints link when they differ in at most ``max_bits`` bits. The 64 bits are
dealt into parts so that correlated bits share a part, and every part gets its own
threshold. With thresholds t over m parts adding up to ``max_bits - m + 1``, any
linked pair is within t on at least one part, so it is enough to compare fingerprints
that meet there. Dynamic programming picks the thresholds, and the number of parts,
for the least estimated work on the corpus at hand.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.storage import stored
from plyframe.operators.components import connected_components


BITS = 64
#: Shuffling one probe row costs about as much as comparing this many pairs.
PROBE_COST = 60
#: Groups up to this size are compared by shifted arrays, larger ones by a search.
SMALL_GROUP = 64


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a whole text over its word shingles, repeats included.

    A-Z are lower-cased; words are runs without ASCII white space. A text with fewer
    words than a shingle is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed)
                           for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, fingerprint long")


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """Over all fingerprints: how many have both bit i and bit j set, as a 64 x 64 matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64))], names=["cell", "n"])
    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    out = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        out[cell] = n
    return out.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, n: int, m: int) -> list[list[int]]:
    """Deal the bits into ``m`` parts of near-equal size, each grown by its most correlated bit."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(m):
        size = len(left) // (m - k)
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(tie[np.ix_(part, left)].sum(0)))))
        parts.append(sorted(part))
    return parts


def search_plan(both: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds (parts that need no probing left out), of least estimated work."""
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    best: tuple[float, list] = (float("inf"), [])
    for m in range(1, max_bits + 2):
        parts = correlated_parts(both, n, m)
        plans = {0: (0.0, [])}
        for part in parts:
            within = np.array([1.0])  # probability of 0, 1, ... differing bits in this part
            for b in part:
                within = np.convolve(within, [1 - differ[b], differ[b]])
            step: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, max_bits - spent + 1):
                    work = 0.0
                    if t >= 0:
                        pairs = n * n / 2 * within[: t + 1].sum()
                        work = pairs + PROBE_COST * n * len(Flips(part, t))
                    key = spent + t + 1
                    if key <= max_bits + 1 and cost + work < step.get(key, (float("inf"),))[0]:
                        step[key] = (cost + work, [*chosen, (part, t)])
            plans = step
        if plans[max_bits + 1][0] < best[0]:
            best = plans[max_bits + 1]
    return [(part, t) for part, t in best[1] if t >= 0]


class Flips:
    """Masks of up to half the threshold (rounded up) of a part's bits, as a sized sequence.

    Two values within t of each other meet when both flip up to half of t bits.
    """

    def __init__(self, part: list[int], t: int):
        self.part, self.most = part, (t + 1) // 2

    def __len__(self) -> int:
        return sum(comb(len(self.part), k) for k in range(self.most + 1))

    def __iter__(self) -> Iterator[int]:
        for k in range(self.most + 1):
            for chosen in combinations(self.part, k):
                yield signed(sum(1 << b for b in chosen))


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _meeting_points(plan: list[tuple[list[int], int]]) -> Column:
    """For a fingerprint: every (part, value) at which it can meet a near one."""
    return F.explode(F.concat(*[_part_points(k, part, t) for k, (part, t) in enumerate(plan)]))


def _part_points(k: int, part: list[int], t: int) -> Column:
    own = F.col("fingerprint").bitwiseAND(F.lit(signed(sum(1 << b for b in part))))
    masks = F.array(*[F.lit(f).cast("long") for f in Flips(part, t)])
    if t == 1:  # of two values one bit apart, the one with the bit set comes to the other
        masks = F.filter(masks, lambda f: (f == 0) | (F.col("fingerprint").bitwiseAND(f) != 0))
    return F.transform(masks, lambda f: F.struct(F.lit(k).alias("part"), own.bitwiseXOR(f).alias("value")))


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``values``: fewer links than values.

    A breadth-first search compares each reached value with those not reached yet, so a
    dense group is done after a few comparisons per value.
    """
    out, left = [], values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = differing(left, at) <= max_bits
            if near.any():
                found = left[near]
                out.append((np.full(len(found), at), found))
                queue.extend(found)
                left = left[~near]
    return out


def group_links(group: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within each group; ``group`` is ascending, one number per value."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    rank = np.repeat(np.arange(len(starts)), sizes)
    small = sizes <= SMALL_GROUP
    links, count = [], np.zeros(len(starts), np.int64)
    for shift in range(1, int(sizes[small].max(initial=1))):
        a = np.flatnonzero((rank[shift:] == rank[:-shift]) & small[rank[shift:]])
        a = a[differing(values[a], values[a + shift]) <= max_bits]
        links.append((a, a + shift))
        count += np.bincount(rank[a], minlength=len(starts))
    dense = ~small | (count > sizes)
    lefts = [values[a[~dense[rank[a]]]] for a, _ in links]
    rights = [values[b[~dense[rank[b]]]] for _, b in links]
    for g in np.flatnonzero(dense):
        for a, b in spanning_links(np.unique(values[starts[g]:starts[g] + sizes[g]]), max_bits):
            lefts.append(a)
            rights.append(b)
    if not lefts:
        return values[:0], values[:0]
    return np.concatenate(lefts), np.concatenate(rights)


def fingerprint_links(prints: DataFrame, max_bits: int = 4, group_rows: int = 100_000) -> DataFrame:
    """``(a, b)`` links that join every pair of distinct fingerprints within ``max_bits``.

    Directly or through other links of the same meeting point, each such pair ends up
    connected; each link returned is verified. A meeting point with over ``group_rows``
    fingerprints is dealt into blocks, and every two blocks are compared in a task of
    their own, so no task holds more than twice ``group_rows`` values of one group.
    """
    n = prints.count()
    plan = search_plan(bit_statistics(prints), n, max_bits)
    points = prints.select("fingerprint", _meeting_points(plan).alias("at")).select("fingerprint", "at.*")
    crowded = (points.groupBy("part", "value").agg(F.count(F.lit(1)).alias("rows"))
               .where(F.col("rows") > group_rows)
               .select("part", "value", F.ceil(F.col("rows") / group_rows).alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    dealt = (points.join(crowded, ["part", "value"], "left")
             .select("fingerprint", "part", "value", F.explode(
                 F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                 .otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                                        lambda other: F.least(own, other) * F.col("blocks")
                                        + F.greatest(own, other)))).alias("pair"))
             .select("fingerprint", F.xxhash64("part", "value", "pair").alias("group")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            group = np.concatenate([group, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield _links_batch(*group_links(group[:whole], values[:whole], max_bits))
                group, values = group[whole:], values[whole:]
        if len(group):
            yield _links_batch(*group_links(group, values, max_bits))

    return (dealt.select("group", "fingerprint").repartition("group").sortWithinPartitions("group")
            .mapInArrow(run, "a long, b long").where("a != b").distinct())


def _links_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                          group_rows: int = 100_000) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits, itself included. Texts that are null or have no word share
    fingerprint 0 and link like any other. Equal texts meet in one fingerprint before
    any search, so copies never multiply. Rows repeat as often as in ``docs``; rows
    without a doc_id take part, and a group made only of them has a null component.
    """
    own = stored(fingerprints(docs, shingle_words))
    classes = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    grouped = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits, group_rows))
    labels = (classes.join(grouped.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
              .checkpoint())
    firsts = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = labels.join(firsts, "component").select("fingerprint", "component_id")
    return own.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def row_id() -> Column:
    """An id for rows whose ``doc_id`` may be missing or repeated, in order of doc_id with missing ones last.

    Only rows equal in doc_id and text share it.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"),
                    F.xxhash64(F.lit(1), "doc_id", "text").alias("key"),
                    F.xxhash64(F.lit(2), "doc_id", "text").alias("other_key"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` of each near-duplicate group, all columns kept.

    It is the one with the smallest doc_id; rows without one come last. Rows are told apart
    by two hashes of id and text, so neither missing nor repeated ids lose a group. Of rows
    equal in both one stays.
    """
    groups = near_duplicate_groups(docs.select(row_id().alias("doc_id"), "text"), shingle_words, max_bits)
    kept = groups.select("component_id").distinct().select("component_id.key", "component_id.other_key")
    keys = {"_key": row_id()["key"], "_other_key": row_id()["other_key"]}
    return (docs.withColumns(keys).join(kept.toDF(*keys), [*keys], "left_semi")
            .dropDuplicates([*keys]).drop(*keys))
