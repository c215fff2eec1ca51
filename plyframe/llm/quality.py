"""Document quality rules: text statistics and repetition measured on a suffix array."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.storage import free_name


SYMBOLS = b"#*$%&|<>"
WINDOW = 3  # words

FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64(), "n_covered_words": pa.int64(), "longest_repeat": pa.int64()}


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere.

    Builds the suffix array by prefix doubling and keeps the ranks of every doubling;
    these give the common prefix of neighbouring suffixes a power of two at a time.
    The longer of a suffix's two common prefixes is the deepest interval it lies in.
    """
    n = len(ids)
    levels, order, step = [], np.arange(n), 1
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
    while n:
        levels.append(rank)
        follow = np.full(n, 0, np.int64)
        follow[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (n + 1) + follow
        order = np.argsort(key)
        ordered = key[order]
        new = np.r_[False, ordered[1:] != ordered[:-1]].cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == n - 1:
            break
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        size = 1 << level
        inside = (a < n) & (b < n)
        same = np.zeros(len(a), bool)
        same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        # Equal ranks mean equal prefixes of this size, or equal ends of the text, which two suffixes never share.
        common[same] += size
        a[same] += size
        b[same] += size
    out = np.zeros(n, np.int64)
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """Number of positions in the union of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return int((edges.cumsum()[:n] > 0).sum())


def measure(text: str | None, min_repeat: int) -> tuple[int, ...]:
    """The values of ``FIELDS`` for one whole text; a null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    chars = len(text) - (len(raw) - sum(map(len, words)))
    lines, seen = [x for x in raw.split(b"\n") if x and not x.isspace()], set()
    seen.update(lines)
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    longest = longest_repeats(ids)
    window, long = np.flatnonzero(longest >= WINDOW), np.flatnonzero(longest >= min_repeat)
    return (n, chars, sum(map(raw.count, [SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))])), len(lines) - len(seen),
            covered(window, np.full(len(window), WINDOW), n), covered(long, longest[long], n),
            int(longest.max(initial=0)))


def measures(text: Column, min_repeat: int) -> Column:
    kind = pa.struct(list(FIELDS.items()))

    @F.arrow_udf(f"struct<{','.join(f'{k}: long' for k in FIELDS)}>")
    def run(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py(), min_repeat) for t in texts]
        columns = zip(*rows) if rows else [[] for _ in FIELDS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    return run(text)


def with_quality(docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5, min_repeat: int = 10,
                 max_covered_share: float = 0.3, max_repeat: int = 200, text_col: str = "text",
                 into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed`` and ``kept``.

    A word is a run without ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in 3-word windows found
    twice or more. ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated windows. A text that passes is kept unless
    repeats of at least ``min_repeat`` words cover more than ``max_covered_share`` of
    it, or a single one is longer than ``max_repeat`` words. Null texts count as empty
    and fail; rows never multiply or vanish here. A column of ``docs`` called ``into`` is
    replaced; all others stay.
    """
    measured = free_name(docs, "measured")
    q = F.col(measured)
    failed = (q["n_words"] < min_words) | (q["n_repeat_words"] > max_repeat_share * q["n_words"])
    repetitive = (q["n_covered_words"] > max_covered_share * q["n_words"]) | (q["longest_repeat"] > max_repeat)
    return (docs.withColumn(measured, measures(F.col(text_col), min_repeat))
            .withColumn(into, F.struct(*[q[k].alias(k) for k in FIELDS], failed.alias("base_failed"),
                                            (~failed & ~repetitive).alias("kept")))
            .drop(measured))
