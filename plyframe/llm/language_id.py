"""Language identification with a blended-spectrum string kernel.

Two texts are as alike as the sets of their character n-grams (one to four letters
long): shared n-grams over the geometric mean of the set sizes. Kernel ridge
regression, one language against the rest, works on a Nyström approximation of that
kernel. As the kernel is linear in the n-gram sets, the fitted model folds into one
weight per n-gram and language, and texts are scored by matrix products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SIZE = 1 << 16  # n-grams are hashed to this many slots
LONGEST = 4
BATCH = 64  # texts in one matrix product
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # SIZE x languages


@lru_cache(maxsize=1)
def folded() -> np.ndarray:
    """Code point -> its lower-case letter, or a space for anything but letters."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(len(table)):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0])
    return table


def gram_set(text: str | None) -> np.ndarray | None:
    """Which n-gram slots the whole text fills; None for a text without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    letters = folded()[points]
    found = np.zeros(SIZE, bool)
    some = False
    for at in range(0, len(letters), 1 << 20):  # pieces overlap, so no n-gram is lost
        piece = letters[max(at - LONGEST, 0): at + (1 << 20)]
        some = some or bool((piece != 32).any())
        key = np.zeros(len(piece), np.uint32)
        for n in range(LONGEST):
            key = key[: len(piece) - n] * np.uint32(0x01000193) + piece[n:] + np.uint32(n + 1)
            mixed = key * np.uint32(0x9E3779B1)
            found[mixed >> np.uint32(16)] = True
    return found if some else None


def sampled(docs: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """About ``per_language`` labelled rows of each language, chosen by a hash of the id."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = {lang: min(1.0, per_language / n) for lang, n in labelled.groupBy(lang_col).count().collect()}
    if not share:
        return labelled.where(F.lit(False))
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    shares = F.create_map(*[F.lit(x) for pair in sorted(share.items()) for x in pair])
    return labelled.where(chance < shares[F.col(lang_col)])


def train(docs: DataFrame, per_language: int = 400, landmarks: int = 256, ridge: float = 1e-2,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit on a sample of ``docs`` of about ``per_language`` texts a language.

    Executors turn whole texts into n-gram sets; only these, 8 KB each, reach the
    driver. ``landmarks`` of them span the approximated kernel. Without labelled texts
    the model knows no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(t.as_py()) for t in batch.column(1)]
            packed = [None if s is None else np.packbits(s).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["lang", "grams"])

    chosen = sampled(docs, per_language, id_col, text_col, lang_col).select(F.col(lang_col).alias("lang"), text_col)
    rows = sorted((r.lang, bytes(r.grams)) for r in chosen.mapInArrow(run, "lang string, grams binary").collect()
                  if r.grams is not None)
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return Model([], np.zeros((SIZE, 0), np.float32))
    packed = np.frombuffer(b"".join(g for _, g in rows), np.uint8).reshape(len(rows), -1)
    picked = _unit_sets(packed[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)])
    alike = np.concatenate([_unit_sets(packed[at:at + BATCH]) @ picked.T for at in range(0, len(rows), BATCH)])
    values, vectors = np.linalg.eigh((picked @ picked.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    root = vectors[:, used] / np.sqrt(values[used])
    features = alike @ root
    target = np.where(np.array([lang for lang, _ in rows])[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * len(rows) / len(languages) * np.eye(features.shape[1]),
                             features.T @ target)
    return Model(languages, (picked.T @ (root @ solved)).astype(np.float32))


def _unit_sets(packed: np.ndarray) -> np.ndarray:
    """Packed n-gram sets as rows of length one."""
    sets = np.unpackbits(packed, axis=1).astype(np.float32)
    sets /= np.sqrt(sets.sum(1, keepdims=True))
    return sets


def language(text: Column, model: Model) -> Column:
    """``struct(lang, score)`` of each whole text.

    ``score`` turns the regression value of the best language (about 1 for a member, -1
    for the rest) into 0 to 1. A text that is null or has no letter is ``und`` with
    score 0, as is every text if the model knows no language. Ties go to the language
    first in order of name.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), BATCH):
            sets = [gram_set(t.as_py()) if model.languages else None for t in texts[at:at + BATCH]]
            rows = [s for s in sets if s is not None]
            if rows:
                stack = np.stack(rows).astype(np.float32)
                values = (stack @ model.weights) / np.sqrt(stack.sum(1, keepdims=True))
                best = iter(zip(values.argmax(1).tolist(), values.max(1).tolist()))
            for s in sets:
                if s is None:
                    out.append((UNKNOWN, 0.0))
                else:
                    k, value = next(best)
                    out.append((model.languages[k], min(1.0, max(0.0, (1 + value) / 2))))
        return pa.array([{"lang": a, "score": b} for a, b in out], kind)

    return run(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
