"""Byte-level BPE over a corpus: each distinct word is encoded once, wherever it occurs.

Texts are cut into pre-tokens. A block of texts keeps their positions as numbers into
the block's own word list; only those lists are exploded and shuffled by word, where
every distinct word is merged once. The ids join back to their blocks, and the texts
are put together by position. A word as frequent as a space is one row per block, not
one per occurrence.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.vocabulary import SPLIT_PATTERN, TextEncoder, as_bytes, encoding, ranks


#: So many distinct pieces of text are remembered at a time while cutting.
KNOWN_PIECES = 1 << 17


#: Text whose letters every version of Unicode agrees on.
SETTLED = re.compile("[\0-\u024f]*")


class _Numbers(dict):
    """Text after a space -> the numbers of its pre-tokens in ``words``, as bytes; each distinct text is cut once.

    What counts as a letter depends on the version of Unicode, and the encoder has its own.
    So text with characters beyond the Latin ones stays in one piece, which the encoder cuts.
    """

    def __init__(self):
        self.words: dict[str, int] = {}
        self.cut = regex.compile(SPLIT_PATTERN).findall

    def of(self, text: str) -> bytes:
        found = self.cut(text) if SETTLED.fullmatch(text) else [text]
        return as_bytes([self.words.setdefault(w, len(self.words)) for w in found])

    def __missing__(self, piece: str) -> bytes:
        out = self[piece] = self.of(" " + piece)
        return out


def _squeezed(values: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values)


def _numbers(squeezed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(squeezed.as_py()), "<u4")


def blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """``(block, words, sizes, docs, positions)``: about ``block_chars`` characters of whole texts a row.

    ``words`` is the text of all distinct pre-tokens of the block one after the other,
    ``sizes`` their lengths, ``positions`` a number into them for every pre-token of the
    block's texts in order; ``docs`` has the ids and pre-token counts of the texts. The
    first three are compressed, as they go through a shuffle.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        numbers, ids, places, chars = _Numbers(), [], [], 0

        def done(id_type: pa.DataType) -> pa.RecordBatch:
            owners = pa.StructArray.from_arrays(
                [pa.array(ids, id_type), pa.array([len(p) // 4 for p in places], pa.int64())], ["doc_id", "n"])
            squeezed = ["".join(numbers.words).encode(), as_bytes(map(len, numbers.words)), b"".join(places)]
            words, sizes, positions = [pa.array([_squeezed(x)], pa.binary()) for x in squeezed]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), words, sizes, pa.ListArray.from_arrays([0, len(ids)], owners), positions],
                names=["block", "words", "sizes", "docs", "positions"])

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                first, *rest = TextEncoder.cuts.split(text)
                places.append(numbers.of(first) + b"".join(map(numbers.__getitem__, rest)))
                ids.append(doc_id)
                chars += len(text)
                if len(numbers) > KNOWN_PIECES:
                    numbers.clear()
                if chars >= block_chars:
                    yield done(batch.column(0).type)
                    block += 1
                    numbers, ids, places, chars = _Numbers(), [], [], 0
        if ids:
            yield done(batch.column(0).type)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"block long, words binary, sizes binary, docs array<struct<doc_id: {kind}, n: long>>, positions binary")


def block_words(cut: DataFrame) -> DataFrame:
    """``(word, block, at)`` for every distinct pre-token of every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, sizes in zip(*map(batch.column, range(3))):
                text = zstandard.ZstdDecompressor().decompress(words.as_py()).decode()
                ends = np.cumsum(_numbers(sizes), dtype=np.int64).tolist()
                for at in range(0, len(ends), 50_000):
                    part = ends[at:at + 50_000]
                    starts = [ends[at - 1] if at else 0, *part[:-1]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([text[a:b] for a, b in zip(starts, part)], pa.string()),
                         pa.array([block.as_py()] * len(part), pa.int64()),
                         pa.array(np.arange(at, at + len(part), dtype=np.int32))], names=["word", "block", "at"])
    return cut.mapInArrow(run, "word string, block long, at int")


def merged_words(rows: DataFrame, ranks_path: str, held: int = 1_000_000) -> DataFrame:
    """``(block, at, sizes, ids)`` for rows ``(word, block, at)`` in order of the words.

    Each distinct word is merged once. What belongs to one block leaves the task as one
    compressed row for every ``held`` words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge, last, ids = encoding(ranks_path).encode_ordinary, None, b""
        found: dict[int, tuple[list, list]] = {}
        n = 0

        def done() -> pa.RecordBatch:
            columns = [[_squeezed(as_bytes(at)) for at, _ in found.values()],
                       [_squeezed(as_bytes([len(x) for x in parts])) for _, parts in found.values()],
                       [_squeezed(b"".join(parts)) for _, parts in found.values()]]
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), *[pa.array(c, pa.binary()) for c in columns]],
                                              names=["block", "at", "sizes", "ids"])

        for batch in batches:
            for word, block, at in zip(*(c.to_pylist() for c in batch.columns)):
                if word != last:
                    last, ids = word, as_bytes(merge(word))
                places, parts = found.setdefault(block, ([], []))
                places.append(at)
                parts.append(ids)
            n += batch.num_rows
            if n >= held:
                yield done()
                found, n = {}, 0
        if found:
            yield done()
    return rows.select("word", "block", "at").mapInArrow(run, "block long, at binary, sizes binary, ids binary")


class _WordIds:
    """Token ids of a block's words, side by side in one array."""

    def __init__(self, parts: list[pa.Scalar]):
        at, sizes, self.ids = (np.concatenate([np.zeros(0, "<u4"), *(_numbers(part[name]) for part in parts)])
                               for name in ("at", "sizes", "ids"))
        sizes = (sizes // 4).astype(np.int64)  # these were bytes
        self.starts, self.sizes = np.zeros((2, int(at.max(initial=0)) + 1), np.int64)
        self.starts[at], self.sizes[at] = sizes.cumsum() - sizes, sizes

    def of(self, words: np.ndarray, most: int = 1 << 18) -> bytes:
        """Ids of the words one after the other, as bytes; so many words are looked up at a time."""
        out = []
        for at in range(0, len(words), most):
            some = words[at:at + most]
            sizes = self.sizes[some]
            places = np.repeat(self.starts[some] - (sizes.cumsum() - sizes), sizes)
            places += np.arange(len(places))
            out.append(self.ids[places].tobytes())
        return b"".join(out)


def encode(docs: DataFrame, ranks_path: str, block_chars: int = 1 << 25) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``.

    ``ids`` is binary: little-endian unsigned 32-bit token ids of the whole text, as
    many as it has, without special tokens. Null texts count as empty and give no ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owners, places, found in zip(*map(batch.column, ("docs", "positions", "found"))):
                words = _WordIds(list(found) if found.is_valid else [])
                numbers, start, names, texts, size = _numbers(places), 0, [], [], 0
                for owner in owners.as_py():
                    names.append(owner["doc_id"])
                    texts.append(words.of(numbers[start:start + owner["n"]]))
                    start, size = start + owner["n"], size + len(texts[-1])
                    if size > 1 << 22:
                        yield _texts_batch(names, texts, owners.type.value_type[0].type)
                        names, texts, size = [], [], 0
                if names:
                    yield _texts_batch(names, texts, owners.type.value_type[0].type)

    # Both readers of the blocks take all their columns, so that Spark cuts and shuffles them once.
    cut = blocks(docs, block_chars).repartition("block")
    merged = merged_words(block_words(cut).repartition("word").sortWithinPartitions("word"), ranks_path)
    found = merged.groupBy("block").agg(F.collect_list(F.struct("at", "sizes", "ids")).alias("found"))
    return cut.join(found, "block", "left").mapInArrow(assemble, f"doc_id {kind}, ids binary")


def _texts_batch(names: list, texts: list[bytes], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(texts, pa.binary())], names=["doc_id", "ids"])


@lru_cache(maxsize=2)
def token_bytes(ranks_path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks(ranks_path).items()}


def decode(ids: Column, ranks_path: str) -> Column:
    """Bytes of a column of ids, joined to the token-byte table.

    That table has one entry per token of the vocabulary whatever the corpus, so every
    worker holds it and the ids need no shuffle.
    """
    @F.arrow_udf("binary")
    def run(values: pa.Array) -> pa.Array:
        table = token_bytes(ranks_path)
        return pa.array((b"".join(map(table.__getitem__, _token_ids(v))) if v.is_valid else None for v in values), pa.binary())
    return run(ids)


def decimal_sha256(ids: Column) -> Column:
    """SHA-256 (hex) of the decimal ids joined by one space."""
    @F.arrow_udf("string")
    def run(values: pa.Array) -> pa.Array:
        return pa.array((hashlib.sha256(" ".join(map(str, _token_ids(v))).encode()).hexdigest() for v in values), pa.string())
    return run(ids)


def _token_ids(value: pa.Scalar) -> list[int]:
    return np.frombuffer(value.as_buffer(), "<u4").tolist()
