"""Byte-level BPE vocabularies from rank files, and fast encoding of whole texts.

A rank file has one ``base64(token bytes) rank`` per line. Executors read it by its
path, which every machine must have; the path usually lies below ``TOKENIZER_DIR``.
"""

import base64
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import tiktoken


#: How this vocabulary family cuts a text into pre-tokens before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(path),
                             special_tokens={})


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    A single space between two visible characters always starts a pre-token, so the
    text is cut there and every distinct piece is encoded once; at ``most`` remembered
    pieces the memory starts afresh.
    """

    cuts = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str, most: int = 1 << 16):
        self.encoding, self.most, self.known = encoding(path), most, _Pieces(encoding(path))

    def __call__(self, text: str) -> bytes:
        if len(self.known) > self.most:
            self.known.clear()
        first, *rest = self.cuts.split(text)
        return as_bytes(self.encoding.encode_ordinary(first)) + b"".join(map(self.known.__getitem__, rest))


class _Pieces(dict):
    """Text after a space -> the bytes of its ids, with that space."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, piece: str) -> bytes:
        out = self[piece] = as_bytes(self.encoding.encode_ordinary(" " + piece))
        return out


def as_bytes(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()
