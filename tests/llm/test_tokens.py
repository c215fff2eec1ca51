"""Encoding, packing and token files agree with the tokenizer libraries and round-trip."""

import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plyframe.llm import bpe, packing, token_counts, vocabulary

from odd_rows import TEXTS, odd_documents


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {t: tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS}


def test_pieces_encode_like_whole_texts(ids):
    encode = vocabulary.TextEncoder(vocabulary.default_ranks(), most=10)
    for text in TEXTS[1:]:
        assert list(array("I", encode(text))) == ids[text], text[:50]


@pytest.mark.parametrize("block_chars", [1, 30_000, 1 << 25])
def test_corpus_encoding_round_trips(spark, ids, block_chars):
    docs = odd_documents(spark)
    ranks = vocabulary.default_ranks()
    got = bpe.encode(docs, ranks, block_chars).withColumn("back", bpe.decode(F.col("ids"), ranks)).collect()
    want = [(r.doc_id, ids[r.text], (r.text or "").encode()) for r in docs.collect()]
    assert sorted((r.doc_id, list(array("I", bytes(r.ids))), bytes(r.back)) for r in got) == sorted(want)
    assert bpe.encode(docs.where("false"), ranks).count() == 0


@pytest.mark.parametrize("length", [7, 2048])
def test_packing_is_gapless(spark, ids, length):
    docs = odd_documents(spark).dropDuplicates(["doc_id"]).repartition(5)
    rows = packing.packed(docs, vocabulary.default_ranks(), length).collect()
    whole, full = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += array("I", bytes(r.ids))
        assert len(r.ids) == 4 * r.length
    assert whole == {r.doc_id: ids[r.text] + [1] for r in docs.collect()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full.setdefault(r.sequence_id, 0)
        full[r.sequence_id] += r.length
    sizes = [full[k] for k in sorted(full)]
    assert sorted(full) == list(range(len(full))) and set(sizes[:-1]) == {length} and 0 < sizes[-1] <= length
    assert packing.packed(docs.where("false"), vocabulary.default_ranks()).count() == 0


@pytest.mark.parametrize("block_tokens", [3, 1000])
def test_separators_are_found_across_blocks_and_files(spark, scratch_dir, block_tokens):
    # A document runs on from the first file to the second, one is empty, the last is not closed.
    files = [[5, 6, 7, 2, 2, 8, 9, 10, 11], [12, 13, 2, 514, 2], [1, 1]]
    for k, ids in enumerate(files):
        with open(os.path.join(scratch_dir, f"part-{k}.bin"), "wb") as out:
            out.write(array("H", ids).tobytes())
    rows = token_counts.document_tokens(spark, scratch_dir, 2, 2, block_tokens).orderBy("document").collect()
    assert [(r.document, r.tokens, r.position) for r in rows] == [(0, 3, 3), (1, 0, 4), (2, 6, 2), (3, 1, 4), (4, 2, None)]


@pytest.mark.parametrize("width, block_tokens", [(2, 7), (4, 64), (2, 1 << 20)])
def test_token_counts_match_a_plain_scan(spark, scratch_dir, width, block_tokens):
    chance = random.Random(width * block_tokens)
    stream, files = [], [chance.randrange(1, 300) for _ in range(12)]
    for k, size in enumerate(files):  # some files hold no separator at all, one nothing else
        rare = 2 if k == 5 else chance.choice([3, 30, 10_000])
        ids = [2 if k == 5 or chance.randrange(rare) == 0 else chance.randrange(3, 60_000) for _ in range(size)]
        stream += [(f"part-{k:02}.bin", at, i) for at, i in enumerate(ids)]
        with open(os.path.join(scratch_dir, f"part-{k:02}.bin"), "wb") as out:
            out.write(b"".join(i.to_bytes(width, "little") for i in ids))
    want, tokens = [], 0
    for file, at, i in stream:
        if i == 2:
            want.append((len(want), tokens, file, at))
        tokens = 0 if i == 2 else tokens + 1
    if tokens:
        want.append((len(want), tokens, None, None))
    rows = token_counts.document_tokens(spark, scratch_dir, 2, width, block_tokens).orderBy("document").collect()
    assert [(r.document, r.tokens, r.file and os.path.basename(r.file), r.position) for r in rows] == want
