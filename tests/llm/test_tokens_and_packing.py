"""Token counts and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pondreport.llm import packing, queries, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", "é", "ß", "中", "٣", "²", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "'s", "'ll", ".", ",", "…", "<|endoftext|>", "<|end", "the", "ing", "\r\n", "😀", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts(n, seed=1, sizes=(0, 1, 3, 10, 80)):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.choice(sizes))) for _ in range(n)]


def test_ids_equal_the_library_whole_and_in_chunks(library):
    encode = tokens.encoder(PATH)
    for text in texts(1500):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == ids
        assert np.frombuffer(b"".join(tokens.encode_in_chunks(encode, text, 12, 3)), "<u4").tolist() == ids


def test_counts(spark, library):
    rows = [(i, t, 0) for i, t in enumerate([*texts(200), "word " * 40_000, "x" * 5000, "the " * 1024])] + [(900, None, 0), (1, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    expected = []
    for i, t, _ in rows:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        expected.append((i, len((t or "").encode()), n, n > 1024))
    assert sorted(map(tuple, tokens.token_counts(docs, PATH, chunk=3000, overlap=4).collect())) == sorted(expected)
    assert tokens.token_counts(docs.limit(0), PATH).count() == 0


@pytest.mark.parametrize("batch_tokens", [500, 1 << 22])
def test_packing_round_trip(spark, library, batch_tokens):
    window = 64
    rows = list(enumerate([*texts(300), *["same text"] * 150, "word " * 5000, "", None]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs, PATH, window, 1, batch_tokens).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(by_doc) == {i for i, _ in rows}
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids == ids[at : at + p.length].tolist()
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == window or at < window and at & (at - 1) == 0


def test_packed_sequences_have_checksums(spark, library, scratch):
    rows = list(enumerate([*texts(60), "word " * 5000, "", None]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    ids = {i: np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for i, text in rows}
    pieces = queries.packed_sequences(spark, scratch).collect()
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())


def test_packing_keeps_most_rests_whole():
    rng = np.random.default_rng(2)
    packer = packing.Packer(2048, 0, 1 << 30)
    lengths = rng.integers(1, 2048, 20_000)
    pieces = [p for i, n in enumerate(lengths) for p in packer.add(i, bytes(4 * int(n)))] + list(packer.pack(last=True))
    assert len(pieces) < 1.2 * len(lengths)


def test_packing_nothing(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_digest_in_place_of_ids(spark):
    docs = spark.createDataFrame([(i, "some words é " * (i * 90), "extra") for i in range(30)] + [(7, None, "extra"), (None, "", None)], "doc_id long, text string, length string").coalesce(1)
    whole = packing.pack_documents(docs, PATH, 64).collect()
    digested = packing.pack_documents(docs, PATH, 64, digest=("sum", zlib.crc32))
    assert digested.columns == ["doc_id", "start", "length", "sum", "doc_tokens", "sequence_id", "offset"]
    assert [(*r[:3], zlib.crc32(struct.pack(f"<{len(r.ids)}i", *r.ids)), *r[4:]) for r in whole] == [tuple(r) for r in digested.collect()]
