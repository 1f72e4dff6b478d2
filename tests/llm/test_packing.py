"""Packed pieces rebuild every document's token ids and fill their sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from almanac.llm import queries
from almanac.llm.packing import HarmonicPacker, WordwiseEncoder, load_encoding, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    full = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    return f"{folder}/byte_bpe_50k.tiktoken", lambda text: full.encode(text, add_special_tokens=False).ids


def test_wordwise_ids_equal_those_of_the_whole_text(vocabulary):
    path, ids_of = vocabulary
    encode, rng = WordwiseEncoder(load_encoding(path), remembered=50), random.Random(3)
    parts = [" ", "  ", "\n", "\t", " \n ", " ", " ", "\x1c", "word", "Don't", "'s", "1234", "é", "_", "--", "!?", "漢字", "<|endoftext|>", "\U0001f600"]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert np.frombuffer(encode(text), "<u4").tolist() == ids_of(text), repr(text)


def test_special_token_has_its_id(vocabulary):
    encode = WordwiseEncoder(load_encoding(vocabulary[0]))
    assert np.frombuffer(encode("a<|endoftext|>b"), "<u4").tolist() == [64, 50256, 65]


def check_sequences(pieces, capacity):
    """Every sequence is gapless and needs no padding; returns the tokens in all."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece[-2]].append((piece[-1], piece[2]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity and at & (at - 1) == 0
    return sum(p[2] for p in pieces)


def test_packer_fills_sequences():
    packer, rng, rows = HarmonicPacker(64, 100), random.Random(4), []
    documents = [np.arange(rng.randint(1, 200), dtype="<u4") + doc for doc in range(200)]
    for doc, ids in enumerate(documents):
        rows += packer.add(doc, ids)
    rows += packer.rest()
    assert check_sequences(rows, 64) == sum(map(len, documents))
    for doc, ids in enumerate(documents):
        assert b"".join(r[3] for r in sorted(r for r in rows if r[0] == doc)) == ids.tobytes()
    with pytest.raises(ValueError, match="power of two"):
        HarmonicPacker(1000, 0)


def test_a_sequence_cuts_at_most_one_document():
    """Few short pieces: every full sequence brings one cut, the end of a task a few more."""
    packer, rng, rows = HarmonicPacker(1024, 0), random.Random(5), []
    documents = [np.zeros(rng.choice([3, 90, 400, 700, 2500]), dtype="<u4") for _ in range(3000)]
    for doc, ids in enumerate(documents):
        rows += packer.add(doc, ids)
    rows += packer.rest()
    assert len(rows) <= len(documents) + len({r[-2] for r in rows})
    equal = HarmonicPacker(1024, 0)
    assert all(r[2] == 256 for doc in range(40) for r in equal.add(doc, np.zeros(256, dtype="<u4")))


def test_documents_round_trip(spark, vocabulary):
    path, ids_of = vocabulary
    rng = random.Random(6)
    texts = ["long text " * 3000, None, "", "short", "short"]
    texts += [" ".join(rng.choice(["sun", "rain", "wind", "42"]) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = [tuple(r) for r in pack_documents(documents, path).collect()]
    assert check_sequences(rows, 1024) == sum(len(ids_of(t or "")) + 1 for t in texts)
    for doc, text in enumerate(texts):
        ids, at = np.array(ids_of(text or "") + [0], dtype="<u4"), 0
        for _, start, length, piece, size, _, _ in sorted(r for r in rows if r[0] == doc):
            assert (start, size) == (at, ids.size)
            assert piece == ids[start : start + length].tobytes()
            at += length
        assert at == ids.size
    assert pack_documents(documents.limit(0), path).count() == 0


def test_checksums_of_pieces(spark, vocabulary, tmp_path):
    spark.createDataFrame([(1, "sun and rain")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = np.array(vocabulary[1]("sun and rain") + [0], dtype="<u4")
    rows = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert {r.start: r.ids_crc32 for r in rows} == {r.start: zlib.crc32(ids[r.start :][: r.length].tobytes()) for r in rows}
