"""Packing documents into training sequences of a fixed token capacity.

Documents are classed by how many of their length fit into a sequence.  Each class fills its
sequences with that number of whole documents, so every task fills its own sequences as it reads,
without a shuffle.  One more document is cut to fill what room is left, so there is no padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Marks in texts that have a token of their own, whatever surrounds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """A byte-level BPE from a file of base64 tokens and ranks."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


class WordwiseEncoder:
    """Token ids of a text as little-endian unsigned 32-bit numbers.

    A space before a letter or digit always begins a new word of the split pattern, so texts are
    encoded between such spaces and the ids of recent words are reused.  Special tokens hold no space,
    so none is cut apart.
    """

    def __init__(self, encoding: tiktoken.Encoding, remembered: int = 500_000) -> None:
        self.encode = partial(encoding.encode, allowed_special="all")
        self.split, self.remembered = re.compile(r"(?= \w)").split, remembered
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        known, out = self.known, []
        for word in self.split(text):
            ids = known.get(word)
            if ids is None:
                ids = np.array(self.encode(word), dtype="<u4").tobytes()
                if len(word) < 64:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> WordwiseEncoder:
    """One encoder for each Python worker, so that its tasks share the words it knows."""
    return WordwiseEncoder(load_encoding(ranks_path))


class HarmonicPacker:
    """Assigns documents to sequences by length: k of those between capacity / (k + 1) and capacity / k.

    The room that the k documents leave is filled with the beginning of the next document, so a
    sequence cuts at most one document and needs no padding.
    """

    def __init__(self, capacity: int, first_sequence: int) -> None:
        if capacity < 1 or capacity & (capacity - 1):
            raise ValueError("capacity must be a power of two")
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.open: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document in; gives the rows of each sequence that is now full."""
        start, size = 0, len(ids)
        while start < size:
            room = self.capacity - sum(len(piece[2]) for piece in self.open)
            if room == self.capacity and size - start <= room:
                count = self.capacity // (size - start)
                self.waiting[count].append((doc_id, start, ids[start:].copy(), size))
                if len(self.waiting[count]) < count:
                    return
                self.open, start = self.waiting.pop(count), size
            else:
                self.open.append((doc_id, start, ids[start : start + room].copy(), size))
                start += room
            if sum(len(piece[2]) for piece in self.open) == self.capacity:
                yield from self._seal(self.open)
                self.open = []

    def _seal(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, size in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), size, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def rest(self) -> Iterator[tuple]:
        """Rows of the documents left at the end.

        Taken from long to short they fill whole sequences; what remains at the very end forms
        sequences of falling powers of two, which need no padding either.
        """
        left = self.open + [piece for count in sorted(self.waiting) for piece in self.waiting[count]]
        total = sum(len(piece[2]) for piece in left)
        pieces: list[tuple] = []
        room = 0
        for doc_id, start, ids, size in left:
            while len(ids):
                room = room or min(self.capacity, 1 << total.bit_length() - 1)
                pieces.append((doc_id, start, ids[:room], size))
                taken = len(pieces[-1][2])
                start, ids, room, total = start + taken, ids[taken:], room - taken, total - taken
                if not room:
                    yield from self._seal(pieces)
                    pieces = []


def pack_documents(
    documents: DataFrame, ranks_path: str, capacity: int = 1024, end_of_document: int = 0
) -> DataFrame:
    """One row for each piece of each document, with its token ids, its sequence and its place there.

    ids holds the piece's ids as little-endian unsigned 32-bit numbers (``np.frombuffer(ids, "<u4")``).
    Every document's ids are followed by ``end_of_document``; a null or empty text has that id
    only.  Text that spells a special token gets that token's id.  Repeated rows and rows with a null
    doc_id are packed like any other.  Each task numbers its sequences from its partition's number
    times 2^40.  A task holds at most ``capacity`` tokens of each length class at a time, and there are
fewer than two classes for each unit of the capacity's square root.
    ``ranks_path`` must be readable on every executor.
    """
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks_path)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([end_of_document], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            taken = 0  # tokens since the last output, which bound its size
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for row in packer.add(doc_id, np.frombuffer(encode(text.as_py() or "") + end, dtype="<u4")):
                    rows.append(row)
                    taken += row[2]
                    if taken >= 1 << 22:
                        yield table(rows)
                        rows, taken = [], 0
            yield table(rows)
        yield table(list(packer.rest()))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
