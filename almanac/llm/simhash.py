"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found through their embedding as bit counts per segment.
The Manhattan distance of two embeddings is never more than the number of differing bits, so a
range join on the grid of embeddings misses no pair; what it finds is verified on the full codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.hashing import word_spans

_FIRST = np.uint64(0x5555555555555555)


def fingerprint(text: bytes | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is set when over half
    of the shingles' XXH64 values have it.  Fewer words than a shingle form one shingle; a null
    text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    data, (starts, ends) = b" ".join(words), word_spans(words)
    last = min(words_per_shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[i:j], seed) for i, j in spans), np.uint64, len(words) - last)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, hashes.size, 1 << 14):
        rows = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > hashes.size, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """doc_id, code (the fingerprint) and text_id (a hash of the exact text) of each document."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(x.as_py(), words_per_shingle) for x in batch.column(1)]
            columns = [batch.column(0), pa.array(codes, pa.int64()), batch.column(2)]
            yield pa.record_batch(columns, ["doc_id", "code", "text_id"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.xxhash64("text"))
    return texts.mapInArrow(code, "doc_id long, code long, text_id long")


def _signed(x: int) -> Column:
    return F.lit(x - (1 << 64) if x >> 63 else x).cast("long")


def segment_counts(codes: np.ndarray) -> np.ndarray:
    """Set bits of each 2-bit segment (0, 1 or 2), in the place of the segment."""
    odd, even = codes & _FIRST, (codes >> np.uint64(1)) & _FIRST
    return (odd ^ even) | ((odd & even) << np.uint64(1))


def grid_points(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The embedding of each code and all grid points at Manhattan distance 1, with their codes."""
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    points = segment_counts(codes[:, None] ^ flips)
    wanted = np.ones(points.shape, dtype=bool)
    wanted[:, 2::2] = points[:, 2::2] != points[:, 1::2]  # both bits of a segment may lead to one point
    return np.repeat(codes, wanted.sum(axis=1)), points[wanted]


def _on_grid(codes: DataFrame) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = grid_points(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.record_batch([pa.array(x.view(np.int64)) for x in pairs], ["code", "cell"])

    return codes.select("code").mapInArrow(place, "code long, cell long")


def near_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all codes differing in at most ``max_bits`` (0, 1 or 2) bits.

    ``codes`` has distinct values in column code.  Two embeddings at distance 2 or less have a
    grid point at distance 1 or less from both, so a code without company on its points is alone.
    The others meet at the codes one bit away: two codes differ in at most two bits exactly when
    they share such a midpoint.  At most 65 codes surround a midpoint and each gets one link, so
    dense groups cost no more than sparse ones, and no connection is lost.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    grid = _on_grid(codes)
    shared = grid.groupBy("cell").agg(F.min("code").alias("lo"), F.max("code").alias("hi")).where("lo < hi")
    close = grid.join(shared.select("cell"), "cell", "left_semi").select("code").distinct()
    flips = [F.col("code")] + [F.col("code").bitwiseXOR(_signed(1 << i)) for i in range(64)]
    met = (
        close.select("code", F.explode(F.array(*flips)).alias("midpoint"))
        .groupBy("midpoint").agg(F.collect_set("code").alias("codes")).where(F.size("codes") > 1)
    )
    if max_bits == 1:  # the midpoint itself must be one of the codes
        met = met.where(F.array_contains("codes", F.col("midpoint"))).withColumn("hub", F.col("midpoint"))
    else:
        met = met.withColumn("hub", F.array_min("codes"))
    links = met.select(F.col("hub").alias("a"), F.explode("codes").alias("b")).where("a <> b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def _grouped(documents: DataFrame, words_per_shingle: int, max_bits: int) -> DataFrame:
    """doc_id, code, text_id, root (a code that names the group) and component_id of each row."""
    coded = fingerprints(documents, words_per_shingle).checkpoint()
    groups = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    if max_bits:
        roots = connected_components(near_links(groups.select("code"), max_bits))
        rooted = groups.join(roots, groups.code == roots.node, "left").select(
            "code", "first_id", F.coalesce("root", "code").alias("root")
        )
        lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = rooted.join(lowest, "root").select("code", "root", "component_id")
    else:
        groups = groups.select("code", F.col("code").alias("root"), F.col("first_id").alias("component_id"))
    return coded.join(groups, "code")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, code and component_id of each document row.

    component_id is the smallest doc_id reachable through fingerprints that differ in at most
    ``max_bits`` bits.  Rows with a null doc_id take part; their group's id is null only when no
    member has one.  Repeated rows each get their row.
    """
    return _grouped(documents, words_per_shingle, max_bits).select("doc_id", "code", "component_id")


def keep_one_per_group(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest doc_id stays.

    Different texts with one doc_id are told apart; of equal rows one stays.  Rows without a doc_id
    are kept as they are.
    """
    grouped = _grouped(documents.where("doc_id IS NOT NULL"), words_per_shingle, max_bits)
    kept = grouped.groupBy("root").agg(F.min(F.struct("doc_id", F.col("text_id").alias("_text_id"))).alias("row"))
    key = ["doc_id", "_text_id"]
    stay = documents.withColumn("_text_id", F.xxhash64("text")).join(kept.select("row.*"), key, "left_semi")
    stay = stay.dropDuplicates(key).select(documents.columns)
    return stay.unionByName(documents.where("doc_id IS NULL"))
