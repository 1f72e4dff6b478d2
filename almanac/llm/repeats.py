"""Removal of long byte strings that occur more than once in a corpus.

Substrings are sorted into buckets of equal prefixes, as in suffix-array construction by bucket
refinement.  A bucket's identifier at twice the depth is the pair of identifiers at a position and
at the offset behind it, so each refinement reuses the last one.  Only buckets with company are
refined further: first those of selected short prefixes, then stretches of positions at full depth.
Where stretches with a common prefix differ, groups of neighbouring positions are compared by the
string that all of them contain, and single positions only where that string occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.hashing import BYTE_IDS, double, pair
from almanac.llm.storage import stored


def bucket_ids(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Bucket identifiers of all positions at each of the given depths.

    Each doubling reuses the last; two overlapping strings of the nearest power of two make up any
    other depth.
    """
    ids, depth, found = BYTE_IDS[data], 1, {}
    while True:
        for length in lengths:
            if depth <= length < 2 * depth:
                found[length] = ids if length == depth else pair(ids[: data.size - length + 1], ids[length - depth :])
        if len(found) == len(set(lengths)):
            return [found[length] for length in lengths]
        ids = double(ids, depth)
        depth *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, from running minima within blocks."""
    blocks = -(-values.size // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: values.size] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = values.size - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


class Stretches:
    """Runs of positions whose strings of ``length`` bytes share one selected short prefix.

    The selected prefix of a position is the one with the least identifier within its string, so it
    depends on the string alone: equal strings select equal prefixes at equal distances.
    """

    def __init__(self, text: bytes, length: int, prefix: int) -> None:
        data = np.frombuffer(text, dtype=np.uint8)
        short, self.full = bucket_ids(data, prefix, length)
        order = (short & np.uint64(0xFFFFFFFF00000000)) | np.arange(short.size, dtype=np.uint64)
        chosen = (sliding_min(order, length - prefix + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        self.last = np.append(self.first[1:], chosen.size) - 1
        at = chosen[self.first]
        self.prefix, self.ahead = short[at], at - self.first
        span = (self.ahead.astype(np.uint64) << np.uint64(32)) | (at - self.last).astype(np.uint64)
        self.whole = pair(pair(self.full[self.first], self.full[self.last]), span)


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text")
    )


def _all_stretches(texts: DataFrame, length: int, prefix: int) -> DataFrame:
    names = ["doc", "first", "last", "ahead", "prefix", "whole"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in names]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = Stretches(text.as_py(), length, prefix)
                columns = (np.full(found.first.size, doc), found.first, found.last, found.ahead, found.prefix.view(np.int64), found.whole.view(np.int64))
                for part, column in zip(parts, columns, strict=True):
                    part.append(column)
            kinds = [pa.int64()] + [pa.int32()] * 3 + [pa.int64()] * 2
            yield pa.record_batch([pa.array(np.concatenate(p)).cast(k) for p, k in zip(parts, kinds, strict=True)], names)

    schema = "doc long, first int, last int, ahead int, prefix long, whole long"
    return texts.where(F.length("text") >= length).select("doc", "text").mapInArrow(cut, schema)


def _groups(texts: DataFrame, stretches: DataFrame, length: int, group: int) -> DataFrame:
    """Neighbouring positions of the given stretches, up to ``group`` in a row.

    Groups are counted from the selected prefix, so positions with equal strings fall into groups
    with an equal core: the string that all strings of a full group contain.  left and right are
    the bytes that the group's strings have before and after the core.
    """
    wanted = stretches.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "ahead", "lone")).alias("runs"))
    size, names = length - group + 1, ["doc", "first", "last", "lone", "core", "left", "right"]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(batch.column(i) for i in range(3)), strict=True):
                text = text.as_py()
                (inner,) = bucket_ids(np.frombuffer(text, dtype=np.uint8), size)
                begin, end, ahead, lone = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                at = begin.astype(np.int64) + ahead  # of the selected prefix
                least, most = (at - end) // group, (at - begin) // group
                run = np.repeat(np.arange(at.size), most - least + 1)
                number = np.arange(run.size) - np.repeat(np.cumsum(most - least + 1) - most - 1, most - least + 1)
                core = at[run] - number * group
                first, last = np.maximum(core - group + 1, begin[run]), np.minimum(core, end[run])
                spans = [x.tolist() for x in (first, core, core + size, last + length)]
                left = [text[i:j] for i, j in zip(spans[0], spans[1], strict=True)]
                right = [text[i:j] for i, j in zip(spans[2], spans[3], strict=True)]
                ids = pair(inner[core], number.astype(np.uint64)).view(np.int64)
                columns = [np.full(run.size, doc.as_py()), first.astype(np.int32), last.astype(np.int32), lone[run], ids]
                yield pa.record_batch([*map(pa.array, columns), pa.array(left, pa.binary()), pa.array(right, pa.binary())], names)

    schema = "doc long, first int, last int, lone boolean, core long, left binary, right binary"
    found = texts.select("doc", "text").join(wanted, "doc").mapInArrow(spell, schema)
    return found.withColumn("whole", F.xxhash64("core", "left", "right"))


def _refine(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Sort out ranges of positions that share a bucket ``key`` with others.

    Returns the ranges (doc, first, last) that occur again as a whole, and one of each kind of
    range in the buckets that hold several kinds, for closer comparison.  Those with lone set are
    the only one of their kind; the others are compared for the sake of these.

    Buckets and kinds are written down before the ranges join them: a join that shares its shuffle
    with the count before it could not split a bucket that very many documents fall into.
    """
    shared = stored(
        rows.groupBy(key).agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("mixed"))
        .where("n > 1").select(key, "mixed"), "buckets"
    )
    close = stored(rows.join(shared, key), "ranges")
    kinds = stored(close.groupBy("whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first")).alias("one")), "kinds")
    sorted_out = close.join(kinds, "whole")
    same = sorted_out.where("lone AND copies > 1").select("doc", "first", "last")
    others = sorted_out.where("mixed AND one.doc = doc AND one.first = first")
    return same, others.withColumn("lone", F.expr("lone AND copies = 1")).drop("whole", "mixed", "copies", "one")


def repeated_positions(texts: DataFrame, length: int, prefix: int, group: int = 32) -> DataFrame:
    """Ranges (doc, first, last) of positions whose next ``length`` bytes also start elsewhere.

    ``texts`` has doc and text (binary).  Buckets are 64-bit identifiers of their strings.
    """
    group = min(group, length - prefix + 1)
    stretches = stored(_all_stretches(texts, length, prefix), "stretches").withColumn("lone", F.lit(True))
    same, others = _refine(stretches, "prefix")
    same_groups, others = _refine(stored(_groups(texts, others, length, group), "groups"), "core")
    width = F.expr(f"i + {group - 1} - length(left)")  # of the part of right in the string at first + i
    singles = others.withColumn("i", F.explode(F.expr("sequence(0, last - first)"))).select(
        "doc", (F.col("first") + F.col("i")).alias("first"), "lone",
        F.xxhash64("core", F.expr("substring(left, i + 1)"), F.substring("right", F.lit(1), width)).alias("bucket"),
    )
    again = singles.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    found = singles.where("lone").join(again, "bucket", "left_semi").select("doc", "first", F.col("first").alias("last"))
    return same.unionByName(same_groups).unionByName(found)


def cut_out(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the maximal runs (start, end) removed, if the given starts repeat."""
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + length, -1)
    gone = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), list(zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True))


def remove_repeats(documents: DataFrame, length: int = 400, prefix: int = 64) -> DataFrame:
    """Each document without the strings of ``length`` bytes that occur again.

    Returns doc_id, n_bytes (of the whole text), kept and removed for each row.  kept is binary, as a
    cut may part the bytes of a character; removed lists the byte ranges taken out, ends exclusive.
    A byte goes when any repeated string covers it, in the same document or another.  A null text
    counts as empty; repeated rows repeat each other's text.  ``prefix`` is a power of two below
    ``length``.
    """
    texts = _texts(documents)
    found = repeated_positions(texts, length, prefix).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    runs = stored(found, "repeated")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                left, gone = text.as_py(), []
                sizes.append(len(left))
                if found.is_valid:
                    first, last = (found.values.field(i).to_numpy() for i in range(2))
                    left, gone = cut_out(left, first, last, length)
                kept.append(left)
                removed.append(gone)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, spans)]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "kept", "removed"])

    joined = texts.join(runs, "doc", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
