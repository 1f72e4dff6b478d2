"""Benchmark items inside documents, by MinHash containment over documents partitioned by size.

A short item shares few shingles with a long document, however completely it is contained, so
sketches of one fixed size would miss it.  Here documents fall into size classes, and the number of
MinHash bins grows with the class: a contained shingle is kept equally likely in every class.

A contained item lacks few of its shingles, so it must share some of its rarest ones.  Only these
are searched: a shingle that very many documents have brings no pairs by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.hashing import SpanHasher, word_spans

BINS_PER_SHINGLE = 4
FILTER_BITS = 24
#: Shingles that a contained item shares at least among those searched, if it has as many.
SURELY_SHARED = 16
_words = re.compile(r"\w+").findall
_hasher = SpanHasher()


def shingles(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Distinct identifiers of the lower-cased word shingles; a shorter text is one shingle."""
    words = [w.encode("utf-8", "surrogatepass") for w in _words((text or "").lower())]
    if not words:
        return np.zeros(0, dtype=np.uint64)
    starts, ends = word_spans(words)
    last = min(words_per_shingle, len(words)) - 1
    return np.unique(_hasher(b" ".join(words), starts[: len(words) - last], ends[last:]))


def sketched(ids: np.ndarray) -> np.ndarray:
    """Which of a document's shingles are the minimum of their MinHash bin.

    A document's class is its number of shingles rounded up to a power of two; the class has
    BINS_PER_SHINGLE times as many bins.  The upper bits of an identifier choose its bin.
    """
    if not ids.size:
        return np.zeros(0, dtype=bool)
    bins = BINS_PER_SHINGLE << (ids.size - 1).bit_length()
    own = ids >> np.uint64(64 - bins.bit_length() + 1)
    return np.append(True, own[1:] != own[:-1])  # ids are sorted, so the first of a bin is its minimum


def _signatures(texts: DataFrame, words_per_shingle: int, known: np.ndarray | None) -> DataFrame:
    """Per row of ``texts`` (id, text): number of shingles, their ids, and which are sketched.

    With ``known``, a bit set of hashed identifiers, only shingles in it are returned.
    """
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()))
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = shingles(text.as_py(), words_per_shingle)
                kept, size = sketched(ids), ids.size
                if shared is not None:
                    place = ids & np.uint64((1 << FILTER_BITS) - 1)
                    hit = (shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    ids, kept = ids[hit], kept[hit]
                rows.append((size, ids.view(np.int64), kept))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["id", "size", "shingles", "sketched"],
            )

    return texts.mapInArrow(sign, "id long, size long, shingles array<long>, sketched array<boolean>")


def _bit_set(items: DataFrame) -> np.ndarray:
    """A filter of 2^FILTER_BITS bits with the items' shingles; its size is the same for any input."""
    filled = (
        items.select(F.explode("shingles").alias("s"))
        .select(F.col("s").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("place"))
        .groupBy(F.shiftright("place", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")).toPandas()
    )
    bits = np.zeros(1 << FILTER_BITS - 5, dtype="<u4")
    bits[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def searched_shingles(items: DataFrame, held: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each item, of which a document that contains it has SURELY_SHARED.

    ``items`` has item, size and shingles; ``held`` one row for each shingle of a document.  Returns
    item, shingle and ``every``, which marks items too short for that: there a shingle counts
    whether it is sketched or not.
    """
    spread = held.groupBy("shingle").agg(F.count("*").alias("documents"))
    rarest = Window.partitionBy("item").orderBy("documents", "shingle")
    lacking = F.col("size") - F.ceil(F.col("size") * F.lit(threshold))
    return (
        # A shingle that no document has is the rarest, and takes its place among those lacking.
        items.select("item", "size", F.explode("shingles").alias("shingle")).join(spread, "shingle", "left")
        .withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= lacking + SURELY_SHARED)
        .where("documents IS NOT NULL").select("item", "shingle", (F.col("size") - lacking < SURELY_SHARED).alias("every"))
    )


def candidate_pairs(items: DataFrame, held: DataFrame, threshold: float) -> DataFrame:
    """Pairs (doc, item) that share a searched shingle which the document's sketch has kept."""
    met = held.join(searched_shingles(items, held, threshold), "shingle")
    return met.where("sketched OR every").select("doc", "item").distinct()


def find_contained(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, words_per_shingle: int = 5
) -> DataFrame:
    """Pairs of a document and a benchmark item most of whose shingles the document contains.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Returns doc_id, item_id,
    shared (distinct shingles of the item in the document), item_shingles and containment, for
    each pair with a containment of ``threshold`` or more.  Letter case and punctuation don't
    matter.  Texts without words match nothing, nor do rows with a null id; repeated rows count as
    one.  An item shorter than a shingle is found only in documents that consist of it.
    """
    items = (
        _signatures(benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text"), words_per_shingle, None)
        .select(F.xxhash64("id", "shingles").alias("item"), F.col("id").alias("item_id"), "size", "shingles")
        .where("size > 0").dropDuplicates(["item"]).checkpoint()
    )
    signed = (
        _signatures(documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text"), words_per_shingle, _bit_set(items))
        .where(F.size("shingles") > 0)
        .select(F.xxhash64("id", "shingles", "size").alias("doc"), F.col("id").alias("doc_id"), "shingles", "sketched")
        .checkpoint()
    )
    held = signed.select("doc", F.explode(F.arrays_zip("shingles", "sketched")).alias("s")).select(
        "doc", F.col("s.shingles").alias("shingle"), F.col("s.sketched").alias("sketched")
    )
    candidates = candidate_pairs(items, held, threshold)
    both = F.size(F.array_intersect("held", "shingles")).cast("long")
    return (
        candidates.join(signed.select("doc", "doc_id", F.col("shingles").alias("held")), "doc")
        .join(items.select("item", "item_id", "size", "shingles"), "item")
        .select("doc_id", "item_id", both.alias("shared"), F.col("size").alias("item_shingles"))
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("containment") >= threshold).distinct()
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, words_per_shingle: int = 5
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = find_contained(documents, benchmark, threshold, words_per_shingle).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
