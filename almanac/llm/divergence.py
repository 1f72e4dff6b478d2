"""How far the sources of a language differ in the words they use.

Each source gets smoothed term frequencies, in parts of a thousand million.  Two sources differ by
the sum of the absolute differences over all kept terms; a source is told apart from its language
by the terms that it uses more.  All numbers are whole and exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.storage import stored

#: Lowers ASCII letters, keeps the bytes of other characters and blanks the rest of ASCII.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

SCALE = 1_000_000_000
SMOOTHING = 5
#: Entries that a task gathers before it adds them up and hands them on.
GATHERED = 1 << 20
#: Sources and terms that one comparison holds at a time.
SOURCES_PER_BLOCK, TERMS_PER_SLICE = 256, 1024

_COUNTS = "lang string, source string, term binary, n long, docs long"


def term_counts(text: bytes) -> Counter:
    """Runs of letters in a UTF-8 text, with their number: every non-ASCII character is a letter."""
    return Counter(text.translate(TABLE).split())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partly added up counts of (lang, source, term); a null term stands for the group itself."""
    groups, keys, terms, counts = {}, [], [], []

    def added() -> Iterator[pa.RecordBatch]:
        table = pa.table({
            "key": np.repeat(np.array([k for k, _ in keys], np.int32), [size for _, size in keys]),
            "term": pa.array(terms, pa.binary()), "n": pa.array(counts, pa.int64()),
        }).group_by(["key", "term"]).aggregate([("n", "sum"), ("n", "count")])
        names, place = list(groups), table["key"]
        columns = [pa.array([name[i] for name in names], pa.string()).take(place.combine_chunks()) for i in (0, 1)]
        result = pa.table([*columns, table["term"], table["n_sum"], table["n_count"]], ["lang", "source", "term", "n", "docs"])
        yield from result.to_batches(max_chunksize=1 << 16)
        for rows in (groups, keys, terms, counts):
            rows.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found = term_counts(text)
            keys.append((groups.setdefault((lang, source), len(groups)), len(found) + 1))
            terms.append(None)
            terms.extend(found)
            counts.append(0)
            counts.extend(found.values())
            if len(terms) >= GATHERED:
                yield from added()
    if terms:
        yield from added()


def source_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term (UTF-8 bytes), n (occurrences) and docs (documents that have the term).

    Each (lang, source) also has a row with a null term, so that groups without terms are kept.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = documents.select(*text).withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms, _COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _frequency(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exact for any number of words."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between the sources of two blocks over one slice of terms.

    Rows without a term give a source's place, name and frequency of terms that it lacks.  Terms
    that neither block has are only counted, in ``shared``: they differ by ``lacking`` each.
    """
    known = rows["term"].notna()
    names, cells = rows[~known].sort_values("place"), rows[known]
    place, lacking = names["place"].to_numpy(), names["p"].to_numpy()
    codes, terms = pd.factorize(cells["term"])
    table = np.repeat(lacking[:, None], len(terms), axis=1)
    table[np.searchsorted(place, cells["place"].to_numpy()), codes] = cells["p"].to_numpy()
    first, last = (np.flatnonzero((names["block"] == rows[end].iat[0]).to_numpy()) for end in ("lo", "hi"))
    found = []
    for a in first:
        others = last[last > a]
        found.append(pd.DataFrame({
            "a": names["source"].iat[a], "b": names["source"].to_numpy()[others],
            "value": np.abs(table[others] - table[a]).sum(axis=1),
            "shared": len(terms), "lacking": np.abs(lacking[others] - lacking[a]),
        }))
    result = pd.concat(found, ignore_index=True)
    result.insert(0, "lang", rows["lang"].iat[0])
    return result


def source_distances(frequencies: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, a, b and value for any two sources of a language, a before b.

    ``frequencies`` has lang, source, term and p for the terms that a source has; ``sources`` has
    lang, source, lacking (p of the others) and terms (how many the language keeps).  Sources are
    compared in blocks and terms in slices, so a task holds a bounded table however many there are.
    """
    in_lang = Window.partitionBy("lang")
    placed = (
        sources.withColumn("place", F.row_number().over(in_lang.orderBy("source")) - 1)
        .withColumn("blocks", F.expr(f"(count(*) OVER (PARTITION BY lang) - 1) div {SOURCES_PER_BLOCK}"))
        .withColumn("slices", F.expr(f"terms div {TERMS_PER_SLICE} + 1"))
    )
    cells = frequencies.join(placed, ["lang", "source"]).select(
        "lang", F.lit(None).cast("string").alias("source"), "term", "p", "place", "blocks",
        F.pmod(F.xxhash64("term"), "slices").alias("slice"),
    )
    lacking = placed.select(
        "lang", "source", F.lit(None).cast("binary").alias("term"), F.col("lacking").alias("p"), "place", "blocks",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
    )
    compared = (
        cells.unionByName(lacking).withColumn("block", F.expr(f"place div {SOURCES_PER_BLOCK}"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "blocks")))
        .select("*", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
        .drop("other", "blocks").groupBy("lang", "lo", "hi", "slice")
        .applyInPandas(_compare, "lang string, a string, b string, value long, shared long, lacking long")
    )
    total = compared.groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"), F.sum("shared").alias("shared"), F.max("lacking").alias("lacking")
    )
    terms = sources.groupBy("lang").agg(F.max("terms").alias("terms"))
    rest = (F.col("terms") - F.col("shared")) * F.col("lacking")
    return total.join(terms, "lang").select("lang", "a", "b", (F.col("value") + rest).alias("value"))


def audit_sources(documents: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """What sets each source of a language apart: lang, source, part, item, value and rank.

    Part ``pair`` ranks all other sources of the language by their difference.  Part ``term`` ranks
    the terms that the source uses more than its language does, up to ``top_terms``.  A language
    keeps the terms that at least ``min_docs`` of its documents have.  Ties are ranked by the item's
    UTF-8 bytes.  A null text, lang or source counts as empty; a source without terms is compared
    like any other; a language's only source has no pairs.  Repeated rows count as documents.
    """
    counts = stored(source_terms(documents), "source-terms")
    kept = (
        counts.where("term IS NOT NULL").groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("lang_docs")).where(F.col("lang_docs") >= min_docs)
    )
    cells = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-terms")
    by_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    by_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    totals = (
        counts.where("term IS NULL").select("lang", "source")
        .join(by_lang, "lang", "left").join(by_source, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"])
    )
    totals = stored(totals.withColumn("lacking", F.coalesce(F.when(F.col("terms") > 0, _frequency(
        zero, F.col("total"), F.col("terms"))), zero)), "sources")
    frequencies = cells.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", _frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_p"),
    )
    pairs = source_distances(frequencies.drop("lang_p"), totals.select("lang", "source", "lacking", "terms"))
    ends = F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (
        pairs.select("lang", "value", F.explode(ends).alias("e")).select("lang", "e.source", "e.item", "value")
        .withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    )
    terms = (
        frequencies.where("p > lang_p")
        .select("lang", "source", F.col("term").cast("string").alias("item"), (F.col("p") - F.col("lang_p")).alias("value"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(columns).unionByName(terms.select(columns))
