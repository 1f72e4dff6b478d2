"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.labelled import labelled_sample

SIZES, BUCKET_BITS, SLICE = (3, 4, 5), 20, 1 << 20
_STEP, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of the lower-cased text, a slice at a time."""
    text = f" {(text or '').lower()} "
    for i in range(0, len(text), SLICE):
        part = text[i : i + SLICE + SIZES[-1] - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, dtype="<u4").astype(np.uint64)
        grams = codes
        for size in range(2, min(SIZES[-1], codes.size) + 1):
            grams = grams[:-1] * _STEP + codes[size - 1 :]
            if size in SIZES:
                mixed = (grams ^ (grams >> np.uint64(29))) * _SPREAD
                yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def present(text: str | None, wanted: np.ndarray) -> np.ndarray:
    """The distinct buckets of a text for which ``wanted`` is true."""
    found = [np.unique(b[wanted[b]]) for b in gram_buckets(text)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the n-gram buckets in use; a text's log odds are their sum and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        table = np.zeros(1 << BUCKET_BITS)
        table[self.buckets] = self.weights
        wanted = table != 0
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.intercept + table[present(text, wanted)].sum(), -500, 500))))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket, in how many texts of each label it occurs."""
    counts, every = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64), np.ones(1 << BUCKET_BITS, dtype=bool)
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
            counts[label, present(text.as_py(), every)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(x) for x in (used, *counts[:, used])], ["bucket", "clean", "toxic"])


def _ratios(clean: np.ndarray, toxic: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratio of each bucket, and how much knowing its presence tells about the label."""
    p, q = (toxic + 1) / (sizes[1] + 2), (clean + 1) / (sizes[0] + 2)
    both = (p + q) / 2
    gain = sum(x * np.log(x / both) + (1 - x) * np.log((1 - x) / (1 - both)) for x in (p, q))
    return np.log(p / q), gain


def _fit_linear(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, steps: int, penalty: float):
    """Logistic regression on the scaled presence of features, with equal weight for both classes."""
    sizes = np.array([x.size for x in rows])
    flat, owner = np.concatenate(rows), np.repeat(np.arange(labels.size), sizes)
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights, bias = np.zeros(scale.size + 1), scale.size
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(owner, (weights[:-1] * scale)[flat], labels.size) + weights[bias]
        error = share * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels)
        slope = np.append(np.bincount(flat, error[owner], scale.size) * scale + penalty * weights[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights[:-1] * scale, weights[bias]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    per_class: int = 4000,
    features: int = 4096,
    steps: int = 150,
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``documents``.

    At most ``per_class`` labelled texts of each class are read.  Their n-grams are counted on the
    executors; the ``features`` most telling ones enter the regression.  Without texts of both
    labels the model gives every text the share of toxic labels.
    """
    sample, odds = labelled_sample(
        documents, labels, "toxic", F.lit(True) if learn_from is None else learn_from, per_class
    )
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), odds)
    texts = sample.select("text", "label")
    counts = (
        texts.mapInArrow(_document_counts, "bucket long, clean long, toxic long")
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toPandas().sort_values("bucket")
    )
    ratio, gain = _ratios(counts["clean"].to_numpy(), counts["toxic"].to_numpy(), (sizes[0], sizes[1]))
    top = np.sort(np.argsort(-gain, kind="stable")[:features])
    buckets, ratio = counts["bucket"].to_numpy()[top], ratio[top]

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << BUCKET_BITS, dtype=bool)
        wanted[buckets] = True
        for batch in batches:
            found = [np.searchsorted(buckets, present(x.as_py(), wanted)).astype("<i4").tobytes() for x in batch.column("text")]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column("label")], ["found", "label"])

    rows = texts.mapInArrow(chosen, "found binary, label int").orderBy("label", "found").collect()
    truth = np.array([row["label"] for row in rows])
    weights, bias = _fit_linear([np.frombuffer(row["found"], "<i4") for row in rows], truth, ratio, steps, 1e-5)
    return ToxicityModel(buckets, weights, float(bias) + odds)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of each row; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            scores = pa.array([of(x.as_py()) for x in batch.column(1)], pa.float64())
            yield pa.record_batch([batch.column(0), scores], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield texts.map(of).astype("float64")

    return documents.where(score("text") < threshold)
