"""Text quality by a factorisation machine over words, structure and length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.hashing import SpanHasher, word_spans
from almanac.llm.labelled import labelled_sample

WORD_BITS, LEVELS = 18, 12
_WORDS = 1 << WORD_BITS
#: What the text's structure is described by, each as a level from 0 to LEVELS - 1.
STRUCTURE = (
    "upper-case letters", "digits", "symbols", "white space", "repeated lines", "repeated words",
    "word length", "line length", "words", "recorded length",
)
N_FEATURES = _WORDS + LEVELS * len(STRUCTURE)
_hasher = SpanHasher()


def _level(share: float) -> int:
    """Shares on a scale that is finer near zero."""
    return min(LEVELS - 1, int(np.sqrt(min(share, 1.0)) * LEVELS))


def _size_level(n: float) -> int:
    return min(LEVELS - 1, int(np.log2(n + 1) / 1.5))


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: hashed words share a total of 1, structure counts fully.

    ``n_chars`` is the length on record; where it is null the text's own length stands in.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    kinds = np.zeros(0, dtype=np.int64)
    if words:
        starts, ends = word_spans(words)
        kinds = np.unique((_hasher(b" ".join(words), starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    raw = np.frombuffer(data, dtype=np.uint8)
    size, lines = max(raw.size, 1), [x for x in text.split("\n") if x]
    upper = np.count_nonzero((raw >= 65) & (raw <= 90))
    digit = np.count_nonzero((raw >= 48) & (raw <= 57))
    lower = np.count_nonzero((raw >= 97) & (raw <= 122))
    space = np.count_nonzero(raw <= 32)
    symbol = np.count_nonzero(raw < 128) - upper - digit - lower - space
    levels = (
        _level(upper / size), _level(digit / size), _level(symbol / size), _level(space / size),
        _level(1 - len(set(lines)) / max(len(lines), 1)),
        _level(1 - len(set(words)) / max(len(words), 1)),
        _size_level(size / max(len(words), 1)), _size_level(size / max(len(lines), 1)),
        _size_level(len(words)), _size_level(len(text) if n_chars is None else max(n_chars, 0)),
    )
    structure = _WORDS + np.arange(len(STRUCTURE)) * LEVELS + np.array(levels)
    values = np.concatenate([np.full(kinds.size, kinds.size**-0.5 if kinds.size else 0.0), np.ones(len(STRUCTURE))])
    return np.concatenate([kinds, structure]), values


@dataclass(frozen=True)
class FactorisationMachine:
    """Log odds: intercept + sum w_i x_i + sum over pairs i < j of <v_i, v_j> x_i x_j."""

    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def log_odds(self, which: np.ndarray, values: np.ndarray) -> float:
        """The pair sum takes linear time: half of (square of sums - sum of squares)."""
        scaled = self.factors[which] * values[:, None]
        pairs = 0.5 * (scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)).sum()
        return float(self.intercept + self.linear[which] @ values + pairs)

    def score(self, text: str | None, n_chars: int | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.log_odds(*features(text, n_chars)), -500, 500))))


def _fit(rows, labels: np.ndarray, rank: int, steps: int, penalty: float) -> FactorisationMachine:
    """Adam on the whole sample, both classes weighing the same; rare features stay at zero."""
    sizes = np.array([which.size for which, _ in rows])
    which, x = np.concatenate([w for w, _ in rows]), np.concatenate([v for _, v in rows])
    owner = np.repeat(np.arange(labels.size), sizes)
    common = np.flatnonzero(np.bincount(which, minlength=N_FEATURES) >= 5)
    place = np.full(N_FEATURES, -1)
    place[common] = np.arange(common.size)
    held = place[which] >= 0
    which, x, owner = place[which[held]], x[held], owner[held]
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    start = np.random.default_rng(7).normal(0, 0.02, (common.size, rank))
    weights = np.column_stack([np.zeros(common.size), start])
    bias, n = np.zeros(1), labels.size
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, bias)]
    for step in range(1, steps + 1):
        scaled = weights[which] * x[:, None]
        sums = np.column_stack([np.bincount(owner, scaled[:, k], n) for k in range(rank + 1)])
        squares = np.bincount(owner, (scaled[:, 1:] ** 2).sum(axis=1), n)
        logits = bias[0] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
        error = share * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels)
        pull = (error[owner] * x)[:, None] * np.column_stack([np.ones(which.size), sums[owner, 1:] - scaled[:, 1:]])
        slopes = np.column_stack([np.bincount(which, pull[:, k], common.size) for k in range(rank + 1)])
        for param, slope, (first, second) in zip(
            (weights, bias), (slopes + penalty * weights, error.sum(keepdims=True)), moments, strict=True
        ):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            param -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    linear, factors = np.zeros(N_FEATURES), np.zeros((N_FEATURES, rank), dtype=np.float32)
    linear[common], factors[common] = weights[:, 0], weights[:, 1:]
    return FactorisationMachine(float(bias[0]), linear, factors)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    per_class: int = 3000,
    rank: int = 4,
    steps: int = 60,
) -> FactorisationMachine:
    """Learn from ``labels`` (doc_id, quality) and ``documents`` (doc_id, text, n_chars).

    At most ``per_class`` labelled texts of each class are used; their features are made on the
    executors.  Without texts of both labels every text gets the share of label 1.
    """
    sample, odds = labelled_sample(
        documents, labels, "quality", F.lit(True) if learn_from is None else learn_from, per_class
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), n) for t, n in zip(batch.column(0), batch.column(1).to_pylist(), strict=True)]
            columns = [[np.asarray(r[k], kind).tobytes() for r in rows] for k, kind in enumerate(("<i4", "<f4"))]
            yield pa.record_batch([*(pa.array(c, pa.binary()) for c in columns), batch.column(2)], ["which", "x", "label"])

    rows = sample.mapInArrow(described, "which binary, x binary, label int").orderBy("label", "which").collect()
    truth = np.array([row["label"] for row in rows])
    if len(set(truth.tolist())) < 2:
        return FactorisationMachine(odds, np.zeros(N_FEATURES), np.zeros((N_FEATURES, rank), dtype=np.float32))
    parts = [(np.frombuffer(r["which"], "<i4").astype(np.int64), np.frombuffer(r["x"], "<f4").astype(float)) for r in rows]
    model = _fit(parts, truth, rank, steps, 1e-5)
    return FactorisationMachine(model.intercept + odds, model.linear, model.factors)


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier good) of each row; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = shared.value.score
        for batch in batches:
            scores = [of(t.as_py(), n) for t, n in zip(batch.column(1), batch.column(2).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long"))
    return rows.mapInArrow(score, "doc_id long, score double")
