"""Toxicity and quality scores: accuracy on labels held back from learning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import quality, toxicity
from almanac.llm.queries import quality_scores, toxicity_scores


@pytest.mark.parametrize(("scores", "label", "least"), [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, tables_root, scores, label, least):
    tables = f"{tables_root}/sf0.01"
    got = scores(spark, tables)
    assert got.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = got.where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").select("predicted", label).collect()
    sides = [np.mean([p == y for p, y in rows if y == side]) for side in (0, 1)]
    assert np.mean(sides) >= least, sides


def test_pair_sum_in_linear_time():
    rng = np.random.default_rng(3)
    machine = quality.FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    which, x = np.array([1, 4, 7, 8]), rng.normal(size=4)
    pairs = sum(machine.factors[which[i]] @ machine.factors[which[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert np.isclose(machine.log_odds(which, x), 0.5 + machine.linear[which] @ x + pairs)


def test_toxicity_score_is_the_sum_over_present_n_grams():
    """Each distinct n-gram of 3 to 5 characters counts once, whatever its place or number."""
    text, rng = "Rain, rain, go away; come again another day", np.random.default_rng(5)
    padded = f" {text.lower()} "
    grams = {padded[i : i + size] for size in (3, 4, 5) for i in range(len(padded) - size + 1)}

    def bucket(gram):
        value = 0
        for sign in gram:
            value = (value * 0x100000001B3 + ord(sign)) % (1 << 64)
        return ((value ^ (value >> 29)) * 0x9E3779B97F4A7C15) % (1 << 64) >> (64 - toxicity.BUCKET_BITS)

    present = sorted({bucket(gram) for gram in grams})
    used = np.array(present[::2] + [x for x in range(50) if x not in present])
    model = toxicity.ToxicityModel(used, rng.normal(size=used.size), 0.25)
    total = 0.25 + sum(w for b, w in zip(used.tolist(), model.weights, strict=True) if b in present)
    assert np.isclose(model.scorer()(text), 1 / (1 + np.exp(-total)))


def test_odd_rows(spark):
    rows = [(i, f"rain and {'sun' if i % 2 else 'fog'} {i}", None, i % 2) for i in range(40)] + [(99, None, None, 1), (None, "", 0, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int")
    labels = documents.where("doc_id < 40").select("doc_id", F.col("label").alias("toxic"), F.col("label").alias("quality"))
    odd = labels.unionByName(labels.selectExpr("doc_id", "null toxic", "null quality"))
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        got = score(documents, fit(documents, odd)).collect()
        assert len(got) == 42 and all(0 <= r.score <= 1 for r in got)
        assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in got if (r.doc_id or 99) < 40)
        assert score(documents, fit(documents, odd.limit(0))).count() == 42
        assert score(documents.limit(0), fit(documents.limit(0), odd)).count() == 0
    model = toxicity.fit_toxicity(documents, odd)
    assert toxicity.drop_toxic(documents, model).columns == documents.columns


def test_long_texts_keep_rare_words():
    """A telling n-gram counts wherever it stands, also across the slices of a long text."""
    wanted = np.ones(1 << toxicity.BUCKET_BITS, dtype=bool)
    long, short = ("a" * n + "xyzzy" for n in (toxicity.SLICE - 3, 9))
    assert set(toxicity.present(long, wanted)) == set(toxicity.present(short, wanted))
