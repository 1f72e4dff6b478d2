"""Source differences against a direct computation.  All words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from almanac.llm import divergence
from almanac.llm.divergence import audit_sources, term_counts

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_audit(rows, min_docs, top_terms):
    groups, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source, words = lang or "", source or "", terms_of(text)
        groups[lang, source].update(words)
        langs[lang].update(words)
        docs[lang].update(set(words))
    kept = {lang: [t for t in langs[lang] if docs[lang][t] >= min_docs] for lang in langs}

    def p(counts, lang):
        total = sum(counts[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept[lang]}

    found = []
    for (lang, source), counts in groups.items():
        mine, whole = p(counts, lang), p(langs[lang], lang)
        pairs = []
        for (other_lang, other), theirs in groups.items():
            if other_lang == lang and other != source:
                q = p(theirs, lang)
                pairs.append((-sum(abs(mine[t] - q[t]) for t in mine), other.encode()))
        terms = [(whole[t] - mine[t], t.encode()) for t in mine if counts[t] and mine[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
            found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("text", ["", "A b-c d1e É\x85x y Ünï 漢字, don't `x` [Y] {z}", "\x00\x7f@AZ[`az{"])
def test_terms(text):
    assert term_counts(text.encode()) == Counter(t.encode() for t in terms_of(text))


@pytest.mark.parametrize("small_blocks", [False, True])
def test_audit_equals_a_direct_computation(spark, monkeypatch, small_blocks):
    if small_blocks:  # many blocks of sources and slices of terms
        monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 3)
        monkeypatch.setattr(divergence, "TERMS_PER_SLICE", 7)
    rng = random.Random(11)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)] + ["É", "Z z", "漢", "1", "--"]
    rows = [(None, None, None), (None, "a", ""), ("xx", "only", "few few words"), ("en", "silent", None), ("en", "ünused", "rare")]
    for _ in range(400):
        lang, source = rng.choice(["en", "en", "de"]), rng.choice(["a", "b", "B", "é", "c d", "", None, "z"])
        some = words[: rng.choice([5, 30, 65])]
        rows.append((lang, source, " ".join(rng.choice(some) for _ in range(rng.choice([0, 3, 40])))))
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, term string")
    got = sorted(tuple(r) for r in audit_sources(table, 30, 12).collect())
    want = plain_audit(rows, 30, 12)
    assert len(want) > 50
    assert got == want
    assert audit_sources(table.limit(0)).count() == 0


def test_a_task_hands_over_what_it_gathered(monkeypatch):
    monkeypatch.setattr(divergence, "GATHERED", 4)
    rows = [("en", "a", b"x y x"), ("en", "b", b"x"), ("en", "a", b"y"), ("en", "a", b"")]
    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["lang", "source", "text"])
    parts = [part.to_pylist() for part in divergence._count_terms(iter([batch, batch]))]
    assert len(parts) > 2
    total = Counter()
    for row in sum(parts, []):
        total[row["source"], row["term"]] += row["n"]
    assert total == {("a", None): 0, ("b", None): 0, ("a", b"x"): 4, ("a", b"y"): 4, ("b", b"x"): 2}


def test_frequencies_are_exact_for_very_many_words(spark):
    row = spark.range(1).select(
        divergence._frequency(*(divergence.F.lit(x).cast("long") for x in (10**15 + 7, 3 * 10**15 + 1, 10**7))).alias("p")
    ).first()
    assert row.p == 1 + 10**9 * (10**15 + 12) // (3 * 10**15 + 1 + 5 * 10**7)
