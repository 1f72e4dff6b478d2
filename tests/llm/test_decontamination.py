"""Contained benchmark items against exact containment of all pairs."""

from __future__ import annotations

import random
import re

from almanac.llm.decontamination import candidate_pairs, drop_contaminated, find_contained


def shingle_set(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_tables(seed=2):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    items = [say(n) for n in (3, 5, 6, 9, 15, 20, 40, 80, 150)]
    documents = [say(rng.randint(0, 60)) for _ in range(20)]
    for item in items:
        for changed in (0, 1, 2, len(item) // 5):
            part = list(item)
            for i in rng.sample(range(len(part)), min(changed, len(part))):
                part[i] = "other"
            documents.append(say(rng.choice([0, 30, 5000])) + part + say(rng.choice([0, 300])))
    texts = [", ".join(d).upper() for d in documents]
    return [(i, t) for i, t in enumerate(texts)], [(i, " ".join(x)) for i, x in enumerate(items)]


def test_matches_all_pairs(spark):
    documents, items = made_up_tables()
    want = set()
    for d, text in documents:
        for i, item in items:
            own = shingle_set(item)
            if (shared := len(own & shingle_set(text))) >= 0.8 * len(own):
                want.add((d, i, shared, len(own)))
    assert len(want) > 12
    tables = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r)[:4] for r in find_contained(*tables).collect()} == want
    left = {r.doc_id for r in drop_contaminated(*tables).collect()}
    assert left == {d for d, _ in documents} - {d for d, *_ in want}


def test_odd_rows(spark):
    text = "one two three four five six seven"
    documents = spark.createDataFrame([(1, text, 1), (1, text, 2), (None, text, 3), (2, None, 4), (3, "", 5)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, text), (1, text), (2, None), (None, text), (3, "!")], "item_id long, text string")
    assert [tuple(r) for r in find_contained(documents, items).collect()] == [(1, 1, 3, 3, 1.0)]
    kept = drop_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert sorted(r.item_id for r in kept.collect()) == [3, 4, 5]
    assert find_contained(documents, items.limit(0)).count() == 0
    assert find_contained(documents.limit(0), items).count() == 0


def test_common_shingles_bring_no_pairs(spark):
    """Every document and item has shingles 0 to 9; only documents below 20 have the rest of item 0."""
    own = [[*range(10), *range(100 * item + 100, 100 * item + 140)] for item in range(30)]
    items = spark.createDataFrame([(i, len(x), x) for i, x in enumerate(own)], "item long, size long, shingles array<long>")
    rows = [(doc, shingle, True) for doc in range(200) for shingle in (own[0] if doc < 20 else range(10))]
    held = spark.createDataFrame(rows, "doc long, shingle long, sketched boolean")
    assert {tuple(r) for r in candidate_pairs(items, held, 0.8).collect()} == {(doc, 0) for doc in range(20)}


def test_short_items_beside_common_shingles(spark):
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    documents = [(i, " ".join(words[: 5 + i % 8]) + f" end{i}") for i in range(80)]
    items = [(size, " ".join(words[:size])) for size in range(3, 13)]
    want = set()
    for d, text in documents:
        for i, item in items:
            if len(shingle_set(item) & shingle_set(text)) >= 0.8 * len(shingle_set(item)):
                want.add((d, i))
    tables = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r)[:2] for r in find_contained(*tables).collect()} == want
