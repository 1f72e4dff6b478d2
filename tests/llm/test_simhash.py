"""SimHash fingerprints and groups against direct computations."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from almanac.llm.components import connected_components
from almanac.llm.simhash import fingerprint, keep_one_per_group, near_duplicates, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b", "a b c", "É a b Ç\x0bd e f g A B", "x y z " * 500])
def test_fingerprint(text):
    got = fingerprint(None if text is None else text.encode())
    assert got % (1 << 64) == plain_fingerprint(text)


def roots(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_connect_what_brute_force_connects(spark, max_bits):
    rng = random.Random(5)
    codes = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        code = rng.getrandbits(64)
        for _ in range(12):  # chains of small steps, and jumps just out of reach
            codes.add(code)
            for _ in range(rng.choice([1, 1, 2, 3])):
                code ^= 1 << rng.randrange(64)
    codes = sorted(codes)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame([(c,) for c in signed], "code long")
    place = {c: i for i, c in enumerate(signed)}
    links = [(place[r.a], place[r.b]) for r in near_links(rows, max_bits).collect()]
    assert all((codes[a] ^ codes[b]).bit_count() <= max_bits for a, b in links)
    every = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= max_bits]
    assert roots(len(codes), links) == roots(len(codes), every)


def test_components_of_a_long_chain(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    links = spark.createDataFrame([*zip(nodes, nodes[1:], strict=False), (2000, 2001), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {n: min(nodes) for n in nodes if n != min(nodes)} | {2001: 2000}


def test_groups_and_what_stays(spark):
    text = "one two three four five six"
    rows = [(7, text, 1), (3, text.upper(), 2), (3, text, 3), (9, "other words stand here", 4), (5, None, 5), (6, "", 6), (None, text, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, code int")
    groups = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(documents).collect())
    assert groups == [(0, 3), (3, 3), (3, 3), (5, 5), (6, 5), (7, 3), (9, 9)]
    stay = keep_one_per_group(documents)
    assert stay.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in stay.collect()) == [0, 3, 5, 9]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_another_text_with_the_same_id_stays(spark):
    copied, other = "one two three four five six", "other words stand here"
    documents = spark.createDataFrame([(3, copied), (5, copied), (5, other)], "doc_id long, text string")
    assert sorted(tuple(r) for r in keep_one_per_group(documents).collect()) == [(3, copied), (5, other)]
