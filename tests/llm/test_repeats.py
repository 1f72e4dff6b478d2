"""Removal of repeated strings against a brute-force search over all positions."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from almanac.llm import queries
from almanac.llm.repeats import remove_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[hash(d[i : i + length])] > 1:
                gone.update(range(i, i + length))
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        yield len(d), bytes(b for i, b in enumerate(d) if i not in gone), list(zip(starts, ends, strict=True))


def made_up_texts(seed, alphabet, size):
    """Random texts with copied passages of all lengths, edited copies, and periodic runs."""
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice(alphabet) for _ in range(n))
    passages = [word(rng.randint(size // 2, 3 * size)) for _ in range(5)]
    texts = [None, "", word(size - 1), word(1) * (3 * size), word(3) * size]
    for _ in range(30):
        texts.append("".join(rng.choice([word(rng.randint(0, size)), rng.choice(passages)]) for _ in range(4)))
    edited = texts[-1][: len(texts[-1]) // 2] + "é" + texts[-1][len(texts[-1]) // 2 + 1 :]
    return texts + [edited, texts[-2], texts[-2]]


@pytest.mark.parametrize(
    ("seed", "alphabet", "length", "prefix"), [(1, "ab", 10, 4), (2, "abcdefgh é", 16, 4), (3, "abcdefgh", 37, 8), (4, "abcdefghij", 400, 64)]
)
def test_matches_brute_force(spark, seed, alphabet, length, prefix):
    texts = made_up_texts(seed, alphabet, length)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    found = remove_repeats(rows, length, prefix).collect()
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(x) for x in r.removed]) for r in found}
    assert [got[i] for i in range(len(texts))] == list(brute_force(texts, length))


def test_passages_of_just_the_length_go_and_shorter_ones_stay(spark, tables_root):
    """Real documents with planted passages of 399 and 400 bytes; every row is compared."""
    rng = random.Random(5)
    rows = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    texts = [r.text or "" for r in rows]
    passages = {size: "".join(rng.choice("abcdefgh ") for _ in range(size)) for size in (399, 400)}
    plants = {}
    for number, i in enumerate(rng.sample(range(len(texts)), 40)):
        size, edge = (399, 400)[number % 2], chr(48 + number)  # another neighbour each time
        at = rng.randint(0, len(texts[i]))
        texts[i] = texts[i][:at] + edge + passages[size] + edge + texts[i][at:]
        plants[i] = size
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(x) for x in r.removed]) for r in remove_repeats(table).collect()}
    assert [got[i] for i in range(len(texts))] == list(brute_force(texts, 400))
    for i, size in plants.items():
        assert (passages[size].encode() in got[i][1]) == (size == 399)


def test_repeated_rows_and_null_ids(spark):
    text = "".join(map(str, range(200)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text[:450]), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_bytes - len(r.kept)) for r in remove_repeats(rows).collect())
    assert got == [(0, 0, 0), (0, 450, 450), (1, 490, 490), (1, 490, 490)]
    assert remove_repeats(rows.limit(0)).count() == 0


def test_counts_and_checksums(spark, tmp_path):
    text = "".join(map(str, range(200)))
    rows = spark.createDataFrame([(1, "ab" + text), (2, text + "é")], "doc_id long, text string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in queries.without_repeats(spark, str(tmp_path)).collect())
    assert got == [(1, 492, 490, 1, sha256(b"ab").hexdigest()), (2, 492, 490, 1, sha256("é".encode()).hexdigest())]
