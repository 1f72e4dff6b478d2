"""Secrets of known forms and random strings.  All credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import string

import pytest

from almanac.llm.secret_scan import SecretScanner, find_secrets, redact_secrets


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.tiktoken"


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é password = 'abcdefgh1234'", "assign:2:26"),
        ("API_KEY:abcdefghijk", ""),  # eleven characters
        ("token: secret = abcdefghijkl", ""),  # the first match takes the word that would begin another
        ("Secret=AKIA12345678901234 x", "assign:0:25,access:7:25"),
        ("AKIA1234567890123", ""),
        ("gx0123456789abcdef0", "hex:2:19"),
        ("toKen=abcdefghijklmnop", ""),  # the Kelvin sign is no letter k
    ],
)
def test_known_forms(ranks, text, spans):
    found = SecretScanner(ranks).known(text)
    assert ",".join(f"{k}:{s}:{e}" for s, e, k in found) == spans


NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
WORD, UPPER = set(string.ascii_letters + string.digits + "+/_.=-"), set(string.ascii_uppercase + string.digits)


def run_end(text, start, signs):
    while start < len(text) and text[start] in signs:
        start += 1
    return start


def assignment(text, start):
    """(start of the value, its end) of a credential that is set at ``start``, or None."""
    lower = "".join(c.lower() if c in string.ascii_uppercase else c for c in text)
    for name in NAMES:
        if lower.startswith(name, start):
            at = start + len(name)
            at += text[at : at + 1] in ("'", '"')
            at = run_end(text, at, " ")
            if text[at : at + 1] not in (":", "="):
                return None
            value = run_end(text, at + 1, " ")
            quoted = value + (text[value : value + 1] in ("'", '"'))
            end = run_end(text, quoted, WORD)
            return (quoted, end) if end > quoted else None
    return None


def spans_by_hand(text):
    """Known forms found by walking the text sign by sign, without patterns."""
    found = []
    forms = (
        ("assign", 12, lambda i: assignment(text, i)),
        ("access", 18, lambda i: (i, run_end(text, i, UPPER)) if text.startswith("AKIA", i) and text[i + 4 : i + 5] in UPPER else None),
        ("hex", 16, lambda i: (i, run_end(text, i, "0123456789abcdef")) if text[i] in "0123456789abcdef" else None),
    )
    for order, (kind, least, match) in enumerate(forms):
        at = 0
        while at < len(text):
            value = match(at)
            if value and value[1] - value[0] >= least:
                found.append((at, order, value[1], kind))
            at = value[1] if value else at + 1
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_forms_against_a_walk_by_hand(ranks):
    scanner, rng = SecretScanner(ranks), random.Random(8)
    parts = [*NAMES, "API_Key", "Token", "AKIA", "AKIA12345678901234", "0123456789abcdef", "abcdefghijkl", "zz", "A9", "'", '"', " ", "  ", "=", ":", "\n", "\t", "é", "ſ", "\u212a"]
    found = 0
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert scanner.known(text) == spans_by_hand(text), repr(text)
        found += len(scanner.known(text))
    assert found > 3000


def test_random_strings_but_no_identifiers(ranks):
    scanner = SecretScanner(ranks)
    assert [k for *_, k in scanner.scan("see Zk3vQ9xT7bLw2RpY8mHc5JdN here")] == ["random"]
    for known in (
        "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B",  # upper-case digest
        "123E4567-E89B-12D3-A456-426614174000",
        "internationalisation_of_2024_weather_reports",
        "Donaudampfschifffahrtsgesellschaft2",
    ):
        assert scanner.scan(known) == [], known


def test_random_strings_in_paths(ranks):
    scanner, key, digest = SecretScanner(ranks), "Zk3vQ9xT7bLw2RpY8mHc5JdN", "0123456789abcdef" * 2 + "01234567"
    path = "com/download/customer/documents/shared/public/archive/international/publications/"
    for text, secret in (
        (path + key, key),
        (path + "Zk3vQ9xT7b/Lw2RpY8mHc5JdN/menu/start", "Zk3vQ9xT7b/Lw2RpY8mHc5JdN"),
        (f"com/repo/{digest}/{key}", "/" + key),
        ("see Zk3vQ9xT7bLw2RpY", "Zk3vQ9xT7bLw2RpY"),
    ):
        assert [text[s:e] for s, e, k in scanner.scan(text) if k == "random"] == [secret]
        assert secret not in scanner.redact(text)
    assert scanner.scan(path + "2024/report-7") == []


def test_tables(spark, ranks):
    rows = [(1, "password=abcdefgh1234 ok", 24, "a"), (2, None, None, "b"), (3, "", 0, "c"), (3, "clean text", 99, "d"), (None, "clean", 5, "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    found = find_secrets(documents, ranks).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.spans) for r in found) == [(0, 0, ""), (1, 1, "assign:0:21"), (2, 0, ""), (3, 0, ""), (3, 0, "")]
    clean = redact_secrets(documents, ranks)
    assert clean.columns == documents.columns
    assert {tuple(r) for r in clean.collect()} == {(1, "[secret] ok", 11, "a"), *rows[1:]}
    assert find_secrets(documents.limit(0), ranks).count() == 0
