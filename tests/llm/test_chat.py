"""Formatted conversations read back as they were.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from almanac.llm.chat import (
    CONTROL, END, SEPARATOR, START, escape, format_conversations, read_turns, summarize_formatted, training_text, unescape,
)

PIECES = [*CONTROL, "<", "[", "\\", "|im_end|>", "/s>", "INST]", " ", "\n", "é", "\U0001f600", "word", "<\\/s>", "$1"]


def random_text(rng, pieces=PIECES):
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))


def test_escaping_hides_control_strings_and_is_undone(spark):
    rng = random.Random(8)
    texts = [random_text(rng) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    escaped = rows.select("text", escape("text").alias("safe")).select("text", "safe", unescape("safe").alias("back"))
    for row in escaped.collect():
        assert row.back == row.text
        assert not any(mark in row.safe for mark in CONTROL)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_read_back(spark):
    rng, rows = random.Random(9), []
    for conv in range(60):
        for _ in range(rng.choice([1, 2, 5, 30])):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "", "</s>"])
            rows.append((conv, rng.choice([None, 0, 1, 2, 3, 4, 5]), role, rng.choice([None, random_text(rng)]), 1))
    rows += rows[:9] + [(None, 0, "user", "of no conversation", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    formatted = format_conversations(table)
    texts = {r.conv_id: r for r in formatted.select("conv_id", training_text("segments").alias("text")).collect()}
    got = {r.conv_id: r for r in summarize_formatted(formatted).collect()}
    assert got.keys() == texts.keys() == set(range(60))
    for conv in range(60):
        turns = sorted((t is not None, t or 0, (r or "").encode(), (x or "").encode()) for c, t, r, x, _ in rows if c == conv)
        turns = [(role.decode(), text.decode()) for _, _, role, text in turns]
        learnt = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), digest(learnt))
        assert row.formatted_chars == len(texts[conv].text)
        assert texts[conv].text.count(START) == len([*groupby(turns, key=lambda turn: turn[0])])
    assert summarize_formatted(format_conversations(table.limit(0))).count() == 0


def test_template(spark):
    rows = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi"), (1, 2, "assistant", "A</s>")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = formatted.select("segments", training_text("segments").alias("text")).first()
    assert row.text == f"{START}user{SEPARATOR}Hello{END}{START}assistant{SEPARATOR}Hi{SEPARATOR}A<\\/s>{END}"
    assert [s.text for s in row.segments if s.learn] == ["Hi", "A<\\/s>"]
    back = spark.range(1).select(read_turns(F.lit(row.text)).alias("turns")).first().turns
    assert [tuple(t) for t in back] == [r[2:] for r in rows]


def test_no_python_in_the_plan(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hello")], "conv_id long, turn long, role string, text string")
    plan = summarize_formatted(format_conversations(table))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("sort_array") == 1
