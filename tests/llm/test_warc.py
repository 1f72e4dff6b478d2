"""WARC archives: exact round trip, revisits, filters and lost tasks."""

from __future__ import annotations

import gzip
import random
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from almanac.llm.warc import archive_pages, compress_record, encode_record, read_records

BIG = "<p>" + "é" * 600


def test_round_trip_and_revisits(spark, tmp_path):
    rows = [(1, "http://a/\r\nWARC-Type: x", BIG), (5, None, BIG), (3, "http://b", BIG), (2, "http://c", "x"), (4, "http://d", "x"), (6, "http://e", None), (7, "f", "\r\n\r\nWARC/1.1\r\n"), (5, None, BIG), (None, "g", BIG), (None, "h", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    got = archive_pages(pages, str(tmp_path / "a")).drop("url").collect()
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == BIG and page != 5
        want.append((page, len(data), sha1(data).hexdigest(), "revisit" if revisit else "response", 5 if revisit else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert archive_pages(pages.limit(0), str(tmp_path / "b")).count() == 0


def test_filters_columns_and_manifest(spark, tmp_path):
    pages = spark.range(50).selectExpr("id page_id", "concat('http://h', id % 3, '/', id) url", "repeat('z', 2000) html")
    archive_pages(pages, str(tmp_path))
    (tmp_path / "part-lost.warc.gz").write_bytes(gzip.compress(b"left by a lost task"))
    folder, columns = str(tmp_path), "record_type string, target_uri string"
    assert read_records(spark, folder, F.col("record_type") == "response", columns).collect() == [("response", "http://h1/49")]
    some = F.col("target_uri").startswith("http://h2/") & F.col("record_type").isin("revisit", "other")
    assert read_records(spark, folder, some, columns).count() == 16
    assert read_records(spark, folder, F.length("target_uri") == 11, columns).count() == 10


def test_filters_of_one_use_do_not_reach_another(spark, tmp_path):
    pages = spark.range(9).selectExpr("id page_id", "concat('u', id) url", "string(id) html")
    records = archive_pages(pages, str(tmp_path))
    first, second = records.where("url = 'u1'"), records.where("url = 'u2'")
    assert sorted(r.page_id for r in first.union(second).collect()) == [1, 2]
    assert (first.count(), records.count()) == (1, 9)


def record(number, payload):
    return encode_record({"record_id": f"r{number}", "record_type": "response", "target_uri": f"u{number}", "payload": payload})


def test_unwanted_payloads_are_not_inflated(spark, tmp_path):
    """A payload damaged for this test goes unnoticed until it is asked for."""
    noise = random.Random(2).randbytes(3_000_000)
    members = [compress_record(record(i, noise if i == 1 else b"text")) for i in range(3)]
    assert gzip.decompress(members[1]) == record(1, noise)
    damaged = bytearray(members[1])
    damaged[1_500_000:1_500_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(members[0] + damaged + members[2])
    whole = read_records(spark, str(tmp_path), F.col("record_id").isin("r0", "r2"))
    assert [r.payload for r in whole.collect()] == [b"text"] * 2
    lengths = read_records(spark, str(tmp_path), schema="payload_length long")
    assert [r.payload_length for r in lengths.collect()] == [4, 3_000_000, 4]
    with pytest.raises(PySparkException, match="decompressing"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_archives_from_elsewhere(spark, tmp_path, name):
    """Plain archives, and gzip members without a length behind some that tell theirs."""
    pack = [compress_record, gzip.compress, gzip.compress] if name.endswith("gz") else [bytes] * 3
    (tmp_path / name).write_bytes(b"".join(p(record(i, b"x" * 5000 * i)) for i, p in enumerate(pack)))
    path = str(tmp_path / name)
    assert [(r.record_id, len(r.payload)) for r in read_records(spark, path).collect()] == [("r0", 0), ("r1", 5000), ("r2", 10000)]
    assert [r.target_uri for r in read_records(spark, path, F.col("record_id") == "r2").collect()] == ["u2"]
