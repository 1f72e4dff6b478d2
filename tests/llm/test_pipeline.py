"""The corpus pipeline on the sample tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

import corpus_pipeline
from almanac.llm import packing, queries


def test_stages_pass_documents_on(spark, tables_root, tmp_path):
    tables = f"{tables_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
            after = docs.count()
            assert 0.6 * before < after <= before, name
            before = after
            texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    ids = defaultdict(bytes)
    for piece in docs.orderBy("doc_id", "start").collect():
        ids[piece.doc_id] += piece.ids
    decode = packing.load_encoding(queries.ranks_path()).decode
    assert {doc: decode(np.frombuffer(x, "<u4")[:-1].tolist()) for doc, x in ids.items()} == texts
