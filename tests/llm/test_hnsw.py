"""Graph search against exact search."""

from __future__ import annotations

import numpy as np
import pytest

from almanac.llm.hnsw import Graph, build_index, nearest_neighbours, search_table


def clustered(n, size, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, size))
    return centres[rng.integers(0, 40, n)] + 0.4 * rng.normal(size=(n, size))


@pytest.mark.parametrize("scale", [False, True])
def test_recall_of_one_graph(scale):
    vectors = clustered(10_000, 32)
    if scale:  # vectors of very different lengths
        vectors *= np.random.default_rng(1).uniform(0.2, 3, (len(vectors), 1))
    graph, queries = Graph.build(vectors), vectors[::20]
    assert len(graph.layers) == 3
    want = np.argsort(-(queries @ vectors.T), axis=1)[:, :20]
    got = graph.search(queries, 128)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(got, want, strict=True)]) >= 0.95


def test_table_search(spark, tmp_path):
    vectors = clustered(400, 8).astype(np.float32).tolist()
    vectors[100:200] = [vectors[100]] * 100  # a third of all rows may be equal
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [1.0] * 7), (1080, [1.0, 2.0]), (None, [1.0] * 8), (7, vectors[7])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    got = search_table(table, table.where("vec_id % 20 = 0"), 20).collect()
    data = np.array(vectors)
    for query in range(0, 400, 20):
        score = (data * data[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:20]
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 21))
        assert [r[1] for r in own] == want
        assert np.allclose([r[2] for r in own], score[want], rtol=1e-12)
    assert {r.query_id for r in got} == set(range(0, 400, 20))
    assert search_table(table.limit(0), table, 20).count() == 0


def test_recall_over_several_shards(spark, tmp_path):
    """Shards large enough to be walked, several blocks of queries, and merged results."""
    vectors = clustered(6000, 16, seed=2).astype(np.float32)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>")
    index = build_index(table, str(tmp_path / "index"), rows_per_shard=1500)
    assert index.count() == 4
    got = nearest_neighbours(table.where("vec_id % 20 = 0"), index, 20, block_rows=100).toPandas()
    data, hits = vectors.astype(np.float64), []
    for query, found in got.groupby("query_id"):
        score = data @ data[query]
        score[query] = -np.inf
        hits.append(len(set(np.argsort(-score)[:20]) & set(found["vec_id"])) / 20)
        assert np.allclose(found["score"], score[found["vec_id"]], rtol=1e-12)
    assert len(hits) == 300 and len(got) == 6000
    assert np.mean(hits) >= 0.9
