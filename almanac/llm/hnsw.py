"""Approximate nearest neighbours by inner product, with a navigable small-world graph per shard.

A graph's nodes are ordered so that each layer is a prefix of the one below.  Every layer is a flat
array with a fixed number of neighbours for each node, so an index is a few arrays in a table row.
Searches and insertions run for a block of vectors at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from almanac.session import scratch_path

LINKS, TOP, SHRINK, BLOCK = 24, 512, 16, 512


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Column numbers of the largest scores of each row, in falling order."""
    count = min(count, scores.shape[1])
    part = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    order = np.argsort(-np.take_along_axis(scores, part, 1), axis=1, kind="stable")
    return np.take_along_axis(part, order, 1)


def beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes (or -1) and their scores that a walk from ``entries`` finds."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links)), dtype=bool)
    seen[rows, entries] = True
    nodes = np.full((len(queries), width), -1)
    scores = np.full((len(queries), width), -np.inf, dtype=np.float32)
    fresh = np.ones((len(queries), width), dtype=bool)
    start = np.sort(entries[:, :width], axis=1)
    again = np.column_stack([np.zeros(len(start), dtype=bool), start[:, 1:] == start[:, :-1]])
    nodes[:, : start.shape[1]] = np.where(again, -1, start)
    scores[:, : start.shape[1]] = np.where(again, -np.inf, np.einsum("qd,qkd->qk", queries, points[start]))
    while True:
        waiting = np.where(fresh & (nodes >= 0), scores, -np.inf)
        active = np.flatnonzero(waiting.max(axis=1) > -np.inf)
        if not active.size:
            order = _best(scores, width)
            return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
        own = active[:, None]
        pick = _best(waiting[active], 4)
        valid = np.take_along_axis(waiting[active], pick, 1) > -np.inf
        fresh[own, pick] = False
        near = np.where(valid[:, :, None], links[nodes[own, pick]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[(near >= 0) & seen[own, near]] = -1
        at, k = np.nonzero(near >= 0)
        seen[active[at], near[at, k]] = True
        found = np.full(near.shape, -np.inf, dtype=np.float32)
        found[at, k] = np.einsum("nd,nd->n", queries[active[at]], points[near[at, k]])
        all_nodes, all_scores = np.hstack([nodes[active], near]), np.hstack([scores[active], found])
        all_fresh = np.hstack([fresh[active], np.ones(near.shape, dtype=bool)])
        keep = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        nodes[active], scores[active], fresh[active] = (np.take_along_axis(x, keep, 1) for x in (all_nodes, all_scores, all_fresh))


def _spread(points: np.ndarray, nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Of each row's candidates (best first), those nearer to the row's point than to a chosen one.

    Places left over go to the best of the others, so every row has as many links as it can.
    """
    vectors = points[nodes]
    between = np.einsum("rkd,rjd->rkj", vectors, vectors)
    chosen = np.zeros(nodes.shape, dtype=bool)
    for j in range(nodes.shape[1]):
        blocked = (chosen & (between[:, j] > scores[:, j, None])).any(axis=1)
        chosen[:, j] = ~blocked & (nodes[:, j] >= 0) & (chosen.sum(axis=1) < count)
    rank = np.where(chosen, 0, 1) * nodes.shape[1] + np.arange(nodes.shape[1]) + np.where(nodes < 0, 1 << 20, 0)
    return np.take_along_axis(nodes, np.argsort(rank, axis=1)[:, :count], 1)


@dataclass
class Graph:
    """Vectors (lifted to equal length) and the neighbours of each layer, widest layer first."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 64) -> Graph:
        """Link every vector.  A further component brings all to one length, so that the order by
        inner product is an order by distance, which a graph can be walked by."""
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        lift = np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))
        graph = cls(np.column_stack([vectors, lift]).astype(np.float32), [])
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(max(TOP, sizes[-1] // SHRINK))
        for size in reversed(sizes):
            graph._add_layer(size, width)
        return graph

    def entries(self, queries: np.ndarray, depth: int, linked: int) -> np.ndarray:
        """Start nodes for a search in layer ``depth``, of which the first ``linked`` have links.

        All queries are compared with the whole top layer and walk down from there.
        """
        nodes = top = _best(queries @ self.points[: len(self.layers[-1])].T, 8)
        for links in reversed(self.layers[depth + 1 : -1]):
            nodes = beam_search(self.points, links, queries, nodes, 16)[0][:, :8]
            nodes = np.where(nodes < 0, top, nodes)
        return np.where(nodes < linked, nodes, top)

    def _add_layer(self, size: int, width: int) -> None:
        points, first = self.points, min(size, TOP)
        links = np.full((size, LINKS), -1, dtype=np.int32)
        score = points[:first] @ points[:first].T
        np.fill_diagonal(score, -np.inf)
        if first > 1:
            near = _best(score, min(width, first - 1))
            found = _spread(points, near, np.take_along_axis(score, near, 1), LINKS)
            links[:first, : found.shape[1]] = found
        done = first
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + BLOCK))
            batch = points[new]
            nodes, scores = beam_search(points, links[:done], batch, self.entries(batch, -1, done), width)
            among = batch @ batch.T
            np.fill_diagonal(among, -np.inf)
            mates = _best(among, 8)
            nodes = np.hstack([nodes, new[mates]])
            scores = np.hstack([scores, np.take_along_axis(among, mates, 1)])
            order = _best(scores, width)
            nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
            links[new] = _spread(points, nodes, scores, LINKS)
            self._link_back(links, new)
            done = new[-1] + 1
        self.layers.insert(0, links)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Offer the new nodes to the nodes they chose, which keep their best spread."""
        target, source = links[new].ravel(), np.repeat(new, LINKS)
        source, target = source[target >= 0], target[target >= 0]
        score = np.einsum("nd,nd->n", self.points[source], self.points[target])
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        hosts, start, counts = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(target.size) - np.repeat(start, counts)
        offers = np.full((hosts.size, LINKS), -1)
        held = rank < LINKS
        offers[np.repeat(np.arange(hosts.size), counts)[held], rank[held]] = source[held]
        nodes = np.hstack([links[hosts], offers])
        for i in range(0, hosts.size, 2048):
            part, at = nodes[i : i + 2048], hosts[i : i + 2048]
            part = np.sort(part, axis=1)
            part[:, 1:][part[:, 1:] == part[:, :-1]] = -1
            score = np.where(part >= 0, np.einsum("nd,nkd->nk", self.points[at], self.points[part]), -np.inf)
            order = _best(score, part.shape[1])
            links[at] = _spread(self.points, np.take_along_axis(part, order, 1), np.take_along_axis(score, order, 1), LINKS)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The nodes nearest to each query (or -1), best first."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        if len(self.layers) == 1:
            return _best(queries @ self.points.T, width)
        return beam_search(self.points, self.layers[0], queries, self.entries(queries, 0, len(self.points)), width)[0]


def _usable(embeddings: DataFrame) -> DataFrame:
    """Ids, finite non-zero vectors in double precision, and a key that equal vectors share."""
    vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where(finite & F.exists("vector", lambda x: x != 0)).withColumn("key", F.xxhash64("vector"))
    )


def build_index(embeddings: DataFrame, folder: str, k: int = 20, rows_per_shard: int = 16_384) -> DataFrame:
    """Index all usable vectors and store the index in ``folder``: one row for each shard.

    Equal vectors are one node, which lists its k + 1 smallest ids: no search for k neighbours can
    need more of them.  Shards take vectors by hash and hold about ``rows_per_shard`` nodes.
    """
    rows = _usable(embeddings)
    ranked = rows.select("key", "vec_id").distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    )
    ids = ranked.where(F.col("rank") <= k + 1).groupBy("key").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    vectors = rows.groupBy("key").agg(F.first("vector").alias("vector"))
    nodes = vectors.join(ids, "key").checkpoint()
    shards = max(1, -(-nodes.count() // rows_per_shard))
    size = F.size("vector")

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key")
        vectors = np.stack(part["vector"].to_numpy())
        graph = Graph.build(vectors)
        ids = part["ids"].to_list()
        return pd.DataFrame({
            "size": [vectors.shape[1]], "shard": [part["shard"].iloc[0]], "vectors": [vectors.tobytes()],
            "layers": [[x.tobytes() for x in graph.layers]],
            "ids": [np.concatenate(ids).astype(np.int64).tobytes()], "ends": [np.cumsum([len(x) for x in ids]).tobytes()],
        })

    placed = nodes.withColumns({"size": size, "shard": F.pmod("key", F.lit(shards)).cast("int")})
    schema = "size int, shard int, vectors binary, layers array<binary>, ids binary, ends binary"
    placed.groupBy("size", "shard").applyInPandas(build, schema).write.parquet(folder)
    return embeddings.sparkSession.read.parquet(folder)


def _search_shard(row: dict, queries: np.ndarray, k: int, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, the ids of the k nearest vectors and their exact scores."""
    vectors = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
    norms = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
    graph = Graph(points, [np.frombuffer(x, dtype=np.int32).reshape(-1, LINKS) for x in row["layers"]])
    ids, ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64)
    starts = np.append(0, ends[:-1])
    for i in range(0, len(queries), BLOCK):
        found = graph.search(queries[i : i + BLOCK], width)
        for j, nodes in enumerate(found):
            nodes = nodes[nodes >= 0]
            exact = (vectors[nodes] * queries[i + j]).sum(axis=1)
            own = np.concatenate([ids[starts[n] : ends[n]] for n in nodes])
            score = np.repeat(exact, (ends - starts)[nodes])
            order = np.lexsort((own, -score))[:k]
            yield i + j, own[order], score[order]


def nearest_neighbours(
    queries: DataFrame, index: DataFrame, k: int = 20, width: int = 256, block_rows: int = 16_384
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest indexed vectors of each query.

    ``queries`` has vec_id and embedding, as the indexed table has; a vector is not its own
    neighbour.  Nearness is the inner product in double precision, ties going to the smaller id.
    Vectors are compared with those of their own length.  Null, zero and non-finite vectors and
    null ids take no part.  Equal query vectors are searched once; blocks of them meet every shard.
    A shard is sent and decoded once for each block of about ``block_rows`` vectors, which should
    therefore be about as large as a shard.
    ``width`` is the number of candidates kept on a walk: more find more and take longer.
    """
    asked = _usable(queries).distinct().checkpoint()
    distinct = asked.groupBy("key").agg(F.first("vector").alias("vector")).withColumn("size", F.size("vector"))
    blocks = max(1, -(-asked.count() // block_rows))
    packed = (
        distinct.groupBy("size", F.pmod("key", F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("key", "vector")).alias("asked"))
    )
    shards = index.select("size", "shard")
    work = packed.join(shards, "size").join(index, ["size", "shard"]).drop("block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, asked in enumerate(batch.column("asked")):
                row = batch.slice(i, 1).drop_columns(["asked"]).to_pylist()[0]
                keys, vectors = asked.values.field("key").to_numpy(), asked.values.field("vector").flatten().to_numpy()
                found = _search_shard(row, vectors.reshape(len(keys), -1), k + 1, width)
                while some := list(islice(found, BLOCK)):
                    numbers, ids, scores = zip(*some, strict=True)
                    columns = [np.repeat(keys[list(numbers)], [x.size for x in ids]), np.concatenate(ids), np.concatenate(scores)]
                    yield pa.record_batch([pa.array(x) for x in columns], ["key", "vec_id", "score"])

    found = work.mapInArrow(search, "key long, vec_id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    merged = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    pairs = asked.select(F.col("vec_id").alias("query_id"), "key").join(merged, "key").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_table(embeddings: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Index ``embeddings`` on the shared folder and find the k nearest neighbours of ``queries``."""
    index = build_index(embeddings, scratch_path(embeddings.sparkSession, "graph-index"), k)
    return nearest_neighbours(queries, index, k)
