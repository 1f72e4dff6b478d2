"""The tree of conversation beginnings: how many conversations share which first turns.

A node stands for one sequence of first turns.  Totals over subtrees come from tree contraction:
rounds of joins rake leaves into their parents and splice out every other node of unary chains, so
a conversation of thousands of turns takes a dozen rounds.  The spliced nodes then get their totals
from the nodes below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.storage import stored

#: Odd multipliers of two independent polynomial hashes modulo 2^64.
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)

_NODE = "struct<a: long, b: long>"
_STEPS = f"conv_id long, depth long, node {_NODE}, parent {_NODE}, words long"


def _powers(exponents: np.ndarray) -> np.ndarray:
    """Both bases to the given powers, one row for each."""
    return np.power(_BASES[None, :], exponents.astype(np.uint64)[:, None])


def _ids(hashes: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(hashes[:, i].view(np.int64)) for i in (0, 1)], ["a", "b"])


def _hashes(ids: pa.Array) -> np.ndarray:
    return np.column_stack([part.to_numpy().view(np.uint64) for part in ids.flatten()])


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and hash of each turn's sequence, counted from where this partition begins.

    ``joined`` marks turns of the partition's first conversation, which may have begun before.
    """
    part, row, first, last = TaskContext.get().partitionId(), 0, None, None
    depth, total = 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column(0).to_numpy()
        turns = np.column_stack([batch.column(i).to_numpy().view(np.uint64) for i in (1, 2)])
        starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        lengths = np.diff(np.append(starts, conv.size))
        first = conv[0] if first is None else first
        carried = np.where(conv == last, depth, 0) if last is not None else np.zeros(conv.size, np.int64)
        place = np.arange(conv.size) - np.repeat(starts, lengths) + carried
        terms = turns * _powers(place)
        sums = np.cumsum(terms, axis=0, dtype=np.uint64)
        before = np.repeat((sums - terms)[starts], lengths, axis=0)
        sums = sums - before + np.where((carried > 0)[:, None], total, np.uint64(0))
        yield pa.record_batch([
            batch.column(0), pa.array(place + 1), _ids(sums), _ids(sums - terms), batch.column(3),
            pa.array(np.full(conv.size, part, np.int32)), pa.array(np.arange(row, row + conv.size)), pa.array(conv == first),
        ], ["conv_id", "depth", "node", "parent", "words", "part", "row", "joined"])
        row, last, depth, total = row + conv.size, conv[-1], int(place[-1]) + 1, sums[-1]


def prefixes(turns: DataFrame, order_by: list[str]) -> DataFrame:
    """conv_id, depth, node, parent and words of each turn; node identifies the turns up to it.

    Turns are sorted across partitions, so a conversation of any length is spread over tasks.  What
    a partition has to add to its first conversation comes from one row of each partition.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    order = [F.col("conv_id"), *(F.col(c).asc_nulls_first() for c in order_by), *text]
    ordered = turns.where("conv_id IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order)
    hashed = ordered.select(
        F.col("conv_id").cast("long"), F.xxhash64(*text), F.xxhash64(F.lit("turn"), *text),
        F.regexp_count(text[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
    )
    steps = stored(hashed.mapInArrow(_number, f"{_STEPS}, part int, row long, joined boolean"), "turns")
    ends = steps.groupBy("part").agg(F.max_by(F.struct("conv_id", "depth", "node", "joined"), "row").alias("end"))
    # One row for each partition, whatever the number of turns.
    carry, open_conv, depth, total = {}, None, 0, np.zeros(2, np.uint64)
    for part, end in sorted((r["part"], r["end"]) for r in ends.collect()):
        carry[part] = open_conv, depth, total
        local = np.array(end["node"], dtype=np.int64).view(np.uint64)
        if end["joined"] and end["conv_id"] == open_conv:
            total = total + local * _powers(np.array([depth]))[0]
            depth += end["depth"]
        else:
            open_conv, depth, total = end["conv_id"], end["depth"], local

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, place, part = (batch.column(i).to_numpy() for i in (0, 1, 5))
            ids = [_hashes(batch.column(i)) for i in (2, 3)]
            for p in np.unique(part).tolist():
                open_conv, depth, total = carry[p]
                if depth:
                    late = (part == p) & (conv == open_conv)
                    place = np.where(late, place + depth, place)
                    ids = [np.where(late[:, None], x * _powers(np.array([depth])) + total, x) for x in ids]
            columns = [batch.column(0), pa.array(place), *map(_ids, ids), batch.column(4)]
            yield pa.record_batch(columns, ["conv_id", "depth", "node", "parent", "words"])

    return steps.select("conv_id", "depth", "node", "parent", "words", "part").mapInArrow(finish, _STEPS)


def _node(a: Column | None, b: Column | None) -> Column:
    return F.struct(a.alias("a"), b.alias("b")).cast(_NODE)


def _combined(node: str) -> Column:
    """Exclusive or of node ids: of a single node, the id itself."""
    return _node(F.bit_xor(f"{node}.a"), F.bit_xor(f"{node}.b"))


def _changed(node: str, change: str) -> Column:
    zero = F.lit(0).cast("long")
    return _node(*(F.col(f"{node}.{x}").bitwiseXOR(F.coalesce(f"{change}.{x}", zero)) for x in "ab"))


def _added(values: list[str]) -> list[Column]:
    return [(F.col(v) + F.coalesce(f"{v}_up", F.lit(0))).alias(v) for v in values]


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """node and, for each of ``values``, the sum over the node and all nodes below it.

    ``nodes`` has node and parent (each a struct of two numbers; parent is null at the root), depth
    and the values.  A round first rakes all leaves into their parents.  It then splices out nodes
    with one child whose depth has the round's bit set while their parent's has not: no two
    neighbours go at once, and a chain halves.  A node keeps its children's number and combined id,
    so that both steps are one aggregate and one join on distinct nodes.
    """
    sums = [F.sum(v).alias(f"{v}_up") for v in values]
    inner = nodes.where("parent IS NOT NULL")
    children = inner.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), _combined("node").alias("child"))
    live = stored(nodes.join(children, "node", "left").select(
        "node", "parent", "depth", (F.col("depth") - 1).alias("above"), F.coalesce("children", F.lit(0)).alias("children"),
        "child", *values,
    ), "tree")
    bits = max((live.agg(F.max("depth")).first()[0] or 0).bit_length(), 1)
    removed, number = [], 0
    while not live.where("parent IS NOT NULL").isEmpty():
        bit = F.lit(1 << number % bits).cast("long")
        leaf = (F.col("children") == 0) & F.col("parent").isNotNull()
        raked = live.where(leaf).groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), _combined("node").alias("change"), *sums
        )
        alone = (F.col("children") == F.coalesce("gone", F.lit(0)) + 1) & F.col("parent").isNotNull()
        state = live.join(raked, "node", "left").select(
            "node", "parent", "depth", "above", (F.col("children") - F.coalesce("gone", F.lit(0))).alias("children"),
            _changed("child", "change").alias("child"), *_added(values),
            F.when(leaf, "leaf").when(
                alone & (F.col("depth").bitwiseAND(bit) != 0) & (F.col("above").bitwiseAND(bit) == 0), "spliced"
            ).otherwise("live").alias("state"),
        )
        gone = state.where("state = 'spliced'")
        swapped = _changed("node", "child").alias("change")
        nothing = {v: F.lit(None).cast("long") for v in values}
        news = gone.select(F.col("parent").alias("node"), swapped, _node(F.lit(None), F.lit(None)).alias("to"), F.lit(None).cast("long").alias("to_depth"), *values)
        news = news.unionByName(gone.select(
            F.col("child").alias("node"), _node(F.lit(None), F.lit(None)).alias("change"),
            F.col("parent").alias("to"), F.col("above").alias("to_depth"), *(x.alias(v) for v, x in nothing.items()),
        ))
        news = news.groupBy("node").agg(
            _combined("change").alias("change"), F.max("to_depth").alias("to_depth"), _combined("to").alias("to"), *sums
        )
        state = stored(state.join(news, "node", "left").select(
            "node", F.when(F.col("to_depth").isNotNull(), F.col("to")).otherwise(F.col("parent")).alias("parent"), "depth",
            F.coalesce("to_depth", "above").alias("above"), "children", _changed("child", "change").alias("child"),
            *_added(values), "state",
        ), "tree")
        removed.append(state.where("state <> 'live'").select("node", F.when(F.col("state") == "spliced", F.col("child")).alias("below"), *values))
        live, number = state.where("state = 'live'").drop("state"), number + 1
    # A spliced node lacks what is below it: follow the pointers, twice as far each time.
    totals = live.select("node", F.lit(None).cast(_NODE).alias("below"), *values)
    for rows in removed:
        totals = totals.unionByName(rows)
    for _ in range(number.bit_length()):
        totals = stored(totals, "totals")
        further = totals.select(F.col("node").alias("below"), F.col("below").alias("next"), *(F.col(v).alias(f"{v}_up") for v in values))
        totals = totals.join(further, "below", "left").select("node", F.col("next").alias("below"), *_added(values))
    return totals.select("node", *values)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of the ids at each node; rows come sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, conv in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key == node:
                digest.update(b",%d" % conv)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(b"%d" % conv)
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([x]) for x in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id; a parent of very many children is sent to them instead."""
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    most = nodes.count() // 1000
    # At most 1000 parents can have over a thousandth of all nodes as children.
    crowded = F.broadcast(parents.where(F.col("n_children") > most).drop("n_children"))
    others = parents.where(F.col("n_children") <= most).drop("n_children")
    return nodes.join(crowded, "parent").unionByName(
        nodes.join(crowded, "parent", "left_anti").join(others, "parent", "left"), allowMissingColumns=True
    )


def prefix_tree(turns: DataFrame, order_by: tuple[str, ...] = ("turn",), conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text), the empty one included.

    conv_id is the smallest conversation that begins so, parent_conv_id that of the sequence without
    its last turn (null at the root), n_convs the number of such conversations, n_children and
    n_leaves the sequences that go on by one turn and those below that do not go on.  saved_tokens
    sums (n_convs - 1) times the words of the last text over the node and all below: what is saved
    if shared beginnings are processed once.  ends_sha256 is the SHA-256 of the ids, ascending and
    joined by commas, of the conversations that end here.

    ``turns`` has conv_id, role, text and the columns of ``order_by``; nulls come first, ties are
    ordered by role and text, and repeated rows are repeated turns.  Null roles and texts count as
    empty.  Rows without a conv_id are left out.  ``conversations`` (conv_id) may name conversations
    without turns.  Without any conversation there is no row.
    """
    steps = stored(prefixes(turns, list(order_by)), "prefixes")
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    root = _node(F.lit(0), F.lit(0))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        ends = ends.unionByName(silent.join(ends, "conv_id", "left_anti").withColumn("node", root))
    ends = stored(ends, "ends")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("words").alias("words"),
    )
    whole = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast(_NODE).alias("parent"), F.lit(0).cast("long").alias("words"),
    )
    nodes = nodes.unionByName(whole)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").na.fill(0, ["n_children"]), "nodes")
    totals = subtree_totals(nodes.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    ), ["n_leaves", "saved_tokens"])
    digests = ends.select("node.*", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _digests, "a long, b long, ends_sha256 string"
    ).select(_node(F.col("a"), F.col("b")).alias("node"), "ends_sha256")
    return _with_parents(nodes).join(totals, "node").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
