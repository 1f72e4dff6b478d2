"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a, b): columns node, root.

    Alternates two contractions until nothing changes: every node hangs its larger neighbours on
    its smallest one, then its smaller neighbours likewise.  The number of links never grows and
    long chains shrink geometrically, so few passes do.  Each pass ends in a checkpoint on the
    shared folder.  Roots without a smaller neighbour are left out, and so are links with a null.
    """
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
