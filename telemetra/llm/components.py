"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra import session as sess


def components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component` (its smallest node) for every node of `links`
    (columns a and b, in either direction) that is linked to a smaller one.

    Rounds of large-star and small-star steps hang every node ever closer to the
    smallest of its component; each round is checkpointed.
    """
    sess.ensure_checkpoint_dir(links.sparkSession)
    edges = (links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component"))
        before = state
        both = edges.unionAll(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        large = (both.join(lowest, "node").filter("to > node")
                 .select(F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct())
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        edges = (large.join(lowest, "node").filter("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .unionAll(lowest).distinct().checkpoint())
