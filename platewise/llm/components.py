"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import checkpointed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links lead to.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller neighbours do.  Each
    component ends as a star around its smallest node, after a number of
    rounds that grows with the logarithm of its size.  Only per-node minima
    and joins are used, so no task holds a whole component, and each round is
    checkpointed.  Smallest nodes themselves, nodes without links and links
    with a null end are left out.
    """
    ends = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
    edges = checkpointed(ends.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("to"))).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("to").alias("component"))
        before = state
        # A node's smallest neighbour, or itself if it has only larger ones.
        down = edges.groupBy("node").agg(F.min("to").alias("least")).withColumnRenamed("node", "to")
        moved = edges.join(down, "to", "left").select("node", F.coalesce("least", "to").alias("to"))
        least = moved.groupBy("node").agg(F.min("to").alias("least"))
        rest = moved.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = checkpointed(rest.where(F.col("node") > F.col("to")).union(least).distinct())
