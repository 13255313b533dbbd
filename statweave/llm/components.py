"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statweave.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, component) for every node with a link.

    ``links`` has two columns of one orderable type, a link per row, in any
    direction; nulls, repeats and links of a node to itself are ignored. In each
    round every node ties itself and its neighbours to the smallest of them,
    which about halves the length of any chain, until nothing changes and every
    component is a star around its smallest node. A node with very many links is
    reduced by partial aggregation, and adaptive execution can split the join.
    """
    a, b = links.columns
    known = None
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node > component")
    links = saved(links.where(F.col("component").isNotNull()).distinct(), "links")
    while (state := _state(links)) != known:
        known = state
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        tied = both.join(least, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        links = saved(tied.union(least.toDF("node", "component")).where("node > component").distinct(), "links")
    return links.union(links.select("component", "component").distinct())


def _state(links: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "component")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(0xFFFFFFFF))).first())
