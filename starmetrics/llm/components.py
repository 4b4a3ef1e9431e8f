"""Connected components of a link table, as rounds of joins and aggregations.

Two steps alternate until nothing changes: every node hands its larger neighbours to its smallest
neighbour, then every node hands its smaller neighbours to the smallest of them.  Each component
ends as a star around its smallest node.  The number of rounds grows with the logarithm of the
longest path, no node's neighbours are ever gathered in one row, and every round is stored in the
shared checkpoint folder, so that lost executors cost at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Links with a null end and links from a node to itself are ignored, so a node with no other link
    has no row.  Repeated links change nothing; an empty table gives an empty result.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(smallest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        handed = links.join(smallest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        links = stored(handed.unionByName(smallest.withColumnRenamed("low", "b")).distinct(), "links")
        before, now = now, _state(links)
    nodes = links.select(a.alias("node"), b.alias("component"))
    return nodes.unionByName(links.select(b.alias("node"), b.alias("component")).distinct())
