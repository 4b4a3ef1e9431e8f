"""A dataset manifest: one digest for all documents, and for each document the proof that it belongs.

The documents of one source, in the order of their ids, are the leaves of a tree; every ``FANOUT``
neighbours have the SHA-256 of their joined digests as their parent.  The roots of these trees, in the
order of the sources, are the leaves of a last tree, whose root stands for the dataset.  A document's
proof lists the siblings met on the way up: with it, its digest alone is enough to work out the root.

Proofs are put together by pointer jumping.  At first every node points to its parent and holds the
siblings that this step needs.  Then each node takes over what its target holds: the distance doubles
with every join, so a tree of height ``h`` takes about log2(h) of them, whatever the number of leaves.
Only inner nodes take part, a sixteenth of the documents; the leaves below one node share its path.

Digests are lower-case hex text, and joined digests are hashed as such.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.common import stored

FANOUT = 16
#: Name of the tree over the sources; a source's own tree is named "=" and the source, or "" for null.
DATASET = ">"
PATH = "array<struct<left: string, right: string>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else the value's number of UTF-8 bytes, a colon and the value."""
    def field(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf's siblings to those below the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``place`` in their ``tree``, from 0, and the number ``n`` of its rows.

    Rows are cut into sorted ranges, so a large tree spreads over many tasks; copies of a row, which
    may take each other's places, are told apart by where they were read.
    """
    order = ("tree", *order, "copy")
    ranged = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(ranged.drop("copy").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("serial")), "leaves")
    parts = numbered.groupBy("tree", "part").agg(F.min("serial").alias("low"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    parts = parts.select("tree", "part", (before - F.col("low")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return numbered.join(parts, ["tree", "part"]).withColumn("place", F.col("serial") + F.col("shift")).drop(
        "part", "serial", "shift")


def _runs(nodes: DataFrame, *columns: str) -> DataFrame:
    """(tree, n, place, members): every ``FANOUT`` neighbours of a tree in one row; n and place are those of the rows."""
    run = F.floor(F.col("place") / FANOUT).alias("place")
    return nodes.groupBy("tree", run, F.ceil(F.col("n") / FANOUT).alias("n"), (F.col("n") == 1).alias("alone")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), *columns))).alias("members"))


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda member: member["digest"]), "")


def _step(members: Column, at: Column) -> Column:
    """The siblings to the left and right of the member at position ``at``, counted from 0."""
    return F.struct(_joined(F.slice(members, F.lit(1), at)).alias("left"),
                    _joined(F.slice(members, at + 2, F.lit(FANOUT))).alias("right"))


def _node(level: Column | int, place: Column | str, tree: Column | str = "tree") -> Column:
    level, place = (F.lit(level) if isinstance(level, int) else level), (F.col(place) if isinstance(place, str) else place)
    return F.struct(F.col(tree) if isinstance(tree, str) else tree, level.alias("level"), place.cast("long").alias("place"))


def _grown(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Grow trees from their nodes (tree, n, place, digest) on one level up to their roots.

    Returns the link of every node to its parent (node, target, path, subroot) and the roots (tree, level, digest).
    """
    tops = nodes.where("n = 1").select("tree", F.lit(level).alias("level"), "digest")
    links = None
    for _ in range(math.ceil(math.log(nodes.agg(F.max("n")).first()[0] or 1, FANOUT) - 1e-9)):
        runs = stored(_runs(nodes.where("n > 1"), "digest"), "tree-nodes")
        steps = F.transform("members", lambda member, at: F.struct(member["at"].alias("at"), _step(F.col("members"), at).alias("step")))
        parent = _node(level + 1, "place").alias("target")
        new = runs.select("tree", parent, F.inline(steps)).select(
            _node(level, "at").alias("node"), "target", F.array("step").cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
        links = new if links is None else links.unionByName(new)
        nodes, level = runs.select("tree", "n", "place", F.sha2(_joined(F.col("members")), 256).alias("digest")), level + 1
        tops = tops.unionByName(nodes.where("n = 1").select("tree", F.lit(level).alias("level"), "digest"))
    return links, tops


def _paths_to_root(links: DataFrame, root: Column, height: int) -> DataFrame:
    """Double the distance of every link until all of them end at the root."""
    reach = 1
    while reach < height:
        # A target lies at least ``reach`` levels above the lowest nodes, so few rows can be one.
        high = (F.col("node.level") > reach) | (F.col("node.tree") == DATASET)
        onward = links.where(high).select(F.col("node").alias("target"), F.col("target").alias("next"),
                                          F.col("path").alias("rest"), F.col("subroot").alias("passed"))
        there = F.col("target") == root
        jumped = links.where(~there).join(onward, "target").select(
            "node", F.col("next").alias("target"), F.concat("path", "rest").alias("path"), F.coalesce("subroot", "passed").alias("subroot"))
        links = stored(links.where(there).unionByName(jumped), "tree-links")
        reach *= 2
    return links


def prove(docs: DataFrame, leaf: Column, claimed: Column | None = None, id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """(id, leaf, claimed, subroot, root, path) for every row of ``docs``; other columns are left out.

    ``leaf`` is the digest of a row (see ``digest``); ``claimed`` is a second one to hold against the
    manifest, such as that of a received copy, and is passed on as it is.  Rows with equal ids follow
    each other by leaf, null ids come first, and a null source is a source of its own.  Repeated rows
    are leaves of their own.  An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    claimed = F.lit(None).cast("string") if claimed is None else claimed
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("doc"), leaf.alias("digest"), claimed.alias("claimed"))
    runs = stored(_runs(_placed(leaves, "doc", "digest"), "doc", "digest", "claimed"), "leaf-runs")
    members = F.col("members")
    # The only leaf of a source is its root as it is.
    above = F.when(F.col("alone"), F.get(members, F.lit(0))["digest"]).otherwise(F.sha2(_joined(members), 256))
    links, subroots = _grown(runs.select("tree", "n", "place", above.alias("digest")), 1)
    tops = stored(_placed(subroots.withColumnRenamed("tree", "source").withColumn("tree", F.lit(DATASET)), "source"), "subroots")
    upper, roots = _grown(tops.select("tree", "n", "place", "digest"), 0)
    into = tops.select(
        _node(F.col("level"), F.lit(0), F.col("source").alias("tree")).alias("node"), _node(0, "place").alias("target"),
        F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"))
    for more in (links, upper):
        into = into if more is None else into.unionByName(more)
    root = roots.first()
    level, value = (root["level"], root["digest"]) if root else (0, None)
    height = 1 + level + (tops.agg(F.max("level")).first()[0] or 0)
    paths = _paths_to_root(stored(into, "tree-links"), _node(level, F.lit(0), F.lit(DATASET).alias("tree")), height)

    def with_path(member: Column, at: Column) -> Column:
        own = F.when(F.col("alone"), F.array().cast(PATH)).otherwise(F.array(_step(members, at)).cast(PATH))
        return F.struct(member["doc"].alias(id_col), member["digest"].alias("leaf"), member["claimed"].alias("claimed"), own.alias("own"))

    proven = runs.withColumn("node", _node(1, "place")).join(paths, "node")
    return proven.select(F.inline(F.transform(members, with_path)), "subroot", "path").select(
        id_col, "leaf", "claimed", "subroot", F.lit(value).alias("root"), F.concat("own", "path").alias("path"))
