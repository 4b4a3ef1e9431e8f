"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of their projection on a random
direction.  Vectors close to a split go to both sides (spill), so that a near pair is rarely parted,
and the trees use different directions, so that a pair parted in one meets in another.  All pairs
within a leaf are compared exactly.  The splits are fitted on a bounded sample; every vector is
sent down every tree.

Equal vectors are handled as one with a weight.  A pair that shares several leaves counts in the
first of them only, so links are counted without listing pairs, however dense a cluster is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from starmetrics.llm.common import Forest, stored, whole_runs
from starmetrics.llm.components import connected_components

MIN_COSINE = 0.95
TREES = 8
#: Vectors aimed at per leaf.
LEAF = 1000
#: Fewest vectors of the sample that a node is split by.
FEWEST = 32
#: Most vectors the splits are fitted on.
SAMPLE = 50_000
#: Most vectors of one leaf that are compared in one group; longer leaves are split into parts.
BLOCK = 2000
#: Half-width of the spill zone, in standard deviations of a linked pair's distance along a direction.
SPILL = 0.5
#: Part of a node's vectors that usually lies in its spill zone.
SPILLED = 0.13
#: Linked pairs whose earlier leaves are compared at once.
CHUNK = 1 << 18


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: a direction for each level and a threshold for each node of the level."""

    directions: np.ndarray
    thresholds: list[np.ndarray]
    spill: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that each row reaches."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        along = vectors @ self.directions.T
        for level, thresholds in enumerate(self.thresholds):
            away = along[rows, level] - thresholds[nodes]
            left, right = away <= self.spill, away > -self.spill
            rows = np.concatenate((rows[left], rows[right]))
            nodes = np.concatenate((2 * nodes[left], 2 * nodes[right] + 1))
        return rows, nodes


def fit_tree(sample: np.ndarray, depth: int, min_cosine: float, seed: int) -> Tree:
    """Split a sample of unit vectors ``depth`` times at the median along random directions.

    A node that few vectors of the sample reach is split by those of the node above, so the depth
    isn't bound to the size of the sample.
    """
    directions = np.random.default_rng(seed).normal(size=(depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    along = sample @ directions.T
    parts, thresholds = [np.arange(len(sample))], []
    for level in range(depth):
        medians, below = [], []
        for part in parts:
            places = along[part, level]
            medians.append(np.median(places))
            left = places <= medians[-1]
            below += [side if len(side) >= FEWEST else part for side in (part[left], part[~left])]
        parts = below
        thresholds.append(np.array(medians))
    return Tree(directions, thresholds, SPILL * math.sqrt((2 - 2 * min_cosine) / sample.shape[1]))


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # else squares of tiny or huge components are lost
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vector_links(distinct: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES,
                 leaf: int = LEAF, sample: int = SAMPLE) -> DataFrame:
    """Partial link counts and connecting links between the vectors ``distinct`` (first, weight, vector).

    All vectors are of one length, and there is one at least.  Rows are (first, links, other): ``links`` adds up to the
    weight of all vectors linked to ``first``; ``other``, where not null, is a vector linked to it.
    The rows' ``other`` connect each component of the full link graph.
    """
    total = distinct.count()
    chosen = distinct if total <= sample else distinct.orderBy(F.xxhash64("first")).limit(sample)
    fitted_on = _unit(chosen.select("vector").toPandas()["vector"])
    depth = max(0, math.ceil(math.log(total / leaf) / math.log(2 / (1 + SPILLED))))
    forest = [fit_tree(fitted_on, depth, min_cosine, seed) for seed in range(trees)]

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            unit, reached = _unit(batch["vector"]), [[] for _ in range(len(batch))]
            for number, tree in enumerate(forest):
                for row, at in zip(*tree.leaves(unit), strict=True):
                    reached[row].append((number << 32) + int(at))
            yield batch.assign(leaves=[sorted(r) for r in reached])

    placed = StructType([*distinct.schema.fields, StructField("leaves", ArrayType(LongType()))])
    placed = stored(distinct.mapInPandas(descend, placed), "leaves")
    spread = placed.select("*", F.explode("leaves").alias("leaf"))
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    crowded = spread.groupBy("leaf").count().where(F.col("count") > BLOCK).select("leaf", parts.alias("parts"))
    meeting = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(F.col("part"), other).alias("low"), F.greatest(F.col("part"), other).alias("high"))))
    groups = (
        spread.join(crowded, "leaf", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")).withColumn("meet", meeting)
        .withColumn("across", F.col("meet.low") != F.col("meet.high")).withColumn("key", F.xxhash64("leaf", "meet"))
        .select("first", "weight", "vector", "leaves", "leaf", "part", "across", "key")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        joined = Forest()
        for run in whole_runs(batches, "key"):
            for _, group in run.groupby("key", sort=False):
                yield from _compare(group, min_cosine, joined)

    return groups.repartition("key").sortWithinPartitions("key").mapInPandas(
        compare, "first long, links long, other long")


def _compare(group: pd.DataFrame, min_cosine: float, joined: Forest) -> Iterator[pd.DataFrame]:
    """Link counts and connecting links of one leaf, or of one pair of its parts.

    Pairs that share an earlier leaf were counted there.
    """
    ids, weight, part = (group[c].to_numpy() for c in ("first", "weight", "part"))
    unit, here = _unit(group["vector"]), group["leaf"].iloc[0]
    a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
    if group["across"].iloc[0]:
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    if not len(a):
        return
    lengths = [len(r) for r in group["leaves"]]
    row, leaf = np.repeat(np.arange(len(group)), lengths), np.concatenate(group["leaves"].to_numpy())
    row, leaf = row[leaf < here], np.unique(leaf[leaf < here], return_inverse=True)[1]
    earlier = np.zeros((len(group), leaf.max(initial=0) + 1), dtype=bool)
    earlier[row, leaf] = True
    earlier = np.packbits(earlier, axis=1)
    new = np.concatenate([
        ~(earlier[a[k : k + CHUNK]] & earlier[b[k : k + CHUNK]]).any(axis=1) for k in range(0, len(a), CHUNK)])
    a, b = a[new], b[new]
    links = np.bincount(a, weight[b], len(group)) + np.bincount(b, weight[a], len(group))
    some = np.flatnonzero(links)
    yield pd.DataFrame({"first": ids[some], "links": links[some].astype(np.int64),
                        "other": pd.array([None] * len(some), "Int64")})
    joining = joined.joining(ids[a], ids[b])
    yield pd.DataFrame({"first": ids[a[joining]], "links": 0, "other": pd.array(ids[b[joining]], "Int64")})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = MIN_COSINE, leaf: int = LEAF) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when the cosine of their vectors, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id
    reachable, and ``kept`` marks the row that bears it.  Vectors that are null, empty or all
    zero, or that hold a null or a non-finite component, link with nothing, nor do rows without an
    id or vectors of different lengths.  Ids are expected to be unique; rows that repeat one are
    counted one by one but take part as a single node.
    """
    value = F.col("vector")
    usable = F.col(id_col).isNotNull() & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias(id_col), F.col(vector).alias("vector"))
    rows = stored(rows.withColumn("vector", F.when(usable, value)), "vectors")
    distinct = stored(rows.where(value.isNotNull()).groupBy("vector").agg(
        F.min(id_col).alias("first"), F.count("*").alias("weight")).select("first", "weight", "vector"), "distinct-vectors")
    lengths = [r["n"] for r in distinct.select(F.size("vector").alias("n")).distinct().collect()]
    alone = distinct.select("first", F.lit(0).cast("long").alias("links"), F.lit(None).cast("long").alias("other"))
    found = alone
    for length in lengths:
        found = found.unionByName(vector_links(distinct.where(F.size("vector") == length), min_cosine, leaf=leaf))
    found = stored(found, "vector-links")
    component = connected_components(found.select(F.col("first").alias("a"), F.col("other").alias("b")))
    counted = distinct.join(found.groupBy("first").agg(F.sum("links").alias("links")), "first").join(
        component.withColumnRenamed("node", "first"), "first", "left")
    classes = stored(counted.select("vector", (F.col("links") + F.col("weight") - 1).alias("n_links"),
                                    F.coalesce("component", "first").alias("component_id")), "vector-classes")
    return rows.join(classes, "vector", "left").select(
        id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", id_col).cast("long").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
