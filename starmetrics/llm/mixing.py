"""Mixing a corpus so that its sources reach target weights.

A document may belong to several sources.  Documents are first added up by the set of sources they
belong to.  A minimum-cost flow then routes the words of each such set to the quotas of its
sources.  A set may give its words more than once, but each repetition costs more than the one
before, so the flow prefers fresh text and spreads what repetition is needed.  Last, documents are
picked in a seeded random order until each set gives what the flow asks of it.

The driver sees one row per set of sources, never documents.
"""

from __future__ import annotations

import heapq
import json
import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmetrics.llm.common import stored

#: Most times that a document is taken.
MAX_REPEATS = 3
#: Documents aimed at per step of the random order, and most steps.
STEP_ROWS, STEPS = 1000, 4096
#: What makes a word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def by_code_point(sources: Sequence[str | None]) -> list[str | None]:
    """Sources in the order of their code points, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def cycled_weights(sources: Sequence[str | None], cycle: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Give the sorted sources the weights of ``cycle`` in turn."""
    return {s: cycle[k % len(cycle)] for k, s in enumerate(by_code_point(sources))}


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share ``total`` by weight; no source gets more than ``max_repeats`` times its size.

    What a source can't take is shared again among the others by weight, until all fit.
    """
    targets: dict[str | None, float] = {}
    open_ = by_code_point(list(sizes))
    while open_:
        left = total - sum(targets.values())
        weight = sum(weights[s] for s in open_)
        full = [s for s in open_ if left * weights[s] / weight > max_repeats * sizes[s]] if weight else open_
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        targets |= {s: float(max_repeats * sizes[s] if weight else 0) for s in full}
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(patterns: list[tuple[tuple[str | None, ...], int]], targets: dict[str | None, float],
          max_repeats: int = MAX_REPEATS) -> list[int]:
    """Words that each pattern (sources, size) gives, to meet the sources' targets.

    A source that shares no document with another has one pattern, which gives what the source needs.
    The others are served by one minimum-cost flow.
    """
    shared = Counter(source for members, _ in patterns for source in members)
    apart = [len(members) == 1 and shared[members[0]] == 1 for members, _ in patterns]
    overlapping = [pattern for pattern, alone in zip(patterns, apart, strict=True) if not alone]
    needed = {source: targets[source] for members, _ in overlapping for source in members}
    found = iter(_flow(overlapping, needed, max_repeats))
    return [min(max_repeats * size, round(targets[members[0]])) if alone else next(found)
            for (members, size), alone in zip(patterns, apart, strict=True)]


def _flow(patterns: list[tuple[tuple[str | None, ...], int]], targets: dict[str | None, float], max_repeats: int) -> list[int]:
    """Words that each pattern gives, by minimum-cost flow to the sources' targets.

    The n-th repetition of a pattern's words costs n times n.  The flow grows along the cheapest
    path that is left (Dijkstra's search over costs reduced by node potentials).
    """
    sources = by_code_point(list(targets))
    start, end = 0, 1
    node = {s: 2 + len(patterns) + k for k, s in enumerate(sources)}
    count = 2 + len(patterns) + len(sources)
    arcs: list[list[int]] = []  # end, capacity left, cost; the arc back follows
    out: list[list[int]] = [[] for _ in range(count)]

    def arc(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, room, price])

    for k, (members, size) in enumerate(patterns):
        for turn in range(max_repeats):
            arc(start, 2 + k, size, turn * turn)
        for member in members:
            arc(2 + k, node[member], max_repeats * size, 0)
    for s in sources:
        arc(node[s], end, round(targets[s]), 0)

    potential = [0] * count
    while True:
        cost, via, heap = [math.inf] * count, [-1] * count, [(0, start)]
        cost[start] = 0
        while heap:
            so_far, at = heapq.heappop(heap)
            if so_far > cost[at]:
                continue
            for k in out[at]:
                to, room, price = arcs[k]
                reached = so_far + price + potential[at] - potential[to]
                if room and reached < cost[to]:
                    cost[to], via[to] = reached, k
                    heapq.heappush(heap, (reached, to))
        if cost[end] == math.inf:
            break
        potential = [p + min(c, cost[end]) for p, c in zip(potential, cost, strict=True)]
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        amount = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= amount
            arcs[k ^ 1][1] += amount
    return [sum(arcs[k][1] for k in out[2 + p] if arcs[k][0] == start) for p in range(len(patterns))]


def _fill(batch: pd.DataFrame) -> pd.DataFrame:
    """Take the documents of one step as long as they fit into what is left.

    Long ones come first, else the last gap could stay as large as they are; among documents of
    about one length the order is random.
    """
    length = np.frexp(batch["size"].to_numpy(dtype=float))[1]
    batch = batch.iloc[np.lexsort((batch["place"], -length))].reset_index(drop=True)
    left, taken = batch["left"].iloc[0] if len(batch) else 0, []
    for k, size in enumerate(batch["size"].tolist()):
        if size <= left:
            left -= size
            taken.append(k)
    return batch.loc[taken, ["pattern", "place"]]


class Mix:
    """The documents taken from ``docs``, how often each, and the figures behind it.

    ``targets`` maps the sources' sizes to the words wanted of each; by default the sources share
    all words by the weights 1, 2, 3 in turn.  ``sources`` names a column with one source or an
    array of sources.  A null source is a source like others.  Size counts words, null texts have
    none.  Rows without words are never taken.  Rows alike in id, source and text are taken
    equally often.  The same seed takes the same documents.
    """

    def __init__(self, docs: DataFrame, sources: str = "source", id_col: str = "doc_id", text: str = "text",
                 targets: Callable[[dict], dict] | None = None, max_repeats: int = MAX_REPEATS, seed: int = 0) -> None:
        self.docs, self.id_col, self.text, self.sources, self.seed = docs, id_col, text, sources, seed
        rows = docs.select(F.col(id_col).alias(id_col), self._pattern().alias("pattern"), self._place().alias("place"),
                           F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        self.rows = stored(rows, "mix-rows")
        patterns = self.rows.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        #: The sources of each pattern; a pattern is named by the JSON array that Spark makes of them.
        self.members = members = {r["pattern"]: tuple(json.loads(r["pattern"])) for r in patterns}
        self.sizes: dict[str | None, int] = {}
        for r in patterns:
            for source in members[r["pattern"]]:
                self.sizes[source] = self.sizes.get(source, 0) + r["size"]
        words = sum(r["size"] for r in patterns)
        self.targets = targets(self.sizes) if targets else source_targets(
            self.sizes, cycled_weights(list(self.sizes)), words, max_repeats)
        given = route([(members[r["pattern"]], r["size"]) for r in patterns], self.targets, max_repeats)
        plan = [(r["pattern"], *(divmod(g, r["size"]) if r["size"] else (0, 0)))
                for r, g in zip(patterns, given, strict=True)]
        self.copies = stored(self._copies(plan, sum(r["rows"] for r in patterns)), "mix-copies")

    def _pattern(self) -> Column:
        column = F.col(self.sources)
        if not isinstance(self.docs.schema[self.sources].dataType, ArrayType):
            column = F.array(column.cast("string"))
        return F.to_json(F.array_sort(F.array_distinct(column)))

    def _place(self) -> Column:
        return F.xxhash64(F.lit(self.seed), F.col(self.id_col), self._pattern(), F.col(self.text))

    def _copies(self, plan: list[tuple[str, int, int]], rows: int) -> DataFrame:
        """(pattern, place, copies) of the documents taken at least once; ``plan`` has whole turns and words left."""
        spark = self.docs.sparkSession
        plan = F.broadcast(spark.createDataFrame(plan, "pattern string, turns long, rest long"))
        bits = max(1, min(math.ceil(math.log2(max(rows, 1) / STEP_ROWS + 1)), int(math.log2(STEPS))))
        units = self.rows.where("size > 0").groupBy("pattern", "place").agg(F.sum("size").alias("size"))
        units = units.withColumn("step", F.shiftrightunsigned("place", 64 - bits))
        before = "coalesce(sum(size) over (partition by pattern order by step rows between unbounded preceding and 1 preceding), 0)"
        steps = (
            units.groupBy("pattern", "step").agg(F.sum("size").alias("size")).withColumn("before", F.expr(before))
            .join(plan, "pattern").select("pattern", "step", "turns", (F.col("rest") - F.col("before")).alias("left"),
                                          (F.col("before") + F.col("size") <= F.col("rest")).alias("whole"))
        )
        placed = units.join(steps, ["pattern", "step"])
        partly = placed.where(~F.col("whole") & (F.col("left") > 0)).select("pattern", "place", "size", "left")
        fitting = partly.groupBy("pattern").applyInPandas(_fill, "pattern string, place long")
        once = placed.select("pattern", "place", (F.col("turns") + F.col("whole").cast("long")).alias("copies"))
        return (once.unionByName(fitting.withColumn("copies", F.lit(1).cast("long")))
                .groupBy("pattern", "place").agg(F.sum("copies").alias("copies")).where("copies > 0"))

    def taken(self) -> DataFrame:
        """(id, pattern, size, taken) for every row: its words, and the words the mix takes of it."""
        joined = self.rows.join(self.copies, ["pattern", "place"], "left")
        return joined.select(self.id_col, "pattern", "size",
                             (F.col("size") * F.coalesce("copies", F.lit(0))).cast("long").alias("taken"))

    def documents(self) -> DataFrame:
        """The rows taken, each as often as the mix takes it."""
        keyed = self.docs.select(F.struct("*").alias("row"), self._pattern().alias("pattern"), self._place().alias("place"))
        return (keyed.join(self.copies, ["pattern", "place"])
                .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
