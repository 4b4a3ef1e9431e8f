"""Cutting a corpus into shards of nearly equal bytes without separating equal texts.

Equal texts form one atomic group.  Groups are ordered by the hash of their text and cut into
contiguous runs, for which the smallest capacity that no shard exceeds is found by binary search: a
greedy pass fills shard after shard up to a candidate capacity and tells whether the shards suffice.
Within that capacity, cuts are placed so that the shards are about equal.

The groups themselves stay in Spark.  The greedy pass runs over ranges of the hash order, of which
Spark sums the bytes.  A range that may hold a cut and more than one group is split into smaller
ones, until the cuts are exact.  What the driver holds depends on the number of shards, not on the
number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.common import stored

#: Bytes counted for a document besides its text, so that empty ones weigh something.
ROW_BYTES = 16
#: Rows of one shard that are numbered in one task.
LANE_ROWS = 100_000


@dataclass(frozen=True)
class Span:
    """A range of text hashes: its first hash, the binary logarithm of its width, and what it holds."""

    start: int
    bits: int
    size: int
    groups: int


def _spans(groups: DataFrame, bits: int) -> list[Span]:
    """Sum ``groups`` (text_hash, size) over ranges of 2**bits hashes."""
    start = F.shiftleft(F.shiftright("text_hash", bits), bits)
    rows = groups.groupBy(start.alias("start")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return [Span(r["start"], bits, r["size"], r["n"]) for r in rows]


def _cuts(spans: list[Span], capacity: int, divisible: bool = False) -> list[int]:
    """Positions of the spans at which a greedy pass opens the second and later shards.

    With ``divisible``, spans of several groups may be cut anywhere, so no real cuts come later.
    """
    cuts, left = [], capacity
    for k, span in enumerate(spans):
        size = span.size
        if divisible and span.groups > 1:
            while size > left:
                size -= left
                cuts.append(k)
                left = capacity
        elif size > left:
            cuts.append(k)
            left = capacity
        left -= size
    return cuts


def _smallest(spans: list[Span], shards: int, divisible: bool) -> int:
    """Binary search for the smallest capacity with which ``shards`` shards hold all spans."""
    low = max((s.size for s in spans if not divisible or s.groups == 1), default=1)
    high = max(low, sum(s.size for s in spans))
    while low < high:
        middle = (low + high) // 2
        if len(_cuts(spans, middle, divisible)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _even_cuts(spans: list[Span], capacity: int, shards: int) -> list[int]:
    """Cuts near the average of what is left, with no shard above ``capacity``."""
    ends = [0, *accumulate(s.size for s in spans)]
    earliest = [len(spans)]  # where a shard may begin at the earliest, so that those after it still hold the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        ideal = ends[start] + (ends[-1] - ends[start]) / left
        near = bisect_left(ends, ideal)
        near -= near > 0 and ideal - ends[near - 1] < ends[near] - ideal
        start = min(max(near, earliest[left - 1], start + 1), bisect_right(ends, ends[start] + capacity) - 1)
        if start >= len(spans):
            break
        cuts.append(start)
    return cuts


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The text hashes at which the second and later of ``shards`` contiguous shards begin.

    ``groups`` has one row per atomic group: text_hash long, size long.
    """
    if shards < 2:
        return []
    bits = 64 - max(12, (4 * shards).bit_length())
    spans = sorted(_spans(groups, bits), key=lambda s: s.start)
    while True:
        capacity = _smallest(spans, shards, False)
        early = _cuts(spans, _smallest(spans, shards, True))
        late = _cuts(spans, capacity, True)
        late += [len(spans) - 1] * (len(early) - len(late))
        doubtful = {
            k for first, last in zip(early, late, strict=False) for k in range(max(first - 1, 0), max(first, last) + 1)
            if spans[k].groups > 1 and spans[k].bits
        }
        if not doubtful:
            return [spans[k].start for k in _even_cuts(spans, capacity, shards)]
        bits = max(spans[k].bits for k in doubtful)
        split = {k for k in doubtful if spans[k].bits == bits}
        chosen = groups.sparkSession.createDataFrame([(spans[k].start,) for k in sorted(split)], "start long")
        inside = groups.withColumn("start", F.shiftleft(F.shiftright("text_hash", bits), bits))
        finer = _spans(inside.join(chosen, "start", "left_semi"), max(bits - 5, 0))
        spans = sorted([s for k, s in enumerate(spans) if k not in split] + finer, key=lambda s: s.start)


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, text_hash, shard, slot) for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 16.  Equal texts share a shard, null texts too.
    A group larger than an even share of what is left gets a shard of its own; the others are cut
    so that the largest shard is as small as the hash order allows.  ``slot`` numbers the rows of a
    shard from 0 without gaps, in an order that the row's values decide.  Repeated rows each get a
    slot.  With fewer groups than shards, some shards stay empty; an empty table gives no rows.
    """
    body = F.col(text)
    rows = stored(docs.select(
        F.col(id_col).alias(id_col),
        (F.coalesce(F.octet_length(body), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"),
    ), "sizes")
    groups = stored(rows.groupBy("text_hash").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for group in groups.orderBy(F.desc("size"), "text_hash").limit(shards - 1).collect():
        if group["size"] * (shards - len(alone)) <= total:
            break
        alone.append(group["text_hash"])
        total -= group["size"]
    starts = shard_starts(groups.where(~F.col("text_hash").isin(alone)) if alone else groups, shards - len(alone))

    run = F.size(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: s <= F.col("text_hash"))) if starts else F.lit(0)
    shard = F.lit(len(alone)) + run
    if alone:
        shard = F.coalesce(F.nullif(F.array_position(F.array(*[F.lit(h) for h in alone]), F.col("text_hash")),
                                    F.lit(0)).cast("int") - 1, shard)
    return number_rows(rows.withColumn("shard", shard.cast("int")), "shard", id_col)


def number_rows(rows: DataFrame, group: str, id_col: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``group``, however many rows one group has.

    Each group's rows are dealt into lanes of bounded length; a row's slot is its place in its lane
    after the rows of the lanes before it.
    """
    longest = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    lanes = 16 + longest // LANE_ROWS
    dealt = rows.withColumn("lane", F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(lanes)).cast("int"))
    before = dealt.groupBy(group, "lane").count().select(group, "lane", (
        F.expr(f"sum(count) over (partition by `{group}` order by lane) - count")).alias("before"))
    place = F.expr(f"row_number() over (partition by `{group}`, lane order by `{id_col}`, text_hash)")
    numbered = dealt.withColumn("place", place).join(before, [group, "lane"])
    return numbered.withColumn("slot", F.col("before") + F.col("place") - 1).drop("lane", "before", "place")
