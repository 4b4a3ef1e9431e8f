"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles.

Fingerprints that differ in at most ``max_bits`` bits differ in at most as many of their eight
bytes, so they share at least ``8 - max_bits`` bytes in place.  An inverted index lists the
fingerprints by the bytes they hold at given positions.  Every pair that meets in a list has its
shared bytes tallied; pairs that reach the guaranteed number are compared bit by bit.

A list for a single byte would hold a 256th of the corpus, and the pairs in it would grow with the
square of the input.  So each list is keyed by several positions at once, from a family of
position sets of which any sufficiently similar pair shares at least one whole set.  Lists longer
than ``BLOCK`` (many near copies of one text) are split, and every pair of their parts meets in a
group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.common import Forest, pairs_in_runs, stored, whole_runs
from starmetrics.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Seed of the shingle hash, that of Spark's own xxhash64.
SEED = 42
#: Most fingerprints of one index list that are compared in one group.
BLOCK = 256
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned integer; zero when it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - size, 0)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last + 1, CHUNK):
        upto = min(at + CHUNK, last + 1)
        spans = zip(starts[at:upto].tolist(), ends[min(size, len(words)) - 1 :][at:upto].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last + 1).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add the signed 64-bit column ``simhash``.  Null texts and texts without words get zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, size) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn("simhash", of(text))


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which every pair within ``max_bits`` shares at least one.

    With s shared bytes guaranteed, sets of s - 1 positions are added one by one, each the one that
    covers most, until every possible choice of s shared positions holds one of them.
    """
    shared = 8 - max_bits
    if not 1 <= shared <= 8:
        raise ValueError("max_bits must lie between 0 and 7")
    if shared == 1:
        return [(i,) for i in range(8)]
    open_ = {frozenset(c) for c in combinations(range(8), shared)}
    sets = []
    while open_:
        best = max(combinations(range(8), shared - 1), key=lambda c: sum(o.issuperset(c) for o in open_))
        sets.append(best)
        open_ = {o for o in open_ if not o.issuperset(best)}
    return sets


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``simhash`` within ``max_bits`` of each other.

    Within a group only the links that join separate parts are returned: every component of the
    full link graph stays connected, however many near copies a text has.
    """
    sets = position_sets(max_bits)
    shared = 8 - max_bits
    key = F.explode(
        F.array(*[F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(_mask(s)))) for i, s in enumerate(sets)])
    )
    index = prints.select("simhash", key.alias("key"))
    long_lists = (
        index.groupBy("key").count().where(F.col("count") > BLOCK)
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("simhash", F.lit(1)), F.col("parts")).cast("int")
    meeting = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(F.col("part"), other).alias("low"), F.greatest(F.col("part"), other).alias("high"))))
    groups = (
        index.join(long_lists, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part).select("simhash", "key", "part", meeting.alias("meet"))
        .select("simhash", F.when(F.col("meet.high") == 0, F.col("key"))
                .otherwise(F.xxhash64("key", "meet.low", "meet.high")).alias("key"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = Forest()
        for run in whole_runs(batches, "key"):
            prints = run["simhash"].to_numpy()
            for i, j in pairs_in_runs(run["key"].to_numpy()):
                differ = prints[i] ^ prints[j]
                tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                near = np.flatnonzero(tally >= shared)
                near = near[np.bitwise_count(differ[near].view(np.uint64)) <= max_bits]
                near = near[forest.joining(prints[i[near]], prints[j[near]])]
                if len(near):
                    yield pd.DataFrame({"a": prints[i[near]], "b": prints[j[near]]})

    return groups.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, simhash, component_id) for every row: its fingerprint and the smallest id reachable from it.

    Rows link when their fingerprints differ in at most ``max_bits`` bits.  Texts that are null or
    have no words share the fingerprint zero and link like any other.  Repeated rows each get a
    row.  Ids that are null never name a component; one made of such rows alone has a null name.
    """
    ids = F.col(id_col).alias(id_col)
    rows = stored(with_fingerprint(docs.select(ids, F.col(text).alias("text")), "text", size).drop("text"), "simhash")
    prints = stored(rows.groupBy("simhash").agg(F.min(id_col).alias("first")), "fingerprints")
    member = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "simhash")
    linked = member.join(prints, "simhash")
    names = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(
        prints.join(member.join(names, "component"), "simhash", "left")
        .select("simhash", F.coalesce("component_id", "first").alias("component_id")), "components")
    return rows.join(named, "simhash", "left").select(id_col, "simhash", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
               size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of every group stays, once.

    Rows whose id is null are kept, since nothing tells them apart.
    """
    found = near_duplicates(docs, id_col, text, size, max_bits)
    firsts = found.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = docs.join(firsts, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns)
