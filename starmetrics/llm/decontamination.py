"""Finding benchmark items that leaked into training documents, edited or paraphrased copies included.

Pairs of neighbouring words of the items serve as seeds, the commonest ones left out.  Where enough
seeds of an item stand close together in a document, the passage around them joins the item.  How
many are enough follows from the score that makes a copy, so no copy is missed for its seeds.  Each
joined passage is aligned with its item word by word (Smith-Waterman), and the score of the alignment
alone tells whether it is a copy.

The items are sent to all tasks in slices of bounded size; more items mean more slices, each with
a pass over the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.common import stored

#: Shorter items are too often met by chance.
ITEM_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of a perfect score from which a passage counts as a copy of the item.
MIN_SCORE = 0.5
#: Characters of benchmark text in one slice.
SLICE_CHARS = 20_000_000
#: Distinct words whose hashes a task remembers.
REMEMBERED = 500_000
#: Aligned passages whose result a task remembers, since some are copied into many documents.
REMEMBERED_PASSAGES = 20_000

HITS = "doc_id string, text_hash long, item int, start long, passage array<string>"
MARKS = ".,;:!?\"'()[]{}<>*#|%$&-_"


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without surrounding punctuation; marks between blanks are no words."""
    return [w for w in (word.strip(MARKS) for word in (text or "").lower().split()) if w]


class WordHashes(dict):
    """Remembers the 64-bit hash of every word met, taken without surrounding punctuation; 0 for bare marks."""

    def __missing__(self, word: str) -> int:
        plain = word.strip(MARKS).encode("utf-8", "surrogatepass")
        self[word] = value = xxhash.xxh64_intdigest(plain) | 1 if plain else 0
        return value

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def seeds(hashes: np.ndarray, apart: int = 1) -> np.ndarray:
    """One hash for each pair of words that stand ``apart`` words from each other."""
    count = max(len(hashes) - apart, 0)
    mixed = hashes[:count] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed ^ hashes[apart:]) * np.uint64(0xBF58476D1CE4E5B9)


def least_seeds(words: int, min_score: float) -> int:
    """How many of an item's word pairs any copy of ``min_score`` keeps, with at most one word put between.

    Of two neighbouring matches, those that aren't such a pair cost a point and an item word, or two
    points.  A copy can afford this so often that (4 * min_score - 1) / 3 of the item's words less one
    pair are left.  At least two are asked for, so that short items aren't met by chance.
    """
    return max(2, math.ceil((4 * min_score - 1) * words / 3 - 1e-9) - 1)


def may_reach(passage: list[str], item: list[str], min_score: float) -> bool:
    """Whether the passage holds enough of the item's words for an alignment of ``min_score``."""
    there = set(passage)
    return sum(w in there for w in item) >= min_score * len(item)


def align(passage: list[str], item: list[str], min_score: float = 0.0) -> tuple[float, int, int] | None:
    """Best local alignment: its share of a perfect score, and the passage words it spans (start, end).

    None if the share is below ``min_score``, as it must be when the passage lacks too many of the
    item's words; then nothing is aligned.
    """
    if not may_reach(passage, item, min_score):
        return None
    numbers: dict[str, int] = {}
    p, q = (np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in (passage, item))
    best, end = _best_end(p, q)
    if best < min_score * MATCH * len(item):
        return None
    _, length = _best_end(p[:end][::-1], q[::-1])
    return best / (MATCH * len(item)), end - length, end


def align_all(passage: list[str], item: list[str], min_score: float) -> list[tuple[float, int, int]]:
    """The best alignment, and those of the words before and after it, as long as they reach ``min_score``."""
    found, parts = [], [(0, len(passage))]
    while parts:
        low, high = parts.pop()
        if high > low and (best := align(passage[low:high], item, min_score)):
            score, start, end = best
            found.append((score, low + start, low + end))
            parts += [(low, low + start), (low + end, high)]
    return found


def _best_end(p: np.ndarray, q: np.ndarray) -> tuple[int, int]:
    """Score of the best local alignment and the number of passage words up to its end.

    One row of the table is filled per item word; runs of gaps within a row are a running maximum.
    """
    steps = -GAP * np.arange(len(p) + 1)
    row, best, end = np.zeros(len(p) + 1, dtype=np.int64), 0, 0
    for word in q:
        fresh = np.maximum(row + GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(p == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(fresh + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class Items:
    """One slice of the benchmark, ready to be looked up by seed."""

    def __init__(self, ids: list, texts: list[str | None], min_score: float) -> None:
        self.ids = ids
        self.words = [plain_words(t) for t in texts]
        self.lengths = np.array([len(w) for w in self.words])
        found = [seeds(WordHashes().of(w)) for w in self.words]
        common = Counter(seed for f in found for seed in set(f.tolist()))
        self.needed = np.array([least_seeds(len(w), min_score) for w in self.words])
        for k, item_seeds in enumerate(found):
            # Half of the seeds a copy must have can be spared: the commonest ones.
            spared = (self.needed[k] - 1) // 2
            rare = np.argsort([common[seed] for seed in item_seeds.tolist()], kind="stable")[: len(item_seeds) - spared]
            found[k], self.needed[k] = item_seeds[rare], self.needed[k] - spared
        seed, item = np.concatenate(found), np.repeat(np.arange(len(ids)), [len(f) for f in found])
        order = np.argsort(seed, kind="stable")
        self.seed, self.item = seed[order], item[order]
        self.marked = np.zeros(1 << 22, dtype=bool)
        self.marked[self.seed & np.uint64(len(self.marked) - 1)] = True

    def _hits(self, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, place) of every seed among the pairs of a document."""
        at = np.flatnonzero(self.marked[here & np.uint64(len(self.marked) - 1)])
        low, high = (np.searchsorted(self.seed, here[at], side) for side in ("left", "right"))
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.item[rows], np.repeat(at, count)

    def passages(self, text: str, known: WordHashes) -> Iterator[tuple[int, int, list[str]]]:
        """(item, start, passage) for each stretch of a document that holds enough seeds of an item.

        No copy is longer than twice its item, so its seeds lie within that distance.
        """
        words = text.lower().split()
        hashes = known.of(words)
        plain = np.flatnonzero(hashes)
        near, apart = (self._hits(seeds(hashes[plain], gap)) for gap in (1, 2))
        item, at = np.concatenate([near[0], apart[0]]), np.concatenate([near[1], apart[1]])
        order = np.lexsort((at, item))
        item, at = item[order], at[order]
        reach = 2 * self.lengths[item]
        last = np.arange(len(item)) + self.needed[item] - 1
        inside = np.minimum(last, len(item) - 1)
        dense = np.flatnonzero((last < len(item)) & (item[inside] == item) & (at[inside] - at <= reach))
        if not len(dense):
            return
        edges = np.bincount(dense, minlength=len(item) + 1) - np.bincount(last[dense] + 1, minlength=len(item) + 1)
        kept = np.flatnonzero(np.cumsum(edges)[:-1])
        item, at, reach = item[kept], at[kept], reach[kept]
        new = np.flatnonzero((item[1:] != item[:-1]) | (np.diff(at) > reach[1:])) + 1
        for group in np.split(np.arange(len(item)), new):
            first, final = group[0], group[-1]
            start = max(int(at[first] - reach[first]), 0)
            yield int(item[first]), start, [words[w].strip(MARKS) for w in plain[start : int(at[final] + reach[first]) + 2].tolist()]


def find_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, text_hash, item_id, score, start_word, end_word) for every copy of an item in a document.

    ``score`` is 1 for a verbatim copy and falls with every word changed, added or left out.
    Letter case and punctuation don't count.  Items of fewer than three words and null texts match
    nothing; of items of up to six words, two pairs of neighbouring words must be left.  A document that holds an item twice has a row for each place; equal rows are returned once.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + size // SLICE_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    found = [_copies_in_slice(docs, benchmark.where(part == k), id_col, text, min_score) for k in range(slices)]
    id_type = docs.schema[id_col].dataType
    return reduce(DataFrame.unionByName, found).withColumn("doc_id", F.col("doc_id").cast(id_type))


def _copies_in_slice(docs: DataFrame, benchmark: DataFrame, id_col: str, text: str, min_score: float) -> DataFrame:
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    rows = benchmark.select("item_id", "text").distinct().collect()
    rows = [r for r in rows if len(plain_words(r["text"])) >= ITEM_WORDS]
    schema = f"doc_id string, text_hash long, item_id {item_type}, score double, start_word long, end_word long"
    if not rows:
        return spark.createDataFrame([], schema)
    items = spark.sparkContext.broadcast(Items([r["item_id"] for r in rows], [r["text"] for r in rows], min_score))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, columns = WordHashes(), ["doc_id", "text_hash", "item", "start", "passage"]
        for batch in batches:
            hits = []
            for doc, digest, body in batch.itertuples(index=False, name=None):
                hits += [(doc, digest, item, start, passage) for item, start, passage in items.value.passages(body, hashes)
                         if may_reach(passage, items.value.words[item], min_score)]
            yield pd.DataFrame(hits, columns=columns)

    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body"))
    hits = texts.where(F.col("body").isNotNull()).mapInPandas(look_up, HITS)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligned: dict[tuple[int, str], list[tuple[float, int, int]]] = {}
        for batch in batches:
            copies = []
            for doc, digest, item, start, passage in batch.itertuples(index=False, name=None):
                key = item, " ".join(passage)
                if key not in aligned:
                    if len(aligned) >= REMEMBERED_PASSAGES:
                        aligned.clear()
                    aligned[key] = align_all(passage.tolist(), items.value.words[item], min_score)
                copies += [(doc, digest, items.value.ids[item], score, start + low, start + high) for score, low, high in aligned[key]]
            yield pd.DataFrame(copies, columns=["doc_id", "text_hash", "item_id", "score", "start_word", "end_word"])

    return hits.repartition(F.xxhash64("doc_id", "text_hash", "item", "start")).mapInPandas(compare, schema).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                      min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item."""
    hit = stored(find_copies(docs, benchmark, id_col, text, min_score).select("text_hash").distinct(), "contaminated")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_hash"))
    return keyed.join(hit, "text_hash", "left_anti").select("row.*")
