"""Removing passages that an earlier document already holds, word for word.

A passage repeats when a window of ``window`` consecutive words also starts in a document with a
smaller id.  Such windows are the internal nodes, ``window`` words deep, of a suffix tree over the
whole corpus.  That tree is never built in one piece:

* Every window is routed by a word sequence that its content alone decides: of the word runs of
  length ``PREFIX`` in it, the one with the smallest hash.  Equal windows choose the same run, and
  neighbouring windows mostly share one.  Runs that a single document holds are dropped.
* The windows routed by one run cover a stretch of words.  Where several documents hold the same
  stretch, all its windows repeat in all but the first of them.  An aggregation finds that first one,
  and only it goes on, so a passage copied a million times costs one row.
* The suffixes around one run form a subtree that fits in memory.  It is grown word by word from the
  run outwards, and its nodes at full depth give the repeated windows and their first document.
* A run with more than ``GROUP`` different stretches would make too large a subtree.  There the prefix
  is lengthened to the whole window: each such subtree is a single node, and an aggregation finds its
  first document.

Documents with equal texts are set aside before: only the first one takes part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.common import stored, whole_runs

WINDOW = 50
PREFIX = 12
#: Most stretches around one run that are put into one subtree, which then takes some 150 MB.
GROUP = 100_000
#: Distinct words whose hashes a task remembers.
REMEMBERED = 500_000
#: Windows of one text that are routed at once.
CHUNK = 1 << 19
BASE = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """Remembers the 64-bit hash of every word met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any run follows: ``(sums[end] - sums[start]) * back[start]``."""
    powers = np.full(len(hashes), BASE, dtype=np.uint64)
    back = np.full(len(hashes), pow(BASE, -1, 1 << 64), dtype=np.uint64)
    powers[0] = back[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(back, out=back)
    return np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers))), back


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in every window of ``width`` values."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at


def routes(hashes: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(run, stretch, first, lead, more): the windows ``first`` to ``first`` + ``more`` are routed by one run.

    ``run`` and ``stretch`` are hashes of the run, which stands ``lead`` words after ``first``, and of all
    words of these windows.
    """
    for at in range(0, len(hashes) - window + 1, CHUNK):
        sums, back = hash_sums(hashes[at : at + CHUNK + window - 1])
        runs = mixed((sums[PREFIX:] - sums[:-PREFIX]) * back[: len(back) - PREFIX + 1])
        place = first_smallest(runs, window - PREFIX + 1)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.concatenate((first[1:], [len(place)])) - 1
        stretch = mixed((sums[last + window] - sums[first]) * back[first] + (last - first).astype(np.uint64))
        yield runs[place[first]].view(np.int64), stretch.view(np.int64), first + at, place[first] - first, last - first


def repeated_windows(subtrees: pd.DataFrame, window: int) -> np.ndarray:
    """For each row, the bits of those windows that also start in a document with a smaller id.

    Rows of the same ``run`` belong to one subtree.  ``words`` are the 64-bit hashes of the words from
    the window ``first`` on to the end of the last one; see ``routes``.  Bit k stands for the window
    ``first`` + k.  The subtree grows by one word per step, to the right and to the left of the run;
    a node is what a number in ``right`` and one in ``left`` mark together.
    """
    lengths = subtrees["words"].str.len().to_numpy() // 8
    codes, flat = np.unique(np.frombuffer(b"".join(subtrees["words"]), dtype=np.int64), return_inverse=True)
    lead = subtrees["lead"].to_numpy(dtype=np.int64)  # shifts below need 64 bits
    least = lead - subtrees["more"].to_numpy()
    middle = np.concatenate(([0], np.cumsum(lengths)[:-1])) + lead

    def grown(node: np.ndarray, offset: int) -> np.ndarray:
        inside = (lead + offset >= 0) & (lead + offset < lengths)
        word = np.where(inside, flat[np.where(inside, middle + offset, 0)], len(codes))
        return np.unique(node * (len(codes) + 1) + word, return_inverse=True)[1]

    right = [np.unique(subtrees["run"], return_inverse=True)[1]]
    for depth in range(window):
        right.append(grown(right[-1], depth))
    left, docs = np.zeros(len(subtrees), dtype=np.int64), subtrees["doc_id"].to_numpy()
    bits = np.zeros(len(subtrees), dtype=np.int64)
    for before in range(int(lead.max()) + 1):
        if before:
            left = grown(left, -before)
        rows = np.flatnonzero((lead >= before) & (least <= before))
        rows = rows[np.argsort(docs[rows], kind="stable")]
        node = left[rows] * len(subtrees) + right[window - before][rows]
        _, start, inverse = np.unique(node, return_index=True, return_inverse=True)
        later = rows[docs[rows] > docs[rows[start[inverse]]]]
        bits[later] |= np.left_shift(1, lead[later] - before)
    return bits


def shared_stretches(texts: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """(doc_id, run, first, lead, more, original, crowded): the windows whose run several documents hold.

    ``original`` is the first document that holds the whole stretch.  ``texts`` is (doc_id, body);
    ``copies`` lists the documents to leave out.
    """

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            docs, found = [], []
            for doc, body in batch.itertuples(index=False, name=None):
                for part in routes(known.of(body.split()), window):
                    found.append(part)
                    docs.append(np.full(len(part[0]), doc))
            if found:
                columns = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pd.DataFrame(dict(zip(("run", "stretch", "first", "lead", "more"), columns, strict=True)) | {"doc_id": np.concatenate(docs)})

    usable = texts.where(F.col("doc_id").isNotNull() & F.col("body").isNotNull())
    routed = stored(usable.mapInPandas(route, "run long, stretch long, first int, lead tinyint, more tinyint, doc_id long")
                    .join(copies, "doc_id", "left_anti"), "routes")
    stretches = routed.groupBy("run", "stretch").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
    run = Window.partitionBy("run")
    shared = stretches.select(
        "run", "stretch", "original", (F.count("*").over(run) > GROUP).alias("crowded"),
        (F.min("original").over(run) < F.max("last").over(run)).alias("shared")).where("shared").drop("shared")
    return stored(routed.join(shared, ["run", "stretch"]).drop("stretch"), "shared-stretches")


def _subtrees(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Cut the words that surround each run out of the texts, as hashes."""
    known = WordHashes()
    for batch in batches:
        rows = []
        for body, marks in batch.itertuples(index=False, name=None):
            marks = [m for m in marks if not m["crowded"]] if body is not None else []
            hashes = known.of(body.split()) if marks else None
            rows += [(m["run"], m["doc_id"], m["first"], m["lead"], m["more"], hashes[m["first"] : m["first"] + m["more"] + window].tobytes())
                     for m in marks]
        yield pd.DataFrame(rows, columns=["run", "doc_id", "first", "lead", "more", "words"])


def _whole_windows(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Name every window of the crowded runs by a digest of its words, with all its places in a document."""
    for batch in batches:
        rows = []
        for body, marks in batch.itertuples(index=False, name=None):
            places: dict[bytes, list[int]] = {}
            words = None
            for m in marks if body is not None else ():
                if m["crowded"]:
                    words = words or body.split()
                    for k in range(m["first"], m["first"] + m["more"] + 1):
                        node = hashlib.blake2b(b" ".join(words[k : k + window]), digest_size=16).digest()
                        places.setdefault(node, []).append(k)
            rows += [(node, marks[0]["doc_id"], at, [1] * len(at)) for node, at in places.items()]
        yield pd.DataFrame(rows, columns=["node", "doc_id", "first", "bits"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row: its words, those removed, and the text that is left.

    Words are what stands between ASCII white space; ``kept`` joins them by one space.  Every word
    covered by a window that also starts in a document with a smaller id is removed, judged on the
    whole input.  Null texts count as empty.  Rows without an id, and texts shorter than the window,
    keep all words; rows that repeat an id and its text are treated alike.
    """
    if not PREFIX <= window < PREFIX + 63:
        raise ValueError(f"the window must have {PREFIX} to {PREFIX + 62} words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    digests = stored(texts.where(F.col("body").isNotNull()).select("doc_id", F.sha2("body", 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    copies = stored(digests.join(firsts, "digest").where(F.col("doc_id") > F.col("original"))
                    .select("doc_id").distinct(), "copies")

    found = shared_stretches(texts, copies, window)
    is_original = F.col("doc_id") == F.col("original")
    marks = found.where(is_original).groupBy("doc_id").agg(
        F.collect_list(F.struct("doc_id", "run", "first", "lead", "more", "crowded")).alias("marks"))
    marked = texts.join(marks, "doc_id").select("body", "marks")
    whole = found.where(~is_original).select("doc_id", "first", (F.expr("shiftleft(2L, more)") - 1).alias("bits"))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "run"):
            found = rows[["doc_id", "first"]].assign(bits=repeated_windows(rows, window))
            yield found[found["bits"] != 0]

    subtrees = (
        marked.mapInPandas(lambda rows: _subtrees(rows, window),
                           "run long, doc_id long, first int, lead tinyint, more tinyint, words binary")
        .repartition("run").sortWithinPartitions("run").mapInPandas(grow, "doc_id long, first int, bits long")
    )
    nodes = marked.mapInPandas(lambda rows: _whole_windows(rows, window), "node binary, doc_id long, first array<int>, bits array<long>")
    earliest = nodes.groupBy("node").agg(F.min("doc_id").alias("low"))
    single = nodes.join(earliest, "node").where(F.col("doc_id") > F.col("low")).select("doc_id", "first", "bits")
    inner = subtrees.unionByName(whole).select("doc_id", F.array("first").alias("first"), F.array("bits").alias("bits"))
    repeated = inner.unionByName(single).groupBy("doc_id").agg(
        F.flatten(F.collect_list("first")).alias("first"), F.flatten(F.collect_list("bits")).alias("bits"))
    judged = texts.join(repeated, "doc_id", "left").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, body, first, bits, copy in batch.itertuples(index=False, name=None):
                words = (body or b"").split()
                kept = words
                if copy is True and len(words) >= window:
                    kept = []
                elif first is not None and copy is not True:
                    gone = covered(np.asarray(first), np.asarray(bits), len(words), window)
                    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    cleaned = judged.select(F.col("doc_id").cast("string"), "body", "first", "bits", "copy").mapInPandas(
        remove, "doc_id string, n_words long, n_removed long, kept string")
    return cleaned.select(F.col("doc_id").cast("long").alias(id_col), "n_words", "n_removed", "kept")


def covered(first: np.ndarray, bits: np.ndarray, count: int, window: int) -> np.ndarray:
    """Which of ``count`` words lie in a marked window; bit k of ``bits`` marks the window ``first`` + k."""
    change = np.zeros(count + 1, dtype=np.int64)
    for k in range(int(bits.max()).bit_length()):
        starts = first[(bits >> k) & 1 == 1] + k
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
    return np.cumsum(change[:-1]) > 0
