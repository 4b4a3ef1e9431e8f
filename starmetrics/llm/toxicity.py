"""Scoring documents for toxicity with a small convolutional text classifier.

Words are looked up in a table of hashed embeddings.  Filters of several widths slide over the
words of a whole text, the strongest response of each filter is kept, and a linear layer weighs
them.  The network is trained here, in numpy, on a bounded sample of labelled documents; Spark
then scores every document with it.

How high the network's output must be to count as toxic is set for each language by itself.  The
language is guessed from the function words of the text, so a score depends on the text alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that the classifier is fitted on.
SAMPLE = 6_000
#: Scores from here on count as toxic.
CUTOFF = 0.3
BUCKETS = 1 << 16
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 5
BATCH = 32
#: Lengths of the leading parts whose embeddings a word shares with its inflections and compounds.
PREFIXES = (3, 5, 7)
#: Distinct words whose filter responses a task remembers.
REMEMBERED = 300_000
#: Words of a text that are scored at once.
CHUNK = 1 << 15
#: Frequent function words that tell a text's language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with on was",
    "fr": "le la les des et un une est que dans pour du",
    "de": "der die das und ist ein eine zu den mit von nicht",
    "es": "el los las y del una es por con para se no",
}
_LANGUAGE = {w: k for k, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}
#: Language of texts without function words.
UNKNOWN = len(FUNCTION_WORDS)
_MARKS = ".,;:!?\"'()[]{}<>*#|"


def word_vectors(embeddings: np.ndarray, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's vector, the mean of its own embedding and those of its leading parts, and their rows."""
    rows = []
    for word in words:
        word = word.strip(_MARKS)
        rows.append(zlib.crc32((word + "$").encode("utf-8", "surrogatepass")))
        for length in PREFIXES:
            rows.append(zlib.crc32(word[:length].encode("utf-8", "surrogatepass")))
    rows = np.array(rows, dtype=np.int64).reshape(-1, 1 + len(PREFIXES)) % BUCKETS
    return embeddings[rows].mean(axis=1), rows


@dataclass
class Network:
    """Weights: embeddings, filters by (dimension, filter tap), output layer, and thresholds by language."""

    embeddings: np.ndarray
    taps: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(UNKNOWN + 1))

    @staticmethod
    def untrained(seed: int = 0) -> Network:
        random = np.random.default_rng(seed)
        return Network(
            random.normal(scale=0.1, size=(BUCKETS, DIMENSIONS)).astype(np.float32),
            random.normal(scale=0.3, size=(DIMENSIONS, sum(WIDTHS) * FILTERS)).astype(np.float32),
            random.normal(scale=0.3, size=len(WIDTHS) * FILTERS).astype(np.float32),
        )


class Lexicon(dict):
    """Numbers words as they come, with each one's filter responses and language."""

    def __init__(self, network: Network) -> None:
        super().__init__()
        self.network = network
        self.fresh: list[str] = []
        most = REMEMBERED + CHUNK + max(WIDTHS)
        self.languages = np.zeros(most, dtype=np.int64)
        self.responses = np.zeros((sum(WIDTHS), most, FILTERS), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        found = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        if self.fresh:
            new = slice(len(self) - len(self.fresh), len(self))
            vectors, _ = word_vectors(self.network.embeddings, self.fresh)
            self.responses[:, new] = respond(vectors, self.network.taps)
            self.languages[new] = [_LANGUAGE.get(w, UNKNOWN) for w in self.fresh]
            self.fresh = []
        return found


def respond(vectors: np.ndarray, taps: np.ndarray) -> np.ndarray:
    """What each word adds to each filter: (tap, word, filter)."""
    return np.ascontiguousarray((vectors @ taps).reshape(len(vectors), -1, FILTERS).transpose(1, 0, 2))


def slide(responses: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """For each width, the filters' values at every position of ``words``; short texts are padded with nothing."""
    values, tap = [], 0
    for width in WIDTHS:
        total = responses[tap].take(words[: max(len(words) - width + 1, 1)], axis=0)
        for offset in range(1, width):
            at = words[offset : offset + len(total)]
            total[: len(at)] += responses[tap + offset].take(at, axis=0)
        tap += width
        values.append(total)
    return values


def raw_score(network: Network, lexicon: Lexicon, text: str | None) -> tuple[float, int]:
    """The network's output for a whole text, before calibration, and the text's guessed language."""
    words = (text or "").lower().split()
    best = np.full(len(WIDTHS) * FILTERS, -np.inf if words else 0.0, dtype=np.float32)
    votes = np.zeros(UNKNOWN + 1, dtype=np.int64)
    for at in range(0, len(words), CHUNK):
        numbers = lexicon.numbers(words[at : at + CHUNK + max(WIDTHS) - 1])
        best = np.maximum(best, np.concatenate([v.max(axis=0) for v in slide(lexicon.responses, numbers)]))
        votes += np.bincount(lexicon.languages[numbers], minlength=UNKNOWN + 1)
    language = int(votes[:UNKNOWN].argmax()) if votes[:UNKNOWN].any() else UNKNOWN
    return float(best @ network.output + network.bias), language


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Network:
    """Fit a network by gradient descent with the logistic loss; both classes weigh the same."""
    network = Network.untrained(seed)
    random = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in t.lower().split()] or [0]) for t in texts]
    _, pieces = word_vectors(network.embeddings, vocabulary or [""])
    rate = {name: 0.05 for name in ("embeddings", "taps", "output")}
    seen = {name: np.full_like(getattr(network, name), 1e-3) for name in rate}
    share = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-6), 0.5 / max(1 - toxic.mean(), 1e-6))
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(docs)), max(1, len(docs) // BATCH)):
            words, place = np.unique(np.concatenate([docs[d] for d in batch]), return_inverse=True)
            vectors = network.embeddings[pieces[words]].mean(axis=1)
            responses = respond(vectors, network.taps)
            slopes = {"taps": np.zeros_like(network.taps), "output": np.zeros_like(network.output)}
            pulls = np.zeros_like(vectors)
            at = 0
            for d in batch:
                mine = place[at : at + len(docs[d])]
                at += len(docs[d])
                values = slide(responses, mine)
                peaks = [v.argmax(axis=0) for v in values]
                best = np.concatenate([v[p, np.arange(FILTERS)] for v, p in zip(values, peaks, strict=True)])
                error = share[d] * (_sigmoid(best @ network.output + network.bias) - toxic[d])
                slopes["output"] += error * best
                network.bias -= 0.01 * float(error)
                tap = 0
                for k, width in enumerate(WIDTHS):
                    blame = error * network.output[k * FILTERS : (k + 1) * FILTERS]
                    for offset in range(width):
                        inside = np.flatnonzero(peaks[k] + offset < len(mine))
                        word = mine[peaks[k][inside] + offset]
                        columns = tap + inside
                        slopes["taps"][:, columns] += blame[inside] * vectors[word].T
                        np.add.at(pulls, word, (network.taps[:, columns] * blame[inside]).T)
                        tap += FILTERS
            for name, slope in slopes.items():
                seen[name] += slope**2
                getattr(network, name)[...] -= rate[name] * slope / np.sqrt(seen[name])
            moved = np.flatnonzero(pulls.any(axis=1))
            if len(moved):
                rows, group = np.unique(pieces[words[moved]], return_inverse=True)
                slope = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
                np.add.at(slope, group.ravel(), np.repeat(pulls[moved], pieces.shape[1], axis=0) / pieces.shape[1])
                seen["embeddings"][rows] += slope**2
                network.embeddings[rows] -= rate["embeddings"] * slope / np.sqrt(seen["embeddings"][rows])
    return network


def _sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The output from which calling a document toxic gives the best F1, half-way to the next lower one."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    k = int(f1.argmax())
    return float((scores[order[k]] + scores[order[min(k + 1, len(order) - 1)]]) / 2)


def fit(texts: list[str], toxic: np.ndarray) -> Network | None:
    """Train on four fifths of the documents and set each language's threshold on the rest.

    A language with fewer than 5 toxic or clean documents in that rest uses the threshold of all
    languages together.  Without both toxic and clean documents there is nothing to learn: None.
    """
    aside = np.arange(len(texts)) % 5 == 0
    if not all(0 < toxic[part].sum() < part.sum() for part in (aside, ~aside)):
        return None
    network = train([t for t, a in zip(texts, aside, strict=True) if not a], toxic[~aside])
    lexicon = Lexicon(network)
    scored = [raw_score(network, lexicon, t) for t, a in zip(texts, aside, strict=True) if a]
    scores, languages = (np.array(column) for column in zip(*scored, strict=True))
    network.thresholds[:] = best_threshold(scores, toxic[aside])
    for language in range(UNKNOWN):
        mine = languages == language
        if min(toxic[aside][mine].sum(), (1 - toxic[aside][mine]).sum()) >= 5:
            network.thresholds[language] = best_threshold(scores[mine], toxic[aside][mine])
    return network


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training, to measure the scores: a quarter of all, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
           sample: int = SAMPLE) -> Network | None:
    """Fit the classifier on at most ``sample`` labelled documents, chosen by the hash of their ids.

    ``labels`` marks documents by ``toxic`` 1 or 0; other values, null ids and held-out documents
    are left out.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    chosen = (usable.groupBy(id_col).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    texts = docs.select(F.col(id_col), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), id_col).select(id_col, "toxic", "text").toPandas()
    rows = rows.sort_values([id_col, "text"], na_position="first", ignore_index=True)
    return fit([t or "" for t in rows["text"]], rows["toxic"].to_numpy(dtype=np.int64)) if len(rows) else None


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                    sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``toxicity``, between 0 and 1; documents from ``CUTOFF`` on count as toxic.

    Null and empty texts are scored like any other, as texts without words.  When ``labels`` mark
    no toxic or no clean document, every score is 0.
    """
    network = fit_on(docs, labels, id_col, text, sample)
    if network is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    at_cutoff = np.log(CUTOFF / (1 - CUTOFF))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(shared.value)
        for texts in batches:
            found = [raw_score(shared.value, lexicon, t) for t in texts]
            yield pd.Series([_sigmoid(s - shared.value.thresholds[k] + at_cutoff) for s, k in found], dtype=float)

    return docs.withColumn("toxicity", score(F.col(text)))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score lies below ``CUTOFF``, with their columns unchanged."""
    scored = score_documents(docs.select(F.struct("*").alias("row"), F.col(id_col), F.col(text)), labels, id_col, text)
    return scored.where(F.col("toxicity") < CUTOFF).select("row.*")
