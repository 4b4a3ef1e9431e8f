"""Whitening of embeddings: uncorrelated components of equal variance, in place of the given dimensions.

Statistics are taken over the distinct vectors, so copies don't weigh more.  Vectors are whole numbers
(see ``fixed_point``): sums, and the products of differences from the nearest whole mean, are exact,
and a run on other machines or in another order gives the same result.  Tasks add up the products of
their vectors; only sums, as large as the number of dimensions squared, reach the driver.

The eigenvectors of the covariance start in single precision and are corrected in double precision
by matrix products alone (the iteration of Ogita and Aishima), which doubles the right digits each
time.  Eigenvalues too close together for that are a cluster: its vectors span the right space, and an
eigenproblem of the cluster's own size turns them into place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.common import stored

COMPONENTS = 16
#: Corrections at most; three suffice unless eigenvalues form clusters.
ROUNDS = 12
#: Variances below this share of the largest count as none.
NO_VARIANCE = 1e-12
#: Largest number that a fixed-point vector may hold.
LARGEST = 2**45


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` for every entry; null for vectors with a null, infinite or undefined entry.

    Vectors with an entry beyond ``LARGEST``, too large for exact sums, give null as well.
    """
    numbers = F.transform(vector, lambda entry: F.floor(entry.cast("double") * scale) + offset)
    usable = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double") * scale) < LARGEST - abs(offset), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), numbers)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns."""
    scale = np.abs(matrix).max() or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.float64)
    size = np.linalg.norm(a, 2)
    for _ in range(ROUNDS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        # Eigenvalues closer than this can't be told apart with the vectors at hand.
        close = 2 * (np.linalg.norm(s - np.diag(values), 2) + size * np.linalg.norm(r, 2))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        ends = np.flatnonzero(np.diff(values) < -close) + 1
        for members in np.split(np.arange(len(a)), ends):
            if len(members) > 1:
                x[:, members] = _turned(a, x[:, members], values[members].mean())
        if np.abs(step).max() < 1e-15:
            break
    for _ in range(2):  # small gaps magnify rounding, which leaves the vectors of neighbours at a slant
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    largest = x[np.abs(x).argmax(axis=0), np.arange(len(a))]
    return values[order] * scale, x * np.where(largest < 0, -1, 1)


def _turned(a: np.ndarray, x: np.ndarray, middle: float) -> np.ndarray:
    """The eigenvectors of ``a`` in the space that ``x`` spans; all have eigenvalues near ``middle``."""
    x = np.linalg.qr(x)[0]
    inner = x.T @ (a @ x - middle * x)
    return x @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]


class Space:
    """What is known about the distinct vectors of one length."""

    def __init__(self, n: int, sums: np.ndarray) -> None:
        self.n, self.sums = n, sums
        self.centre = (2 * sums + n) // (2 * n)
        self.rest = (sums - n * self.centre) / n
        self.weights = self.explained = None
        self.identity_error = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the nearest whole mean, exact."""
        return (vectors - self.centre).astype(np.float64)

    def fit(self, covariance: np.ndarray, components: int) -> None:
        values, vectors = eigenvectors(covariance)
        kept = min(components, int((values > NO_VARIANCE * max(values[0], 0)).sum()))
        self.weights = vectors[:, :kept] / np.sqrt(values[:kept])
        self.explained = values[:kept] / np.trace(covariance) if kept else values[:0]

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centred(vectors) - self.rest) @ self.weights

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Per vector the sum of ``(n * entry - sum)`` squared; None where 64 bits don't hold it."""
        apart = self.n * (vectors - self.centre).astype(object) + (self.n * self.centre - self.sums)
        if not len(vectors) or float(np.abs(apart).max()) ** 2 * vectors.shape[1] < 2**62:
            return (apart.astype(np.int64) ** 2).sum(axis=1).tolist()
        return [total if total < 2**63 else None for total in (apart**2).sum(axis=1)]


def _by_length(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, vectors as one array) for the vectors of each length."""
    lengths = np.fromiter(map(len, vectors), dtype=np.int64, count=len(vectors))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, np.stack(vectors.to_numpy()[at])


def _sums(vectors: DataFrame) -> dict[int, Space]:
    """The number of vectors of each length and the exact sums of their entries."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(length, len(part), part.sum(axis=0)) for length, _, part in _by_length(batch["x"])]
            yield pd.DataFrame(found, columns=["length", "n", "sums"])

    parts = vectors.mapInPandas(add, "length int, n long, sums array<long>")
    # Decimals hold the sums of any number of vectors.
    rows = parts.select("length", "n", F.posexplode("sums")).groupBy("length", "pos").agg(
        F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    totals: dict[int, list[int]] = {}
    for row in rows:
        totals.setdefault(row["length"], []).append(int(row["total"]))
    counts = {row["length"]: row["n"] for row in rows}
    return {length: Space(counts[length], np.array(sums, dtype=np.int64)) for length, sums in totals.items()}


def _covariances(vectors: DataFrame, spaces: dict[int, Space], view: Callable[[Space, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The covariance of what ``view`` makes of the vectors, by length; products are added up in the tasks."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, at, part in _by_length(batch["x"]):
                # The column of ones adds the sums to the products.
                seen = np.column_stack((np.ones(len(at)), view(spaces[length], part)))
                products[length] = products.get(length, 0) + seen.T @ seen
        for length, product in products.items():
            yield pd.DataFrame({"length": length, "i": np.arange(len(product)), "row": list(product)})

    parts = vectors.mapInPandas(multiply, "length int, i int, row array<double>")
    rows = parts.select("length", "i", F.posexplode("row")).groupBy("length", "i", "pos").agg(F.sum("col").alias("total")).toPandas()
    found = {}
    for length, cells in rows.groupby("length"):
        product = np.zeros((cells["i"].max() + 1,) * 2)
        product[cells["i"], cells["pos"]] = cells["total"]
        product /= product[0, 0]
        found[length] = product[1:, 1:] - np.outer(product[0, 1:], product[0, 1:])
    return found


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "x", components: int = COMPONENTS) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) for every row with a vector; other columns are left out.

    ``vector`` holds whole numbers.  ``whitened`` has a number per component, by falling variance, with
    its share of the whole variance in ``explained``; components without variance are left out.
    ``deviation`` is the squared distance from the mean, times ``n`` squared, null if 64 bits don't
    hold it.  ``identity_error`` is how far the covariance of the result, measured over the distinct
    vectors, is from that of independent components.  Rows with a null vector or an entry that is null have
    no result.  Vectors of different lengths are whitened apart.  An empty table gives no rows.
    """
    usable = F.col("x").isNotNull() & ~F.exists("x", lambda entry: entry.isNull())
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<long>").alias("x")).where(usable & (F.size("x") > 0)), "vectors")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    spaces = _sums(distinct)
    for length, covariance in _covariances(distinct, spaces, Space.centred).items():
        spaces[length].fit(covariance, components)
    for length, covariance in _covariances(distinct, spaces, Space.whitened).items():
        spaces[length].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, at, part in _by_length(batch["x"]):
                space = spaces[length]
                yield pd.DataFrame({
                    "id": batch["id"].to_numpy()[at], "n": space.n, "deviation": pd.array(space.deviations(part), dtype="Int64"),
                    "whitened": list(space.whitened(part)), "explained": [space.explained] * len(at), "identity_error": space.identity_error})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(apply, f"id {kind}, n long, deviation long, whitened array<double>, explained array<double>, "
                                   "identity_error double").withColumnRenamed("id", id_col)
