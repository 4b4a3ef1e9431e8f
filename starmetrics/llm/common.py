"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starmetrics.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later jobs then read the same rows, whatever executors are lost, instead of computing them again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_runs(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut batches sorted by ``key`` anew, so that rows with equal keys stay together."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        if rest and keys[0] != rest[-1][key].iloc[-1]:
            yield pd.concat(rest, ignore_index=True)
            rest = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
            rest = []
        rest.append(batch.iloc[cut:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def pairs_in_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of rows with equal keys, some at a time; equal keys are adjacent."""
    left = np.arange(len(keys) - 1)
    step = 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if len(left):
            yield left, left + step
        step += 1


class Forest:
    """Union-find over the items met in one task; it tells which links join two separate trees."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, item: int) -> int:
        parent = self.parent
        top = item
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while item != top:
            parent[item], item = top, parent[item]
        return top

    def joining(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Positions of the links that connect items not connected before."""
        new = []
        for k, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
            a, b = self.root(a), self.root(b)
            if a != b:
                self.parent[max(a, b)] = min(a, b)
                new.append(k)
        return np.array(new, dtype=np.int64)
