"""Quality rules, manifests and whitening against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmetrics.llm import merkle, quality_rules, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{k}" for k in range(300)], k=count))


def counted(text):
    words, width = WORD.findall(text or ""), quality_rules.REPEAT_WINDOW
    windows = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(width)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_equal_brute_force(spark):
    passage = prose(1, 12)
    texts = [None, "", " \n\t", "one", "a b\r\na b\n\n \n\na b", "é ü\x0b#|$ x\x1cy", "la " * 9, "la " * 8, "a b c " * 7, prose(2, 5000) + " " + prose(2, 40),
             f"{passage} {prose(3, 30)} {passage} {prose(4, 3)} {passage}", f"{passage} {passage}"]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, words string, windows string")
    rows = quality_rules.text_counts(docs.select("doc_id", "text"), "text", "doc_id").collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows}
    assert got == {k: counted(t) for k, t in enumerate(texts)}


@pytest.mark.parametrize(("k", "n", "share"), [(0, 1, 0.5), (0, 90, 0.05), (3, 200, 0.05), (40, 1000, 0.05), (60, 1000, 0.05)])
def test_binomial_tail_is_exact(spark, k, n, share):
    got = spark.range(1).select(quality_rules.lower_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), share)).first()[0]
    want = sum(math.comb(n, h) * share**h * (1 - share) ** (n - h) for h in range(k + 1)) if k < n * share else 1.0
    assert got == pytest.approx(want, rel=1e-9)


def test_rules_spare_good_documents_in_every_stratum(spark):
    """Good texts of ``xx`` hold symbols, which mark bad ones in ``yy``; ``zz`` has too few labels; made-up labels."""
    rows, labels = [], []
    for k in range(1200):
        stratum, good = ("xx", "yy")[k % 2], k % 5 != 0
        text = prose(k, 60)
        rows.append((k, text.replace("w", "$") if stratum == "xx" or not good else text, stratum, 7))
        labels.append((k, int(good)))
    rows += [(5000 + k, prose(k, 60) + " ###", "zz", 7) for k in range(20)] + [(6000, None, None, 7), (6001, prose(1, 60), None, 7), (6001, prose(1, 60), None, 7)]
    labels += [(5000 + k, 1) for k in range(10)] + [(1, 0), (1, None), (None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    judged = quality_rules.judge_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = Counter((r["stratum"], r["doc_id"] % 5 != 0, r["kept"]) for r in judged.where("doc_id < 1200").collect())
    for stratum in ("xx", "yy"):
        assert kept[stratum, True, False] <= quality_rules.MAX_REJECTED * 480
    assert kept["yy", False, True] == 0
    rest = {r["doc_id"]: r["kept"] for r in judged.where("doc_id >= 5000").collect()}
    assert rest == {**{5000 + k: True for k in range(20)}, 6000: False, 6001: True}
    assert judged.count() == len(rows)


def test_rules_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, prose(1, 60), "xx"), (2, "short", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs, labels).collect()} == {1: True, 2: False}
    assert quality_rules.judge_documents(docs.limit(0), labels).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[k : k + 16])) for k in range(0, len(below), 16)])
    return levels


def path(levels, at):
    steps = []
    for level in levels[:-1]:
        run = at // 16 * 16
        steps.append(("".join(level[run:at]), "".join(level[at + 1 : run + 16])))
        at //= 16
    return steps


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 1, "": 2, "é": 300, "b": 16, "B": 33}, {f"s{k:02}": 1 + k % 3 for k in range(40)}])
def test_proofs_equal_brute_force(spark, sizes):
    rows = [(k, f"text {k}" if k % 9 else None, source) for source, n in sizes.items() for k in random.Random(n).sample(range(1000), n)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, source string, root string, path string")
    proven = merkle.prove(docs, merkle.digest("doc_id", "text"))
    got = Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in proven.collect())

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    ids = {s: sorted((k, text) for k, text, source in rows if source == s) for s in names}
    trees = {s: tree([sha(field(k) + field(text)) for k, text in ids[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    assert got == Counter(
        (k, trees[s][0][at], trees[s][-1][0], top[-1][0], tuple(path(trees[s], at) + path(top, place)))
        for place, s in enumerate(names) for at, (k, _) in enumerate(ids[s]))


def test_a_changed_document_fails_its_proof(spark):
    rows = [(k, f"text {k}", "a") for k in range(20)] + [(3, "text 3", "a")] * 2 + [(None, None, "a"), (7, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copy = merkle.digest("doc_id", F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text")))
    checked = merkle.prove(docs, merkle.digest("doc_id", "text"), copy).withColumn("same", merkle.folded(F.col("claimed"), F.col("path")) == F.col("root"))
    assert [r["doc_id"] for r in checked.where("NOT same").collect()] == [5]
    assert checked.count() == len(rows)
    assert merkle.prove(docs.limit(0), merkle.digest("doc_id")).count() == 0


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 30), np.r_[np.full(8, 5.0), np.full(8, 5 + 1e-9), np.linspace(1, 2, 14)], np.r_[np.ones(29), 0], np.zeros(30),
    10.0 ** -np.arange(30)])
def test_eigenvectors_reach_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.eigenvectors(matrix)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-13
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13


def test_whitened_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    floats = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0]).tolist()
    floats += [floats[0]] * 90 + [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1e300] * 6]
    table = spark.createDataFrame([(k, v, "z") for k, v in enumerate(floats)], "vec_id long, vector array<double>, whitened string")
    rows = whitening.whiten(table.select("vec_id", whitening.fixed_point(F.col("vector"), 64, 1000).alias("x"), "whitened")).toPandas()
    assert sorted(rows["vec_id"]) == list(range(390))
    x = np.floor(64 * np.array(floats[:390])).astype(np.int64) + 1000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    rows = rows.sort_values("vec_id")
    got = np.stack(rows["whitened"])
    assert got.shape == (390, 5)  # the last dimension never varies
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert rows["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9


def test_whitening_of_empty_single_and_uneven_tables(spark):
    table = spark.createDataFrame([(1, [5, 6]), (2, [5, 6, 7]), (3, [1, 1, 1]), (4, [9, None])], "vec_id long, x array<long>")
    got = {r["vec_id"]: (r["n"], len(r["whitened"])) for r in whitening.whiten(table).collect()}
    assert got == {1: (1, 0), 2: (2, 1), 3: (2, 1)}
    assert whitening.whiten(table.limit(0)).count() == 0
