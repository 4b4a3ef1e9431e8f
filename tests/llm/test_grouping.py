"""Near duplicates, shards, shared lines and repeats against brute force over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from starmetrics.llm import boilerplate, embedding_forest, repeats, sharding, simhash
from starmetrics.llm.components import connected_components

WORDS = [f"w{k}" for k in range(300)]
DOCS = "doc_id long, text string, source string, size string, row string"


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and repeated texts, near copies, shared passages, and columns named like internal ones."""
    passage = prose(99, 70)
    texts = [None, "", "  \n", "one", "Two\twords", *(prose(k, 120) for k in range(20))]
    texts += [f"{prose(5 + k, 80)} x{k}" for k in range(3)] + [prose(3, 119) + f" end{k}" for k in range(6)]
    texts += [f"{prose(200 + k, 40)} {passage}\n{prose(300 + k, 9)}" for k in range(5)] + [texts[7]] * 4 + ["la " * 150] * 2
    rows = [(k, t, f"s{k % 4}" if k % 7 else None, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_and_an_empty_table(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (5, None), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_fingerprint_counts_bits_of_the_stated_hash():
    words = "the quick BROWN fox jumps over".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint("the quick\tBROWN fox\n jumps over") == want
    assert simhash.fingerprint("Ä b") == xxhash.xxh64_intdigest("Ä b".encode(), 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("block", [256, 2])
def test_simhash_groups_equal_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rows = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: r["simhash"] & (1 << 64) - 1 for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(prints, linked)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(components(prints, linked).values())


def test_shards_reach_the_smallest_capacity(docs):
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    sizes, home = {}, {}
    for r in rows:
        sizes[r["text_hash"]] = sizes.get(r["text_hash"], 0) + r["size"]
        assert home.setdefault(r["text_hash"], r["shard"]) == r["shard"]
    ordered = [sizes[h] for h in sorted(sizes)]
    assert max(ordered) * 5 < sum(ordered)

    def shards(capacity):
        count, left = 1, capacity
        for size in ordered:
            if size > left:
                count, left = count + 1, capacity
            left -= size
        return count

    best = next(c for c in range(max(ordered), sum(ordered) + 1) if shards(c) <= 5)
    per_shard = {s: sum(r["size"] for r in rows if r["shard"] == s) for s in range(5)}
    assert max(per_shard.values()) == best
    for s in per_shard:
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0


def test_no_shard_is_left_nearly_empty():
    spans = [sharding.Span(k, 0, size, 1) for k, size in enumerate([60, 50] + [10] * 40)]
    cuts = sharding._even_cuts(spans, 110, 5)
    edges = [0, *cuts, len(spans)]
    sizes = [sum(s.size for s in spans[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    assert max(sizes) <= 110 and min(sizes) >= 90


def test_a_group_above_its_share_gets_a_shard_of_its_own(spark):
    rows = [(k, "same text " * 30) for k in range(40)] + [(100 + k, prose(k, 30)) for k in range(30)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r["shard"] for r in got if r["doc_id"] < 100} == {0}
    assert {r["shard"] for r in got if r["doc_id"] >= 100} == {1, 2, 3}


def test_shared_lines_are_counted_by_distinct_site(spark):
    rows = [(k, f"menu\nown {k}\n\nlocal", f"site{k}") for k in range(6)] + [(9, "menu", None), (10, None, "z")]
    rows += [(20 + k, "local\nrepeated\nrepeated", "site0") for k in range(9)]
    docs = spark.createDataFrame([(*r[:2], r[2], "x", "y") for r in rows], DOCS)
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in boilerplate.remove_shared_lines(docs, 6).collect()}
    assert got[0] == ("own 0\n", 2) and got[9] == ("", 1) and got[10] == (None, 0)
    assert got[20] == ("repeated\nrepeated", 1)


def test_shared_lines_are_compared_without_any_white_space_around_them(spark):
    ends = ["\n", "\r\n", "\t\n", "\u00a0\n"]
    rows = [(k, f"Home{ends[k % 4]}\r\nown {k}", f"site{k}") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in boilerplate.remove_shared_lines(docs, 10).collect()}
    assert got == {k: (f"\r\nown {k}", 1) for k in range(12)}


@pytest.mark.parametrize("group", [256, 1])
def test_repeats_equal_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    got = {r["doc_id"]: r["kept"] for r in repeats.remove_repeats(docs).collect()}
    first: dict[tuple, int] = {}
    for r in docs.orderBy("doc_id").collect():
        words, gone = (r["text"] or "").split(), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), r["doc_id"]) < r["doc_id"]:
                gone.update(range(k, k + 50))
        assert got[r["doc_id"]] == " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize(("block", "leaf"), [(2000, 1000), (2000, 20), (7, 20)])
def test_vector_links_equal_brute_force(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(embedding_forest, "BLOCK", block)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(150, 16))
    vectors = np.concatenate((centres, centres[:40] + draw.normal(scale=0.1, size=(40, 16)), centres[:5]))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_forest.near_duplicate_vectors(table, leaf=leaf).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    root = components(range(len(rows)), near)
    assert len(near) > 40
    assert [got[k]["n_links"] for k in root] == np.bincount(np.ravel(near), minlength=len(rows)).tolist()
    assert {k: got[k]["component_id"] for k in root} == root
    assert all(tuple(got[1000 + k]) == (1000 + k, 0, 1000 + k, True) for k in range(len(odd)))
