"""Approximate operators against brute-force exact answers on built data."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from starmetrics.functions.ranking import exact_median
from starmetrics.operators import approx, overlap, users


def _overlapping_sources(spark):
    # s0..s5 share users in controlled blocks: s0/s1 overlap heavily, s2/s3 a
    # little, s4 alone, s5 is tiny; one hot source holds a third of the rows.
    rows = []
    rows += [(u, "s0") for u in range(0, 3000)]
    rows += [(u, "s1") for u in range(1500, 4000)]
    rows += [(u, "s2") for u in range(5000, 6000)]
    rows += [(u, "s3") for u in range(5950, 7000)]
    rows += [(u, "s4") for u in range(8000, 8300)]
    rows += [(u, "s5") for u in range(1, 40)]
    rows += [(u % 20000, "hot") for u in range(0, 9000)] * 2
    return spark.createDataFrame(rows, "user_id bigint, repo string")


def _exact_jaccard(df):
    sets = {}
    for r in df.collect():
        sets.setdefault(r["repo"], set()).add(r["user_id"])
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        if inter:
            out[(a, b)] = inter / len(sets[a] | sets[b])
    return out, {k: len(v) for k, v in sets.items()}


def test_exact_pair_overlap_matches_sets(spark):
    df = _overlapping_sources(spark)
    exact, sizes = _exact_jaccard(df)
    got = {(r["repo_a"], r["repo_b"]): r for r in overlap.repo_pair_overlap(df).collect()}
    assert set(got) == set(exact)
    for key, j in exact.items():
        assert abs(got[key]["jaccard"] - j) < 1e-12
        assert got[key]["users_a"] == sizes[key[0]]


def test_approx_pair_overlap_bounds(spark):
    df = _overlapping_sources(spark)
    exact, _ = _exact_jaccard(df)
    got = {(r["repo_a"], r["repo_b"]): r["approx_jaccard"] for r in overlap.approx_repo_pair_overlap(df).collect()}
    for key, j in exact.items():
        if j >= 0.1:
            assert key in got
    for key, a in got.items():
        assert exact.get(key, 0.0) >= 0.05
        assert abs(a - exact[key]) <= 0.05


def test_approx_distinct_users_bounds(spark):
    df = _overlapping_sources(spark)
    _, sizes = _exact_jaccard(df)
    rows = {r["repo"]: r for r in approx.approx_distinct_users(df).collect()}
    for repo, n in sizes.items():
        a = rows[repo]["approx_users"]
        assert abs(a - n) <= 0.05 * n
        if n < 100:
            assert a == n
    assert rows["hot"]["exact_rows"] == 18000


def test_exact_median_brackets(spark):
    values = [float(v) for v in [5, 1, 1, 1, 9, 7, 3, 3, 8, 2, 2, 6]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_median(df, "x").first()["median"] == 3.0
    odd = spark.createDataFrame([(v,) for v in values + [100.0]], "x double")
    assert exact_median(odd, "x").first()["median"] == 3.0
    many = spark.range(0, 100001).select((F.col("id") % 997).cast("double").alias("x"))
    xs = sorted(i % 997 for i in range(100001))
    assert exact_median(many, "x").first()["median"] == float(xs[50000])


def test_approx_gap_median_rank(spark):
    rows = [(f"u{i}", i, f"r{j}", f"2024-01-{1 + (i % 20) * j % 27:02d} 00:00:00") for i in range(300) for j in range(3)]
    from conftest import star_rows

    activity = users.user_activity(star_rows(spark, rows))
    got = approx.approx_gap_median(activity).first()
    gaps = sorted(
        r["avg_days_between_stars"] for r in activity.collect()
        if r["repos_starred_count"] > 1 and r["avg_days_between_stars"] is not None
    )
    n = len(gaps)
    ranks = [i + 1 for i, v in enumerate(gaps) if v == got["approx_median"]]
    assert got["users"] == n
    assert any(abs(r - (n + 1) / 2) <= 0.01 * n for r in ranks)


def test_pair_counts_are_exact_when_users_span_many_blocks(spark):
    # One user stars all 60 sources; with blocks of 8 its pairs spread over many groups.
    rows = [(1, f"s{j:02d}") for j in range(60)] + [(2, "s00"), (2, "s01"), (3, "s05"), (3, "s59")]
    df = spark.createDataFrame(rows, "user_id bigint, repo string")
    got = {(r["repo_a"], r["repo_b"]): r["shared_users"] for r in overlap.shared_user_counts(df, block=8).collect()}
    assert len(got) == 60 * 59 // 2
    assert got[("s00", "s01")] == 2 and got[("s05", "s59")] == 2 and got[("s10", "s20")] == 1


def test_pairs_with_one_common_minimum_are_scored(spark):
    # Neighbours share 4 of 196 users, so many of them have exactly one minimum in common.
    rows = [(96 * k + u, f"s{k:02}") for k in range(40) for u in range(100)]
    df = spark.createDataFrame(rows, "user_id bigint, repo string")
    signatures = {r["repo"]: r["signature"] for r in overlap.source_sketches(df).collect()}
    common = {(a, b): sum(x == y for x, y in zip(signatures[a], signatures[b], strict=True))
              for a, b in itertools.combinations(sorted(signatures), 2)}
    assert 1 in common.values()
    got = {(r["repo_a"], r["repo_b"]) for r in overlap.approx_repo_pair_overlap(df, report_at=0.0).collect()}
    assert got == {pair for pair, n in common.items() if n}
