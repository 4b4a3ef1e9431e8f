"""Updated models equal models built anew, run after run.  All users and responses are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import page_rows, source_rows, star_rows

from starmetrics.operators import popularity, users
from starmetrics.plans import raw_store, updates
from starmetrics.sources import tables

REPOS = ["o/a", "o/b", "o/c", "o/late"]
BUILDS = {
    "stars_per_repo": lambda events, as_of: popularity.stars_per_repo(events),
    "stars_over_time": popularity.stars_over_time,
    "user_activity": lambda events, as_of: users.user_activity(events),
    "user_overlap_distribution": lambda events, as_of: users.user_overlap_distribution(events),
}


def response(number, run, repo, stars):
    items = [{"starred_at": f"{when}T00:00:00Z", "user": {"login": login, "id": uid, "avatar_url": None, "html_url": None}}
             for login, uid, when in stars]
    return (number, run, repo, 1, 200, None, json.dumps(items), f"2024-02-{number:02} 00:00:00")


@pytest.fixture(scope="module")
def tables_(spark):
    stars = star_rows(spark, [
        ("ada", 1, "o/a", "2024-01-01 00:00:00"), ("ada", 1, "o/b", "2024-01-02 00:00:00"), ("bo", 2, "o/a", "2024-01-03 00:00:00"),
        ("bo", 2, "o/a", "2024-01-03 00:00:00"), ("cy", 3, "o/c", "2024-01-04 00:00:00"), ("di", 4, "o/late", "2024-01-12 00:00:00"),
        ("di", 4, "o/late", None), ("ed", 5, "o/unknown", "2024-01-04 00:00:00")])
    pages = page_rows(spark, [
        response(1, 1, "o/a", [("ada", 1, "2024-01-01"), ("new", 9, "2024-01-05")]),  # bo leaves, new comes
        response(2, 1, "o/c", [("cy", 3, "2024-01-04")]),  # nothing changed
        response(3, 2, "o/b", []),  # o/b loses its only star
        response(4, 2, "o/a", [("renamed", 1, "2024-01-01"), ("new", 9, "2024-01-05"), ("old", 8, "2012-05-05")]),
        response(5, 2, "o/c", [("cy", 3, "2024-01-04"), ("new", 9, "2023-12-30")]),  # a late star
    ])
    return stars, pages, source_rows(spark, REPOS)


def test_updates_equal_full_builds(spark, tables_, tmp_path, monkeypatch):
    """Two runs, the first one twice; the second stops before the raw table follows, and is made up for."""
    landed, pages, sources = tables_
    root, early, late = str(tmp_path), dt.date(2024, 1, 10), dt.date(2024, 1, 14)

    def changes(run, as_of):
        report = updates.update_models(landed, pages, sources, root, as_of, run)
        return {(r["model"], r["entity"]): r["change"] for r in report.collect()}

    def check(as_of):
        raw = tables.configured_only(raw_store.raw_rows(landed, f"{root}/raw"), sources)
        for model, build in BUILDS.items():
            want = build(raw, as_of)
            got = updates.read_model(spark, root, model).select(want.columns)
            assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), (model, as_of)

    assert changes(1, early) == {
        ("stars_per_repo", "o/a"): "changed", ("stars_over_time", "o/a"): "changed", ("user_activity", "2:bo"): "removed",
        ("user_activity", "9:new"): "added"}
    check(early)
    written = sorted((tmp_path / "stars_over_time" / "rows").iterdir())
    assert [{r["repo"] for r in spark.read.parquet(str(v)).select("repo").distinct().collect()} for v in written] == [
        {"o/a", "o/b", "o/c"}, {"o/a"}]
    assert changes(1, early) == {}

    with monkeypatch.context() as patched:
        patched.setattr(raw_store, "replace_sources", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            changes(2, late)
    assert changes(2, late) == {}
    check(late)
