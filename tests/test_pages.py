"""Landed-page rules on hand-built responses, one source per case.

Logins, ids and URLs below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from conftest import page_rows, source_rows, star_rows

from starmetrics.plans import raw_store, refresh
from starmetrics.sources import pages as P

RUN = 20240101


def item(login, uid, when="2024-01-01T00:00:00Z", user=True):
    if not user:
        return {"starred_at": when, "user": None}
    return {
        "starred_at": when,
        "user": {"login": login, "id": uid, "node_id": "x", "avatar_url": f"https://avatars.test/{uid}",
                 "html_url": f"https://profiles.test/{login}", "type": "User", "site_admin": False},
    }


def body(*items):
    return json.dumps(list(items))


def link(repo, last):
    base = f"https://api.test/repos/{repo}/stars?per_page=100"
    return f'<{base}&page=2>; rel="next", <{base}&page={last}>; rel="last"'


_rid = iter(range(1, 10_000))


def resp(repo, page, status=200, body_text="[]", link_header=None, minute=0, run=RUN):
    return (next(_rid), run, repo, page, status, link_header, body_text, f"2024-01-01 06:{minute:02d}:00")


CASES = [
    # o/a: three full pages.
    resp("o/a", 1, body_text=body(item("a1", 1), item("a2", 2)), link_header=link("o/a", 3), minute=1),
    resp("o/a", 2, body_text=body(item("a3", 3)), link_header=link("o/a", 3), minute=2),
    resp("o/a", 3, body_text=body(item("a4", 4)), link_header=link("o/a", 3), minute=3),
    # o/b: page 2 is empty, so page 3 is not judged.
    resp("o/b", 1, body_text=body(item("b1", 11)), link_header=link("o/b", 3), minute=1),
    resp("o/b", 2, body_text="[]", link_header=link("o/b", 3), minute=2),
    resp("o/b", 3, body_text=body(item("b9", 19)), link_header=link("o/b", 3), minute=3),
    # o/c: rate limited, then retried; the 200 response is landed twice.
    resp("o/c", 1, status=429, body_text='{"message": "rate limited"}', minute=1),
    resp("o/c", 1, body_text=body(item("c1", 21)), minute=2),
    resp("o/c", 1, body_text=body(item("c1", 21)), minute=3),
    # o/d: server error part-way.
    resp("o/d", 1, body_text=body(item("d1", 31)), link_header=link("o/d", 2), minute=1),
    resp("o/d", 2, status=500, body_text='{"message": "error"}', minute=2),
    # o/e: not found on page 1.
    resp("o/e", 1, status=404, body_text='{"message": "Not Found"}', minute=1),
    # o/f: the listing is empty.
    resp("o/f", 1, body_text="[]", minute=1),
    # o/g: page 2 never landed.
    resp("o/g", 1, body_text=body(item("g1", 41)), link_header=link("o/g", 2), minute=1),
    # o/h: an item without a user.
    resp("o/h", 1, body_text=body(item("h1", 51), item(None, None, user=False)), minute=1),
    # o/i: a 200 response whose body is an object, not an array.
    resp("o/i", 1, body_text='{"message": "odd"}', minute=1),
    # o/j: more pages than the listing serves; only page 1 landed.
    resp("o/j", 1, body_text=body(item("j1", 61)), link_header=link("o/j", 450), minute=1),
    # x/z: not configured, ignored by every run rule.
    resp("x/z", 1, body_text=body(item("z1", 71)), minute=1),
]
REPOS = ["o/a", "o/b", "o/c", "o/d", "o/e", "o/f", "o/g", "o/h", "o/i", "o/j"]


@pytest.fixture(scope="module")
def landed(spark):
    return page_rows(spark, CASES), source_rows(spark, REPOS)


def test_run_states(landed):
    rows = {r["repo"]: r for r in P.fetch_run_status(*landed).collect()}
    assert {k: v["state"] for k, v in rows.items()} == {
        "o/a": "complete", "o/b": "complete", "o/c": "complete", "o/d": "failed", "o/e": "failed",
        "o/f": "empty", "o/g": "incomplete", "o/h": "failed", "o/i": "failed", "o/j": "incomplete",
    }
    assert (rows["o/a"]["last_page"], rows["o/a"]["end_page"], rows["o/a"]["accepted_items"]) == (3, 3, 4)
    assert (rows["o/b"]["planned_pages"], rows["o/b"]["end_page"], rows["o/b"]["accepted_items"]) == (3, 2, 1)
    assert (rows["o/e"]["last_page"], rows["o/e"]["planned_pages"], rows["o/e"]["end_page"]) == (None, None, None)
    assert (rows["o/j"]["last_page"], rows["o/j"]["planned_pages"]) == (450, 400)
    assert rows["o/d"]["accepted_items"] == 0


def test_flatten_only_complete_sources(landed):
    rows = P.flatten_star_pages(*landed).collect()
    assert sorted((r["repo"], r["user_login"]) for r in rows) == [
        ("o/a", "a1"), ("o/a", "a2"), ("o/a", "a3"), ("o/a", "a4"), ("o/b", "b1"), ("o/c", "c1"),
    ]
    c1 = next(r for r in rows if r["user_login"] == "c1")
    assert c1["extracted_at"].minute == 3 and c1["user_id"] == 21


def test_fetch_plan_reports_truncation(landed):
    plan = {r["repo"]: r for r in P.page_fetch_plan(*landed).collect()}
    assert (plan["o/j"]["planned_pages"], plan["o/j"]["truncated"]) == (400, True)
    assert (plan["o/f"]["planned_pages"], plan["o/f"]["truncated"]) == (0, False)
    assert "o/e" not in plan and "x/z" not in plan


def test_quarantine_and_errors(landed):
    bad = {(r["repo"], r["page"], r["item_index"], r["reason"]) for r in P.quarantine_bad_items(*landed).collect()}
    assert bad == {("o/h", 1, 2, "missing_user"), ("o/i", 1, 0, "bad_body")}
    errors = {r["repo"]: r for r in P.fetch_error_report(*landed).collect()}
    assert set(errors) == {"o/c", "o/d", "o/e"}
    assert (errors["o/c"]["attempts"], errors["o/c"]["errors"], errors["o/c"]["recovered"]) == (3, 1, True)
    assert (errors["o/d"]["last_status"], errors["o/d"]["recovered"]) == (500, False)


def test_resume_lists_missing_pages(landed):
    todo = {(r["repo"], r["page"]) for r in P.resume_interrupted_fetch(*landed).collect()}
    assert todo == {("o/g", 2), ("o/j", 2)} | {("o/j", p) for p in range(3, 401)}


def test_landed_items_skip_non_arrays(spark):
    pages = page_rows(spark, [
        resp("o/a", 1, body_text='{"starred_at": "2024-01-01T00:00:00Z", "user": {"login": "q", "id": 1}}'),
        resp("o/a", 2, body_text=body(item("a1", 1), item("a2", 2, when=None))),
    ])
    rows = sorted(P.landed_items(pages).collect(), key=lambda r: r["item_index"])
    assert [(r["page"], r["item_index"]) for r in rows] == [(2, 1), (2, 2)]
    assert rows[1]["starred_at"] is None and rows[0]["user_type"] == "User"


def test_refresh_replaces_usable_sources_only(spark, landed):
    pages, sources = landed
    old = star_rows(spark, [
        ("old1", 901, "o/a", "2023-01-01 00:00:00"),
        ("old2", 902, "o/d", "2023-01-01 00:00:00"),
        ("old3", 903, "o/f", "2023-01-01 00:00:00"),
        ("old4", 904, "x/old", "2023-01-01 00:00:00"),
    ])
    after = refresh.refresh_source_tables(old, pages, sources)
    got = sorted((r["repo"], r["user_login"]) for r in after.collect())
    assert ("o/a", "old1") not in got and ("o/a", "a1") in got
    assert ("o/d", "old2") in got and ("x/old", "old4") in got
    assert not [g for g in got if g[0] == "o/f"]
    again = refresh.refresh_source_tables(after, pages, sources)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))
    one = refresh.refresh_source_tables(old, pages, sources, repo="o/f")
    assert sorted((r["repo"], r["user_login"]) for r in one.collect()) == [
        ("o/a", "old1"), ("o/d", "old2"), ("x/old", "old4"),
    ]


def test_diff_summary_and_merge(spark, landed):
    pages, sources = landed
    old = star_rows(spark, [
        ("a1", 1, "o/a", "2023-01-01 00:00:00"),
        ("gone", 99, "o/a", "2023-01-01 00:00:00"),
        ("keep", 98, "o/g", "2023-01-01 00:00:00"),
    ])
    diff = {(r["repo"], r["user_id"], r["change"]) for r in refresh.snapshot_diff(old, pages, sources).collect()}
    assert diff == {("o/a", 2, "added"), ("o/a", 3, "added"), ("o/a", 4, "added"), ("o/a", 99, "removed"),
                    ("o/b", 11, "added"), ("o/c", 21, "added")}
    summary = {r["repo"]: r for r in refresh.run_change_summary(old, pages, sources).collect()}
    assert (summary["o/a"]["rows_before"], summary["o/a"]["rows_after"]) == (2, 4)
    assert (summary["o/a"]["added"], summary["o/a"]["removed"]) == (3, 1)
    assert summary["o/f"]["rows_after"] == 0
    merged = refresh.incremental_star_merge(old, pages, sources)
    keys = [(r["user_id"], r["repo"]) for r in merged.collect()]
    assert len(keys) == len(set(keys)) and (99, "o/a") in keys and (98, "o/g") in keys
    twice = refresh.incremental_star_merge(merged, pages, sources)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))


def test_row_count_audit(spark, landed):
    pages, sources = landed
    old = star_rows(spark, [("old2", 902, "o/d", "2023-01-01 00:00:00")])
    rows = refresh.refresh_source_tables(old, pages, sources)
    audit = {r["repo"]: r for r in refresh.load_row_count_audit(rows, pages, sources).collect()}
    assert (audit["o/a"]["row_count"], audit["o/a"]["refreshed"]) == (4, True)
    assert (audit["o/d"]["row_count"], audit["o/d"]["refreshed"]) == (1, False)
    assert (audit["o/f"]["row_count"], audit["o/f"]["refreshed"]) == (0, True)


def _logins(rows):
    return sorted((r["repo"], r["user_login"]) for r in rows.collect())


def test_raw_table_keeps_what_refreshes_and_merges_write(spark, landed, tmp_path):
    pages, sources = landed
    old = star_rows(spark, [
        ("old1", 901, "o/a", "2023-01-01 00:00:00"), ("old2", 902, "o/d", "2023-01-01 00:00:00"),
        ("old3", 903, "o/f", "2023-01-01 00:00:00"),
    ])
    store = str(tmp_path / "raw")
    assert _logins(raw_store.raw_rows(old, store)) == _logins(old)
    one = refresh.refresh_and_write(old, pages, sources, store, repo="o/f")
    assert _logins(one) == [("o/a", "old1"), ("o/d", "old2")]
    merged = refresh.merge_and_write(old, pages, sources, store)
    want = refresh.incremental_star_merge(one, pages, sources)
    assert ("o/a", "old1") in _logins(merged) and _logins(merged) == _logins(want)
    after = refresh.refresh_and_write(old, pages, sources, store)
    assert _logins(after) == _logins(refresh.refresh_source_tables(old, pages, sources))
    counts = {r["repo"]: r["row_count"] for r in raw_store.source_versions(spark, store).collect()}
    assert counts == {"o/a": 4, "o/b": 1, "o/c": 1, "o/f": 0}
    assert _logins(refresh.refresh_and_write(old, pages, sources, store)) == _logins(after)


def test_refresh_stopped_before_its_log_entry_changes_nothing(spark, landed, tmp_path, monkeypatch):
    pages, sources = landed
    old = star_rows(spark, [("old1", 901, "o/a", "2023-01-01 00:00:00")])
    store = str(tmp_path / "raw")
    before = _logins(raw_store.raw_rows(old, store))
    real = raw_store.opened

    def stops_at_log(session, path, *rest):
        if path.endswith("/log"):
            raise RuntimeError("stopped")
        return real(session, path, *rest)

    monkeypatch.setattr(raw_store, "opened", stops_at_log)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_and_write(old, pages, sources, store)
    monkeypatch.undo()
    assert spark.read.parquet(f"{store}/rows").count() == 6
    assert _logins(raw_store.raw_rows(old, store)) == before
    assert _logins(refresh.refresh_and_write(old, pages, sources, store)) == _logins(
        refresh.refresh_source_tables(old, pages, sources))


def test_array_of_no_objects_is_quarantined_by_element(spark):
    # The bodies are made up: a listing never answers with bare numbers.
    pages = page_rows(spark, [(1, 20240101, "o/a", 1, 200, None, "[1]", "2024-01-01 00:00:00")])
    got = P.quarantine_bad_items(pages, source_rows(spark, ["o/a"])).select("item_index", "reason").collect()
    assert [tuple(r) for r in got] == [(1, "missing_user")]
