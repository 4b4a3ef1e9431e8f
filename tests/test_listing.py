"""Fetching runs: plans, retries and going on after a stop.

All responses, logins and ids here are made up for the tests; no network or server is involved.
"""

from __future__ import annotations

import json

import pytest
from conftest import page_rows, source_rows

from starmetrics.sources import listing, replay, star_listing
from starmetrics.sources import pages as P

RUN = 20240102
ANSWERS = "repo string, page int, recorded array<struct<status int, link string, body string>>"


def _body(*users):
    return json.dumps([{"starred_at": "2024-01-01T00:00:00Z", "user": {
        "login": login, "id": uid, "avatar_url": None, "html_url": f"https://profiles.test/{login}"}} for login, uid in users])


def _link(repo, last):
    return f'<https://api.test/repos/{repo}/stars?per_page=100&page={last}>; rel="last"'


def _service(broken_page=None):
    """A made-up service that answers from the request rows and fails a task that asks for ``broken_page``."""
    class Service:
        def get(self, request, token, attempt):
            if request.page == broken_page:
                raise RuntimeError("stopped")
            if request.recorded is None:
                return listing.Response(404, None, '{"message": "Not Found"}', 0.0)
            answer = request.recorded[min(attempt, len(request.recorded) - 1)]
            return listing.Response(answer["status"], answer["link"], answer["body"], 0.0)

    return Service()


def _fetch(spark, repos, answers, folder, broken_page=None, **options):
    return listing.fetch_run(spark, source_rows(spark, repos), RUN, _service(broken_page), str(folder),
                             details=spark.createDataFrame(answers, ANSWERS), **options)


def test_fetch_run_lands_every_response(spark, tmp_path):
    answers = [
        ("o/a", 1, [(200, _link("o/a", 3), _body(("a1", 1), ("a2", 2)))]),
        ("o/a", 2, [(200, _link("o/a", 3), _body(("a3", 3)))]),
        ("o/a", 3, [(200, _link("o/a", 3), _body(("a4", 4)))]),
        ("o/b", 1, [(429, None, '{"message": "rate limited"}'), (200, None, _body(("b1", 11)))]),
    ]
    landed = _fetch(spark, ["o/a", "o/b", "o/c"], answers, tmp_path / "landed")
    rows = landed.collect()
    assert sorted((r["repo"], r["page"], r["status"]) for r in rows) == [
        ("o/a", 1, 200), ("o/a", 2, 200), ("o/a", 3, 200), ("o/b", 1, 200), ("o/b", 1, 429), ("o/c", 1, 404)]
    assert len({r["request_id"] for r in rows}) == 6
    sources = source_rows(spark, ["o/a", "o/b", "o/c"])
    states = {r["repo"]: r["state"] for r in P.fetch_run_status(landed, sources).collect()}
    assert states == {"o/a": "complete", "o/b": "complete", "o/c": "failed"}
    users = sorted(r["user_login"] for r in P.flatten_star_pages(landed, sources).collect())
    assert users == ["a1", "a2", "a3", "a4", "b1"]
    accepted = {(r["repo"], r["page"]): (r["attempts"], r["item_count"]) for r in listing.accepted_pages(landed).collect()}
    assert accepted == {("o/a", 1): (1, 2), ("o/a", 2): (1, 1), ("o/a", 3): (1, 1), ("o/b", 1): (2, 1)}


def test_a_stopped_fetch_goes_on_where_it_stopped(spark, tmp_path):
    answers = [("o/a", page, [(200, _link("o/a", 9), _body((f"a{page}", page)))]) for page in range(1, 10)]
    with pytest.raises(Exception, match="stopped"):
        _fetch(spark, ["o/a"], answers, tmp_path / "landed", broken_page=7, slice_size=1)
    before = {r["page"]: r["fetched_at"] for r in spark.read.parquet(str(tmp_path / "landed")).collect()}
    assert 1 < len(before) < 9
    after = {r["page"]: r["fetched_at"] for r in _fetch(spark, ["o/a"], answers, tmp_path / "landed", slice_size=3).collect()}
    assert sorted(after) == list(range(1, 10))
    assert before.items() <= after.items()


def test_an_unaccepted_page_ends_its_source(spark, tmp_path):
    link = _link("o/a", 4)
    answers = [("o/a", 1, [(200, link, _body(("a1", 1)))]), ("o/a", 2, [(500, None, "{}")]), ("o/a", 3, [(200, link, _body(("a3", 3)))])]
    landed = _fetch(spark, ["o/a"], answers, tmp_path / "landed")
    assert [r["page"] for r in listing.accepted_pages(landed).collect()] == [1]


def test_a_source_without_its_own_token_uses_the_default_one(monkeypatch):
    monkeypatch.setenv(listing.DEFAULT_TOKEN_VAR, "common")
    monkeypatch.setenv("OWN_TOKEN", "own")
    monkeypatch.delenv("UNSET_TOKEN", raising=False)
    assert [listing.token_of(name) for name in ("OWN_TOKEN", "UNSET_TOKEN", None)] == ["own", "common", "common"]


def test_a_long_run_lands_in_parts(spark, tmp_path):
    answers = [("o/a", page, [(200, _link("o/a", 20), _body((f"a{page}", page)))]) for page in range(1, 21)]
    landed = _fetch(spark, ["o/a"], answers, tmp_path / "landed", slice_size=5)
    assert landed.count() == 20
    assert len({name for name in landed.inputFiles()}) >= 4


def test_the_data_source_reads_what_a_fetch_lands(spark, tmp_path):
    """Retries, a failed page, an unknown source and a listing that is split over several tasks."""
    link = _link("o/a", 7)
    rows = [(1, "o/a", 1, 200, link, _body(("a1", 1)), 1), (2, "o/a", 2, 429, None, "{}", 1), (3, "o/a", 2, 200, link, _body(("a2", 2)), 2),
            (4, "o/a", 3, 500, None, "{}", 1), *((5 + p, "o/a", p, 200, link, _body((f"a{p}", p)), 1) for p in range(4, 8)),
            (20, "O'b/é", 1, 403, None, "{}", 1), (21, "O'b/é", 1, 200, None, "[]", 2), (22, "o/a", 9, 200, link, "[]", 1)]
    recorded = page_rows(spark, [(r[0], RUN, *r[1:6], f"2024-01-02 00:00:0{r[6]}") for r in rows])
    sources = source_rows(spark, ["o/a", "O'b/é", "o/none"])
    fetched = listing.fetch_run(spark, sources, RUN, replay.RecordedRows(), str(tmp_path / "landed"),
                                details=replay.recorded_answers(recorded), max_attempts=None)
    read = star_listing.read_run(spark, sources, RUN, replay.RecordedListing, pages_per_task=2, recorded=replay.record(recorded))
    same = [c for c in fetched.columns if c != "fetched_at"]
    assert sorted(read.select(same).collect()) == sorted(fetched.select(same).collect()) == sorted(recorded.where("page < 9").select(same).collect())
    whole = spark.read.format("recorded_star_listing").options(run_id=RUN, recorded=replay.record(recorded), requests='[{"repo": "o/a"}]').load()
    assert sorted(whole.select(same).collect()) == sorted(fetched.where("repo = 'o/a'").select(same).collect())
