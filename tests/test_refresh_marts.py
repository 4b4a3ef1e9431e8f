"""The end-to-end refresh: from landed pages to published models, holding back what reads a failing one."""

from __future__ import annotations

import json

import duckdb
from conftest import GOLDEN, GOLDEN_AS_OF, GOLDEN_REPOS, page_rows, source_rows, star_rows

from starmetrics import jobs
from starmetrics.operators import reports
from starmetrics.plans import marts, refresh


def _land(spark, folder, rows, pages=()):
    star_rows(spark, rows).write.mode("overwrite").parquet(f"{folder}/star_events.parquet")
    source_rows(spark, GOLDEN_REPOS).write.mode("overwrite").parquet(f"{folder}/repo_sources.parquet")
    page_rows(spark, list(pages)).write.mode("overwrite").parquet(f"{folder}/star_pages.parquet")


def _page(request, run, repo, *users):
    items = [{"starred_at": when, "user": {"login": login, "id": uid}} for login, uid, when in users]
    return (request, run, repo, 1, 200, None, json.dumps(items), "2024-01-08 06:00:00")


def test_landed_pages_reach_the_published_models(spark, tmp_path):
    data, out = str(tmp_path / "in"), str(tmp_path / "out")
    pages = [_page(1, 1, "o/d", ("fay", 6, "2024-01-02T00:00:00Z"), ("gus", 7, "2024-01-02T00:00:00Z"))]
    _land(spark, data, GOLDEN, pages)
    summary = {r["model"]: tuple(r)[1:] for r in marts.refresh_marts(spark, data, out, GOLDEN_AS_OF).collect()}
    assert summary["event_fact"] == summary["stage_events"] == (13, 0, False)
    assert summary["user_activity"] == (7, 0, False) and not any(blocked for *_, blocked in summary.values())
    stars = {r["repo"]: r["total_stars"] for r in marts.read_mart(spark, out, "stars_per_repo").collect()}
    assert stars == {"o/a": 4, "o/b": 3, "o/c": 3, "o/d": 2, "o/e": 1}
    kpis = reports.user_kpis(marts.read_mart(spark, out, "user_activity"), 5)
    assert kpis.collect() == reports.user_kpis(
        jobs.users.user_activity(marts.read_mart(spark, out, "event_fact")), 5).collect()

    # A star without a time fails the checks of the staged rows: what reads them keeps its earlier copy.
    _land(spark, data, GOLDEN, [*pages, _page(2, 2, "o/e", ("hal", 8, None))])
    summary = {r["model"]: tuple(r)[1:] for r in marts.refresh_marts(spark, data, out, GOLDEN_AS_OF).collect()}
    assert summary["stage_events"] == (13, 1, False) and summary["union_sources"] == (13, 1, True)
    assert {name for name, (*_, blocked) in summary.items() if not blocked} == {"stage_events", "date_series"}
    assert marts.read_mart(spark, out, "event_fact").where("user_login = 'hal'").count() == 0
    assert marts.read_mart(spark, out, "stage_events").where("user_login = 'hal'").count() == 1
    assert "stars_per_repo" in marts.register_views(spark, out)
    assert spark.sql("SELECT repo FROM stars_per_repo ORDER BY total_stars DESC, repo LIMIT 1").first()["repo"] == "o/a"


def test_failures_of_a_model_do_not_block_itself():
    assert marts.blocked_models({"date_series": 1}) == {"stars_over_time"}
    assert marts.blocked_models({"user_activity": 3}) == set()
    assert marts.blocked_models({"union_sources": 1}) == {
        "event_fact", "stars_per_repo", "stars_over_time", "user_activity", "user_overlap_distribution"}


def test_failures_equal_the_checks_stated_in_sql(spark, data_root):
    data = f"{data_root}/sf0.001"
    with duckdb.connect() as con:
        con.execute("SET TimeZone = 'UTC'")
        for table in ("star_events", "star_pages", "repo_sources"):
            con.execute(f"create table {table} as select * from '{data}/{table}.parquet'")
        con.execute(f"create table refreshed as {refresh.REFRESH_SOURCE_TABLES_SQL}")
        con.execute("drop table star_events")
        con.execute("alter table refreshed rename to star_events")
        want = dict(con.execute(
            f"select model, sum(failures)::bigint from ({marts.QUALITY_REPORT_SQL}) group by model").fetchall())
        stars = con.execute("select count(*) from star_events where repo in (select repo from repo_sources)").fetchone()[0]
    got = {r["model"]: r for r in jobs.refresh_marts(spark, data).collect()}
    assert {name: r["failures"] for name, r in got.items()} == want
    assert got["event_fact"]["row_count"] == stars


def test_summary_of_one_login_equals_its_row_in_the_whole_activity(spark, tmp_path):
    # Made-up logins: one renamed account, one without an id.
    renamed = [("ada2", 1, "o/b", "2024-01-07 12:00:00"), ("nobody", None, "o/a", "2024-01-02 00:00:00")]
    _land(spark, str(tmp_path), GOLDEN + renamed)
    activity = jobs.user_activity(spark, str(tmp_path)).cache()
    for login in ("ada", "ada2", "nobody", "missing"):
        got = jobs.user_summary(spark, str(tmp_path), login).collect()
        assert got == reports.user_summary(activity, login).collect() and len(got) == (login != "missing")
