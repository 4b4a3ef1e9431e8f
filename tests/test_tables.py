"""Every job with DuckDB SQL is compared with it, as a multiset, over the
stored tables of the smallest scale."""

from __future__ import annotations

import os

import duckdb
import pytest

from starmetrics import jobs
from starmetrics.operators import (audience, habits, listing_delay, overlap, popularity, quality, reach, reports, source_health,
                                   staging, users)
from starmetrics.plans import dashboard, history, refresh
from starmetrics.sources import fields, pages

CASES = {
    "audience_reach": reach.AUDIENCE_REACH_SQL,
    "binge_sessions": habits.BINGE_SESSIONS_SQL,
    "source_gap_medians": habits.SOURCE_GAP_MEDIANS_SQL,
    "star_listing_delay": listing_delay.STAR_LISTING_DELAY_SQL,
    "listing_field_changes": fields.LISTING_FIELD_CHANGES_SQL,
    "stage_events": staging.STAGE_EVENTS_SQL,
    "stars_per_repo": popularity.STARS_PER_REPO_SQL,
    "repo_daily_stars": popularity.REPO_DAILY_STARS_SQL,
    "repo_first_star": popularity.REPO_FIRST_STAR_SQL,
    "stars_over_time": popularity.STARS_OVER_TIME_SQL,
    "stars_per_period": popularity.STARS_PER_PERIOD_SQL,
    "stars_by_day_of_week": popularity.STARS_BY_DAY_OF_WEEK_SQL,
    "weekday_weekend_stars": popularity.WEEKDAY_WEEKEND_STARS_SQL,
    "calendar_coverage": popularity.CALENDAR_COVERAGE_SQL,
    "user_star_gaps": users.USER_STAR_GAPS_SQL,
    "user_activity": users.USER_ACTIVITY_SQL,
    "user_activity_by_id": users.USER_ACTIVITY_BY_ID_SQL,
    "user_overlap_distribution": users.USER_OVERLAP_DISTRIBUTION_SQL,
    "current_logins": users.CURRENT_LOGINS_SQL,
    "renamed_users": users.RENAMED_USERS_SQL,
    "grain_violations": users.GRAIN_VIOLATIONS_SQL,
    "data_freshness": reports.DATA_FRESHNESS_SQL,
    "gap_histogram": reports.GAP_HISTOGRAM_SQL,
    "gap_summary": reports.GAP_SUMMARY_SQL,
    "top_users": reports.TOP_USERS_SQL,
    "multi_repo_users": reports.MULTI_REPO_USERS_SQL,
    "user_timeline": reports.USER_TIMELINE_SQL,
    "user_summary": reports.USER_SUMMARY_SQL,
    "publish_dashboard": dashboard.HEADLINES_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "source_freshness": source_health.SOURCE_FRESHNESS_SQL,
    "source_coverage": source_health.SOURCE_COVERAGE_SQL,
    "fetch_run_status": pages.FETCH_RUN_STATUS_SQL,
    "flatten_star_pages": pages.FLATTEN_STAR_PAGES_SQL,
    "page_fetch_plan": pages.PAGE_FETCH_PLAN_SQL,
    "quarantine_bad_items": pages.QUARANTINE_BAD_ITEMS_SQL,
    "page_shift_duplicates": pages.PAGE_SHIFT_DUPLICATES_SQL,
    "refresh_source_tables": refresh.REFRESH_SOURCE_TABLES_SQL,
    "snapshot_diff": refresh.SNAPSHOT_DIFF_SQL,
    "repo_pair_overlap": overlap.REPO_PAIR_OVERLAP_SQL,
    "source_star_velocity": popularity.SOURCE_STAR_VELOCITY_SQL,
    "source_acquisition": users.SOURCE_ACQUISITION_SQL,
    "star_cohorts": audience.STAR_COHORTS_SQL,
    "star_spikes": audience.STAR_SPIKES_SQL,
    "recommend_sources": audience.RECOMMEND_SOURCES_SQL,
    "star_history": history.STAR_HISTORY_SQL,
}


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["star_events", "star_pages", "repo_sources"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, name):
    folder, con = duck
    df = getattr(jobs, name)(spark, folder)
    got = df.toArrow()
    cur = con.execute(CASES[name])
    assert got.column_names == [d[0] for d in cur.description]
    want = cur.fetchall()
    con.register("got_tbl", got)
    got_rows = con.execute("select * from got_tbl").fetchall()
    con.unregister("got_tbl")
    assert _norm(got_rows) == _norm(want)
