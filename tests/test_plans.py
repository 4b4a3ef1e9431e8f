"""Physical plan checks: no Python in batch plans, pushdown, pruning, shuffle reuse."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from starmetrics import jobs
from starmetrics.operators import reports, users
from starmetrics.sources import tables


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it (the final plan once executed)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["stars_per_repo", "stars_over_time", "user_activity", "gap_summary", "top_users", "multi_repo_users",
     "fetch_run_status", "flatten_star_pages", "repo_pair_overlap", "approx_repo_pair_overlap"],
)
def test_batch_plans_run_without_python(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_login_filter_reaches_the_scan(spark, small):
    events = tables.configured_events(spark, small)
    plan = _plan(reports.login_stars(events, "someone"))
    assert "PushedFilters: [IsNotNull(user_login), EqualTo(user_login,someone)" in plan


def test_user_activity_collapses_copies_map_side_then_shuffles_by_user(spark, small):
    events = tables.configured_events(spark, small)
    df = users.user_activity(events)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert "avatar_url" not in plan and "html_url" not in plan
    # Copies are counted map-side before the first shuffle ...
    assert "partial_count" in plan
    # ... and the timeline window's partitioning on user_id alone also serves the grouping.
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L, \d+\)", plan)) == 1


def test_landed_bodies_are_read_and_shuffled_once(spark, small):
    plan = _plan(jobs.flatten_star_pages(spark, small, run_id=20270102))
    assert len(re.findall(r"FileScan parquet \[[^]]*body#", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_the_daily_series_reads_the_events_once(spark, small):
    plan = _plan(jobs.stars_over_time(spark, small))
    assert len(re.findall(r"ReadSchema: \S*starred_at:timestamp", plan)) == 1
