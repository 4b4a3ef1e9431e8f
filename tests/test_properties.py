"""Laws of the marts on random event sets inside the calendar."""

from __future__ import annotations

import datetime as dt

from conftest import star_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmetrics.operators import popularity, users

START = dt.date(2024, 1, 1)
AS_OF = dt.date(2024, 2, 10)

events_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=6),                     # user id
        st.sampled_from(["o/a", "o/b", "o/c", "o/d"]),             # source
        st.integers(min_value=0, max_value=35),                    # day offset from the calendar start
        st.integers(min_value=0, max_value=86_399),                # second of the day
    ),
    min_size=1,
    max_size=40,
)


def _rows(draw):
    return [
        (f"u{uid}", uid, repo, (dt.datetime(2024, 1, 1) + dt.timedelta(days=d, seconds=s)).isoformat(sep=" "))
        for uid, repo, d, s in draw
    ]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy)
def test_series_and_overlap_laws(spark, draw):
    events = star_rows(spark, _rows(draw))
    totals = {r["repo"]: r["total_stars"] for r in popularity.stars_per_repo(events).collect()}
    assert sum(totals.values()) == len(draw)

    series = {}
    for r in popularity.stars_over_time(events, AS_OF, start=START).collect():
        series.setdefault(r["repo"], []).append(r)
    for repo, rows in series.items():
        rows.sort(key=lambda r: r["starred_date"])
        days = [r["starred_date"] for r in rows]
        assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
        assert days[-1] == AS_OF
        assert rows[-1]["cumulative_stars"] == totals[repo] == sum(r["stars_on_day"] for r in rows)

    dist = users.user_overlap_distribution(events).collect()
    pairs = {(uid, repo) for uid, repo, _, _ in draw}
    assert sum(r["repos_starred_count"] * r["user_count"] for r in dist) == len(pairs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy)
def test_mean_gap_law(spark, draw):
    events = star_rows(spark, _rows(draw))
    times = {}
    for uid, _, d, s in draw:
        times.setdefault(uid, []).append(d * 86_400 + s)
    for r in users.user_activity(events).collect():
        t = sorted(times[r["user_id"]])
        if len(t) == 1:
            assert r["avg_days_between_stars"] is None
        else:
            assert abs(r["avg_days_between_stars"] - (t[-1] - t[0]) / (len(t) - 1) / 86_400) < 1e-9
