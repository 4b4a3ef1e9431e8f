"""Golden values for the marts and reports on a twelve-row event set, with variants."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import GOLDEN, GOLDEN_AS_OF, GOLDEN_START, star_rows

from starmetrics.operators import popularity, quality, reports, users


@pytest.fixture(scope="module")
def events(spark):
    return star_rows(spark, GOLDEN)


def _series(df):
    out = {}
    for r in df.orderBy("repo", "starred_date").collect():
        out.setdefault(r["repo"], []).append((r["starred_date"], r["stars_on_day"], r["cumulative_stars"]))
    return out


def test_stars_per_repo(events):
    got = {r["repo"]: r["total_stars"] for r in popularity.stars_per_repo(events).collect()}
    assert got == {"o/a": 4, "o/b": 3, "o/c": 3, "o/d": 1, "o/e": 1}


def test_stars_over_time_gap_fills_and_clips(events):
    series = _series(popularity.stars_over_time(events, GOLDEN_AS_OF, start=GOLDEN_START))
    assert sum(len(v) for v in series.values()) == 26
    assert [n for _, n, _ in series["o/a"]] == [2, 0, 2, 0, 0, 0, 0, 0]
    assert [c for _, _, c in series["o/a"]] == [2, 2, 4, 4, 4, 4, 4, 4]
    # o/b's 2022 star precedes the calendar: no opening balance.
    assert [c for _, _, c in series["o/b"]] == [1, 2, 2, 2, 2, 2, 2, 2]
    assert series["o/c"][0][0] == dt.date(2024, 1, 4)
    assert [n for _, n, _ in series["o/c"]] == [2, 1, 0, 0, 0]
    assert [c for _, _, c in series["o/e"]] == [1, 1]


def test_series_day_attributes(events):
    row = (
        popularity.stars_over_time(events, GOLDEN_AS_OF, start=GOLDEN_START)
        .where("repo = 'o/a' AND starred_date = DATE'2024-01-06'")
        .first()
    )
    assert (row["day_name"], row["is_weekend"], row["is_weekday"]) == ("Saturday", True, False)


def test_reporting_zone_moves_late_evening_stars(events):
    series = _series(popularity.stars_over_time_in_zone(events, GOLDEN_AS_OF, zone="Asia/Tokyo", start=GOLDEN_START))
    # Both of bo's 23:30 UTC stars fall on January 2 in Tokyo.
    assert series["o/a"][0] == (dt.date(2024, 1, 1), 1, 1)
    assert series["o/a"][1] == (dt.date(2024, 1, 2), 1, 2)


def test_user_activity(events):
    rows = {r["user_login"]: r for r in users.user_activity(events).collect()}
    assert rows["ada"]["repos_starred"] == "o/a, o/b, o/c, o/d, o/e"
    assert rows["ada"]["avg_days_between_stars"] == pytest.approx(1.5)
    assert rows["ed"]["avg_days_between_stars"] == pytest.approx(730.0)
    assert rows["bo"]["avg_days_between_stars"] == 0.0
    assert rows["di"]["avg_days_between_stars"] == pytest.approx(1.0)
    assert rows["cy"]["avg_days_between_stars"] is None
    assert rows["cy"]["repos_starred_count"] == 1


def test_overlap_distribution(events):
    got = {(r[0], r[1]) for r in users.user_overlap_distribution(events).collect()}
    assert got == {(1, 1), (2, 3), (5, 1)}


def test_reports(events):
    activity = users.user_activity(events)
    k = reports.user_kpis(activity).first()
    assert (k["total_users"], k["multi_repo_users"], k["all_repo_users"]) == (5, 4, 1)
    hist = reports.gap_histogram(activity).collect()
    assert [(r["bin"], r["user_count"]) for r in hist] == [(1, 3)]
    summary = reports.gap_summary(activity).first()
    assert (summary["users"], summary["median_gap"], summary["binge_users"]) == (4, 1.25, 2)
    top = reports.top_users(activity).orderBy("rank").collect()
    assert [r["user_login"] for r in top] == ["ada", "ed", "bo", "di"]
    assert [r["rank"] for r in top] == [1, 2, 3, 4]
    picker = reports.multi_repo_users(activity).orderBy("position").collect()
    assert [r["user_login"] for r in picker] == ["ada", "bo", "di", "ed"]


def test_timeline_and_summary(events):
    timeline = reports.user_timeline(events, "di").orderBy("position").collect()
    assert [(r["position"], r["repo"]) for r in timeline] == [(1, "o/a"), (2, "o/c")]
    s = reports.user_summary(users.user_activity(events), "bo").first()
    assert (s["repos_starred_count"], s["first_star_date"], s["avg_gap_label"]) == (2, dt.date(2024, 1, 1), "0.0")
    assert reports.user_summary(users.user_activity(events), "cy").first()["avg_gap_label"] == "N/A"
    assert reports.user_summary(users.user_activity(events), "nobody").count() == 0


def test_repeated_row_adds_zero_gap_and_counts(spark):
    events = star_rows(spark, GOLDEN + [("cy", 3, "o/a", "2024-01-03 08:00:00")])
    totals = {r["repo"]: r["total_stars"] for r in popularity.stars_per_repo(events).collect()}
    assert totals["o/a"] == 5
    assert {(r[0], r[1]) for r in users.user_overlap_distribution(events).collect()} == {(1, 1), (2, 3), (5, 1)}
    cy = users.user_activity(events).where("user_login = 'cy'").first()
    assert cy["avg_days_between_stars"] == 0.0


def test_renamed_user_splits_rows_and_fails_unique(spark):
    renamed = [("di2", 4, "o/c", "2024-01-04 12:00:00") if r[0] == "di" and r[2] == "o/c" else r for r in GOLDEN]
    events = star_rows(spark, renamed)
    rows = {r["user_login"]: r for r in users.user_activity(events).where("user_id = 4").collect()}
    assert rows["di"]["avg_days_between_stars"] is None
    assert rows["di2"]["avg_days_between_stars"] == pytest.approx(1.0)
    dup = quality.duplicate_values(users.user_activity(events), "user_id").collect()
    assert [(r["user_id"], r["occurrences"]) for r in dup] == [(4, 2)]
    by_id = users.user_activity_by_id(events).where("user_id = 4").first()
    assert by_id["login_count"] == 2


def test_null_time_fails_not_null_check(spark):
    nulled = [(r[0], r[1], r[2], None) if r[0] == "cy" else r for r in GOLDEN]
    checks = {r["column_name"]: r for r in quality.check_not_null(star_rows(spark, nulled), quality.STAR_NOT_NULL).collect()}
    assert checks["starred_at"]["null_count"] == 1 and not checks["starred_at"]["passed"]
    assert checks["user_id"]["passed"]


def test_no_events(spark):
    empty = star_rows(spark, [])
    assert popularity.stars_per_repo(empty).count() == 0
    assert popularity.stars_over_time(empty, GOLDEN_AS_OF, start=GOLDEN_START).count() == 0
    activity = users.user_activity(empty)
    k = reports.user_kpis(activity).first()
    assert (k["total_users"], k["multi_repo_users"], k["all_repo_users"]) == (0, 0, 0)
    s = reports.gap_summary(activity).first()
    assert (s["users"], s["median_gap"], s["binge_users"]) == (0, None, 0)
    f = reports.data_freshness(empty).first()
    assert (f["last_extracted_at"], f["label"]) == (None, "unknown")
    assert len(quality.check_not_null(empty, quality.STAR_NOT_NULL).collect()) == 4


def test_freshness_label(events):
    assert reports.data_freshness(events).first()["label"] == "January 08, 2024 06:00 UTC"


def test_event_fact_records_checks_during_the_write(spark, tmp_path):
    from starmetrics.operators import staging

    nulled = [(r[0], r[1], r[2], None) if r[0] == "cy" else r for r in GOLDEN]
    fact = staging.event_fact(star_rows(spark, nulled), str(tmp_path / "fact"))
    assert fact.count() == len(GOLDEN)
    checks = {r["column_name"]: r["null_count"] for r in spark.read.parquet(str(tmp_path / "fact_checks")).collect()}
    assert checks == {"user_login": 0, "user_id": 0, "repo": 0, "starred_at": 1}


def test_a_large_group_of_copies(spark):
    # 500 extra copies of ada's first star: each follows its twin with a gap of 0.
    events = star_rows(spark, GOLDEN + [("ada", 1, "o/a", "2024-01-01 00:00:00")] * 500)
    gaps = users.user_star_gaps(events).where("user_id = 1").collect()
    assert len(gaps) == 505
    firsts = [r for r in gaps if r["repo"] == "o/a"]
    assert sum(r["prev_starred_at"] is None for r in firsts) == 1
    assert all(r["prev_starred_at"] == r["starred_at"] for r in firsts if r["prev_starred_at"] is not None)
    ada = users.user_activity(events).where("user_login = 'ada'").first()
    assert ada["avg_days_between_stars"] == pytest.approx(6.0 / 504)
    assert popularity.stars_per_repo(events).where("repo = 'o/a'").first()["total_stars"] == 504


def test_source_star_velocity(events):
    rows = {r["repo"]: (r["stars_7d"], r["stars_30d"], r["total_stars"])
            for r in popularity.source_star_velocity(events, GOLDEN_AS_OF).collect()}
    # The 7 days end on January 8 and start on January 2; ed's 2022 star is in neither window.
    assert rows["o/a"] == (2, 4, 4)
    assert rows["o/b"] == (1, 2, 3)
    assert rows["o/e"] == (1, 1, 1)


def test_source_acquisition(events):
    rows = {r["repo"]: (r["first_star_users"], r["users"]) for r in users.source_acquisition(events).collect()}
    # bo's two first stars tie in time and go to the smaller source name, o/a.
    assert rows == {"o/a": (4, 4), "o/b": (1, 3), "o/c": (0, 3), "o/d": (0, 1), "o/e": (0, 1)}


def test_source_pair_lift(events):
    from starmetrics.operators import overlap

    rows = {(r["repo_a"], r["repo_b"]): r["lift"] for r in overlap.source_pair_lift(events).collect()}
    # o/a has users 1-4, o/b has 1, 2 and 5; five users in all.
    assert rows[("o/a", "o/b")] == pytest.approx(2 * 5 / (4 * 3))
