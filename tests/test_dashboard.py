"""The stored dashboard: headline texts, look-ups by login, and builds that never mix."""

from __future__ import annotations

import pytest
from conftest import GOLDEN, GOLDEN_AS_OF, star_rows

from starmetrics.operators import reports, users
from starmetrics.plans.dashboard import TABLES, Dashboard, headlines, publish_dashboard


def texts(df):
    return [r["text"] for r in df.orderBy("position").collect()]


def test_headlines_have_thousands_separators(spark):
    many = spark.range(1_234).selectExpr("concat('u', id) user_login", "id + 100 user_id", "'o/a' repo", "timestamp'2024-01-01' starred_at",
                                         "'' avatar_url", "'' html_url", "timestamp'2024-01-08 06:00:00' extracted_at")
    events = many.unionByName(star_rows(spark, GOLDEN))
    assert texts(headlines(events, users.user_activity(events))) == [
        "January 08, 2024 06:00 UTC", "1,239", "4", "1", "1 days", "2"]


def test_headlines_without_stars(spark):
    none = star_rows(spark, [])
    assert texts(headlines(none, users.user_activity(none), 3)) == ["unknown", "0", "0", "0", "N/A", "0"]


def test_a_reader_keeps_its_build_and_finds_each_login(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Dashboard(spark, root)
    events = star_rows(spark, GOLDEN + [("bo", 2, "o/b", "2024-01-01 23:30:00")] * 300 + [("bo", 9, "o/c", None)])
    publish_dashboard(events, root, GOLDEN_AS_OF)
    first = Dashboard(spark, root)
    publish_dashboard(star_rows(spark, GOLDEN[:2]), root, GOLDEN_AS_OF)
    assert texts(first.table("headlines"))[1] == "6" and texts(Dashboard(spark, root).table("headlines"))[1] == "1"
    assert all(first.table(name).count() for name in TABLES)
    activity = users.user_activity(events)
    for login in ("ada", "bo", "di", "ed"):
        assert sorted(first.timeline(login).collect()) == sorted(reports.user_timeline(events, login).collect())
        assert first.summary(login).collect() == reports.user_summary(activity, login).collect()
    assert first.timeline("nobody").count() == 0 == first.summary("cy").count()


def test_a_look_up_leaves_other_ranges_unread(spark, tmp_path):
    rows = [(f"u{n:04}", n, repo, "2024-01-01 00:00:00") for n in range(600) for repo in ("o/a", "o/b")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        built = publish_dashboard(star_rows(spark, rows), str(tmp_path), GOLDEN_AS_OF)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = built._of("stars_by_login", "u0300")
    assert built.table("stars_by_login_ranges").count() == 4
    assert 2 <= found.count() < 600 and found.where("user_login = 'u0300'").count() == 2
