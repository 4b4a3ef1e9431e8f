"""Reach, bursts, gap medians, listing delays, item fields and the calendar on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
from collections import Counter

import pytest
from conftest import page_rows, star_rows, ts
from pyspark.sql import functions as F

from starmetrics.functions.ranking import exact_medians
from starmetrics.operators import audience, calendar, habits, listing_delay, reach, reports
from starmetrics.sources import fields

AS_OF = dt.date(2024, 12, 31)


def test_reach_of_any_span_equals_distinct_users(spark):
    rng = random.Random(4)
    stars = [("u", rng.randrange(12), rng.choice("ab"), f"202{rng.randrange(2, 5)}-{rng.randrange(1, 13):02}-15 00:00:00") for _ in range(90)]
    stars += [("u", 1, "a", None), ("u", 99, "a", "2012-01-01 00:00:00"), ("u", 99, "a", "2025-01-01 00:00:00")] + [stars[0]] * 50
    table = reach.reach_table(star_rows(spark, stars), AS_OF).cache()
    for first, last in (("2022-01", "2022-01"), ("2022-03", "2023-02"), ("2022-01", "2024-12"), ("2024-05", "2024-04")):
        inside = [(uid, repo) for _, uid, repo, when in stars if when and uid != 99 and first <= when[:7] <= last]
        want = {repo: len({u for u, r in inside if repo in (r, None)}) for repo in ({r for _, r in inside} | {None} if inside else ())}
        got = reach.users_between(table, dt.date.fromisoformat(f"{first}-09"), dt.date.fromisoformat(f"{last}-01")).collect()
        assert {r["repo"]: r["users"] for r in got} == want


def test_a_burst_may_have_gaps_of_exactly_the_limit(spark):
    stars = [("a", 1, "o/b", "2024-01-01 00:00:00"), ("renamed", 1, "o/a", "2024-01-02 00:00:00"), ("a", 1, "o/c", "2024-01-03 00:00:01"),
             ("b", 2, "o/a", "2024-01-01 00:00:00"), ("b", 2, "o/a", "2024-01-01 05:00:00"), ("b", 2, "o/b", None)] + [("c", 3, x, "2024-01-01 00:00:00") for x in ("o/a", "o/b")] * 30
    got = {tuple(r) for r in habits.binge_sessions(star_rows(spark, stars)).collect()}
    assert {(r[0], r[3], r[4]) for r in got} == {(1, 2, "o/a, o/b"), (3, 2, "o/a, o/b")}
    assert habits.binge_sessions(star_rows(spark, stars), dt.timedelta(days=2)).where("user_id = 1").first()["repos_starred_count"] == 3


def test_medians_of_many_groups_are_exact(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice((0, 1, rng.randrange(2**36, 2**50), rng.randrange(2**20))), rng.randrange(1, 4)) for g in range(30) for _ in range(rng.randrange(1, 60))]
    rows += [(99, 7, 10**12), (99, 8, 10**12)]  # far more values than could be written out
    got = exact_medians(spark.createDataFrame(rows, "g int, v long, n long"), "g", "v", "n", extra=F.max("v").alias("top")).collect()
    found = {r["g"]: (r["count"], r["median"], r["top"]) for r in got}
    assert found.pop(99) == (2 * 10**12, 7.5, 8)
    values = {g: [v for h, v, n in rows if h == g for _ in range(n)] for g in range(30)}
    assert found == {g: (len(v), statistics.median(v), max(v)) for g, v in values.items()}


def test_the_first_listing_after_a_star_counts(spark):
    stars = star_rows(spark, [("a", 1, "o/a", "2024-01-02 00:00:00"), ("a", 2, "o/a", "2024-01-02 00:00:00"), ("a", 3, "o/a", None)])
    listed = star_rows(spark, [("b", 1, "o/a", "2024-01-02 00:00:00")] * 2 + [("b", 4, "o/a", "2024-01-02 00:00:00")])
    runs = F.array(*(F.struct(F.lit(run).cast("long").alias("run_id"), F.lit(ts(when)).alias("at")) for run, when in (
        (3, "2024-01-04 12:00:00"), (2, "2024-01-04 12:00:00"), (1, "2024-01-01 00:00:00"), (4, "2024-01-09 00:00:00"))))
    listings = listed.select("*", F.inline(runs)).withColumn("extracted_at", F.col("at")).drop("at")
    got = {r["user_id"]: (r["first_run"], r["delay_days"]) for r in listing_delay.star_listing_delay(stars, listings).collect()}
    assert got == {1: (2, 2.5), 2: (None, None), 4: (2, 2.5)}


def test_changed_fields_of_the_listing_are_named(spark):
    runs = {
        1: [{"id": 1, "user": {"login": "a", "x": None}, "tags": [{"k": 1}]}, {"id": 2, "user": None}],
        2: [],
        3: [{"id": "one", "user": {"login": "a", "deep": {"er": True}}}, {"id": 2.5}, None, 7],
    }
    pages = page_rows(spark, [(run, run, "o/a", 1, 200, None, json.dumps(items), "2024-01-01 00:00:00") for run, items in runs.items()]
                      + [(9, 9, "o/a", 1, 500, None, '[{"id": 1}]', "2024-01-01 00:00:00"), (10, 10, "o/a", 1, 200, None, "{bad", "2024-01-01 00:00:00")])
    got = {(r["run_id"], r["field"]): tuple(r)[2:] for r in fields.listing_field_changes(pages).collect()}
    assert got == {
        (1, "id"): (2, 0, "number", None), (1, "user"): (2, 1, "object", None), (1, "user.login"): (1, 0, "string", None),
        (1, "user.x"): (1, 1, None, None), (1, "tags"): (1, 0, "array", None),
        (3, "id"): (2, 0, "number, string", "retyped"), (3, "user"): (1, 0, "object", "same"), (3, "user.login"): (1, 0, "string", "same"),
        (3, "user.x"): (0, 0, None, "vanished"), (3, "tags"): (0, 0, None, "vanished"),
        (3, "user.deep"): (1, 0, "object", "appeared"), (3, "user.deep.er"): (1, 0, "boolean", "appeared")}
    assert fields.listing_field_changes(pages.where("run_id > 3")).count() == 0


@pytest.mark.parametrize(("day", "want"), [
    ("2020-12-31", (2020, 4, 12, "December", 53, 4, "Thursday", "2020-12-01", "2020-10-01", "2020-07-01", False)),
    ("2021-01-03", (2021, 1, 1, "January", 53, 0, "Sunday", "2021-01-01", "2021-01-01", "2021-01-01", True)),
    ("2024-12-30", (2024, 4, 12, "December", 1, 1, "Monday", "2024-12-01", "2024-10-01", "2024-07-01", False)),
    ("2024-06-29", (2024, 2, 6, "June", 26, 6, "Saturday", "2024-06-01", "2024-04-01", "2024-01-01", True)),
])
def test_calendar_values(spark, day, want):
    row = calendar.date_series(spark, AS_OF).where(F.col("date_day") == day).first()
    got = (row["year"], row["quarter"], row["month"], row["month_name"], row["week_of_year"], row["day_of_week"], row["day_name"],
           str(row["date_month"]), str(row["date_quarter"]), str(row["date_half"]), row["is_weekend"])
    assert got == want and row["is_weekday"] != row["is_weekend"]


def test_a_timeline_of_many_repeated_rows_is_numbered_without_gaps(spark):
    stars = [("a", 1, "o/a", "2024-01-02 00:00:00")] * 200 + [("a", 2, "o/b", None), ("a", 1, "o/a", "2024-01-01 00:00:00"), ("b", 1, "o/a", None)]
    rows = sorted(reports.user_timeline(star_rows(spark, stars), "a").collect())
    assert [r["position"] for r in rows] == list(range(1, 203))
    assert Counter(r["starred_at"] is None for r in rows) == {False: 201, True: 1} and rows[-1]["starred_at"] is None


def test_recommendations_read_from_the_heads_of_long_lists_are_complete(spark):
    rng = random.Random(6)
    starred = {user: {min(int(rng.expovariate(0.08)), 59) for _ in range(rng.randrange(1, 7))} for user in range(250)}
    audiences = {repo: {u for u, repos in starred.items() if repo in repos} for repo in range(60)}

    def near(a, b):
        return len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])

    want = set()
    for user, repos in starred.items():
        scores = {repo: round(sum(near(repo, r) for r in repos), 9) for repo in range(60) if repo not in repos and audiences[repo]}
        best = sorted((-score, f"o/{repo:02}") for repo, score in scores.items() if score)[:2]
        want |= {(user, place, repo, -score) for place, (score, repo) in enumerate(best, 1)}
    events = star_rows(spark, [("u", user, f"o/{repo:02}", None) for user, repos in starred.items() for repo in repos])
    assert {tuple(r) for r in audience.recommend_sources(events, 2).collect()} == want
