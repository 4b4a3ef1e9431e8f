"""Star history across runs, and responses that land after their source was complete.

Logins, ids and responses are made up for the tests.
"""

from __future__ import annotations

import json

from conftest import page_rows, source_rows

from starmetrics.plans import history
from starmetrics.streaming import pages as streaming_pages


def page(request, run, repo, users, status=200, minute=0):
    items = [{"starred_at": f"2024-01-0{run}T00:00:00Z", "user": {"login": f"u{u}", "id": u}} for u in users]
    return (request, run, repo, 1, status, None, json.dumps(items), f"2024-01-0{run} 00:{minute:02d}:00")


RUNS = [
    page(1, 1, "o/a", [1, 2]), page(2, 1, "o/b", [7]),
    page(3, 2, "o/a", [1, 3, 3]), page(4, 2, "o/b", [], status=500),
    page(5, 3, "o/a", []), page(6, 3, "o/b", [7]),
    page(7, 4, "o/a", [1]), page(8, 4, "o/b", [8]),
]
WANT = {
    ("o/a", 1, 1, 2, 3), ("o/a", 2, 1, 1, 2), ("o/a", 3, 2, 2, 3), ("o/a", 1, 4, 4, None),
    # The failed second run of o/b is passed over.
    ("o/b", 7, 1, 3, 4), ("o/b", 8, 4, 4, None),
}


def test_history_grown_run_by_run_equals_history_of_all_runs(spark, tmp_path):
    sources = source_rows(spark, ["o/a", "o/b"])
    whole = history.star_history(page_rows(spark, RUNS), sources, str(tmp_path / "whole")).collect()
    assert {tuple(r)[:5] for r in whole} == WANT and len(whole) == len(WANT)
    assert next(r for r in whole if r["user_id"] == 7)["starred_at"].day == 3
    for upto in (2, 4, 6, 8, 8):
        grown = history.star_history(page_rows(spark, RUNS[:upto]), sources, str(tmp_path / "grown")).collect()
    assert sorted(grown, key=repr) == sorted(whole, key=repr)


def test_late_responses_replace_or_withdraw_a_source(spark, tmp_path):
    sources, folder, root = source_rows(spark, ["o/a", "o/b"]), str(tmp_path / "in"), str(tmp_path / "state")

    def land(*rows):
        page_rows(spark, list(rows)).coalesce(1).write.mode("append").parquet(folder)
        got = streaming_pages.stream_page_ingest(streaming_pages.page_stream(spark, folder), sources, root)
        return sorted((r["repo"], r["user_id"], r["extracted_at"].minute) for r in got.collect())

    assert land(page(1, 1, "o/a", [1, 2]), page(2, 1, "o/b", [7])) == [("o/a", 1, 0), ("o/a", 2, 0), ("o/b", 7, 0)]
    assert land(page(3, 1, "o/a", [1], minute=5), page(4, 1, "o/b", [], status=500, minute=5)) == [("o/a", 1, 5)]
