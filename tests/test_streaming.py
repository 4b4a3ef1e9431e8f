"""Streaming marts: rows arrive out of time order across files, and the query
is stopped and restarted from its checkpoint; the final result must equal the
batch model over all rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import GOLDEN, GOLDEN_AS_OF, GOLDEN_REPOS, GOLDEN_START, source_rows, star_rows

from starmetrics import jobs
from starmetrics.operators import popularity, users
from starmetrics.streaming import stars as S

# The last-in-time stars arrive first; the repeated row arrives last.
FIRST = GOLDEN[6:]
SECOND = GOLDEN[:6] + [("cy", 3, "o/a", "2024-01-03 08:00:00"), ("zed", 9, "x/unconfigured", "2024-01-02 00:00:00")]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))
    return root


def test_stream_counts_equal_batch_after_restart(spark, landing):
    folder = f"{landing}/counts"
    sources = source_rows(spark, GOLDEN_REPOS)
    star_rows(spark, FIRST).coalesce(1).write.parquet(f"{folder}/in")
    sink, ck = f"{folder}/log", f"{folder}/ck"
    S.stream_stars_per_repo(S.star_event_stream(spark, f"{folder}/in", sources), sink, ck)
    # A new file lands; the restart from the checkpoint reads only that file,
    # so nothing already counted is counted again.
    star_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    final = S.stream_stars_per_repo(S.star_event_stream(spark, f"{folder}/in", sources), sink, ck)
    everything = star_rows(spark, FIRST + SECOND).join(sources.select("repo"), "repo", "left_semi")
    assert _rows(final) == _rows(popularity.stars_per_repo(everything))


def test_stream_series_overlap_and_activity_equal_batch(spark, landing):
    sources = source_rows(spark, GOLDEN_REPOS)
    everything = star_rows(spark, FIRST + SECOND).join(sources.select("repo"), "repo", "left_semi")
    for name, run, batch in [
        ("daily", lambda st, p: S.stream_daily_stars(st, f"{p}/log", f"{p}/ck"),
         popularity.repo_daily_stars(everything.where("starred_at IS NOT NULL"))),
        ("series", lambda st, p: S.stream_stars_over_time(st, f"{p}/log", f"{p}/ck", GOLDEN_AS_OF, GOLDEN_START),
         popularity.stars_over_time(everything, GOLDEN_AS_OF, GOLDEN_START)),
        ("overlap", lambda st, p: S.stream_user_overlap_distribution(st, f"{p}/log", f"{p}/ck"),
         users.user_overlap_distribution(everything)),
        ("activity", lambda st, p: S.stream_user_activity(st, f"{p}/log", f"{p}/ck"),
         users.user_activity(everything)),
    ]:
        folder = f"{landing}/{name}"
        star_rows(spark, FIRST).coalesce(1).write.parquet(f"{folder}/in")
        run(S.star_event_stream(spark, f"{folder}/in", sources), f"{folder}/state")
        star_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        final = run(S.star_event_stream(spark, f"{folder}/in", sources), f"{folder}/state")
        got, want = _rows(final), _rows(batch)
        assert len(got) == len(want), name
        for g, w in zip(got, want):
            assert g[:-1] == w[:-1], name
            assert g[-1] == (pytest.approx(w[-1]) if isinstance(w[-1], float) else w[-1]), name


def test_jobs_stream_folders_of_part_files_and_resume(spark, landing):
    folder = f"{landing}/tables"
    events = star_rows(spark, FIRST + SECOND)
    events.repartition(3).write.parquet(f"{folder}/star_events.parquet")
    source_rows(spark, GOLDEN_REPOS).write.parquet(f"{folder}/repo_sources.parquet")
    want = _rows(jobs.stars_per_repo(spark, folder))
    assert len(want) == 5
    assert _rows(jobs.stream_stars_per_repo(spark, folder)) == want
    assert _rows(jobs.stream_stars_per_repo(spark, folder)) == want  # nothing new arrived
    # As after a stop between a batch's last write and its commit: the batch runs again.
    commits = f"{jobs.mart_path(spark, folder, 'stream_stars_per_repo')}/checkpoint/commits".removeprefix("file:")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert _rows(jobs.stream_stars_per_repo(spark, folder)) == want
