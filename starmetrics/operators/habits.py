"""How users star: bursts of several sources, and how long after their previous star a source gets one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.functions import dates as D
from starmetrics.functions.ranking import exact_medians
from starmetrics.operators import users

#: Stars at most this far apart belong to one burst.
MAX_GAP = dt.timedelta(days=1)


def binge_sessions(events: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Bursts in which a user starred at least two sources, with consecutive stars at most ``max_gap`` apart.

    Copies of a star are dropped before users are brought together, so they can't fill up a task.
    """
    stars = events.where(F.col("starred_at").isNotNull()).select("user_id", "repo", "starred_at").distinct()
    session = F.session_window("starred_at", f"{max_gap // dt.timedelta(microseconds=1)} microseconds")
    bursts = stars.groupBy("user_id", session).agg(
        F.min("starred_at").alias("session_start"), F.max("starred_at").alias("session_end"), F.collect_set("repo").alias("repos"))
    return bursts.where(F.size("repos") > 1).select(
        "user_id", "session_start", "session_end", F.size("repos").cast("bigint").alias("repos_starred_count"),
        F.array_join(F.array_sort("repos"), ", ").alias("repos_starred"))


def source_gap_medians(events: DataFrame) -> DataFrame:
    """Per source: gaps between its stars and their users' previous ones, their median in days, and those within a day.

    Equal gaps of a source are counted before they are compared, and each copy of a star adds a gap of 0.
    """
    rows = users.with_gap(users.collapse_copies(events))
    copies = F.when(F.col("starred_at").isNotNull(), F.col("copies") - 1).otherwise(0)
    found = F.array(F.struct(F.col("gap_us").alias("gap"), (F.col("gaps") - copies).alias("n")),
                    F.struct(F.lit(0).cast("bigint").alias("gap"), copies.cast("bigint").alias("n")))
    gaps = rows.select("repo", F.inline(found)).where("n > 0").groupBy("repo", "gap").agg(F.sum("n").alias("n"))
    medians = exact_medians(gaps, "repo", "gap", "n", extra=F.sum(F.when(F.col("gap") <= D.MICROS_PER_DAY, F.col("n")).otherwise(0)).alias("binge_gaps"))
    return medians.select("repo", F.col("count").alias("gaps"), (F.col("median") / float(D.MICROS_PER_DAY)).alias("median_gap"), "binge_gaps")


# DuckDB SQL stating the same results.
BINGE_SESSIONS_SQL = """
with e as (
    select distinct user_id, repo, starred_at from star_events
    where repo in (select repo from repo_sources) and starred_at is not null
),
g as (
    select *, coalesce(starred_at - lag(starred_at) over w > interval 1 day, true)::int as opens
    from e window w as (partition by user_id order by starred_at)
),
s as (
    select *, sum(opens) over (partition by user_id order by starred_at rows unbounded preceding) as session from g
)
select user_id, min(starred_at) as session_start, max(starred_at) as session_end, count(distinct repo)::bigint as repos_starred_count,
       string_agg(distinct repo, ', ' order by repo) as repos_starred
from s group by user_id, session having count(distinct repo) > 1
"""

SOURCE_GAP_MEDIANS_SQL = f"""
with {users._GAPS}
select repo, count(gap_us)::bigint as gaps, quantile_cont(gap_us::double, 0.5) / 86400000000.0::double as median_gap,
       count(*) filter (where gap_us <= 86400000000)::bigint as binge_gaps
from g group by repo having count(gap_us) > 0
"""
