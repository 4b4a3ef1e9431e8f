"""Per-user models: star gaps, activity, source counts, logins and grain.

A user's timeline is ordered by star time (NULLs last), then source, and
gaps are taken along the whole user id's timeline even when the account was
renamed.

Exact copies of a row are collapsed first, with a count, by an aggregation
that combines map-side: a group of copies -- however large -- costs one
partial row per task before any shuffle.  The timeline window then runs over
distinct rows only, and copies are accounted for arithmetically (each extra
copy follows its twin with a gap of 0).  The window's hash partitioning on
``user_id`` also serves the later grouping by ``(user_login, user_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions import dates as D


# ASCII letters, for case folding that leaves every other character alone.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# The columns that place a row on its user's timeline.
_TIMELINE = ["user_id", "user_login", "repo", "starred_at", "extracted_at"]


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(F.col(c) if isinstance(c, str) else c, _UPPER, _LOWER)


def timeline_window() -> Window:
    """Each user id's stars in time order, NULL times last, then by source."""
    return Window.partitionBy("user_id").orderBy(
        F.col("starred_at").asc_nulls_last(), "repo", "user_login", "extracted_at"
    )


def collapse_copies(events: DataFrame) -> DataFrame:
    """Distinct timeline rows with their number of ``copies``."""
    return events.groupBy(*_TIMELINE).agg(F.count("*").alias("copies"))


def user_star_gaps(events: DataFrame) -> DataFrame:
    """Each star row with the time of the same user's previous star.

    The first copy of a row follows the previous distinct row; every further
    copy follows its own twin, so its previous time is its own.
    """
    distinct = collapse_copies(events).withColumn("_prev", F.lag("starred_at").over(timeline_window()))
    copies = distinct.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_c", "_z"))
    return copies.select(
        "user_login", "user_id", "repo", "starred_at",
        F.when(F.col("_c") == 0, F.col("_prev")).otherwise(F.col("starred_at")).alias("prev_starred_at"),
    )


def with_gap(distinct: DataFrame) -> DataFrame:
    """Distinct timeline rows with the gap sum and gap count their copies contribute."""
    gap = D.elapsed_micros("starred_at", F.lag("starred_at").over(timeline_window()))
    has_time = F.col("starred_at").isNotNull()
    return distinct.select(
        *_TIMELINE, "copies",
        F.coalesce(gap, F.lit(0)).alias("gap_us"),
        (F.when(gap.isNotNull(), 1).otherwise(0) + F.when(has_time, F.col("copies") - 1).otherwise(0)).alias("gaps"),
    )


def _mean_gap_days() -> Column:
    # The integer microsecond gaps are summed exactly and divided once.
    total, n = F.sum("gap_us"), F.sum("gaps")
    return F.when(n > 0, total / n / float(D.MICROS_PER_DAY)).alias("avg_days_between_stars")


def user_activity(events: DataFrame) -> DataFrame:
    """Per login and user id: sources, first and last star, mean gap in days.

    A renamed user gets one row per login; a repeated row adds a gap of 0.
    """
    return activity_from_timelines(collapse_copies(events))


def activity_from_timelines(distinct: DataFrame) -> DataFrame:
    """``user_activity`` from distinct timeline rows and their number of ``copies``."""
    return (
        with_gap(distinct)
        .groupBy("user_login", "user_id")
        .agg(
            F.collect_set("repo").alias("_repos"),
            F.min("starred_at").alias("first_starred_at"),
            F.max("starred_at").alias("last_starred_at"),
            _mean_gap_days(),
        )
        .select(
            "user_login",
            "user_id",
            F.size("_repos").cast("bigint").alias("repos_starred_count"),
            F.array_join(F.array_sort("_repos"), ", ").alias("repos_starred"),
            "first_starred_at",
            "last_starred_at",
            "avg_days_between_stars",
        )
    )


def _current_login() -> Column:
    # Most recently extracted row wins; then the later star (NULL lowest); then the greater login.
    return F.max(F.struct("extracted_at", "starred_at", "user_login"))["user_login"]


def user_activity_by_id(events: DataFrame) -> DataFrame:
    """Per user id, all logins together, with the current login."""
    return (
        with_gap(collapse_copies(events))
        .groupBy("user_id")
        .agg(
            _current_login().alias("user_login"),
            F.collect_set("repo").alias("_repos"),
            F.min("starred_at").alias("first_starred_at"),
            F.max("starred_at").alias("last_starred_at"),
            _mean_gap_days(),
            F.size(F.collect_set("user_login")).cast("bigint").alias("login_count"),
        )
        .select(
            "user_id",
            "user_login",
            F.size("_repos").cast("bigint").alias("repos_starred_count"),
            F.array_join(F.array_sort("_repos"), ", ").alias("repos_starred"),
            "first_starred_at",
            "last_starred_at",
            "avg_days_between_stars",
            "login_count",
        )
    )


def user_repo_counts(events: DataFrame) -> DataFrame:
    """Distinct sources per user id, all logins together.

    A single distinct aggregate is planned as a dedup on (user_id, repo)
    followed by a count, with one shuffle on user_id.
    """
    return events.groupBy("user_id").agg(F.count_distinct("repo").alias("repos_starred_count"))


def user_overlap_distribution(events: DataFrame) -> DataFrame:
    """Number of users per count of distinct sources starred."""
    return (
        user_repo_counts(events)
        .groupBy("repos_starred_count")
        .agg(F.count("*").alias("user_count"))
    )


def current_logins(events: DataFrame) -> DataFrame:
    """Current login of each user id and the number of logins seen."""
    return events.groupBy("user_id").agg(
        _current_login().alias("current_login"),
        F.count_distinct("user_login").alias("logins_seen"),
    )


def renamed_users(events: DataFrame) -> DataFrame:
    """User ids seen under more than one login."""
    logins = (
        events.select("user_id", "user_login").distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("user_login")).alias("_logins"))
        .where(F.size("_logins") > 1)
    )
    folded = F.array_distinct(F.transform("_logins", ascii_lower))
    return logins.select(
        "user_id",
        F.size("_logins").cast("bigint").alias("login_count"),
        F.array_join("_logins", ", ").alias("logins"),
        (F.size(folded) == 1).alias("case_only"),
    )


def grain_violations(events: DataFrame) -> DataFrame:
    """(user_id, repo) pairs with more than one star row.

    Pairs are counted first; only the rows of repeated ones are then taken apart.
    """
    repeated = events.groupBy("user_id", "repo").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    repeated = repeated.select(F.col("user_id").alias("_user"), F.col("repo").alias("_repo"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("repo").eqNullSafe(F.col("_repo"))
    return (
        events.join(repeated, same, "left_semi")
        .groupBy("user_id", "repo")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("starred_at").alias("distinct_times"),
            F.count_distinct("user_login").alias("logins"),
        )
    )


# DuckDB SQL stating the same result over views star_events and repo_sources.
_E = "e as (select * from star_events where repo in (select repo from repo_sources))"

_GAPS = f"""{_E},
g as (
    select *, epoch_us(starred_at) - epoch_us(lag(starred_at) over (
        partition by user_id order by starred_at asc nulls last, repo, user_login, extracted_at)) as gap_us
    from e
)"""

USER_STAR_GAPS_SQL = f"""
with {_E}
select user_login, user_id, repo, starred_at,
       lag(starred_at) over (partition by user_id order by starred_at asc nulls last, repo, user_login, extracted_at)
           as prev_starred_at
from e
"""

USER_ACTIVITY_SQL = f"""
with {_GAPS}
select user_login, user_id,
       count(distinct repo)::bigint as repos_starred_count,
       string_agg(distinct repo, ', ' order by repo) as repos_starred,
       min(starred_at) as first_starred_at,
       max(starred_at) as last_starred_at,
       sum(gap_us)::double / count(gap_us) / 86400000000.0::double as avg_days_between_stars
from g group by user_login, user_id
"""

USER_ACTIVITY_BY_ID_SQL = f"""
with {_GAPS}
select user_id,
       arg_max(user_login, (extracted_at, coalesce(epoch_us(starred_at), -9223372036854775807), user_login))
           as user_login,
       count(distinct repo)::bigint as repos_starred_count,
       string_agg(distinct repo, ', ' order by repo) as repos_starred,
       min(starred_at) as first_starred_at,
       max(starred_at) as last_starred_at,
       sum(gap_us)::double / count(gap_us) / 86400000000.0::double as avg_days_between_stars,
       count(distinct user_login)::bigint as login_count
from g group by user_id
"""

USER_REPO_COUNTS_SQL = f"""
with {_E}
select user_id, count(distinct repo)::bigint as repos_starred_count from e group by user_id
"""

USER_OVERLAP_DISTRIBUTION_SQL = f"""
with {_E},
u as (select user_id, count(distinct repo) as n from e group by user_id)
select n::bigint as repos_starred_count, count(*)::bigint as user_count from u group by n
"""

CURRENT_LOGINS_SQL = f"""
with {_E}
select user_id,
       arg_max(user_login, (extracted_at, coalesce(epoch_us(starred_at), -9223372036854775807), user_login))
           as current_login,
       count(distinct user_login)::bigint as logins_seen
from e group by user_id
"""

RENAMED_USERS_SQL = f"""
with {_E},
l as (select distinct user_id, user_login from e)
select user_id, count(*)::bigint as login_count,
       string_agg(user_login, ', ' order by user_login) as logins,
       count(distinct lower(user_login)) = 1 as case_only
from l group by user_id having count(*) > 1
"""

GRAIN_VIOLATIONS_SQL = f"""
with {_E}
select user_id, repo, count(*)::bigint as row_count,
       count(distinct starred_at)::bigint as distinct_times,
       count(distinct user_login)::bigint as logins
from e group by user_id, repo having count(*) > 1
"""


def source_acquisition(events: DataFrame) -> DataFrame:
    """Per source: users whose first star went to it, out of all its users.

    A user's first star is its earliest timed star (ties to the smaller
    source name); users without any star time have no first source.  Shows
    which sources bring new audiences to the others.
    """
    timed = events.where(F.col("starred_at").isNotNull())
    firsts = (
        timed.groupBy("user_id")
        .agg(F.min(F.struct("starred_at", "repo"))["repo"].alias("repo"))
        .groupBy("repo")
        .agg(F.count("*").alias("first_star_users"))
    )
    audience = events.groupBy("repo").agg(F.count_distinct("user_id").alias("users"))
    return audience.join(firsts, "repo", "left").select(
        "repo",
        F.coalesce("first_star_users", F.lit(0).cast("bigint")).alias("first_star_users"),
        "users",
        (F.coalesce("first_star_users", F.lit(0)) / F.col("users")).alias("first_star_share"),
    )


SOURCE_ACQUISITION_SQL = f"""
with {_E},
firsts as (
    select repo, count(*) as n from (
        select user_id, arg_min(repo, (starred_at, repo)) as repo
        from e where starred_at is not null group by user_id
    ) group by repo
),
audience as (select repo, count(distinct user_id) as users from e group by repo)
select a.repo, coalesce(f.n, 0)::bigint as first_star_users, a.users::bigint as users,
       coalesce(f.n, 0)::double / a.users as first_star_share
from audience a left join firsts f on f.repo = a.repo
"""
