"""How audiences grow and move between sources: cohorts, spikes and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions import dates as D
from starmetrics.functions.ranking import with_position
from starmetrics.operators.overlap import repo_pair_overlap
from starmetrics.session import stored

# Days before a day that say how many new users are usual for a source.
BASELINE_DAYS = 28
SPIKE_FACTOR = 3
RECOMMENDED = 10
# Neighbours per source, for each recommended one, that are looked at before it is known how many are needed.
HEAD_FACTOR = 4
# Lower means longer lists to read and fewer sources to score.
READ_SHARE = 0.6
# Scores closer than this may round to the same value.
ROUNDING = 1e-8


def star_cohorts(events: DataFrame) -> DataFrame:
    """Per source and month of first star: its users, and those who later starred another source.

    Each user is reduced to one row per source first, so the window that looks for later stars
    holds no more rows than there are sources.
    """
    timed = events.where(F.col("starred_at").isNotNull() & F.col("user_id").isNotNull())
    spans = timed.groupBy("user_id", "repo").agg(F.min("starred_at").alias("first"), F.max("starred_at").alias("last"))
    by_last = Window.partitionBy("user_id").orderBy("last", "repo")
    # The latest star elsewhere stands last on the user's list, or just before this source's own.
    elsewhere = F.coalesce(F.max("last").over(by_last.rowsBetween(1, Window.unboundedFollowing)), F.lag("last").over(by_last))
    return (
        spans.select("repo", F.trunc(D.utc_date("first"), "month").alias("cohort_month"),
                     (elsewhere > F.col("first")).alias("later"))
        .groupBy("repo", "cohort_month").agg(F.count("*").alias("users"), F.count_if("later").alias("later_users"))
    )


def star_spikes(events: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Days on which a source gained at least ``factor`` times its usual number of users.

    Usual is the mean of the 28 days before, at least 1; a source's first 28 days have no spikes.
    ``single_source_users`` counts the day's users who starred no other source.
    """
    known = events.where(F.col("user_id").isNotNull())
    gained = known.where(F.col("starred_at").isNotNull()).select(
        "repo", D.utc_date("starred_at").alias("starred_date"), "user_id").distinct()
    by_repo = Window.partitionBy("repo")
    before = by_repo.orderBy(F.unix_date("starred_date")).rangeBetween(-BASELINE_DAYS, -1)
    days = gained.groupBy("repo", "starred_date").agg(F.count("*").alias("users")).select(
        "*", (F.coalesce(F.sum("users").over(before), F.lit(0)) / BASELINE_DAYS).alias("baseline"),
        F.min("starred_date").over(by_repo).alias("first_day"))
    spikes = days.where(
        (F.col("starred_date") >= F.date_add("first_day", BASELINE_DAYS))
        & (F.col("users") >= factor * F.greatest("baseline", F.lit(1.0)))).drop("first_day")
    single = known.groupBy("user_id").agg(F.min("repo").alias("low"), F.max("repo").alias("high")).where(
        F.col("low") == F.col("high")).select("user_id", F.lit(True).alias("single"))
    return (
        gained.join(spikes, ["repo", "starred_date"]).join(single, "user_id", "left")
        .groupBy("repo", "starred_date", "users", "baseline").agg(F.count_if("single").alias("single_source_users"))
        .select("repo", "starred_date", "users", "baseline", "single_source_users")
    )


def _numbered_stars(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (user_id, source) and the names of the sources, which are numbered in code-point order."""
    pairs = events.where(F.col("user_id").isNotNull()).select("user_id", "repo").distinct()
    names = with_position(events.select("repo").distinct(), [F.col("repo").asc()], "source")
    return stored(pairs.join(names, "repo").select("user_id", "source"), "stars"), names


def recommend_sources(events: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` sources each user hasn't starred whose audiences are nearest to those of the starred ones.

    A source scores the sum of its Jaccard indexes with the user's sources.  Users with the same
    sources get the same list, so lists are worked out once per distinct set of sources, a taste.

    Each source has a list of its neighbours, nearest first.  The heads of a taste's lists give a
    score that ``k`` sources reach at least.  The lists are then read only as far down as a source
    that reaches this score can't have been missed, and only sources that may reach it are scored.
    """
    stars, names = _numbered_stars(events)
    users = stored(stars.groupBy("user_id").agg(F.sort_array(F.collect_set("source")).alias("starred")), "users")
    tastes = stored(users.groupBy("starred").agg(F.min("user_id").alias("taste")), "tastes")
    starred = tastes.select("taste", F.explode("starred").alias("source"))
    pairs = repo_pair_overlap(stars.withColumnRenamed("source", "repo")).select("repo_a", "repo_b", "jaccard")
    both = F.array(F.struct(F.col("repo_a").alias("source"), F.col("repo_b").alias("other")),
                   F.struct(F.col("repo_b").alias("source"), F.col("repo_a").alias("other")))
    nearest = Window.partitionBy("source").orderBy(F.col("jaccard").desc(), "other")
    near = stored(pairs.select(F.inline(both), "jaccard").withColumn("place", F.row_number().over(nearest)), "neighbours")

    own = starred.withColumnRenamed("source", "other")
    head = HEAD_FACTOR * k
    sums = starred.join(near.where(F.col("place") <= head), "source").groupBy("taste", "other").agg(F.sum("jaccard").alias("sum"))
    best = Window.partitionBy("taste").orderBy(F.col("sum").desc(), "other")
    reached = sums.join(own, ["taste", "other"], "left_anti").withColumn("n", F.row_number().over(best)).where(
        F.col("n") == k).select("taste", F.col("sum").alias("reached"))

    # Where each list may end: the ends add up to a share of the score to reach, so a source below all of them can't reach it.
    tails = near.where(F.col("place") == head).select("source", F.col("jaccard").alias("tail"))
    tail, all_tails = F.coalesce("tail", F.lit(0.0)), F.sum("tail").over(Window.partitionBy("taste"))
    ends = starred.join(tails, "source", "left").join(reached, "taste", "left").select(
        "taste", "source", F.coalesce("reached", F.lit(0.0)).alias("reached"),
        F.coalesce(READ_SHARE * F.col("reached") * tail / all_tails, F.lit(0.0)).alias("end"))
    ends = ends.withColumn("unseen", F.sum("end").over(Window.partitionBy("taste")))
    seen = ends.join(near, "source").where(F.col("jaccard") >= F.col("end")).groupBy("taste", "other", "reached", "unseen").agg(
        F.sum(F.col("jaccard") - F.col("end")).alias("above"))
    able = seen.where(F.col("unseen") + F.col("above") >= F.col("reached") - ROUNDING).select("taste", "other").join(
        own, ["taste", "other"], "left_anti")

    scored = able.join(starred, "taste").join(near, ["source", "other"]).groupBy("taste", "other").agg(
        F.round(F.sum("jaccard"), 9).alias("score"))
    order = Window.partitionBy("taste").orderBy(F.col("score").desc(), "other")
    top = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    lists = top.join(names.withColumnRenamed("source", "other"), "other").groupBy("taste").agg(
        F.collect_list(F.struct("position", "repo", "score")).alias("list"))
    return users.join(tastes.join(lists, "taste"), "starred").select("user_id", F.inline("list"))


# DuckDB SQL stating the same results.
_EVENTS = "e as (select * from star_events where repo in (select repo from repo_sources) and user_id is not null)"

STAR_COHORTS_SQL = f"""
with {_EVENTS},
f as (select repo, user_id, min(starred_at) as t from e where starred_at is not null group by repo, user_id),
l as (
    select distinct f.repo, f.user_id from f join e on e.user_id = f.user_id
    where e.repo <> f.repo and e.starred_at > f.t
)
select f.repo, cast(date_trunc('month', f.t) as date) as cohort_month, count(*)::bigint as users,
       count(l.user_id)::bigint as later_users
from f left join l on l.repo = f.repo and l.user_id = f.user_id
group by all
"""

STAR_SPIKES_SQL = f"""
with {_EVENTS},
g as (select distinct repo, cast(starred_at as date) as starred_date, user_id from e where starred_at is not null),
d as (select repo, starred_date, count(*) as users from g group by all),
b as (
    select d.*, (select coalesce(sum(p.users), 0) / 28.0 from d p where p.repo = d.repo
                 and p.starred_date between d.starred_date - 28 and d.starred_date - 1)::double as baseline,
           (select min(starred_date) from d p where p.repo = d.repo) as first_day
    from d
),
one as (select user_id from e group by user_id having count(distinct repo) = 1)
select repo, starred_date, users::bigint as users, baseline,
       (select count(*) from g where g.repo = b.repo and g.starred_date = b.starred_date
        and g.user_id in (select user_id from one))::bigint as single_source_users
from b where starred_date >= first_day + 28 and users >= 3 * greatest(baseline, 1)
"""

RECOMMEND_SOURCES_SQL = f"""
with {_EVENTS},
u as (select distinct repo, user_id from e),
n as (select repo, count(*) as users from u group by repo),
j as (
    select a.repo as repo, b.repo as other, count(*)::double / (any_value(na.users) + any_value(nb.users) - count(*)) as jaccard
    from u a join u b on a.user_id = b.user_id and a.repo <> b.repo
    join n na on na.repo = a.repo join n nb on nb.repo = b.repo
    group by a.repo, b.repo
),
s as (
    select u.user_id, j.other as repo, round(sum(j.jaccard), 9) as score from u join j on j.repo = u.repo
    where not exists (select 1 from u v where v.user_id = u.user_id and v.repo = j.other)
    group by u.user_id, j.other
)
select user_id, (row_number() over (partition by user_id order by score desc, repo))::int as position, repo, score
from s qualify position <= 10
"""
