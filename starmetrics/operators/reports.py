"""Dashboard reports over the user-activity model and the event fact.

Each report returns a DataFrame; only the bounded results (one-row KPIs,
the top-k leaderboard, histogram bins) are small enough to collect, and none
of the reports collects the per-user table to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions import dates as D
from starmetrics.functions.ranking import exact_median, with_position


# Leaderboard size, binge threshold and histogram shape of the dashboard.
TOP_USERS = 50
BINGE_DAYS = 1.0
GAP_CAP_DAYS = 730
GAP_BINS = 60


def multi_repo(activity: DataFrame) -> DataFrame:
    """Activity rows of users who starred more than one source."""
    return activity.where(F.col("repos_starred_count") > 1)


def gap_population(activity: DataFrame) -> DataFrame:
    """Multi-source activity rows that have a mean gap."""
    return multi_repo(activity).where(F.col("avg_days_between_stars").isNotNull())


def data_freshness(events: DataFrame) -> DataFrame:
    """Latest extraction time and its display label ('unknown' when empty)."""
    last = events.agg(F.max("extracted_at").alias("last_extracted_at"))
    return last.select(
        "last_extracted_at", F.coalesce(D.utc_label("last_extracted_at"), F.lit("unknown")).alias("label")
    )


def user_kpis(activity: DataFrame, n_repos: int = 5) -> DataFrame:
    """All users, multi-source users and users of all ``n_repos`` sources."""
    count = F.col("repos_starred_count")
    return activity.agg(
        F.count("*").alias("total_users"),
        F.count_if(count > 1).alias("multi_repo_users"),
        F.count_if(count == n_repos).alias("all_repo_users"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """The KPI row as display text with thousands separators."""
    return kpis.select(*(F.format_number(F.col(c), 0).alias(c) for c in kpis.columns))


def gap_histogram(activity: DataFrame, cap: float = GAP_CAP_DAYS, bins: int = GAP_BINS) -> DataFrame:
    """Equal-width bins of the mean gap on [0, cap), numbered from 1."""
    width = float(cap) / bins
    gap = F.col("avg_days_between_stars")
    binned = gap_population(activity).where(gap < cap)
    bin_no = F.least(F.floor(gap / width) + 1, F.lit(bins)).cast("int")
    counted = binned.groupBy(bin_no.alias("bin")).agg(F.count("*").alias("user_count"))
    return counted.select(
        "bin",
        ((F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("bin") * width).alias("bin_end"),
        "user_count",
    )


def gap_summary(activity: DataFrame, binge_days: float = BINGE_DAYS) -> DataFrame:
    """Exact median of the mean gap and the binge count; no cap applies."""
    population = gap_population(activity)
    counts = population.agg(
        F.count("*").alias("users"),
        F.count_if(F.col("avg_days_between_stars") <= binge_days).alias("binge_users"),
    )
    median = exact_median(population, "avg_days_between_stars").scalar()
    return counts.select("users", median.alias("median_gap"), "binge_users")


def leaderboard_order() -> list[Column]:
    """Most sources first, earliest first star on ties, then id and login."""
    return [
        F.col("repos_starred_count").desc(),
        F.col("first_starred_at").asc_nulls_last(),
        F.col("user_id").asc(),
        F.col("user_login").asc(),
    ]


def top_users(activity: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The first ``k`` multi-source users in leaderboard order.

    Planned as a distributed top-k (each task keeps its best ``k``); the
    rank is numbered over those ``k`` rows only.
    """
    top = multi_repo(activity).orderBy(*leaderboard_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*leaderboard_order())))
    return ranked.select(
        "rank",
        "user_login",
        "repos_starred_count",
        "repos_starred",
        D.utc_date("first_starred_at").alias("first_star_date"),
        D.utc_date("last_starred_at").alias("last_star_date"),
        F.bround("avg_days_between_stars", 1).alias("avg_days_between_stars"),
    )


def multi_repo_users(activity: DataFrame) -> DataFrame:
    """Logins of multi-source users in code-point order, with positions.

    Not deduplicated: a login held by two ids appears twice.
    """
    logins = multi_repo(activity).select("user_login", "user_id")
    ordered = with_position(logins, [F.col("user_login").asc(), F.col("user_id").asc()])
    return ordered.select("position", "user_login")


def first_picker_login(activity: DataFrame) -> Column:
    """The drill-down picker's first option, as a scalar subquery."""
    return multi_repo(activity).agg(F.min("user_login")).scalar()


def login_stars(events: DataFrame, login: str | Column) -> DataFrame:
    """The stars of one login; the filter reaches the scan of the events."""
    login = F.lit(login) if isinstance(login, str) else login
    return events.where(F.col("user_login") == login).select("repo", "starred_at", "user_id")


def user_timeline(events: DataFrame, login: str | Column) -> DataFrame:
    """One login's stars in time order, with 1-based positions.

    Repeated rows count, so one login can hold many; they are numbered in sorted ranges.
    """
    order = [F.col("starred_at").asc_nulls_last(), F.col("repo").asc(), F.col("user_id").asc()]
    return with_position(login_stars(events, login), order).select("position", "repo", "starred_at", "user_id")


def gap_label(gap: Column) -> Column:
    """Mean gap with one decimal, halves to even, or 'N/A' when there is none."""
    # format_string renders a NULL argument as text, so NULL is handled first.
    return F.when(gap.isNull(), F.lit("N/A")).otherwise(F.format_string("%.1f", F.bround(gap, 1)))


def user_summary(activity: DataFrame, login: str | Column) -> DataFrame:
    """One login's headline numbers: sources, first star date, gap label."""
    login = F.lit(login) if isinstance(login, str) else login
    order = [F.col("repos_starred_count").desc(), F.col("first_starred_at").asc_nulls_last(), F.col("user_id").asc()]
    first = activity.where(F.col("user_login") == login).orderBy(*order).limit(1)
    return first.select(
        "user_login",
        "user_id",
        "repos_starred_count",
        D.utc_date("first_starred_at").alias("first_star_date"),
        gap_label(F.col("avg_days_between_stars")).alias("avg_gap_label"),
    )


# DuckDB SQL stating the same result for the reports, built on the user-activity model's SQL.
def _on_activity(select: str) -> str:
    from starmetrics.operators.users import USER_ACTIVITY_SQL

    return f"with a as ({USER_ACTIVITY_SQL}),\nm as (select * from a where repos_starred_count > 1)\n{select}"


DATA_FRESHNESS_SQL = """
with e as (select * from star_events where repo in (select repo from repo_sources))
select max(extracted_at) as last_extracted_at,
       coalesce(strftime(timezone('UTC', max(extracted_at)), '%B %d, %Y %H:%M') || ' UTC', 'unknown') as label
from e
"""

USER_KPIS_SQL = _on_activity("""
select count(*)::bigint as total_users,
       count(*) filter (where repos_starred_count > 1)::bigint as multi_repo_users,
       count(*) filter (where repos_starred_count = 5)::bigint as all_repo_users
from a
""")

GAP_HISTOGRAM_SQL = _on_activity("""
, b as (
    select least(floor(avg_days_between_stars / (730.0::double / 60)) + 1, 60)::int as bin
    from m where avg_days_between_stars is not null and avg_days_between_stars < 730
)
select bin, (bin - 1) * (730.0::double / 60) as bin_start, bin * (730.0::double / 60) as bin_end,
       count(*)::bigint as user_count
from b group by bin
""").replace("\n, b as", ", b as")

GAP_SUMMARY_SQL = _on_activity("""
select count(*)::bigint as users, median(avg_days_between_stars)::double as median_gap,
       count(*) filter (where avg_days_between_stars <= 1.0)::bigint as binge_users
from m where avg_days_between_stars is not null
""")

TOP_USERS_SQL = _on_activity("""
select (row_number() over (order by repos_starred_count desc, first_starred_at asc nulls last,
                                    user_id, user_login))::int as rank,
       user_login, repos_starred_count, repos_starred,
       cast(timezone('UTC', first_starred_at) as date) as first_star_date,
       cast(timezone('UTC', last_starred_at) as date) as last_star_date,
       round_even(avg_days_between_stars, 1) as avg_days_between_stars
from m
order by rank
limit 50
""")

MULTI_REPO_USERS_SQL = _on_activity("""
select (row_number() over (order by user_login, user_id))::int as position, user_login from m
""")

USER_TIMELINE_SQL = _on_activity("""
, e as (select * from star_events where repo in (select repo from repo_sources))
select (row_number() over (order by starred_at asc nulls last, repo, user_id))::int as position,
       repo, starred_at, user_id
from e where user_login = (select min(user_login) from m)
""").replace("\n, e as", ", e as")

USER_SUMMARY_SQL = _on_activity("""
select user_login, user_id, repos_starred_count,
       cast(timezone('UTC', first_starred_at) as date) as first_star_date,
       coalesce(printf('%.1f', round_even(avg_days_between_stars, 1)), 'N/A') as avg_gap_label
from a where user_login = (select min(user_login) from m)
order by repos_starred_count desc, first_starred_at asc nulls last, user_id
limit 1
""")
