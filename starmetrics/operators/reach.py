"""Distinct users of a source over any span of months.

A user who stars a source in several months must count once, so monthly numbers can't be added up.
But each user has one first month within any span: the one whose previous month lies before the span.
The reach table therefore counts users by month and previous month.  It is small, whatever the number
of stars, and the users of every span are a filtered sum of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions import dates as D
from starmetrics.operators.calendar import CALENDAR_START

PERIODS = ("month", "quarter", "half", "year")


def reach_table(events: DataFrame, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """(repo, month, previous_month, users): users of each month by the last month before it with a star.

    Rows without a repo count users over all sources together.  Only stars from ``start`` to ``as_of`` count.
    """
    day = D.utc_date("starred_at")
    starred = events.where(day.between(F.lit(start), F.lit(as_of))).select(
        "user_id", F.trunc(day, "month").alias("month"), F.explode(F.array("repo", F.lit(None))).alias("repo")).distinct()
    before = F.lag("month").over(Window.partitionBy("user_id", "repo").orderBy("month"))
    return starred.withColumn("previous_month", before).groupBy("repo", "month", "previous_month").agg(F.count("*").alias("users"))


def users_between(reach: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(repo, users): distinct users from the month of ``first`` to that of ``last``, both included."""
    first_month = F.trunc(F.lit(first), "month")
    new = F.col("previous_month").isNull() | (F.col("previous_month") < first_month)
    return reach.where(F.col("month").between(first_month, F.lit(last)) & new).groupBy("repo").agg(F.sum("users").alias("users"))


def audience_reach(reach: DataFrame) -> DataFrame:
    """Distinct users per source, and over all sources (repo is null), for every month, quarter, half-year and year."""
    def counted(period: str) -> Column:
        start = D.period_start("month", period)
        new = F.col("previous_month").isNull() | (D.period_start("previous_month", period) < start)
        return F.struct(F.lit(period).alias("period"), start.alias("period_start"), F.when(new, F.col("users")).otherwise(0).alias("n"))

    periods = reach.select("repo", F.inline(F.array(*map(counted, PERIODS))))
    return periods.groupBy("repo", "period", "period_start").agg(F.sum("n").alias("users"))


# DuckDB SQL stating the same result, with the calendar 2013-01-01 to 2027-01-01.
AUDIENCE_REACH_SQL = """
with e as (
    select repo, user_id, cast(timezone('UTC', starred_at) as date) as d
    from star_events where repo in (select repo from repo_sources)
),
p as (
    select repo, user_id, unnest(['month', 'quarter', 'half', 'year']) as period,
           unnest([date_trunc('month', d), date_trunc('quarter', d),
                   date_trunc('year', d) + case when month(d) > 6 then interval 6 month else interval 0 month end,
                   date_trunc('year', d)])::date as period_start
    from e where d between date '2013-01-01' and date '2027-01-01'
)
select repo, period, period_start, count(distinct user_id)::bigint as users from p group by all
union all
select null, period, period_start, count(distinct user_id)::bigint from p group by all
"""
