"""Source popularity: totals, daily counts and gap-filled running series.

Counting runs as partial (map-side) aggregation, so a hot source costs one
small partial row per task and day rather than a skewed shuffle.  The
running series is computed over days, never over events: its window holds at
most one row per calendar day per source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions import dates as D
from starmetrics.operators.calendar import CALENDAR_START



def stars_per_repo(events: DataFrame) -> DataFrame:
    """Star rows per source, largest first; repeats and rows without a time count."""
    totals = events.groupBy("repo").agg(F.count("*").alias("total_stars"))
    return totals.orderBy(F.col("total_stars").desc(), "repo")


def repo_daily_stars(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Star rows per source and day, only for days with stars.

    Rows without a time form one row per source with a NULL day, so the
    daily counts of a source always add up to its total.
    """
    return events.groupBy("repo", D.local_date("starred_at", zone).alias("starred_date")).agg(
        F.count("*").alias("stars_on_day")
    )


def repo_first_star(events: DataFrame) -> DataFrame:
    """UTC date of each source's earliest star (NULL when it has no time)."""
    return events.groupBy("repo").agg(D.utc_date(F.min("starred_at")).alias("first_star_date"))


def stars_over_time(
    events: DataFrame,
    as_of: dt.date,
    start: dt.date = CALENDAR_START,
    zone: str = "UTC",
) -> DataFrame:
    """Zero-filled daily stars and running total per source.

    Each source's series runs from its first star day (at the earliest the
    calendar start) to ``as_of``.  Stars outside the calendar are never
    counted, so there is no opening balance.  Days are taken in ``zone``.

    Plan: one aggregation of the events to (source, day); everything after it
    works on that compact table (see ``series_from_daily``).
    """
    daily = (
        events.where(F.col("starred_at").isNotNull())
        .groupBy("repo", D.local_date("starred_at", zone).alias("starred_date"))
        .agg(F.count("*").alias("stars_on_day"))
    )
    return series_from_daily(daily, as_of, start)


def series_from_daily(daily: DataFrame, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Gap-filled series from per-(repo, starred_date) counts ``stars_on_day``.

    The dense output (one row per source and calendar day) is generated
    without a join or a sort: the compact daily table is cut into runs of
    days that share a running total -- from each star day up to the day
    before the next one -- and each run is expanded in place.  The only
    shuffle is the one that groups the daily table by source.
    """
    lo, hi = F.lit(start), F.lit(as_of)
    day = F.col("starred_date")
    by_repo = Window.partitionBy("repo")
    ordered = by_repo.orderBy("starred_date")
    zero = F.lit(0).cast("bigint")
    marked = daily.select(
        "repo", "starred_date", "stars_on_day",
        day.between(lo, hi).alias("in_calendar"),
        F.date_sub(F.lead(day).over(ordered), 1).alias("before_next"),
        F.sum(F.when(day.between(lo, hi), F.col("stars_on_day")).otherwise(zero))
        .over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_stars"),
        (F.row_number().over(ordered) == 1).alias("is_first"),
        F.date_sub(F.min(F.when(day.between(lo, hi), day)).over(by_repo), 1).alias("before_calendar_stars"),
    )
    # A run per calendar star day, carrying the running total of that day.
    star_run = F.struct(
        day.alias("run_start"), F.least("before_next", hi).alias("run_end"), F.col("stars_on_day"), F.col("cumulative_stars"))
    # The first star day also opens the zero run from it (at the earliest the calendar
    # start) to the day before the first star inside the calendar.
    zero_run = F.struct(
        F.greatest(day, lo).alias("run_start"), F.least("before_calendar_stars", hi).alias("run_end"),
        zero.alias("stars_on_day"), zero.alias("cumulative_stars"))
    runs = marked.select("repo", F.inline(F.array_compact(F.array(
        F.when(F.col("in_calendar"), star_run),
        F.when(F.col("is_first") & (zero_run["run_start"] <= zero_run["run_end"]), zero_run)))))
    days = runs.select(
        "repo", "stars_on_day", "cumulative_stars",
        F.posexplode(F.sequence("run_start", "run_end")).alias("offset", "starred_date"),
    )
    names = F.array(*(F.lit(n) for n in D.DAY_NAMES))
    dow = D.day_of_week(day)
    return days.select(
        "repo",
        "starred_date",
        F.element_at(names, dow + 1).alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        F.when(F.col("offset") == 0, F.col("stars_on_day")).otherwise(F.lit(0).cast("bigint")).alias("stars_on_day"),
        "cumulative_stars",
    )


def stars_over_time_in_zone(
    events: DataFrame, as_of: dt.date, zone: str = "UTC", start: dt.date = CALENDAR_START
) -> DataFrame:
    """The daily series with days taken on the wall clock of ``zone``."""
    return stars_over_time(events, as_of, start=start, zone=zone)


def stars_per_period(
    events: DataFrame, as_of: dt.date, period: str = "month", start: dt.date = CALENDAR_START
) -> DataFrame:
    """Stars per source and calendar month, quarter or half-year, with running total.

    Only stars whose UTC day lies in the calendar count.
    """
    day = D.utc_date("starred_at")
    counted = (
        events.where(day.between(F.lit(start), F.lit(as_of)))
        .groupBy("repo", D.period_start(day, period).alias("period_start"))
        .agg(F.count("*").alias("stars"))
    )
    running = Window.partitionBy("repo").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select("repo", "period_start", "stars", F.sum("stars").over(running).alias("cumulative_stars"))


def stars_by_day_of_week(events: DataFrame) -> DataFrame:
    """Stars per source and day of week (0 = Sunday), all years."""
    dow = D.day_of_week(D.utc_date("starred_at"))
    counted = (
        events.where(F.col("starred_at").isNotNull())
        .groupBy("repo", dow.alias("day_of_week"))
        .agg(F.count("*").alias("stars"))
    )
    names = F.array(*(F.lit(n) for n in D.DAY_NAMES))
    return counted.select(
        "repo", "day_of_week", F.element_at(names, F.col("day_of_week") + 1).alias("day_name"), "stars"
    )


def weekday_weekend_stars(events: DataFrame) -> DataFrame:
    """Weekend and weekday stars per source and the weekend share."""
    weekend = D.is_weekend(D.utc_date("starred_at"))
    counted = events.groupBy("repo").agg(
        F.count_if(weekend).alias("weekend_stars"),
        F.count_if(~weekend).alias("weekday_stars"),
    )
    total = F.col("weekend_stars") + F.col("weekday_stars")
    return counted.select(
        "repo",
        "weekend_stars",
        "weekday_stars",
        F.when(total > 0, F.col("weekend_stars") / total).alias("weekend_share"),
    )


def calendar_coverage(events: DataFrame, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Per source, star rows the daily series cannot show."""
    day = D.utc_date("starred_at")
    return events.groupBy("repo").agg(
        F.count_if(day < F.lit(start)).alias("rows_before_start"),
        F.count_if(day > F.lit(as_of)).alias("rows_after_as_of"),
        F.count_if(F.col("starred_at").isNull()).alias("rows_without_time"),
        F.count("*").alias("total_rows"),
    )


# DuckDB SQL stating the same result for the models above, over views star_events and
# repo_sources, with the calendar 2013-01-01 to 2027-01-01.
_E = "e as (select * from star_events where repo in (select repo from repo_sources))"

STARS_PER_REPO_SQL = f"""
with {_E}
select repo, count(*)::bigint as total_stars from e group by repo
"""

REPO_DAILY_STARS_SQL = f"""
with {_E}
select repo, cast(timezone('UTC', starred_at) as date) as starred_date, count(*)::bigint as stars_on_day
from e group by 1, 2
"""

REPO_FIRST_STAR_SQL = f"""
with {_E}
select repo, cast(timezone('UTC', min(starred_at)) as date) as first_star_date from e group by repo
"""


def _series_sql(day_expr: str) -> str:
    return f"""
with {_E},
daily as (
    select repo, {day_expr} as d, count(*) as n
    from e where starred_at is not null group by 1, 2
),
firsts as (select repo, greatest(min(d), date '2013-01-01') as f from daily group by repo),
spine as (
    select repo, cast(unnest(generate_series(f, date '2027-01-01', interval 1 day)) as date) as d
    from firsts where f <= date '2027-01-01'
)
select s.repo, s.d as starred_date, dayname(s.d) as day_name,
       isodow(s.d) in (6, 7) as is_weekend, isodow(s.d) not in (6, 7) as is_weekday,
       coalesce(daily.n, 0)::bigint as stars_on_day,
       (sum(coalesce(daily.n, 0)) over (partition by s.repo order by s.d))::bigint as cumulative_stars
from spine s left join daily on daily.repo = s.repo and daily.d = s.d
"""


STARS_OVER_TIME_SQL = _series_sql("cast(timezone('UTC', starred_at) as date)")

STARS_PER_PERIOD_SQL = f"""
with {_E},
counted as (
    select repo, date_trunc('month', cast(timezone('UTC', starred_at) as date))::date as period_start,
           count(*) as stars
    from e
    where cast(timezone('UTC', starred_at) as date) between date '2013-01-01' and date '2027-01-01'
    group by 1, 2
)
select repo, period_start, stars::bigint as stars,
       (sum(stars) over (partition by repo order by period_start))::bigint as cumulative_stars
from counted
"""

STARS_BY_DAY_OF_WEEK_SQL = f"""
with {_E}
select repo, dayofweek(cast(timezone('UTC', starred_at) as date))::int as day_of_week,
       dayname(cast(timezone('UTC', starred_at) as date)) as day_name, count(*)::bigint as stars
from e where starred_at is not null group by 1, 2, 3
"""

WEEKDAY_WEEKEND_STARS_SQL = f"""
with {_E},
c as (
    select repo,
           count(*) filter (where isodow(cast(timezone('UTC', starred_at) as date)) in (6, 7)) as weekend_stars,
           count(*) filter (where isodow(cast(timezone('UTC', starred_at) as date)) between 1 and 5) as weekday_stars
    from e group by repo
)
select repo, weekend_stars::bigint as weekend_stars, weekday_stars::bigint as weekday_stars,
       case when weekend_stars + weekday_stars > 0
            then weekend_stars::double / (weekend_stars + weekday_stars) end as weekend_share
from c
"""

CALENDAR_COVERAGE_SQL = f"""
with {_E}
select repo,
       count(*) filter (where cast(timezone('UTC', starred_at) as date) < date '2013-01-01')::bigint as rows_before_start,
       count(*) filter (where cast(timezone('UTC', starred_at) as date) > date '2027-01-01')::bigint as rows_after_as_of,
       count(*) filter (where starred_at is null)::bigint as rows_without_time,
       count(*)::bigint as total_rows
from e group by repo
"""


def source_star_velocity(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Per source: stars in the 7 and 30 UTC days ending at ``as_of``, and in total.

    A trending view of the sources: one partial aggregation, no shuffle of
    rows beyond the per-source partial counts.
    """
    day = D.utc_date("starred_at")
    end = F.lit(as_of)
    return events.groupBy("repo").agg(
        F.count_if(day.between(F.date_sub(end, 6), end)).alias("stars_7d"),
        F.count_if(day.between(F.date_sub(end, 29), end)).alias("stars_30d"),
        F.count("*").alias("total_stars"),
    )


SOURCE_STAR_VELOCITY_SQL = f"""
with {_E}
select repo,
       count(*) filter (where cast(timezone('UTC', starred_at) as date)
                        between date '2027-01-01' - interval 6 day and date '2027-01-01')::bigint as stars_7d,
       count(*) filter (where cast(timezone('UTC', starred_at) as date)
                        between date '2027-01-01' - interval 29 day and date '2027-01-01')::bigint as stars_30d,
       count(*)::bigint as total_stars
from e group by repo
"""
