"""The calendar dimension: one row per day, both ends inclusive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions import dates as D

# The first day of the calendar the daily series are drawn on.
CALENDAR_START = dt.date(2013, 1, 1)


def day_spine(start: F.Column, end: F.Column) -> F.Column:
    """Array of days from start to end inclusive; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def date_series(spark: SparkSession, as_of: dt.date | F.Column, start: dt.date = CALENDAR_START) -> DataFrame:
    """Calendar rows with their parts, period starts and weekend flags.

    The calendar is a few thousand rows whatever the data size, so it is
    generated from a single row and is cheap to broadcast.
    """
    days = spark.range(1).select(F.explode(day_spine(F.lit(start), F.lit(as_of))).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        D.month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        D.day_of_week(d).alias("day_of_week"),
        D.day_name(d).alias("day_name"),
        F.trunc(d, "month").alias("date_month"),
        F.trunc(d, "quarter").alias("date_quarter"),
        D.half_start(d).alias("date_half"),
        D.is_weekend(d).alias("is_weekend"),
        (~D.is_weekend(d)).alias("is_weekday"),
    )
