"""Approximate aggregates with stated error bounds.

Distinct users per source use a theta sketch: it stores the user hashes
exactly until a source has more than 2 ** DISTINCT_LG_ENTRIES of them, so
small sources are counted exactly, and beyond that the relative standard
error is about 1 / sqrt(2 ** DISTINCT_LG_ENTRIES) (0.8%), far inside a 5%
bound.  The sketch is a fixed-size, mergeable aggregation buffer, so a hot
source costs one sketch per task instead of a distinct-value shuffle.

The gap median uses Spark's quantile sketch, whose answer is a value of the
population with rank within ``n / MEDIAN_ACCURACY`` of the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.reports import BINGE_DAYS, gap_population

DISTINCT_LG_ENTRIES = 14
MEDIAN_ACCURACY = 10_000


def approx_distinct_users(events: DataFrame, lg_entries: int = DISTINCT_LG_ENTRIES) -> DataFrame:
    """Per source: exact row count and approximate distinct users."""
    return events.groupBy("repo").agg(
        F.count("*").alias("exact_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries)).cast("bigint").alias("approx_users"),
    )


def approx_gap_median(activity: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median gap of multi-source users, with exact counts."""
    gap = F.col("avg_days_between_stars")
    return gap_population(activity).agg(
        F.count("*").alias("users"),
        F.count_if(gap <= BINGE_DAYS).alias("binge_users"),
        F.percentile_approx(gap, 0.5, accuracy).alias("approx_median"),
    )
