"""Staging, union and the stored event fact.

Raw rows pass through unchanged: nothing is deduplicated, trimmed or
case-folded, so repeated rows and renamed logins stay visible to the quality
checks instead of being hidden by the load.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmetrics.schemas import STAR_SCHEMA


# Columns that the staging, union and fact models declare not-null.
NOT_NULL = ["user_login", "user_id", "repo", "starred_at"]


def stage_events(raw: DataFrame) -> DataFrame:
    """The seven star columns by name, times as UTC instants.

    Text times with a zone suffix ('Z', '+00:00') are read as instants; a
    time that is not a valid ISO-8601 instant is an error under ANSI mode.
    """
    return raw.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR_SCHEMA.fields))


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of staged sources: duplicates within or across sources stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_sources needs at least one source")
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_counts(df: DataFrame, checks: Observation, columns: list[str]) -> DataFrame:
    """Attach NULL counts of ``columns`` to ``df``; they fill in during its next action."""
    return df.observe(checks, *(F.count_if(F.col(c).isNull()).alias(c) for c in columns))


def event_fact(events: DataFrame, path: str) -> DataFrame:
    """Store the combined star rows once, replacing any earlier copy.

    Every aggregate reads the stored copy, so the staging and union views are
    evaluated once per build and the aggregates start from a column-pruned
    Parquet scan.  Writing the same input again gives the same rows.  The
    declared not-null checks are counted during the write itself and stored
    beside the fact in ``<path>_checks`` (column_name, null_count).
    """
    spark = events.sparkSession
    checks = Observation("event_fact_not_null")
    columns = NOT_NULL
    not_null_counts(events.select(*STAR_SCHEMA.names), checks, columns).write.mode("overwrite").parquet(path)
    counts = checks.get
    recorded = spark.createDataFrame(
        [(c, int(counts.get(c, 0))) for c in columns], "column_name string, null_count bigint"
    )
    recorded.write.mode("overwrite").parquet(f"{path}_checks")
    return read_event_fact(spark, path)


def read_event_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored event fact with its fixed schema."""
    return spark.read.schema(STAR_SCHEMA).parquet(path)


# DuckDB SQL stating the same result for the staged rows of configured sources.
STAGE_EVENTS_SQL = """
select user_login, user_id, repo, starred_at, avatar_url, html_url, extracted_at
from star_events
where repo in (select repo from repo_sources)
"""
