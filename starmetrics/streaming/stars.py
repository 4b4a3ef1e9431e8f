"""Streaming star marts: totals, daily counts, series, overlap and activity.

Star rows arrive as files of the raw star tables, in any order and possibly
late; configured sources are applied with a stream-static semi-join against
the small configured-source table.  No watermark is set because a late row
must never be dropped; the state is bounded by the number of keys (sources,
source-days, users), not by the number of rows.  User activity keeps no state.

Results are kept in a changelog (``changelog.py``) and read out as the newest
row per key, so a restart from the checkpoint neither loses nor double
counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.functions import dates as D
from starmetrics.operators.calendar import CALENDAR_START
from starmetrics.operators.popularity import series_from_daily
from starmetrics.operators.users import activity_from_timelines, collapse_copies
from starmetrics.schemas import STAR_SCHEMA
from starmetrics.sources.tables import configured_only
from starmetrics.streaming.changelog import ensure_changelog, latest_rows, run_to_changelog


def star_event_stream(
    spark: SparkSession, folder: str, sources: DataFrame, file_glob: str = "*.parquet", max_files: int = 100
) -> DataFrame:
    """Configured sources' star rows from Parquet files landing in ``folder``."""
    raw = (
        spark.readStream.schema(STAR_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )
    return configured_only(raw, sources)


REPO_TOTALS = T.StructType([T.StructField("repo", T.StringType()), T.StructField("total_stars", T.LongType())])
DAILY = T.StructType(
    [
        T.StructField("repo", T.StringType()),
        T.StructField("starred_date", T.DateType()),
        T.StructField("stars_on_day", T.LongType()),
    ]
)
USER_REPOS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("repos_starred_count", T.LongType())])


def _maintain(stream: DataFrame, schema: T.StructType, keys: list[str], sink: str, checkpoint: str) -> DataFrame:
    spark = stream.sparkSession
    ensure_changelog(spark, sink, schema)
    run_to_changelog(stream.select(*schema.names), sink, checkpoint)
    return latest_rows(spark, sink, schema, keys)


def stream_stars_per_repo(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Running star total per source, maintained by a streaming count."""
    totals = stream.groupBy("repo").agg(F.count("*").alias("total_stars"))
    return _maintain(totals, REPO_TOTALS, ["repo"], sink, checkpoint)


def daily_star_counts(stream: DataFrame) -> DataFrame:
    """Streaming count per (source, UTC day) of rows with a time."""
    return (
        stream.where(F.col("starred_at").isNotNull())
        .groupBy("repo", D.utc_date("starred_at").alias("starred_date"))
        .agg(F.count("*").alias("stars_on_day"))
    )


def stream_daily_stars(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Stars per source and UTC day; late rows update their day's count."""
    return _maintain(daily_star_counts(stream), DAILY, ["repo", "starred_date"], sink, checkpoint)


def stream_stars_over_time(
    stream: DataFrame, sink: str, checkpoint: str, as_of: dt.date, start: dt.date = CALENDAR_START
) -> DataFrame:
    """The gap-filled daily series over the maintained daily counts.

    A late row with an earlier time moves its source's first day back and
    raises every later running total when the series is read out.
    """
    daily = stream_daily_stars(stream, sink, checkpoint)
    return series_from_daily(daily, as_of, start)


def stream_user_overlap_distribution(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Users per number of distinct sources, from maintained per-user source sets.

    Each user's set of sources is the streaming state (bounded by the number
    of configured sources); a user whose count grows replaces its changelog
    row, so it is counted once, under its current count.
    """
    per_user = stream.groupBy("user_id").agg(F.size(F.collect_set("repo")).cast("bigint").alias("repos_starred_count"))
    latest = _maintain(per_user, USER_REPOS, ["user_id"], sink, checkpoint)
    return latest.groupBy("repos_starred_count").agg(F.count("*").alias("user_count"))


TIMELINE_ROWS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_login", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("starred_at", T.TimestampType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("copies", T.LongType()),
    ]
)


def stream_user_activity(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Per-login activity over everything streamed so far; equal to the batch model.

    A star that arrives late changes the gaps around it, so activity can't be added up batch by
    batch.  Each micro-batch therefore logs its distinct timeline rows with their number of copies,
    and the batch model runs once over the log when the result is read.  The stream itself keeps no
    state, and a batch replayed after a stop overwrites its own part of the log.
    """
    spark = stream.sparkSession
    ensure_changelog(spark, sink, TIMELINE_ROWS)
    run_to_changelog(
        stream, sink, checkpoint, output_mode="append",
        per_batch=lambda batch, _: collapse_copies(batch).select(*TIMELINE_ROWS.names),
    )
    log = spark.read.schema(TIMELINE_ROWS).parquet(sink)
    keys = [c for c in TIMELINE_ROWS.names if c != "copies"]
    return activity_from_timelines(log.groupBy(*keys).agg(F.sum("copies").alias("copies")))


# DuckDB SQL stating the same result for the final daily counts: rows with a time only.
STREAM_DAILY_STARS_SQL = """
with e as (select * from star_events where repo in (select repo from repo_sources))
select repo, cast(timezone('UTC', starred_at) as date) as starred_date, count(*)::bigint as stars_on_day
from e where starred_at is not null group by 1, 2
"""
