"""Health of the configured sources: freshness and coverage of the raw rows.

Both reports aggregate the raw rows to one row per repo value first (a
partial aggregation, so a hot source costs nothing extra) and only then join
the small per-source result to the configured-source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.operators.users import ascii_lower


# A source is stale when its last extraction lags the newest one by more than this.
STALE_AFTER_HOURS = 24


def _per_repo(events: DataFrame) -> DataFrame:
    return events.groupBy("repo").agg(
        F.count("*").alias("row_count"), F.max("extracted_at").alias("last_extracted_at")
    )


def source_freshness(events: DataFrame, sources: DataFrame, stale_after_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Per configured source: rows held, latest extraction and staleness."""
    held = sources.select("repo").join(_per_repo(events), "repo", "left")
    newest = held.agg(F.max("last_extracted_at")).scalar()
    last = F.col("last_extracted_at")
    return held.select(
        "repo",
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        "last_extracted_at",
        (last.isNull() | (last < newest - F.expr(f"INTERVAL {int(stale_after_hours)} HOURS"))).alias("stale"),
    )


def source_coverage(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Configured sources without rows, and loaded repo values not configured."""
    configured = sources.select("repo")
    loaded = events.groupBy("repo").agg(F.count("*").alias("row_count"))
    empty = configured.join(loaded, "repo", "left_anti").select(
        "repo", F.lit("empty").alias("status"), F.lit(0).cast("bigint").alias("row_count"),
        F.lit(None).cast("string").alias("case_match_of"),
    )
    folded = configured.select(ascii_lower("repo").alias("_folded"), F.col("repo").alias("case_match_of"))
    unconfigured = (
        loaded.join(configured, "repo", "left_anti")
        .join(folded, ascii_lower("repo") == F.col("_folded"), "left")
        .select("repo", F.lit("unconfigured").alias("status"), "row_count", "case_match_of")
    )
    return empty.unionByName(unconfigured)


# DuckDB SQL stating the same result for the two reports.
SOURCE_FRESHNESS_SQL = """
with per as (
    select s.repo, count(e.repo)::bigint as row_count, max(e.extracted_at) as last_extracted_at
    from repo_sources s left join star_events e on e.repo = s.repo group by s.repo
),
m as (select max(last_extracted_at) as newest from per)
select repo, row_count, last_extracted_at,
       coalesce(last_extracted_at < (select newest from m) - interval 24 hours, true) as stale
from per
"""

SOURCE_COVERAGE_SQL = """
with loaded as (select repo, count(*)::bigint as row_count from star_events group by repo)
select s.repo, 'empty' as status, 0::bigint as row_count, null::varchar as case_match_of
from repo_sources s where s.repo not in (select repo from loaded)
union all
select l.repo, 'unconfigured', l.row_count, s.repo
from loaded l left join repo_sources s on lower(s.repo) = lower(l.repo)
where l.repo not in (select repo from repo_sources)
"""
