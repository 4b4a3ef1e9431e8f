"""Readers for the stored tables, always with their fixed schema.

``star_events`` is the union of all raw per-source tables as loaded; only the
rows of configured sources (exact, case-sensitive repo match) feed the marts.
The configured-source table holds one row per tracked repository and is
bounded (about ten thousand rows at full size, not growing with the data),
so the semi-join that applies it broadcasts it; the event side is never
shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.schemas import PAGE_SCHEMA, SOURCE_SCHEMA, STAR_SCHEMA


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_star_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw star rows of every loaded source."""
    return spark.read.schema(STAR_SCHEMA).parquet(_table_path(root, "star_events"))


def read_repo_sources(spark: SparkSession, root: str) -> DataFrame:
    """The configured sources."""
    return spark.read.schema(SOURCE_SCHEMA).parquet(_table_path(root, "repo_sources"))


def read_star_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed star-listing page responses of the fetch runs."""
    return spark.read.schema(PAGE_SCHEMA).parquet(_table_path(root, "star_pages"))


def configured_only(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep the rows whose ``repo`` is a configured source, compared exactly.

    A left-semi join keeps every matching row once, repeats included, and
    never multiplies rows even if the source list repeated a name.  The
    configured-source table is bounded (about ten thousand names at full
    size, and it does not grow with the data), so it is broadcast explicitly:
    the large side is never shuffled by source, whatever the session's
    broadcast threshold.
    """
    names = F.broadcast(sources.select("repo"))
    return df.join(names, on="repo", how="left_semi").select(*df.columns)


def configured_events(spark: SparkSession, root: str) -> DataFrame:
    """Star rows of configured sources, in the seven-column star schema."""
    events = read_star_events(spark, root)
    return configured_only(events, read_repo_sources(spark, root)).select(*STAR_SCHEMA.names)
