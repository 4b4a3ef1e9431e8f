"""The raw star table that refreshes update and marts read.

The landed rows are never rewritten.  A refresh writes the new rows of the sources it replaces as a
new version; a log then names that version as current for those sources.  The log entry is the last
step and a single file, so a refresh that stops earlier leaves the table as it was, and running it
again gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.schemas import STAR_SCHEMA

LOG_SCHEMA = T.StructType().add("version", "string").add("repo", "string").add("raw_table", "string").add("row_count", "long")
ROW_SCHEMA = T.StructType(list(STAR_SCHEMA.fields)).add("version", "string").add("raw_table", "string")
PARTITIONS = ["version", "raw_table"]


def new_version() -> str:
    """A name that sorts after those of earlier versions."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"


def opened(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str] | None = None) -> DataFrame:
    """Read the table at ``path``, which is created empty if it isn't there yet."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partitions or []).parquet(path)
    return spark.read.schema(schema).parquet(path)


def source_versions(spark: SparkSession, store: str) -> DataFrame:
    """(repo, version, raw_table, row_count) of every source that a refresh has replaced."""
    newest = F.max_by(F.struct("version", "raw_table", "row_count"), "version")
    return opened(spark, f"{store}/log", LOG_SCHEMA).groupBy("repo").agg(newest.alias("_v")).select("repo", "_v.*")


def raw_rows(landed: DataFrame, store: str) -> DataFrame:
    """The raw table: replaced sources in their current version, all other rows as landed."""
    spark = landed.sparkSession
    current = source_versions(spark, store).select("repo", "version")
    replaced = opened(spark, f"{store}/rows", ROW_SCHEMA, PARTITIONS).join(current, ["repo", "version"], "left_semi")
    kept = landed.join(current, "repo", "left_anti")
    return kept.select(*STAR_SCHEMA.names).unionByName(replaced.select(*STAR_SCHEMA.names))


def replace_sources(rows: DataFrame, replaced: DataFrame, sources: DataFrame, store: str) -> None:
    """Make ``rows`` the only rows of the sources listed in ``replaced``.

    A listed source without rows becomes empty; rows of other sources are left out.  Only replaced
    sources are written, so a refresh costs in proportion to what changed.
    """
    spark, version = rows.sparkSession, new_version()
    replaced.select("repo").distinct().write.parquet(f"{store}/replaced/{version}")
    listed = spark.read.schema("repo string").parquet(f"{store}/replaced/{version}").join(
        sources.select("repo", "raw_table"), "repo", "left")
    opened(spark, f"{store}/rows", ROW_SCHEMA, PARTITIONS)
    # Rebalancing puts each source in few files; a hot source is split across tasks.
    rows.join(listed, "repo").select(*STAR_SCHEMA.names, F.lit(version).alias("version"), "raw_table").hint(
        "rebalance", "raw_table").write.mode("append").partitionBy(PARTITIONS).parquet(f"{store}/rows")
    written = spark.read.schema(ROW_SCHEMA).parquet(f"{store}/rows").where(F.col("version") == version)
    counts = written.groupBy("repo").agg(F.count("*").alias("row_count"))
    opened(spark, f"{store}/log", LOG_SCHEMA)
    listed.join(counts, "repo", "left").select(
        F.lit(version).alias("version"), "repo", "raw_table", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count")
    ).coalesce(1).write.mode("append").parquet(f"{store}/log")
