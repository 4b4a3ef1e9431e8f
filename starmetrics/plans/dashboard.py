"""Everything the dashboard shows, stored from one state of the stars.

A build writes all tables to a folder of its own and names itself in a log as its last step.  A
reader picks one build and takes every table from it, so it never mixes two states of the data, and
a build that stops halfway is never seen.

Stars and activity of the users in the drill-down picker are stored in ranges of logins, with the
first and last login of each range.  Looking up a login reads only the ranges that may hold it.  A
login with very many rows takes up several ranges.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.operators import popularity, reports, staging, users
from starmetrics.plans import raw_store

BUILDS = "build string"
TABLES = ["stars_per_repo", "stars_over_time", "user_overlap_distribution", "gap_histogram", "top_users", "multi_repo_users", "headlines"]


def headlines(events: DataFrame, activity: DataFrame, n_repos: int = 5) -> DataFrame:
    """(position, name, text) of the six headline texts; all six are there without any stars, too."""
    kpis = reports.user_kpis(activity, n_repos)
    gaps = reports.gap_summary(activity)
    days = F.format_string("%d days", F.bround("median_gap", 0).cast("bigint"))
    median = F.when(F.col("median_gap").isNull(), "N/A").otherwise(days)
    return reduce(DataFrame.unionByName, [
        _texts(reports.data_freshness(events), 1, {"Data last updated": F.col("label")}),
        _texts(reports.kpi_labels(kpis), 2, {
            "Total Unique Users": F.col("total_users"), "Starred 2+ Repos": F.col("multi_repo_users"),
            f"Starred All {n_repos} Repos": F.col("all_repo_users")}),
        _texts(gaps, 5, {"Median": median, "Users who binge-starred same day (≤1 day)": F.format_number("binge_users", 0)}),
    ])


def _texts(row: DataFrame, first: int, texts: dict[str, Column]) -> DataFrame:
    return row.select(F.inline(F.array(*(
        F.struct(F.lit(position).alias("position"), F.lit(name).alias("name"), text.alias("text"))
        for position, (name, text) in enumerate(texts.items(), first)))))


def _write_by_login(rows: DataFrame, path: str) -> None:
    """Store ``rows`` sorted by login in ranges, and the logins between which each range lies."""
    order = ["user_login", *(c for c in rows.columns if c != "user_login")]
    ranges = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges.sortWithinPartitions("range", *order).write.partitionBy("range").parquet(path)
    written = rows.sparkSession.read.schema(ranges.schema).parquet(path)
    written.groupBy("range").agg(F.min("user_login").alias("first"), F.max("user_login").alias("last")).coalesce(1).write.parquet(
        f"{path}_ranges")


def publish_dashboard(events: DataFrame, root: str, as_of: dt.date, n_repos: int = 5) -> Dashboard:
    """Store every table of the dashboard under ``root`` and make this build the current one."""
    spark, build = events.sparkSession, raw_store.new_version()
    folder = f"{root}/builds/{build}"
    fact = staging.event_fact(staging.stage_events(events), f"{folder}/event_fact")
    counted = users.user_activity(fact)
    counted.write.parquet(f"{folder}/user_activity")
    activity = spark.read.schema(counted.schema).parquet(f"{folder}/user_activity")
    tables = {
        "stars_per_repo": popularity.stars_per_repo(fact),
        "stars_over_time": popularity.stars_over_time(fact, as_of),
        "user_overlap_distribution": users.user_overlap_distribution(fact),
        "gap_histogram": reports.gap_histogram(activity),
        "top_users": reports.top_users(activity),
        "multi_repo_users": reports.multi_repo_users(activity),
        "headlines": headlines(fact, activity, n_repos),
    }
    for name in TABLES:
        tables[name].write.parquet(f"{folder}/{name}")
    picked = reports.multi_repo(activity)
    stars = fact.join(picked.select("user_login").distinct(), "user_login", "left_semi")
    _write_by_login(stars.select("user_login", "starred_at", "repo", "user_id"), f"{folder}/stars_by_login")
    _write_by_login(picked, f"{folder}/activity_by_login")
    raw_store.opened(spark, f"{root}/published", BUILDS)
    spark.createDataFrame([(build,)], BUILDS).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return Dashboard(spark, root, build)


class Dashboard:
    """One build of the dashboard's tables, by default the newest; it stays the same when another is published."""

    def __init__(self, spark: SparkSession, root: str, build: str | None = None) -> None:
        self.spark = spark
        self.build = build or raw_store.opened(spark, f"{root}/published", BUILDS).agg(F.max("build")).first()[0]
        if self.build is None:
            raise FileNotFoundError(f"no dashboard is published under {root}")
        self.folder = f"{root}/builds/{self.build}"

    def table(self, name: str) -> DataFrame:
        """One of ``TABLES``."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def timeline(self, login: str) -> DataFrame:
        """The stars of a login in the picker, in time order."""
        return reports.user_timeline(self._of("stars_by_login", login), login)

    def summary(self, login: str) -> DataFrame:
        """The headline numbers of a login in the picker."""
        return reports.user_summary(self._of("activity_by_login", login), login)

    def _of(self, name: str, login: str) -> DataFrame:
        holding = self.table(f"{name}_ranges").where(F.lit(login).between(F.col("first"), F.col("last"))).select("range").collect()
        return self.table(name).where(F.col("range").isin([r["range"] for r in holding]))


# DuckDB SQL stating the headline texts.
HEADLINES_SQL = f"""
with f as ({reports.DATA_FRESHNESS_SQL}), k as ({reports.USER_KPIS_SQL}), g as ({reports.GAP_SUMMARY_SQL})
select 1 as position, 'Data last updated' as name, label as text from f
union all select 2, 'Total Unique Users', format('{{:,}}', total_users) from k
union all select 3, 'Starred 2+ Repos', format('{{:,}}', multi_repo_users) from k
union all select 4, 'Starred All 5 Repos', format('{{:,}}', all_repo_users) from k
union all select 5, 'Median', coalesce(round_even(median_gap, 0)::bigint || ' days', 'N/A') from g
union all select 6, 'Users who binge-starred same day (≤1 day)', format('{{:,}}', binge_users) from g
"""
