"""The history of every star across fetch runs, removed stars included.

A source's snapshots are its runs with a usable fetch.  An unbroken series of snapshots that list a
user is one row.  The history is a stored table: later runs continue the series that still stand
and leave those that have ended as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.plans import raw_store, refresh
from starmetrics.sources import pages as P

SERIES = (T.StructType().add("repo", "string").add("user_id", "long").add("from_run", "long").add("to_run", "long")
          .add("removed_run", "long").add("starred_at", "timestamp"))
ROWS = T.StructType(list(SERIES.fields)).add("version", "string").add("stands", "boolean")
LOG = T.StructType().add("version", "string").add("through_run", "long")


def continue_series(standing: DataFrame, pages: DataFrame, sources: DataFrame) -> DataFrame:
    """The series that ``pages`` begin, continue or end; ``standing`` are those that stood before them."""
    states = P.fetch_run_status(pages, sources).where(F.col("state").isin(*refresh.USABLE_STATES)).select("repo", "run_id")
    known = standing.select("repo", F.col("to_run").alias("run_id")).distinct()
    by_repo = Window.partitionBy("repo").orderBy("run_id")
    snapshots = states.unionByName(known).select(
        "repo", "run_id", F.row_number().over(by_repo).alias("number"), F.lead("run_id").over(by_repo).alias("next_run"))
    listed = P.star_rows(P.configured_only(pages, sources)).where(F.col("user_id").isNotNull()).groupBy(
        "repo", "user_id", "run_id").agg(F.max("starred_at").alias("starred_at")).withColumn("from_run", F.col("run_id"))
    before = standing.select("repo", "user_id", F.col("to_run").alias("run_id"), "starred_at", "from_run")
    by_user = Window.partitionBy("repo", "user_id").orderBy("number")
    # Consecutive snapshots of a user keep the same distance to their place on the user's list.
    series = listed.unionByName(before).join(snapshots, ["repo", "run_id"]).withColumn(
        "series", F.col("number") - F.row_number().over(by_user))
    last = F.max_by(F.struct(F.col("run_id").alias("to_run"), F.col("next_run").alias("removed_run"), "starred_at"), "run_id")
    return series.groupBy("repo", "user_id", "series").agg(F.min("from_run").alias("from_run"), last.alias("_l")).select(
        "repo", "user_id", "from_run", "_l.*")


def star_history(pages: DataFrame, sources: DataFrame, store: str) -> DataFrame:
    """Extend the history kept in ``store`` by the runs landed since, and return all of it.

    Call it when no run is under way: a run is taken in once.
    """
    spark, version = pages.sparkSession, raw_store.new_version()
    through, current = raw_store.opened(spark, f"{store}/log", LOG).agg(F.max("through_run"), F.max("version")).first()
    rows = raw_store.opened(spark, f"{store}/rows", ROWS, ["version", "stands"])
    standing = rows.where(F.col("stands") & (F.col("version") == F.lit(current))).select(*SERIES.names)
    new = pages if through is None else pages.where(F.col("run_id") > through)
    newest = new.agg(F.max("run_id")).first()[0]
    if newest is not None:
        continue_series(standing, new, sources).select(
            *SERIES.names, F.lit(version).alias("version"), F.col("removed_run").isNull().alias("stands")
        ).write.mode("append").partitionBy("version", "stands").parquet(f"{store}/rows")
        # The entry that makes the new rows count comes last.
        spark.createDataFrame([(version, newest)], LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")
        current = version
    taken_in = spark.read.schema(LOG).parquet(f"{store}/log").select("version")
    ended = ~F.col("stands")
    return spark.read.schema(ROWS).parquet(f"{store}/rows").join(taken_in, "version", "left_semi").where(
        ended | (F.col("version") == F.lit(current))).select(*SERIES.names)


# DuckDB SQL stating the same result, on the page queries' SQL.
STAR_HISTORY_SQL = P.STAR_ROWS_ALL_RUNS_SQL.rsplit("select run_id, it.user.login", 1)[0] + """
, snap as (
    select repo, run_id, row_number() over w as number, lead(run_id) over w as next_run
    from st where state in ('complete', 'empty') window w as (partition by repo order by run_id)
),
l as (
    select repo, it.user.id as user_id, run_id, max(try_cast(it.starred_at as timestamptz)) as starred_at
    from (select *, unnest(items) as it from r2 where request_id in (select request_id from acc_all))
    group by all
),
n as (
    select l.*, next_run, number - row_number() over (partition by l.repo, user_id order by number) as series
    from l join snap on snap.repo = l.repo and snap.run_id = l.run_id
)
select repo, user_id, min(run_id)::bigint as from_run, max(run_id)::bigint as to_run,
       (array_agg(next_run order by run_id desc))[1]::bigint as removed_run,
       (array_agg(starred_at order by run_id desc))[1] as starred_at
from n group by repo, user_id, series
"""
