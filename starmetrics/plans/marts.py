"""The end-to-end refresh: load a fetch run into the raw table, build every
model from it, run the declared checks and publish.

A model is held back when one that it reads, directly or through others, fails
a check; its earlier published copy then stays current.  Each build goes to a
folder of its own, and the list of published models is appended last, as one
file, so readers never see a half-built set and a stopped refresh changes
nothing.  Every model is written once and read back, which also cuts its
lineage before the next model uses it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.operators import calendar, popularity, quality, staging, users
from starmetrics.plans import raw_store, refresh
from starmetrics.session import pin_session
from starmetrics.sources import tables

# Models built from the fact, in build order.
MART_NAMES = ["date_series", "stars_per_repo", "stars_over_time", "user_activity", "user_overlap_distribution"]
# The models that each model reads.
READS = {
    "stage_events": [],
    "union_sources": ["stage_events"],
    "event_fact": ["union_sources"],
    "date_series": [],
    "stars_per_repo": ["event_fact"],
    "stars_over_time": ["event_fact", "date_series"],
    "user_activity": ["event_fact"],
    "user_overlap_distribution": ["event_fact"],
}
PUBLISHED_SCHEMA = T.StructType().add("model", "string").add("build", "string").add("path", "string")


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def model_frames(spark: SparkSession, events: DataFrame, fact: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Every model as a DataFrame: the star layers and the marts built from ``fact``."""
    staged = staging.stage_events(events)
    return {
        "stage_events": staged,
        "union_sources": staging.union_sources([staged]),
        "event_fact": fact,
        "date_series": calendar.date_series(spark, as_of),
        "stars_per_repo": popularity.stars_per_repo(fact),
        "stars_over_time": popularity.stars_over_time(fact, as_of),
        "user_activity": users.user_activity(fact),
        "user_overlap_distribution": users.user_overlap_distribution(fact),
    }


def build_marts(spark: SparkSession, events: DataFrame, build_dir: str, as_of: dt.date) -> dict[str, DataFrame]:
    """Write the fact and every mart under ``build_dir`` and return all models read back.

    Staged rows, their union and the fact are the same rows, so one stored copy serves all three.
    """
    fact = staging.event_fact(staging.union_sources([staging.stage_events(events)]), f"{build_dir}/event_fact")
    built = model_frames(spark, fact, fact, as_of)
    for name in MART_NAMES:
        built[name] = _store(built[name], f"{build_dir}/{name}")
    return built


def declared_checks(built: dict[str, DataFrame]) -> dict[str, quality.ModelChecks]:
    """The declared checks of every built model."""
    M = quality.ModelChecks
    star = quality.STAR_NOT_NULL
    return {
        "stage_events": M(built["stage_events"], star),
        "union_sources": M(built["union_sources"], star),
        "event_fact": M(built["event_fact"], star),
        "date_series": M(
            built["date_series"],
            ["date_day", "date_month", "date_quarter", "date_half", "is_weekend", "is_weekday"],
            "date_day",
        ),
        "stars_per_repo": M(built["stars_per_repo"], ["repo", "total_stars"], "repo"),
        "stars_over_time": M(
            built["stars_over_time"],
            ["repo", "starred_date", "stars_on_day", "cumulative_stars", "is_weekend", "is_weekday"],
        ),
        "user_activity": M(
            built["user_activity"],
            ["user_login", "user_id", "repos_starred_count", "repos_starred", "first_starred_at", "last_starred_at"],
            "user_id",
        ),
        "user_overlap_distribution": M(
            built["user_overlap_distribution"], ["repos_starred_count", "user_count"], "repos_starred_count"
        ),
    }


def published_models(spark: SparkSession, out_root: str) -> dict[str, str]:
    """Folder of each model's current copy."""
    log = raw_store.opened(spark, f"{out_root}/published", PUBLISHED_SCHEMA)
    return {r["model"]: r["path"] for r in log.groupBy("model").agg(F.max_by("path", "build").alias("path")).collect()}


def read_mart(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Read one published model; the dashboard reports take ``user_activity`` from here."""
    published = published_models(spark, out_root)
    if name not in published:
        raise FileNotFoundError(f"{name} is not published under {out_root}")
    return spark.read.parquet(published[name])


def register_views(spark: SparkSession, out_root: str) -> list[str]:
    """Offer every published model as a temporary view of its name."""
    published = published_models(spark, out_root)
    for name, path in published.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return sorted(published)


def blocked_models(failures: dict[str, int]) -> set[str]:
    """The models that read a failing model, directly or through others."""
    blocked: set[str] = set()
    for name, reads in READS.items():  # every model stands after those it reads
        if any(failures.get(r, 0) or r in blocked for r in reads):
            blocked.add(name)
    return blocked


def refresh_marts(
    spark: SparkSession, data_dir: str, out_root: str, as_of: dt.date, run_id: int | None = None
) -> DataFrame:
    """Load a fetch run (default: the latest) and publish the models built from the raw table.

    The raw table is kept under ``<out_root>/raw``.  Returns (model, row_count, failures, blocked),
    one row per model; ``failures`` adds up the model's failed checks.  Blocked models are built and
    checked like the others but not published.
    """
    pin_session(spark)
    out_root = out_root.rstrip("/")
    sources = tables.read_repo_sources(spark, data_dir)
    raw = refresh.refresh_and_write(
        tables.read_star_events(spark, data_dir), tables.read_star_pages(spark, data_dir), sources, f"{out_root}/raw", run_id)
    build = raw_store.new_version()
    build_dir = f"{out_root}/builds/{build}"
    built = build_marts(spark, tables.configured_only(raw, sources), build_dir, as_of)
    report = _store(quality.quality_report(declared_checks(built)), f"{build_dir}/quality")
    failures = {r["model"]: r["n"] for r in report.groupBy("model").agg(F.sum("failures").alias("n")).collect()}
    blocked = blocked_models(failures)
    folders = {name: f"{build_dir}/{name if name in MART_NAMES else 'event_fact'}" for name in READS}
    published = [(name, build, path) for name, path in folders.items() if name not in blocked]
    raw_store.opened(spark, f"{out_root}/published", PUBLISHED_SCHEMA)
    spark.createDataFrame(published, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_root}/published")
    return reduce(DataFrame.unionByName, [
        built[name].agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("model"), "row_count", F.lit(failures[name]).cast("bigint").alias("failures"),
            F.lit(name in blocked).alias("blocked"))
        for name in READS
    ])


def _quality_report_sql() -> str:
    from starmetrics.operators.popularity import STARS_OVER_TIME_SQL
    from starmetrics.operators.users import USER_ACTIVITY_SQL, USER_OVERLAP_DISTRIBUTION_SQL

    def nn(model: str, rel: str, cols: list[str]) -> list[str]:
        return [
            f"select '{model}' as model, '{c}' as column_name, 'not_null' as \"check\", "
            f"(select count(*) from {rel} where {c} is null)::bigint as failures"
            for c in cols
        ]

    def uq(model: str, rel: str, c: str) -> str:
        return (
            f"select '{model}', '{c}', 'unique', (select count(*) from (select {c} from {rel} "
            f"where {c} is not null group by {c} having count(*) > 1))::bigint"
        )

    star = ["user_login", "user_id", "repo", "starred_at"]
    parts = (
        nn("stage_events", "e", star) + nn("union_sources", "e", star) + nn("event_fact", "e", star)
        + nn("date_series", "ds", ["date_day", "date_month", "date_quarter", "date_half", "is_weekend", "is_weekday"])
        + [uq("date_series", "ds", "date_day")]
        + nn("stars_per_repo", "spr", ["repo", "total_stars"]) + [uq("stars_per_repo", "spr", "repo")]
        + nn("stars_over_time", "sot",
             ["repo", "starred_date", "stars_on_day", "cumulative_stars", "is_weekend", "is_weekday"])
        + nn("user_activity", "ua", ["user_login", "user_id", "repos_starred_count", "repos_starred",
                                     "first_starred_at", "last_starred_at"])
        + [uq("user_activity", "ua", "user_id")]
        + nn("user_overlap_distribution", "uod", ["repos_starred_count", "user_count"])
        + [uq("user_overlap_distribution", "uod", "repos_starred_count")]
    )
    return f"""
with e as (select * from star_events where repo in (select repo from repo_sources)),
ds as (
    select d as date_day, date_trunc('month', d) as date_month, date_trunc('quarter', d) as date_quarter,
           case when month(d) <= 6 then date_trunc('year', d)
                else date_trunc('year', d) + interval 6 month end as date_half, isodow(d) in (6, 7) as is_weekend, isodow(d) not in (6, 7) as is_weekday
    from (select cast(unnest(generate_series(date '2013-01-01', date '2027-01-01', interval 1 day)) as date) as d)
),
spr as (select repo, count(*) as total_stars from e group by repo),
sot as ({STARS_OVER_TIME_SQL}),
ua as ({USER_ACTIVITY_SQL}),
uod as ({USER_OVERLAP_DISTRIBUTION_SQL})
{chr(10).join(p if i == 0 else "union all " + p for i, p in enumerate(parts))}
"""


# DuckDB SQL stating the same result: the 38 declared checks over the models as of 2027-01-01.
QUALITY_REPORT_SQL = _quality_report_sql()
