"""Published models kept up to date by rewriting only what a fetch run changed.

A model is stored in versions.  The first holds all of it; a later one holds the rows of those
entities (sources, users) that an update worked out anew, and lists them, since an entity may have no
rows left.  A reader takes each entity's rows from the last version that lists it on.  One log entry
makes a version of all models count at once, so readers never see models of two states.

An update first compares the run with the raw table.  Sources without a difference keep their series,
and users without one keep their activity; the stars of all others are read once, and only theirs are
shuffled.  The raw table follows last: an update that stops earlier finds the same differences again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.functions import dates as D
from starmetrics.operators import popularity, users
from starmetrics.plans import raw_store, refresh
from starmetrics.session import scratch_path
from starmetrics.sources import pages as P
from starmetrics.sources import tables

#: The models and the column whose values are worked out anew one by one.  An update takes users out of
#: the distribution by the counts published for them, so that repeating it moves nobody twice.
KEYS = {"stars_per_repo": "repo", "stars_over_time": "repo", "user_activity": "user_id", "user_repo_counts": "user_id",
        "user_overlap_distribution": "repos_starred_count"}
REPORTED = ("stars_per_repo", "stars_over_time", "user_activity", "user_overlap_distribution")
LOG = T.StructType().add("version", "string").add("whole", "boolean").add("as_of", "date")
REPORT = T.StructType().add("model", "string").add("entity", "string").add("change", "string")
#: Means that differ by less, relative to their size, count as equal.
TOLERANCE = 1e-9


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _last_versions(spark: SparkSession, root: str) -> tuple[list[str], dt.date | None]:
    """The versions since the last one that held everything, and the date that the series run to."""
    log = raw_store.opened(spark, f"{root}/log", LOG)
    base = log.agg(F.max(F.when(F.col("whole"), F.col("version"))).alias("base")).first()["base"]
    entries = log.where(F.col("version") >= F.lit(base)).orderBy("version").collect()
    return [e["version"] for e in entries], entries[-1]["as_of"] if entries else None


def read_model(spark: SparkSession, root: str, model: str) -> DataFrame:
    """The current rows of a published model."""
    versions, _ = _last_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"{model} is not published under {root}")
    key = KEYS[model]

    def parts(kind: str, since: int) -> list[DataFrame]:
        return [spark.read.parquet(f"{root}/{model}/{kind}/{v}").withColumn("_version", F.lit(v)) for v in versions[since:]]

    rows = reduce(DataFrame.unionByName, parts("rows", 0))
    if len(versions) > 1:
        renewed = reduce(DataFrame.unionByName, parts("renewed", 1)).groupBy(F.col(key).alias("_key")).agg(F.max("_version").alias("_since"))
        rows = rows.join(renewed, F.col(key).eqNullSafe(F.col("_key")), "left").where(
            F.col("_since").isNull() | (F.col("_version") >= F.col("_since"))).drop("_key", "_since")
    return rows.drop("_version")


def _written(spark: SparkSession, root: str, version: str, rows: dict[str, DataFrame], renewed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store new rows of each model, and the entities whose earlier rows they replace; they count once ``_log`` names the version."""
    for model, new in rows.items():
        new.write.parquet(f"{root}/{model}/rows/{version}")
        if renewed:
            renewed[model].write.parquet(f"{root}/{model}/renewed/{version}")
    return {model: spark.read.schema(new.schema).parquet(f"{root}/{model}/rows/{version}") for model, new in rows.items()}


def _log(spark: SparkSession, root: str, version: str, whole: bool, as_of: dt.date) -> None:
    spark.createDataFrame([(version, whole, as_of)], LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def publish_models(events: DataFrame, root: str, as_of: dt.date) -> None:
    """Store all models anew from the star rows of the configured sources."""
    spark, version = events.sparkSession, raw_store.new_version()
    _written(spark, root, version, {
        "stars_per_repo": popularity.stars_per_repo(events),
        "stars_over_time": popularity.stars_over_time(events, as_of).repartition("repo"),
        "user_activity": users.user_activity(events),
        "user_repo_counts": users.user_repo_counts(events),
        "user_overlap_distribution": users.user_overlap_distribution(events),
    }, {})
    _log(spark, root, version, True, as_of)


def changed_stars(before: DataFrame, after: DataFrame) -> DataFrame:
    """(repo, user_id) of the stars that the two tables don't hold equally often."""
    star = ["user_login", "user_id", "repo", "starred_at"]
    both = before.select(*star, F.lit(1).alias("n")).unionByName(after.select(*star, F.lit(-1).alias("n")))
    return both.groupBy(*star).agg(F.sum("n").alias("n")).where("n <> 0").select("repo", "user_id").distinct()


def _only(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    other = keys.select(F.col(key).alias("_key"))
    return rows.join(other, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def _extended(series: DataFrame, old: dt.date, new: dt.date) -> DataFrame:
    """The days after ``old`` up to ``new`` of series without stars on them."""
    last = series.where(F.col("starred_date") == F.lit(old))
    days = last.select("repo", "cumulative_stars", F.explode(F.sequence(F.date_add(F.lit(old), 1), F.lit(new))).alias("starred_date"))
    weekend = D.is_weekend("starred_date")
    return days.select("repo", "starred_date", D.day_name("starred_date").alias("day_name"), weekend.alias("is_weekend"),
                       (~weekend).alias("is_weekday"), F.lit(0).cast("bigint").alias("stars_on_day"), "cumulative_stars")


def _differences(model: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(model, entity, change) for the entities whose rows differ."""
    mean = "avg_days_between_stars"
    entity = F.concat(F.col("user_id").cast("string"), F.lit(":"), "user_login") if model == "user_activity" else F.col(KEYS[model]).cast("string")

    def summary(rows: DataFrame, name: str) -> DataFrame:
        content = F.xxhash64(*sorted(set(rows.columns) - {mean}))
        facts = F.struct(F.count("*").alias("n"), F.bit_xor(content).alias("content"), F.sum(F.shiftright(content, 32)).alias("sum"))
        average = F.max(mean) if mean in rows.columns else F.max(F.lit(None).cast("double"))
        return rows.groupBy(entity.alias("entity")).agg(facts.alias(name), average.alias(f"{name}_mean"))

    both = summary(before, "old").join(summary(after, "new"), "entity", "full_outer")
    old, new = F.col("old_mean"), F.col("new_mean")
    close = old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    return both.where(~(F.col("old").eqNullSafe(F.col("new")) & close)).select(
        F.lit(model).alias("model"), "entity",
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"))


def update_models(
    landed: DataFrame, pages: DataFrame, sources: DataFrame, root: str, as_of: dt.date, run_id: int | None = None
) -> DataFrame:
    """Load a fetch run (default: the latest) and bring the models under ``root`` up to date.

    The raw table lies under ``<root>/raw``.  Models not published yet, or published with a later
    ``as_of``, are first built from it.  Returns (model, entity, change), a row for every source,
    user login or number of sources whose rows changed; an entity is 'added', 'removed' or 'changed'.
    Series that only go on to a later ``as_of``, without new stars, aren't listed.  A second update with the same run changes nothing.
    """
    spark, root = landed.sparkSession, root.rstrip("/")
    raw = tables.configured_only(raw_store.raw_rows(landed, f"{root}/raw"), sources)
    versions, published = _last_versions(spark, root)
    if not versions or published > as_of:
        publish_models(raw, root, as_of)
        published = as_of
    run = run_id if run_id is not None else pages.agg(F.max("run_id")).first()[0]
    replaced = _stored(refresh.refreshed_sources(pages, sources, run or 0), "replaced")
    fresh = _stored(P.flatten_star_pages(pages, sources, run or 0), "fetched")
    changed = _stored(changed_stars(_only(raw, replaced, "repo"), fresh), "changed-stars")
    touched = changed.select("user_id").distinct()
    if published == as_of and changed.isEmpty():
        raw_store.replace_sources(fresh, replaced, sources, f"{root}/raw")
        return spark.createDataFrame([], REPORT)

    # Series change with their source's stars, and where stars lie on days that the calendar only now reaches.
    day = D.utc_date("starred_at")
    reached = raw.where((day > F.lit(published)) & (day <= F.lit(as_of))).select("repo")
    renewed = _stored(changed.select("repo").unionByName(reached).distinct(), "renewed-sources")
    unread = renewed.join(replaced.select("repo"), "repo", "left_anti")
    stars = _only(fresh, renewed, "repo").unionByName(_only(raw, unread, "repo"))
    series = popularity.stars_over_time(stars, as_of)
    old_series = read_model(spark, root, "stars_over_time")
    still = old_series.join(renewed, "repo", "left_anti")
    if published < as_of:
        series = series.unionByName(_extended(still, published, as_of))

    theirs = _only(raw.join(replaced.select("repo"), "repo", "left_anti"), touched, "user_id").unionByName(_only(fresh, touched, "user_id"))
    theirs = _stored(theirs, "touched-stars")
    counts = users.user_repo_counts(theirs)
    counted = _only(read_model(spark, root, "user_repo_counts"), touched, "user_id")
    moves = counted.withColumn("n", F.lit(-1)).unionByName(counts.withColumn("n", F.lit(1)))
    moves = _stored(moves.groupBy("repos_starred_count").agg(F.sum("n").alias("n")).where("n <> 0"), "moved-users")
    spread = _only(read_model(spark, root, "user_overlap_distribution"), moves, "repos_starred_count").unionByName(
        moves.withColumnRenamed("n", "user_count")).groupBy("repos_starred_count").agg(F.sum("user_count").alias("user_count"))

    keys = {"stars_per_repo": renewed, "stars_over_time": renewed, "user_activity": touched, "user_repo_counts": touched,
            "user_overlap_distribution": moves.select("repos_starred_count")}
    before = {name: _only(read_model(spark, root, name), keys[name], KEYS[name]) for name in REPORTED}
    version = raw_store.new_version()
    rows = _written(spark, root, version, {
        "stars_per_repo": popularity.stars_per_repo(stars), "stars_over_time": series, "user_activity": users.user_activity(theirs),
        "user_repo_counts": counts, "user_overlap_distribution": spread.where("user_count > 0")}, keys)
    report = _stored(reduce(DataFrame.unionByName, [
        _differences(name, before[name], _only(rows[name], keys[name], KEYS[name])) for name in REPORTED]), "changes")
    _log(spark, root, version, False, as_of)
    raw_store.replace_sources(fresh, replaced, sources, f"{root}/raw")
    return report


def _update_marts_sql() -> str:
    models = {"stars_per_repo": ("repo", popularity.STARS_PER_REPO_SQL), "stars_over_time": ("repo", popularity.STARS_OVER_TIME_SQL),
              "user_activity": ("user_id || ':' || user_login", users.USER_ACTIVITY_SQL),
              "user_overlap_distribution": ("repos_starred_count::varchar", users.USER_OVERLAP_DISTRIBUTION_SQL)}
    parts = []
    for model, (entity, sql) in models.items():
        old, new = (f"(select {entity} as entity, * from ({state}))" for state in (sql, sql.replace("star_events", "refreshed")))
        parts.append(f"""
select '{model}' as model, entity,
       case when entity not in (select entity from {old}) then 'added' when entity not in (select entity from {new}) then 'removed' else 'changed' end as change
from (select distinct entity from ((select * from {old} except all select * from {new}) union all (select * from {new} except all select * from {old})))""")
    return refresh._on_pages("\nunion all".join(parts))


# DuckDB SQL stating the same result: all models built before and after the refresh, and compared.
UPDATE_MARTS_SQL = _update_marts_sql()
