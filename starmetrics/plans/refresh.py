"""Refreshing the raw per-source star tables from a landed fetch run.

A full refresh replaces a source's rows with its newest fetch only when that
fetch is usable: 'complete' (every planned page landed with valid items) or
'empty' (the listing has no stars).  Failed or unfinished fetches keep the
old rows, exactly as a failed extraction leaves the old raw table in place.

The raw table is kept by ``raw_store``: a refresh writes only the sources it
replaces, and a stopped one leaves the table as it was.

All joins here pair the large star rows with per-source or per-key sets
derived from one fetch run (bounded by the 400-page cap per source), so the
run side is small and adaptive execution broadcasts it when it fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.plans import raw_store
from starmetrics.schemas import STAR_SCHEMA
from starmetrics.sources import pages as P

# States whose fetch replaces a source's rows.
USABLE_STATES = (P.COMPLETE, P.EMPTY_RUN)


def _run(pages: DataFrame, run_id: int | Column | None) -> Column:
    if run_id is None:
        return P.latest_run(pages)
    return F.lit(run_id) if isinstance(run_id, int) else run_id


def refreshed_sources(
    pages: DataFrame, sources: DataFrame, run_id: int | Column | None = None, repo: str | None = None
) -> DataFrame:
    """(run_id, repo, state) of the sources whose fetch in the run is usable."""
    status = P.fetch_run_status(pages.where(F.col("run_id") == _run(pages, run_id)), sources)
    usable = status.where(F.col("state").isin(*USABLE_STATES))
    if repo is not None:
        usable = usable.where(F.col("repo") == F.lit(repo))
    return usable.select("run_id", "repo", "state")


def refresh_source_tables(
    events: DataFrame,
    pages: DataFrame,
    sources: DataFrame,
    run_id: int | Column | None = None,
    repo: str | None = None,
) -> DataFrame:
    """Raw star rows after a full refresh from the run (default: latest).

    ``repo`` limits the refresh to one configured source.  Every other repo
    value keeps all its rows, repeats included; running the same refresh
    twice gives the same rows.
    """
    run = _run(pages, run_id)
    replaced = refreshed_sources(pages, sources, run, repo).select("repo")
    kept = events.join(replaced, "repo", "left_anti")
    fresh = P.flatten_star_pages(pages, sources, run).join(replaced, "repo", "left_semi")
    return kept.select(*STAR_SCHEMA.names).unionByName(fresh.select(*STAR_SCHEMA.names))


def load_row_count_audit(
    refreshed_rows: DataFrame, pages: DataFrame, sources: DataFrame, run_id: int | Column | None = None
) -> DataFrame:
    """Per configured source: rows after the refresh and whether it was rewritten."""
    counts = refreshed_rows.groupBy("repo").agg(F.count("*").alias("_n"))
    replaced = refreshed_sources(pages, sources, run_id).select("repo", F.lit(True).alias("_r"))
    return (
        sources.select("repo", "raw_table")
        .join(counts, "repo", "left")
        .join(replaced, "repo", "left")
        .select(
            "repo",
            "raw_table",
            F.coalesce("_n", F.lit(0).cast("bigint")).alias("row_count"),
            F.coalesce("_r", F.lit(False)).alias("refreshed"),
        )
    )


def _replaced_and_fresh(
    pages: DataFrame, sources: DataFrame, run_id: int | Column | None
) -> tuple[DataFrame, DataFrame]:
    """The run's usable sources and their fetched rows, built once per job.

    Resolving the run once lets every branch of a report share the same
    subplans, which adaptive execution then computes once.
    """
    run = _run(pages, run_id)
    replaced = refreshed_sources(pages, sources, run)
    fresh = P.flatten_star_pages(pages, sources, run).join(replaced.select("repo"), "repo", "left_semi")
    return replaced, fresh


def _diff(events: DataFrame, replaced: DataFrame, fresh: DataFrame) -> DataFrame:
    keys = replaced.select("repo")
    old = events.join(keys, "repo", "left_semi").select("repo", "user_id").distinct().withColumn("_old", F.lit(True))
    new = fresh.select("repo", "user_id").distinct().withColumn("_new", F.lit(True))
    both = old.join(new, ["repo", "user_id"], "full_outer").where(F.col("_old").isNull() | F.col("_new").isNull())
    return both.join(replaced.select("repo", "run_id"), "repo").select(
        "run_id", "repo", "user_id",
        F.when(F.col("_old").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def snapshot_diff(
    events: DataFrame, pages: DataFrame, sources: DataFrame, run_id: int | Column | None = None
) -> DataFrame:
    """Users added to or removed from each refreshed source by the run."""
    return _diff(events, *_replaced_and_fresh(pages, sources, run_id))


def run_change_summary(
    events: DataFrame, pages: DataFrame, sources: DataFrame, run_id: int | Column | None = None
) -> DataFrame:
    """Per refreshed source: rows before and after, users added and removed."""
    replaced, fresh = _replaced_and_fresh(pages, sources, run_id)
    keys = replaced.select("repo")
    before = events.join(keys, "repo", "left_semi").groupBy("repo").agg(F.count("*").alias("rows_before"))
    after = fresh.groupBy("repo").agg(F.count("*").alias("rows_after"))
    changes = _diff(events, replaced, fresh).groupBy("repo").agg(
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "removed").alias("removed"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        replaced.select("run_id", "repo")
        .join(before, "repo", "left").join(after, "repo", "left").join(changes, "repo", "left")
        .select(
            "run_id", "repo",
            F.coalesce("rows_before", zero).alias("rows_before"),
            F.coalesce("rows_after", zero).alias("rows_after"),
            F.coalesce("added", zero).alias("added"),
            F.coalesce("removed", zero).alias("removed"),
        )
    )


def incremental_star_merge(
    events: DataFrame, pages: DataFrame, sources: DataFrame, run_id: int | Column | None = None
) -> DataFrame:
    """Upsert the run's complete fetches into the raw rows by (user_id, repo).

    Each fetched key keeps exactly one row, its latest extraction; stars the
    fetch no longer lists are not deleted.  Merging the same run again
    changes nothing.
    """
    return merge_rows(events, P.flatten_star_pages(pages, sources, run_id))


def merge_rows(events: DataFrame, fetched: DataFrame) -> DataFrame:
    """``events`` with every fetched (user_id, repo) reduced to its latest fetched row."""
    latest = (
        fetched.groupBy("user_id", "repo")
        # Latest extraction wins; ties (one user listed twice in a response)
        # go to the later star, then to the greater login, profile and avatar,
        # so the choice is deterministic.  NULLs order lowest.
        .agg(
            F.max_by(
                F.struct(*STAR_SCHEMA.names),
                F.struct("extracted_at", "starred_at", "user_login", "html_url", "avatar_url"),
            ).alias("_row")
        )
        .select("_row.*")
    )
    kept = events.join(latest.select("user_id", "repo"), ["user_id", "repo"], "left_anti")
    return kept.select(*STAR_SCHEMA.names).unionByName(latest.select(*STAR_SCHEMA.names))


def refresh_and_write(
    landed: DataFrame, pages: DataFrame, sources: DataFrame, store: str,
    run_id: int | Column | None = None, repo: str | None = None,
) -> DataFrame:
    """Full refresh of the raw table kept in ``store``; returns its rows afterwards."""
    run = _run(pages, run_id)
    replaced = refreshed_sources(pages, sources, run, repo)
    raw_store.replace_sources(P.flatten_star_pages(pages, sources, run), replaced, sources, store)
    return raw_store.raw_rows(landed, store)


def merge_and_write(
    landed: DataFrame, pages: DataFrame, sources: DataFrame, store: str, run_id: int | Column | None = None
) -> DataFrame:
    """Incremental merge into the raw table kept in ``store``; returns its rows afterwards.

    The fetched rows are written first, so bodies are parsed once, and only the rows of fetched
    sources are compared with them; the rest of the raw table isn't shuffled.
    """
    spark, path = landed.sparkSession, f"{store}/fetched/{raw_store.new_version()}"
    P.flatten_star_pages(pages, sources, run_id).write.parquet(path)
    fetched = spark.read.schema(STAR_SCHEMA).parquet(path)
    touched = fetched.select("repo").distinct()
    before = raw_store.raw_rows(landed, store).join(touched, "repo", "left_semi")
    raw_store.replace_sources(merge_rows(before, fetched), touched, sources, store)
    return raw_store.raw_rows(landed, store)


# DuckDB SQL stating the same result for the refresh plans, on the page queries' SQL.
def _on_pages(select: str) -> str:
    return f"""with {P._PAGES_BASE},
rf as (select repo from st where run_id = (select run_id from latest) and state in ('complete', 'empty')),
refreshed as (
    select * from star_events where repo not in (select repo from rf)
    union all
    select * from flat where repo in (select repo from rf)
),
old as (select distinct repo, user_id from star_events where repo in (select repo from rf)),
new as (select distinct repo, user_id from flat where repo in (select repo from rf)),
diff as (
    select (select run_id from latest) as run_id, coalesce(o.repo, n.repo) as repo,
           coalesce(o.user_id, n.user_id) as user_id,
           case when o.user_id is null then 'added' else 'removed' end as change
    from old o full outer join new n on o.repo = n.repo and o.user_id = n.user_id
    where o.user_id is null or n.user_id is null
)
{select}"""


REFRESH_SOURCE_TABLES_SQL = _on_pages("select * from refreshed")

LOAD_ROW_COUNT_AUDIT_SQL = _on_pages("""
select s.repo, s.raw_table,
       (select count(*) from refreshed r where r.repo = s.repo)::bigint as row_count,
       s.repo in (select repo from rf) as refreshed
from repo_sources s
""")

SNAPSHOT_DIFF_SQL = _on_pages("select run_id, repo, user_id, change from diff")

RUN_CHANGE_SUMMARY_SQL = _on_pages("""
select (select run_id from latest) as run_id, rf.repo,
       (select count(*) from star_events e where e.repo = rf.repo)::bigint as rows_before,
       (select count(*) from flat f where f.repo = rf.repo)::bigint as rows_after,
       (select count(*) from diff d where d.repo = rf.repo and d.change = 'added')::bigint as added,
       (select count(*) from diff d where d.repo = rf.repo and d.change = 'removed')::bigint as removed
from rf
""")

INCREMENTAL_STAR_MERGE_SQL = _on_pages("""
, f as (
    select * from flat
    qualify row_number() over (
        partition by user_id, repo
        order by extracted_at desc, starred_at desc nulls last, user_login desc nulls last,
                 html_url desc nulls last, avatar_url desc nulls last) = 1
)
select * from star_events e where not exists (select 1 from f where f.user_id = e.user_id and f.repo = e.repo)
union all
select * from f
""").replace("\n, f as", ", f as")
