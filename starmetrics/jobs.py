"""Runnable jobs: each reads the stored tables under ``data_dir`` and returns
the DataFrame of one model or report.

``data_dir`` holds ``star_events``, ``star_pages`` and ``repo_sources`` as
Parquet.  Only rows of configured sources (exact repo match) feed the marts.
The calendar runs from 2013-01-01 to ``as_of``; the default reporting date is
the landed snapshot's date, 2027-01-01 (pass ``date.today()`` for a live
dashboard).  Every job pins the session to UTC first, since days and labels
are UTC.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions import dates as D
from starmetrics.operators import (approx, audience, calendar, habits, listing_delay, overlap, popularity, quality, reach, reports,
                                   source_health, staging, users)
from starmetrics.plans import dashboard, history, marts, refresh, updates
from starmetrics.session import checkpoint_root, pin_session, scratch_path
from starmetrics.sources import fields, listing, pages, replay, star_listing, tables
from starmetrics.streaming import pages as streaming_pages
from starmetrics.streaming import stars as streaming_stars

# Reporting date of the landed snapshot.
SNAPSHOT_DATE = dt.date(2027, 1, 1)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_session(spark)
    return tables.configured_events(spark, data_dir)


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_activity(_events(spark, data_dir))


def mart_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable location of a stored mart built from ``data_dir``.

    Marts live under the shared checkpoint root, one folder per input, so a
    rebuild from the same input replaces the earlier copy.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/marts/{tag}/{name}"


# Staging, union and the stored fact.

def stage_events(spark: SparkSession, data_dir: str, checks: Observation | None = None) -> DataFrame:
    """Staged star rows of all configured sources.

    The first action on them also counts the NULLs in the columns declared
    not-null; ``checks.get`` then holds the counts by column.
    """
    staged = staging.stage_events(_events(spark, data_dir))
    return staging.not_null_counts(staged, checks or Observation(), staging.NOT_NULL)


def union_sources(spark: SparkSession, data_dir: str, checks: Observation | None = None) -> DataFrame:
    """All configured sources' staged rows as one bag, with the not-null counts of ``stage_events``.

    The stored raw rows are one table per configured source; the union is
    the bag of the per-source stagings.
    """
    union = staging.union_sources([staging.stage_events(_events(spark, data_dir))])
    return staging.not_null_counts(union, checks or Observation(), staging.NOT_NULL)


def event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the combined star rows as the event fact and read it back.

    The staging not-null checks run on the stored copy; a failure is
    reported by ``quality_report``, and ``refresh_marts`` holds back what reads the fact.
    """
    return staging.event_fact(staging.stage_events(_events(spark, data_dir)), mart_path(spark, data_dir, "event_fact"))


# Calendar and popularity.

def date_series(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The calendar from 2013-01-01 to ``as_of``, by default the UTC date on which star rows were last extracted."""
    pin_session(spark)
    if as_of is None:
        as_of = tables.read_star_events(spark, data_dir).agg(D.utc_date(F.max("extracted_at"))).scalar()
    return calendar.date_series(spark, as_of)


def stars_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total star rows per configured source."""
    return popularity.stars_per_repo(_events(spark, data_dir))


def repo_daily_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rows per source and UTC day, days with stars only."""
    return popularity.repo_daily_stars(_events(spark, data_dir))


def repo_first_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date of each source's earliest star."""
    return popularity.repo_first_star(_events(spark, data_dir))


def stars_over_time(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Zero-filled daily stars and running total per source."""
    return popularity.stars_over_time(_events(spark, data_dir), as_of)


def stars_over_time_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "UTC", as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """The daily series with days in the reporting time zone ``zone``."""
    return popularity.stars_over_time_in_zone(_events(spark, data_dir), as_of, zone=zone)


def stars_per_period(
    spark: SparkSession, data_dir: str, period: str = "month", as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Stars per source per month, quarter or half-year, with running total."""
    return popularity.stars_per_period(_events(spark, data_dir), as_of, period=period)


def stars_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars per source by day of the week."""
    return popularity.stars_by_day_of_week(_events(spark, data_dir))


def weekday_weekend_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend versus weekday stars per source."""
    return popularity.weekday_weekend_stars(_events(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Per source, star rows outside the daily series."""
    return popularity.calendar_coverage(_events(spark, data_dir), as_of)


# Users.

def user_star_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each star row with the same user's previous star time."""
    return users.user_star_gaps(_events(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per login and user id activity."""
    return _activity(spark, data_dir)


def user_activity_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id activity with the current login."""
    return users.user_activity_by_id(_events(spark, data_dir))


def user_repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct configured sources per user id."""
    return users.user_repo_counts(_events(spark, data_dir))


def user_overlap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per number of distinct sources starred."""
    return users.user_overlap_distribution(_events(spark, data_dir))


def current_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current login of each user id."""
    return users.current_logins(_events(spark, data_dir))


def renamed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids seen under more than one login."""
    return users.renamed_users(_events(spark, data_dir))


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, repo) pairs with more than one star row."""
    return users.grain_violations(_events(spark, data_dir))


# Dashboard reports.

def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest extraction time of the fact, with its label."""
    return reports.data_freshness(_events(spark, data_dir))


def user_kpis(spark: SparkSession, data_dir: str, n_repos: int = 5) -> DataFrame:
    """Headline user counts."""
    return reports.user_kpis(_activity(spark, data_dir), n_repos)


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of mean gaps of multi-source users below two years."""
    return reports.gap_histogram(_activity(spark, data_dir))


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median gap and binge count of multi-source users."""
    return reports.gap_summary(_activity(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, k: int = reports.TOP_USERS) -> DataFrame:
    """Leaderboard of the users with the most sources."""
    return reports.top_users(_activity(spark, data_dir), k)


def multi_repo_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted logins for the drill-down picker."""
    return reports.multi_repo_users(_activity(spark, data_dir))


def user_timeline(spark: SparkSession, data_dir: str, login: str | None = None) -> DataFrame:
    """One login's stars in time order; by default the picker's first login."""
    events = _events(spark, data_dir)
    chosen = login if login is not None else reports.first_picker_login(users.user_activity(events))
    return reports.user_timeline(events, chosen)


def user_summary(spark: SparkSession, data_dir: str, login: str | None = None) -> DataFrame:
    """One login's headline numbers; by default the picker's first login."""
    events = _events(spark, data_dir)
    chosen = login if login is not None else reports.first_picker_login(users.user_activity(events))
    # Activity spans all logins of a user id, so the ids that bore this login are found first.
    ids = events.where(F.col("user_login") == F.lit(chosen)).select(F.col("user_id").alias("id")).distinct()
    theirs = events.join(ids, F.col("user_id").eqNullSafe(F.col("id")), "left_semi")
    return reports.user_summary(users.user_activity(theirs), chosen)


def publish_dashboard(
    spark: SparkSession, data_dir: str, n_repos: int = 5, as_of: dt.date = SNAPSHOT_DATE, out_root: str | None = None
) -> DataFrame:
    """Store all that the dashboard shows and return its headline texts.

    ``dashboard.Dashboard(spark, out_root)`` then opens it without reading the stars.
    """
    events = _events(spark, data_dir)
    root = out_root or mart_path(spark, data_dir, "dashboard")
    return dashboard.publish_dashboard(events, root, as_of, n_repos).table("headlines")


# Quality and source health.

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared not-null star columns."""
    return quality.check_not_null(_events(spark, data_dir), quality.STAR_NOT_NULL)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids repeated in the user-activity model."""
    return quality.duplicate_values(_activity(spark, data_dir).select("user_id"), "user_id")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured source: rows, latest extraction and staleness."""
    pin_session(spark)
    return source_health.source_freshness(
        tables.read_star_events(spark, data_dir), tables.read_repo_sources(spark, data_dir)
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured sources without rows and loaded sources not configured."""
    pin_session(spark)
    return source_health.source_coverage(
        tables.read_star_events(spark, data_dir), tables.read_repo_sources(spark, data_dir)
    )


def quality_report(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Every declared check over the models built from the tables, one row per check.

    All checks of a model are made in one pass, so each model is built once.
    """
    events = _events(spark, data_dir)
    fact = staging.union_sources([staging.stage_events(events)])
    return quality.quality_report(marts.declared_checks(marts.model_frames(spark, events, fact, as_of)))


# Landed listing pages.

def _pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pin_session(spark)
    return tables.read_star_pages(spark, data_dir), tables.read_repo_sources(spark, data_dir)


def landed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every landed 200 array response."""
    p, _ = _pages(spark, data_dir)
    return pages.landed_items(p)


def fetch_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of each configured source in each landed fetch run."""
    return pages.fetch_run_status(*_pages(spark, data_dir))


def page_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to fetch per source and run, with truncation flags."""
    return pages.page_fetch_plan(*_pages(spark, data_dir))


def fetch_star_pages(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Fetch a landed run (default: the greatest) again from its recorded responses; the accepted pages.

    The responses land in slices, as those of the listing service do.
    """
    landed, sources = _pages(spark, data_dir)
    chosen = run_id if run_id is not None else landed.agg(F.max("run_id")).first()[0] or 0
    recorded = replay.recorded_answers(landed.where(F.col("run_id") == chosen))
    return listing.accepted_pages(listing.fetch_run(
        spark, sources, chosen, replay.RecordedRows(), scratch_path(spark, "fetched"), details=recorded, max_attempts=None))


def read_star_listing(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The accepted pages of ``fetch_star_pages``, read through the listing's data source."""
    landed, sources = _pages(spark, data_dir)
    chosen = run_id if run_id is not None else landed.agg(F.max("run_id")).first()[0] or 0
    recorded = replay.record(landed.where(F.col("run_id") == chosen))
    return listing.accepted_pages(star_listing.read_run(spark, sources, chosen, replay.RecordedListing, recorded=recorded))


def flatten_star_pages(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Star rows the run (default: latest) yields for its complete sources."""
    return pages.flatten_star_pages(*_pages(spark, data_dir), run_id)


def quarantine_bad_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed items and bodies that cannot become star rows."""
    return pages.quarantine_bad_items(*_pages(spark, data_dir))


def fetch_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose landed responses include an error status."""
    return pages.fetch_error_report(*_pages(spark, data_dir))


def resume_interrupted_fetch(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Pages still to fetch for the run's incomplete sources."""
    return pages.resume_interrupted_fetch(*_pages(spark, data_dir), run_id)


def page_shift_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users served twice within one fetch of a source."""
    return pages.page_shift_duplicates(*_pages(spark, data_dir))


# Refreshing the raw source tables from a fetch run.

def _refresh_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pin_session(spark)
    return (
        tables.read_star_events(spark, data_dir),
        tables.read_star_pages(spark, data_dir),
        tables.read_repo_sources(spark, data_dir),
    )


def refresh_source_tables(
    spark: SparkSession, data_dir: str, run_id: int | None = None, repo: str | None = None, store: str | None = None
) -> DataFrame:
    """Full refresh of the raw star table from a run, written as per-source replacements.

    ``repo`` refreshes one configured source only; the default refreshes all.  ``store`` is the
    folder of the raw table that later refreshes, merges and marts go on from; by default a new
    one starts from the landed rows.
    """
    events, landed, sources = _refresh_inputs(spark, data_dir)
    return refresh.refresh_and_write(events, landed, sources, store or scratch_path(spark, "raw"), run_id, repo)


def refresh_one_source(
    spark: SparkSession, data_dir: str, repo: str, run_id: int | None = None, store: str | None = None
) -> DataFrame:
    """Single-source entry point of the full refresh."""
    return refresh_source_tables(spark, data_dir, run_id, repo, store)


def refresh_marts(
    spark: SparkSession, data_dir: str, run_id: int | None = None, as_of: dt.date = SNAPSHOT_DATE, out_root: str | None = None
) -> DataFrame:
    """The daily refresh: load a run, build and check every model, publish those not blocked.

    ``out_root`` keeps the raw table and the published models; by default both start anew.
    """
    return marts.refresh_marts(spark, data_dir, out_root or scratch_path(spark, "marts"), as_of, run_id)


def update_marts(
    spark: SparkSession, data_dir: str, run_id: int | None = None, as_of: dt.date = SNAPSHOT_DATE, store: str | None = None
) -> DataFrame:
    """Load a run and rewrite only what it changed in the published models; what changed.

    ``store`` keeps the raw table and the models; by default both start from the landed rows.
    """
    return updates.update_models(*_refresh_inputs(spark, data_dir), store or scratch_path(spark, "models"), as_of, run_id)


def load_row_count_audit(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Rows per configured source after the refresh, and whether it was rewritten."""
    events, landed, sources = _refresh_inputs(spark, data_dir)
    rows = refresh.refresh_source_tables(events, landed, sources, run_id)
    return refresh.load_row_count_audit(rows, landed, sources, run_id)


def snapshot_diff(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Users added and removed per refreshed source."""
    return refresh.snapshot_diff(*_refresh_inputs(spark, data_dir), run_id)


def run_change_summary(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Per refreshed source: rows before and after, added and removed."""
    return refresh.run_change_summary(*_refresh_inputs(spark, data_dir), run_id)


def incremental_star_merge(
    spark: SparkSession, data_dir: str, run_id: int | None = None, store: str | None = None
) -> DataFrame:
    """Upsert a run's complete fetches into the raw table kept in ``store`` (see ``refresh_source_tables``)."""
    events, landed, sources = _refresh_inputs(spark, data_dir)
    return refresh.merge_and_write(events, landed, sources, store or scratch_path(spark, "raw"), run_id)


# Audience overlap and approximate aggregates.

def repo_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared users and Jaccard index of source pairs."""
    return overlap.repo_pair_overlap(_events(spark, data_dir))


def approx_repo_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based Jaccard index of source pairs with notable overlap."""
    return overlap.approx_repo_pair_overlap(_events(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per source, exact row counts alongside."""
    return approx.approx_distinct_users(_events(spark, data_dir))


def approx_gap_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median gap of multi-source users with exact counts."""
    return approx.approx_gap_median(_activity(spark, data_dir))


# Streaming versions: each job streams the stored table in as its files arrive
# and returns the final result after the stream.  State and checkpoint lie under
# the shared checkpoint root, in one folder per input and job, so a job that was
# stopped goes on where it stopped, and a repeated call reads new files only.

def _arriving(data_dir: str, table: str) -> str:
    """Path of a table's files for a stream, whether the table is one file or a folder of part files.

    A stream takes a single file only from a path with a wildcard, hence the last letter in brackets.
    """
    return f"{data_dir}/{table}.parque[t]"


def _star_stream(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    pin_session(spark)
    stream = streaming_stars.star_event_stream(
        spark, _arriving(data_dir, "star_events"), tables.read_repo_sources(spark, data_dir)
    )
    return stream, mart_path(spark, data_dir, job)


def stream_stars_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running star totals per source over a stream of star rows."""
    stream, root = _star_stream(spark, data_dir, "stream_stars_per_repo")
    return streaming_stars.stream_stars_per_repo(stream, f"{root}/log", f"{root}/checkpoint")


def stream_daily_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars per source and UTC day over a stream of star rows."""
    stream, root = _star_stream(spark, data_dir, "stream_daily_stars")
    return streaming_stars.stream_daily_stars(stream, f"{root}/log", f"{root}/checkpoint")


def stream_stars_over_time(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """The gap-filled daily series maintained over a stream of star rows."""
    stream, root = _star_stream(spark, data_dir, "stream_stars_over_time")
    return streaming_stars.stream_stars_over_time(stream, f"{root}/log", f"{root}/checkpoint", as_of)


def stream_user_overlap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per number of sources, maintained over a stream of star rows."""
    stream, root = _star_stream(spark, data_dir, "stream_user_overlap_distribution")
    return streaming_stars.stream_user_overlap_distribution(stream, f"{root}/log", f"{root}/checkpoint")


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-login user activity maintained over a stream of star rows."""
    stream, root = _star_stream(spark, data_dir, "stream_user_activity")
    return streaming_stars.stream_user_activity(stream, f"{root}/log", f"{root}/checkpoint")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rows of each source once its run is complete, from a stream of landed pages."""
    pin_session(spark)
    stream = streaming_pages.page_stream(spark, _arriving(data_dir, "star_pages"))
    return streaming_pages.stream_page_ingest(
        stream, tables.read_repo_sources(spark, data_dir), mart_path(spark, data_dir, "stream_page_ingest")
    )


# Further source views.

def source_star_velocity(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Stars per source in the last 7 and 30 days before ``as_of``, and in total."""
    return popularity.source_star_velocity(_events(spark, data_dir), as_of)


def source_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, users whose first star went to it."""
    return users.source_acquisition(_events(spark, data_dir))


def source_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared users of source pairs relative to independent audiences."""
    return overlap.source_pair_lift(_events(spark, data_dir))


# Growth and history of audiences.

def star_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by source and month of first star, and how many later starred another source."""
    return audience.star_cohorts(_events(spark, data_dir))


def star_spikes(spark: SparkSession, data_dir: str, factor: float = audience.SPIKE_FACTOR) -> DataFrame:
    """Days on which a source gained unusually many users."""
    return audience.star_spikes(_events(spark, data_dir), factor)


def recommend_sources(spark: SparkSession, data_dir: str, k: int = audience.RECOMMENDED) -> DataFrame:
    """For each user, sources not starred yet whose audiences are near those of the starred ones."""
    return audience.recommend_sources(_events(spark, data_dir), k)


def star_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every star's history across fetch runs; ``store`` keeps it for later runs to extend."""
    return history.star_history(*_pages(spark, data_dir), store or scratch_path(spark, "star-history"))


def audience_reach(spark: SparkSession, data_dir: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Exact distinct users per source and over all sources, for every month, quarter, half-year and year.

    The reach table is stored first; ``reach.users_between`` counts the users of any other span from it.
    """
    table, path = reach.reach_table(_events(spark, data_dir), as_of), mart_path(spark, data_dir, "reach")
    table.write.mode("overwrite").parquet(path)
    return reach.audience_reach(spark.read.schema(table.schema).parquet(path))


def binge_sessions(spark: SparkSession, data_dir: str, max_gap: dt.timedelta = habits.MAX_GAP) -> DataFrame:
    """Bursts in which a user starred several sources in quick succession."""
    return habits.binge_sessions(_events(spark, data_dir), max_gap)


def source_gap_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, the exact median time since its users' previous star."""
    return habits.source_gap_medians(_events(spark, data_dir))


def star_listing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every star, the first fetch run after it that listed it, and how long that took."""
    landed, sources = _pages(spark, data_dir)
    return listing_delay.star_listing_delay(_events(spark, data_dir), pages.star_rows(tables.configured_only(landed, sources)))


def listing_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the listing's items in each fetch run, and what changed since the run before."""
    return fields.listing_field_changes(_pages(spark, data_dir)[0])
