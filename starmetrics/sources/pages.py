"""Landed star-listing pages: parsing, page plans, run status and flattening.

A fetch run lands one row per HTTP response of the paged listing (retries and
repeats included).  The jobs here turn those responses into star rows:

* response bodies are parsed with a fixed item schema (no inference);
* each page's outcome is its last landed response (greatest fetched_at, then
  request_id): items, an empty page, missing (rate-limited or not landed) or
  a failure;
* page 1's ``Link`` header gives the page plan, capped at the listing's
  400-page limit, and the first empty page ends the source early;
* a source's run is 'complete' only when every planned page up to its end
  has items and no item lacks a user, login or id.

Parsed responses (compact arrays, no JSON text) are shuffled once, by (run, source);
outcomes, plans, states and star rows are computed inside those partitions.
One source's run is bounded by the 400-page cap, so a hot source cannot
skew a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.functions.links import MAX_PAGES, last_page
from starmetrics.schemas import BODY_SCHEMA, ITEM_SCHEMA, STAR_SCHEMA
from starmetrics.sources.tables import configured_only

# Page outcomes.
ITEMS, EMPTY, MISSING, FAILURE = "items", "empty", "missing", "failure"
# Run states.
COMPLETE, EMPTY_RUN, INCOMPLETE, FAILED = "complete", "empty", "incomplete", "failed"

_RUN_KEY = ["run_id", "repo"]
_PAGE_KEY = ["run_id", "repo", "page"]


def parse_responses(pages: DataFrame) -> DataFrame:
    """One row per landed response with its parsed item array.

    ``items`` is NULL unless the status is 200 and the body is a JSON array.
    ``from_json`` gives up on a whole array when one element is no object, so
    such arrays are parsed element by element; those elements become NULL.  A
    lone JSON object is not an array even though ``from_json`` would wrap it,
    so the body is checked with ``json_array_length`` first.
    """
    body = F.col("body")
    is_array = F.json_array_length(body).isNotNull()
    one_by_one = F.transform(F.from_json(body, "array<string>"), lambda item: F.from_json(item, ITEM_SCHEMA))
    parsed = F.when((F.col("status") == 200) & is_array, F.coalesce(F.from_json(body, BODY_SCHEMA), one_by_one))
    return pages.select(
        "request_id", "run_id", "repo", "page", "status", "link_header", "fetched_at",
        parsed.alias("items"),
    )


def _bad_item(x: Column) -> Column:
    return x.isNull() | x["user"].isNull() | x["user"]["login"].isNull() | x["user"]["id"].isNull()


def response_summaries(parsed: DataFrame) -> DataFrame:
    """Each parsed response with its outcome, item counts and the page plan of its header."""
    items = F.col("items")
    status = F.col("status")
    outcome = (
        F.when(status == 200, F.when(items.isNull(), F.lit(FAILURE))
               .when(F.size(items) == 0, F.lit(EMPTY)).otherwise(F.lit(ITEMS)))
        .when(status == 422, F.lit(EMPTY))
        .when(status.isin(403, 429), F.lit(MISSING))
        .otherwise(F.lit(FAILURE))
    )
    return parsed.select(
        "request_id", "run_id", "repo", "page", "status", "fetched_at", "items",
        outcome.alias("outcome"),
        F.coalesce(F.size(items), F.lit(0)).alias("n_items"),
        F.coalesce(F.size(F.filter(items, _bad_item)), F.lit(0)).alias("n_bad"),
        last_page("link_header").alias("link_last_page"),
        (F.col("items").isNotNull() & (F.size(items) == 0)).alias("empty_array"),
    )


def _latest_first() -> list[Column]:
    return [F.col("fetched_at").desc(), F.col("request_id").desc()]


def judged_responses(pages: DataFrame) -> DataFrame:
    """The last response of each page with its items, outcome and run's plan.

    Bodies are parsed and summed up before the one shuffle, by (run, source); the windows
    over pages and runs and the grouping by run all reuse its partitioning.  Columns a job doesn't
    use, such as the items, are pruned before it.  One source's run holds at most the 400-page
    cap of responses (plus retries), so no partition can be skewed by a hot source.
    """
    summaries = response_summaries(parse_responses(pages)).repartition(*_RUN_KEY)
    return judged_pages(page_outcomes(summaries))


def page_outcomes(summaries: DataFrame) -> DataFrame:
    """The last landed response of each (run, source, page)."""
    w = Window.partitionBy(*_PAGE_KEY).orderBy(*_latest_first())
    return summaries.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def judged_pages(outcomes: DataFrame) -> DataFrame:
    """Page outcomes annotated with their run's plan and whether they are judged.

    last_page, planned_pages and end_page are NULL when page 1's outcome is
    not a 200 response; then only page 1 is judged.
    """
    run = Window.partitionBy(*_RUN_KEY)
    p1 = F.col("page") == 1
    p1_status = F.max(F.when(p1, F.col("status"))).over(run)
    p1_last = F.max(F.when(p1, F.col("link_last_page"))).over(run)
    first_empty = F.min(F.when(F.col("outcome") == EMPTY, F.col("page"))).over(run)
    annotated = outcomes.select(
        "*",
        F.when(p1_status == 200, p1_last).alias("last_page"),
        F.max(F.when(p1, F.col("outcome"))).over(run).alias("p1_outcome"),
        first_empty.alias("_first_empty"),
    )
    # least() skips NULLs, so the plan is guarded explicitly.
    planned = F.when(F.col("last_page").isNotNull(), F.least(F.col("last_page"), F.lit(MAX_PAGES)))
    end_page = F.when(
        F.col("_first_empty") <= planned, F.col("_first_empty")
    ).otherwise(planned)
    return (
        annotated.withColumn("planned_pages", planned.cast("int"))
        .withColumn("end_page", F.when(F.col("last_page").isNotNull(), end_page).cast("int"))
        .withColumn("judged", F.col("page").between(1, F.coalesce(F.col("end_page"), F.lit(1))))
        .drop("_first_empty")
    )


def _run_facts() -> dict[str, Column]:
    """What the state of a (run, source) rests on, as aggregates over its judged pages."""
    j = F.col("judged")
    failing = (F.col("outcome") == FAILURE) | (F.col("n_bad") > 0)
    return {
        "_failing": F.count_if(j & failing),
        "_ok": F.count_if(j & F.col("outcome").isin(ITEMS, EMPTY)),
    }


def _state() -> Column:
    return (
        F.when(F.col("_failing") > 0, F.lit(FAILED))
        .when(F.col("_ok") < F.coalesce(F.col("end_page"), F.lit(1)), F.lit(INCOMPLETE))
        .when(F.col("p1_outcome") == EMPTY, F.lit(EMPTY_RUN))
        .otherwise(F.lit(COMPLETE))
    )


def run_states(judged: DataFrame) -> DataFrame:
    """One row per (run, source): plan, state and accepted item count."""
    plan = ["last_page", "planned_pages", "end_page", "p1_outcome"]
    per_run = judged.groupBy(*_RUN_KEY).agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in plan),
        *(fact.alias(name) for name, fact in _run_facts().items()),
        F.sum(F.when(F.col("judged"), F.col("n_items")).otherwise(0)).alias("_items"),
    ).withColumn("state", _state())
    return per_run.select(
        "run_id", "repo",
        F.col("last_page").cast("int").alias("last_page"),
        "planned_pages", "end_page", "state",
        F.when(F.col("state") == COMPLETE, F.col("_items")).otherwise(F.lit(0)).cast("bigint").alias("accepted_items"),
    )


def _configured_pages(pages: DataFrame, sources: DataFrame) -> DataFrame:
    return configured_only(pages, sources)


def fetch_run_status(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """State of each configured source in each landed run."""
    return run_states(judged_responses(_configured_pages(pages, sources)))


def latest_run(pages: DataFrame) -> Column:
    """The greatest landed run id, as a scalar subquery."""
    return pages.agg(F.max("run_id")).scalar()


def _run_filter(pages: DataFrame, sources: DataFrame, run_id: int | Column | None) -> DataFrame:
    """Configured pages of one run; by default the greatest run landed at all."""
    chosen = latest_run(pages) if run_id is None else (F.lit(run_id) if isinstance(run_id, int) else run_id)
    return _configured_pages(pages, sources).where(F.col("run_id") == chosen)


def landed_items(pages: DataFrame) -> DataFrame:
    """Every item of every landed 200 array response, with its 1-based position."""
    parsed = parse_responses(pages).where(F.col("items").isNotNull())
    return _explode_items(parsed).select(
        "request_id", "run_id", "repo", "page", "item_index", "starred_at",
        "user_login", "user_id", "avatar_url", "html_url", "user_type",
    )


def _explode_items(parsed: DataFrame) -> DataFrame:
    exploded = parsed.select("*", F.posexplode("items").alias("_pos", "_item")).drop("items")
    item = F.col("_item")
    user = item["user"]
    return exploded.select(
        "*",
        (F.col("_pos") + 1).cast("int").alias("item_index"),
        item["starred_at"].try_cast("timestamp").alias("starred_at"),
        user["login"].alias("user_login"),
        user["id"].alias("user_id"),
        user["avatar_url"].alias("avatar_url"),
        user["html_url"].alias("html_url"),
        user["type"].alias("user_type"),
    ).drop("_pos", "_item")


def star_rows(run_pages: DataFrame, states: tuple[str, ...] = (COMPLETE,)) -> DataFrame:
    """Star rows with their run_id for every (run, source) of ``run_pages`` in ``states``.

    ``run_pages`` are landed responses of configured sources.  Items are
    exploded from the array responses and kept when their response is the
    last response of a judged page; an item listed on two pages gives two rows.
    """
    run = Window.partitionBy(*_RUN_KEY)
    facts = [fact.over(run).alias(name) for name, fact in _run_facts().items()]
    judged = judged_responses(run_pages).select("*", *facts).where(_state().isin(*states))
    kept = judged.where(F.col("judged") & F.col("items").isNotNull()).select(*_RUN_KEY, "fetched_at", "items")
    items = _explode_items(kept)
    return items.select(
        "run_id",
        *(F.col(c) for c in ["user_login", "user_id", "repo", "starred_at", "avatar_url", "html_url"]),
        F.col("fetched_at").alias("extracted_at"),
    )


def flatten_star_pages(pages: DataFrame, sources: DataFrame, run_id: int | Column | None = None) -> DataFrame:
    """Star rows a run (default: latest) yields for its complete sources, in the raw star schema."""
    return star_rows(_run_filter(pages, sources, run_id)).select(*STAR_SCHEMA.names)


def page_fetch_plan(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Pages to fetch per (run, source) from page 1's last 200 response.

    ``truncated`` flags sources listing more pages than the cap allows, so
    the loss is reported rather than silent.
    """
    p1 = _configured_pages(pages, sources).where((F.col("page") == 1) & (F.col("status") == 200))
    summaries = response_summaries(parse_responses(p1))
    w = Window.partitionBy(*_RUN_KEY).orderBy(*_latest_first())
    last = summaries.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    lp = F.col("link_last_page")
    return last.select(
        "run_id", "repo",
        lp.cast("int").alias("last_page"),
        F.when(F.col("empty_array"), F.lit(0)).otherwise(F.least(lp, F.lit(MAX_PAGES))).cast("int").alias("planned_pages"),
        (lp > MAX_PAGES).alias("truncated"),
    )


def _last_per_page(responses: DataFrame, *found: str) -> DataFrame:
    """The columns ``found`` of each page's last response; they are small, and all that is shuffled."""
    last = F.max_by(F.struct("status", *found), F.struct("fetched_at", "request_id"))
    return responses.groupBy(*_PAGE_KEY).agg(last.alias("_last")).select(*_PAGE_KEY, "_last.*").where("status = 200")


def quarantine_bad_items(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Items and bodies of last 200 responses that cannot become star rows."""
    def defect(item: Column, position: Column) -> Column:
        reason = (
            F.when(item.isNull() | item["user"].isNull(), F.lit("missing_user"))
            .when(item["user"]["login"].isNull(), F.lit("missing_login"))
            .when(item["user"]["id"].isNull(), F.lit("missing_id"))
        )
        return F.struct((position + 1).alias("item_index"), reason.alias("reason"))

    bad_body = F.array(F.struct(F.lit(0).alias("item_index"), F.lit("bad_body").alias("reason")))
    bad_items = F.filter(F.transform("items", defect), lambda found: found["reason"].isNotNull())
    parsed = parse_responses(_configured_pages(pages, sources))
    defects = parsed.withColumn("defects", F.when(F.col("items").isNull(), bad_body).otherwise(bad_items))
    return _last_per_page(defects, "defects").select(*_PAGE_KEY, F.inline("defects"))


def fetch_error_report(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Pages whose landed responses include an error status."""
    configured = _configured_pages(pages, sources).select("request_id", *_PAGE_KEY, "status", "fetched_at")
    err = F.col("status") != 200
    per_page = configured.groupBy(*_PAGE_KEY).agg(
        F.count("*").alias("attempts"),
        F.count_if(err).alias("errors"),
        F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status"),
        F.min(F.when(err, F.col("fetched_at"))).alias("first_error_at"),
    )
    return per_page.where(F.col("errors") > 0).select(
        *_PAGE_KEY, "attempts", "errors", "last_status",
        (F.col("last_status") == 200).alias("recovered"), "first_error_at",
    )


def resume_interrupted_fetch(pages: DataFrame, sources: DataFrame, run_id: int | Column | None = None) -> DataFrame:
    """Pages still to fetch for the run's incomplete sources.

    Page 1 alone when page 1 has no 200 outcome; otherwise every page up to
    the run's end page whose outcome is missing or that never landed.
    """
    run_pages = _run_filter(pages, sources, run_id)
    judged = judged_responses(run_pages)
    incomplete = run_states(judged).where(F.col("state") == INCOMPLETE)
    wanted = incomplete.select(
        "run_id", "repo",
        F.explode(F.sequence(F.lit(1), F.coalesce(F.col("end_page"), F.lit(1)))).alias("page"),
    )
    landed_ok = judged.where(F.col("outcome").isin(ITEMS, EMPTY)).select(*_PAGE_KEY)
    return wanted.join(landed_ok, _PAGE_KEY, "left_anti")


def page_shift_duplicates(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Users served more than once within one fetch of a source."""
    successful = _configured_pages(pages, sources).where(F.col("status") == 200)
    served = parse_responses(successful).withColumn("users", F.col("items.user.id"))
    users = _last_per_page(served, "users").select(*_PAGE_KEY, F.explode("users").alias("user_id"))
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("run_id", "repo", "user_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("page").alias("pages"),
            F.min("page").alias("first_page"),
        )
        .where(F.col("occurrences") > 1)
    )


# DuckDB SQL stating the same result over views star_pages and repo_sources.
_ITEM_TYPE = (
    '[{"starred_at": "VARCHAR", "user": {"login": "VARCHAR", "id": "BIGINT", '
    '"avatar_url": "VARCHAR", "html_url": "VARCHAR", "type": "VARCHAR"}}]'
)


def _parsed_sql(source: str) -> str:
    return f"""
r2 as (
    select *, case when status = 200 and json_valid(body) and json_type(body) = 'ARRAY'
                   then from_json(body, '{_ITEM_TYPE}') end as items
    from {source}
)"""


_PAGES_BASE = (
    "p as (select * from star_pages where repo in (select repo from repo_sources)),"
    + _parsed_sql("p")
    + r""",
s as (
    select request_id, run_id, repo, page, status, fetched_at,
           case when status = 200 then case when items is null then 'failure'
                                            when len(items) = 0 then 'empty' else 'items' end
                when status = 422 then 'empty' when status in (403, 429) then 'missing'
                else 'failure' end as outcome,
           coalesce(len(items), 0) as n_items,
           coalesce(len(list_filter(items, lambda x: x is null or x.user is null or x.user.login is null
                                              or x.user.id is null)), 0) as n_bad,
           coalesce(try_cast(regexp_extract(link_header, '[?&]page=(\d+)>; rel="last"', 1) as integer), 1) as lp
    from r2
),
o as (
    select * from s
    qualify row_number() over (partition by run_id, repo, page order by fetched_at desc, request_id desc) = 1
),
plan as (
    select run_id, repo,
           max(case when page = 1 then status end) as p1_status,
           max(case when page = 1 then lp end) as p1_lp,
           max(case when page = 1 then outcome end) as p1_outcome,
           min(case when outcome = 'empty' then page end) as first_empty
    from o group by run_id, repo
),
plan2 as (
    select run_id, repo, p1_outcome,
           case when p1_status = 200 then p1_lp end as last_page,
           case when p1_status = 200 then least(p1_lp, 400) end as planned_pages,
           case when p1_status = 200 then
               case when first_empty <= least(p1_lp, 400) then first_empty else least(p1_lp, 400) end end as end_page
    from plan
),
agg as (
    select pl.run_id, pl.repo, pl.last_page, pl.planned_pages, pl.end_page, pl.p1_outcome,
           count(*) filter (where o.page between 1 and coalesce(pl.end_page, 1)
                                  and (o.outcome = 'failure' or o.n_bad > 0)) as failing,
           count(*) filter (where o.page between 1 and coalesce(pl.end_page, 1)
                                  and o.outcome in ('items', 'empty')) as ok,
           sum(case when o.page between 1 and coalesce(pl.end_page, 1) then o.n_items else 0 end) as items
    from plan2 pl join o on o.run_id = pl.run_id and o.repo = pl.repo
    group by pl.run_id, pl.repo, pl.last_page, pl.planned_pages, pl.end_page, pl.p1_outcome
),
st as (
    select run_id, repo, last_page::int as last_page, planned_pages::int as planned_pages, end_page::int as end_page,
           case when failing > 0 then 'failed' when ok < coalesce(end_page, 1) then 'incomplete'
                when p1_outcome = 'empty' then 'empty' else 'complete' end as state,
           items
    from agg
),
latest as (select max(run_id) as run_id from star_pages),
acc as (
    select o.request_id from o join st on o.run_id = st.run_id and o.repo = st.repo
    where st.state = 'complete' and o.page between 1 and coalesce(st.end_page, 1)
      and o.run_id = (select run_id from latest)
),
flat as (
    select it.user.login as user_login, it.user.id as user_id, repo,
           try_cast(it.starred_at as timestamptz) as starred_at,
           it.user.avatar_url as avatar_url, it.user.html_url as html_url, fetched_at as extracted_at
    from (select *, unnest(items) as it from r2 where request_id in (select request_id from acc))
)"""
)

FETCH_RUN_STATUS_SQL = f"""
with {_PAGES_BASE}
select run_id, repo, last_page, planned_pages, end_page, state,
       (case when state = 'complete' then items else 0 end)::bigint as accepted_items
from st
"""

FLATTEN_STAR_PAGES_SQL = f"""
with {_PAGES_BASE}
select * from flat
"""

LANDED_ITEMS_SQL = f"""
with {_parsed_sql("star_pages")}
select request_id, run_id, repo, page, idx::int as item_index,
       try_cast(it.starred_at as timestamptz) as starred_at,
       it.user.login as user_login, it.user.id as user_id, it.user.avatar_url as avatar_url,
       it.user.html_url as html_url, it.user.type as user_type
from (select *, unnest(items) as it, generate_subscripts(items, 1) as idx from r2 where items is not null)
"""

PAGE_FETCH_PLAN_SQL = f"""
with {_PAGES_BASE},
p1 as (
    select r2.*, coalesce(try_cast(regexp_extract(link_header, '[?&]page=(\\d+)>; rel="last"', 1) as integer), 1) as lp
    from r2 where page = 1 and status = 200
    qualify row_number() over (partition by run_id, repo order by fetched_at desc, request_id desc) = 1
)
select run_id, repo, lp::int as last_page,
       (case when items is not null and len(items) = 0 then 0 else least(lp, 400) end)::int as planned_pages,
       lp > 400 as truncated
from p1
"""

QUARANTINE_BAD_ITEMS_SQL = f"""
with {_PAGES_BASE},
last200 as (
    select * from r2
    qualify row_number() over (partition by run_id, repo, page order by fetched_at desc, request_id desc) = 1
),
l as (select * from last200 where status = 200),
bad as (
    select run_id, repo, page, idx::int as item_index,
           case when it is null or it.user is null then 'missing_user'
                when it.user.login is null then 'missing_login'
                when it.user.id is null then 'missing_id' end as reason
    from (select *, unnest(items) as it, generate_subscripts(items, 1) as idx from l where items is not null)
)
select run_id, repo, page, 0 as item_index, 'bad_body' as reason from l where items is null
union all
select * from bad where reason is not null
"""

FETCH_ERROR_REPORT_SQL = """
with p as (select * from star_pages where repo in (select repo from repo_sources))
select run_id, repo, page, count(*)::bigint as attempts,
       count(*) filter (where status <> 200)::bigint as errors,
       arg_max(status, (fetched_at, request_id)) as last_status,
       arg_max(status, (fetched_at, request_id)) = 200 as recovered,
       min(fetched_at) filter (where status <> 200) as first_error_at
from p group by run_id, repo, page
having count(*) filter (where status <> 200) > 0
"""

RESUME_INTERRUPTED_FETCH_SQL = f"""
with {_PAGES_BASE},
want as (
    select run_id, repo, unnest(generate_series(1, coalesce(end_page, 1))) as page
    from st where state = 'incomplete' and run_id = (select run_id from latest)
)
select w.run_id, w.repo, w.page::int as page from want w
where not exists (
    select 1 from o where o.run_id = w.run_id and o.repo = w.repo and o.page = w.page
                      and o.outcome in ('items', 'empty'))
"""

PAGE_SHIFT_DUPLICATES_SQL = f"""
with {_PAGES_BASE},
l as (
    select * from r2 where status = 200
    qualify row_number() over (partition by run_id, repo, page order by fetched_at desc, request_id desc) = 1
),
u as (
    select run_id, repo, page, it.user.id as user_id
    from (select *, unnest(items) as it from l where items is not null)
    where it is not null and it.user is not null and it.user.id is not null
)
select run_id, repo, user_id, count(*)::bigint as occurrences, count(distinct page)::bigint as pages,
       min(page)::int as first_page
from u group by run_id, repo, user_id having count(*) > 1
"""

STAR_ROWS_ALL_RUNS_SQL = f"""
with {_PAGES_BASE},
acc_all as (
    select o.request_id from o join st on o.run_id = st.run_id and o.repo = st.repo
    where st.state = 'complete' and o.page between 1 and coalesce(st.end_page, 1)
)
select run_id, it.user.login as user_login, it.user.id as user_id, repo,
       try_cast(it.starred_at as timestamptz) as starred_at,
       it.user.avatar_url as avatar_url, it.user.html_url as html_url, fetched_at as extracted_at
from (select *, unnest(items) as it from r2 where request_id in (select request_id from acc_all))
"""
