"""Fetching the paged star listing as Spark jobs.

A fetch run has two distributed passes: page 1 of every configured source,
whose ``Link`` header gives the plan, and then the planned pages from 2 on.
Requests are a DataFrame of (run_id, repo, page, token_var); executors fetch
them with ``mapInPandas`` and return one landed row per HTTP response, in the
landed-page schema, including rate-limited responses that were retried.

Each pass lands in slices of bounded size, so a stop costs at most the slice
under way: calling ``fetch_run`` again with the same folder requests only the
pages that it holds no answer for.

Only the name of a token's environment variable travels in the plan; the
token itself is read on the executor.  A token's requests run in a few tasks
only, since they share its rate limit.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmetrics.functions.links import PAGE_SIZE
from starmetrics.plans.raw_store import opened
from starmetrics.schemas import PAGE_SCHEMA
from starmetrics.session import scratch_path
from starmetrics.sources import pages as P

# Statuses that mean "rate limited, wait and retry".
RATE_LIMITED = (403, 429)
# Environment variable holding the token used when a source names none.
DEFAULT_TOKEN_VAR = "STAR_TOKEN"
# Pages that land together: some minutes of requests, which is what a stop may cost.
SLICE_SIZE = 300


@dataclass(frozen=True)
class Response:
    status: int
    link_header: str | None
    body: str
    retry_after_s: float = 60.0
    #: The service's own id of the response, if it has one.
    response_id: int | None = None


class HttpTransport:
    """GET pages of the star listing over HTTP.

    ``path`` is the listing path of one repository, with ``{repo}`` for its name, and
    ``accept`` the media type under which the API includes each star's time.
    """

    def __init__(self, base_url: str, path: str, accept: str, timeout_s: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.path = path
        self.accept = accept
        self.timeout_s = timeout_s

    def get(self, request, token: str | None, attempt: int) -> Response | None:
        """Answer one row of the request table; None means that no answer came."""
        url = f"{self.base_url}{self.path.format(repo=request.repo)}?per_page={PAGE_SIZE}&page={request.page}"
        headers = {"Accept": self.accept}
        if token:
            headers["Authorization"] = f"Bearer {token}"
        call = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(call, timeout=self.timeout_s) as resp:
                return Response(resp.status, resp.headers.get("Link"), resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            reset = err.headers.get("X-RateLimit-Reset") if err.headers else None
            wait = max(0.0, float(reset) - time.time()) + 5.0 if reset else 60.0
            return Response(err.code, err.headers.get("Link") if err.headers else None,
                            err.read().decode("utf-8", "replace"), wait)
        except (urllib.error.URLError, TimeoutError):
            return None


def request_id(run_id: int, repo: str, page: int, attempt: int) -> int:
    """A stable 63-bit id for one landed response, so a retried task lands the same ids."""
    return xxhash.xxh64_intdigest(f"{run_id}\x1f{repo}\x1f{page}\x1f{attempt}") >> 1


def token_of(token_var: str | None) -> str | None:
    """The token of a source: its own if it names one and that is set, else the default one."""
    return (os.environ.get(token_var) if token_var else None) or os.environ.get(DEFAULT_TOKEN_VAR)


def answers(request, transport, max_attempts: int | None, max_wait_s: float, sleep: Callable[[float], None]) -> Iterator[tuple]:
    """One landed row for every answer to ``request``, the last of which says no longer to wait."""
    token = token_of(request.token_var)
    attempts = itertools.count(request.attempt)
    for attempt in attempts if max_attempts is None else itertools.islice(attempts, max_attempts):
        resp = transport.get(request, token, attempt)
        if resp is None:
            return
        number = resp.response_id
        if number is None:
            number = request_id(request.run_id, request.repo, request.page, attempt)
        yield (number, request.run_id, request.repo, request.page, resp.status, resp.link_header, resp.body,
               pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
        if resp.status not in RATE_LIMITED:
            return
        sleep(min(resp.retry_after_s, max_wait_s))


def fetch_pages(
    requests: DataFrame,
    transport,
    max_attempts: int | None = 3,
    max_wait_s: float = 3600.0,
    sleep: Callable[[float], None] = time.sleep,
    fetch_tasks: int = 16,
    per_token: int = 4,
) -> DataFrame:
    """Landed responses for requests (run_id, repo, page, token_var, attempt).

    ``attempt`` is the number of responses that the page has already.  A rate-limited page is
    requested up to ``max_attempts`` times in all here; None waits until it is answered.  At most
    ``per_token`` tasks use one token at the same time.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            landed = [row for request in batch.itertuples(index=False)
                      for row in answers(request, transport, max_attempts, max_wait_s, sleep)]
            if landed:
                yield pd.DataFrame(landed, columns=PAGE_SCHEMA.names)

    lane = F.pmod(F.xxhash64("repo", "page"), F.lit(per_token))
    return requests.repartition(fetch_tasks, "token_var", lane).mapInPandas(fetch, PAGE_SCHEMA)


def _fetch_missing(pages: DataFrame, landed_path: str, slice_size: int, transport, **fetch_opts) -> None:
    """Land the answers of those ``pages`` that have none yet, one slice after the other."""
    spark = pages.sparkSession
    landed = opened(spark, landed_path, PAGE_SCHEMA).groupBy("run_id", "repo", "page").agg(
        F.count("*").cast("int").alias("attempt"), F.bool_or(~F.col("status").isin(*RATE_LIMITED)).alias("answered"))
    todo = pages.join(landed, ["run_id", "repo", "page"], "left").where(~F.coalesce("answered", F.lit(False)))
    todo = todo.drop("answered").withColumn("attempt", F.coalesce("attempt", F.lit(0)))
    slices = math.ceil(todo.count() / slice_size)
    requests = scratch_path(spark, "requests")
    number = F.pmod(F.xxhash64("repo", "page", F.lit("slice")), F.lit(max(slices, 1))).cast("int")
    schema = T.StructType([*todo.schema.fields, T.StructField("slice", T.IntegerType())])
    todo.withColumn("slice", number).write.partitionBy("slice").parquet(requests)
    for number in range(slices):
        chosen = spark.read.schema(schema).parquet(requests).where(F.col("slice") == number).drop("slice")
        fetch_pages(chosen, transport, **fetch_opts).write.mode("append").parquet(landed_path)


def fetch_run(
    spark: SparkSession, sources: DataFrame, run_id: int, transport, landed_path: str,
    details: DataFrame | None = None, slice_size: int = SLICE_SIZE, **fetch_opts,
) -> DataFrame:
    """Fetch one run of every configured source, land it in ``landed_path`` and return all that lies there.

    The folder may hold the landed part of a stopped run, which then goes on.  ``details`` adds
    columns by (repo, page) that the transport reads from its request rows.
    """
    tokens = sources.where(F.col("repo").isNotNull()).groupBy("repo").agg(F.min("token_var").alias("token_var"))
    run = tokens.select(F.lit(run_id).cast("bigint").alias("run_id"), "repo", "token_var")

    def land(pages: DataFrame) -> DataFrame:
        if details is not None:
            pages = pages.join(details, ["repo", "page"], "left")
        _fetch_missing(pages, landed_path, slice_size, transport, **fetch_opts)
        return opened(spark, landed_path, PAGE_SCHEMA)

    first = land(run.withColumn("page", F.lit(1)))
    plan = P.page_fetch_plan(first, sources).where((F.col("run_id") == run_id) & (F.col("planned_pages") >= 2))
    return land(run.join(plan.select("repo", "planned_pages"), "repo").select(
        "run_id", "repo", "token_var", F.explode(F.sequence(F.lit(2), F.col("planned_pages"))).alias("page")))


def accepted_pages(landed: DataFrame) -> DataFrame:
    """(repo, page, request_id, attempts, item_count) of one run's pages, up to each source's end.

    A page is accepted when its answer is a non-empty array under status 200; the first page that
    isn't ends its source.
    """
    limited = F.col("status").isin(*RATE_LIMITED)
    answer = F.struct("request_id", "status", F.json_array_length("body").alias("item_count"))
    pages = landed.groupBy("repo", "page").agg(
        F.count("*").cast("int").alias("attempts"),
        F.max_by(answer, F.struct(~limited, "fetched_at", "request_id")).alias("answer"),
    ).where("answer.status = 200 AND answer.item_count > 0")
    place = F.row_number().over(Window.partitionBy("repo").orderBy("page"))
    return pages.withColumn("place", place).where("place = page").select(
        "repo", "page", "answer.request_id", "attempts", "answer.item_count")


# DuckDB SQL for the pages accepted when the greatest landed run is fetched again.
FETCH_STAR_PAGES_SQL = r"""
with r as (
    select *, row_number() over (partition by repo, page order by fetched_at, request_id) as k
    from star_pages where run_id = (select max(run_id) from star_pages) and repo in (select repo from repo_sources)
),
f as (select repo, page, min(k) as k from r where status not in (403, 429) group by repo, page),
a as (
    select r.*, case when json_valid(body) then json_array_length(body) end as n
    from r join f using (repo, page, k) where status = 200
),
p as (
    select repo, least(400, coalesce(try_cast(regexp_extract(link_header, '[?&]page=(\d+)>; rel="last"', 1) as integer), 1)) as pages
    from a where page = 1 and n > 0
)
select a.repo, a.page, a.request_id, a.k::int as attempts, a.n::int as item_count
from a join p using (repo) where a.n > 0 and a.page <= p.pages
qualify row_number() over (partition by a.repo order by a.page) = a.page
"""
