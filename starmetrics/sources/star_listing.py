"""The paged star listing as a data source: ``spark.read.format("star_listing")``.

Each row is one response of the service, as in the landed pages.  One partition fetches one source,
or one range of its pages::

    spark.dataSource.register(StarListing)
    pages = (spark.read.format("star_listing")
             .options(run_id=20240102, base_url="https://...", path="/repos/{repo}/...", accept="...")
             .option("requests", '[{"repo": "owner/name"}]').load())

``requests`` is a JSON array of objects with ``repo`` and, if needed, ``token_var``, ``first`` and
``last``: the name of the variable that holds the source's token, and its range of pages.  Without
``last`` the pages are those that page 1 announces, up to the listing's limit.  ``read_run`` makes
these requests for all configured sources and splits long listings.

Reading again fetches again.  Store what was read, or use ``listing.fetch_run``, which lands its
pages bit by bit and goes on after a stop.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starmetrics.functions.links import LAST_PAGE_PATTERN, MAX_PAGES
from starmetrics.schemas import PAGE_SCHEMA
from starmetrics.session import scratch_path
from starmetrics.sources import pages as P
from starmetrics.sources.listing import HttpTransport, answers

#: Pages of one source that ``read_run`` gives to one task.
PAGES_PER_TASK = 50


@dataclass
class PageRange(InputPartition):
    """The pages that one task fetches, one after the other; ``last`` is None for all that there are."""

    run_id: int
    repo: str
    token_var: str | None = None
    first: int = 1
    last: int | None = None


@dataclass
class Request:
    """One page to fetch, with the number of answers that it has already."""

    run_id: int
    repo: str
    token_var: str | None
    page: int
    attempt: int = 0


class StarListing(DataSource):
    """Reads the service that the options ``base_url``, ``path`` and ``accept`` name."""

    @classmethod
    def name(cls) -> str:
        return "star_listing"

    def schema(self):
        return PAGE_SCHEMA

    def transport(self):
        return HttpTransport(self.options["base_url"], self.options["path"], self.options["accept"])

    def reader(self, schema) -> ListingReader:
        attempts = self.options.get("max_attempts")
        run_id = int(self.options.get("run_id", 0))
        ranges = [PageRange(run_id, **wanted) for wanted in json.loads(self.options["requests"])]
        return ListingReader(ranges, self.transport(), int(attempts) if attempts else None, float(self.options.get("max_wait_s", 3600)))


class ListingReader(DataSourceReader):
    def __init__(self, ranges: list[PageRange], transport, max_attempts: int | None, max_wait_s: float) -> None:
        self.ranges, self.transport = ranges, transport
        self.max_attempts, self.max_wait_s = max_attempts, max_wait_s

    def partitions(self) -> list[PageRange]:
        return self.ranges

    def read(self, partition: PageRange) -> Iterator[tuple]:
        page, last = partition.first, partition.last
        while page <= (last or 1):
            request = Request(partition.run_id, partition.repo, partition.token_var, page)
            for row in answers(request, self.transport, self.max_attempts, self.max_wait_s, time.sleep):
                yield row
                status, link = row[4], row[5]
                if last is None and status == 200:
                    announced = re.search(LAST_PAGE_PATTERN, link or "")
                    last = min(int(announced[1]), MAX_PAGES) if announced else 1
            page += 1


def _requests(rows: DataFrame) -> str:
    """Page ranges as the option takes them; there are some for every configured source, however many stars it has."""
    return json.dumps([row.asDict() for row in rows.collect()])


def read_run(spark: SparkSession, sources: DataFrame, run_id: int, source: type[DataSource] = StarListing,
             pages_per_task: int = PAGES_PER_TASK, **options) -> DataFrame:
    """All responses of one run over the configured sources, fetched through the data source.

    Page 1 of every source is read first and stored; its header gives the ranges of the other pages.
    """
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).options(run_id=run_id, **options)
    tokens = sources.where(F.col("repo").isNotNull()).groupBy("repo").agg(F.min("token_var").alias("token_var"))
    path = scratch_path(spark, "first-pages")
    reader.option("requests", _requests(tokens.withColumn("last", F.lit(1)))).load().write.parquet(path)
    first = spark.read.schema(PAGE_SCHEMA).parquet(path)
    plan = P.page_fetch_plan(first, sources).where("planned_pages >= 2").join(tokens, "repo")
    starts = F.explode(F.sequence(F.lit(2), "planned_pages", F.lit(pages_per_task))).alias("first")
    ranges = plan.select("repo", "token_var", "planned_pages", starts).select(
        "repo", "token_var", "first", F.least(F.col("first") + pages_per_task - 1, F.col("planned_pages")).alias("last"))
    return first.unionByName(reader.option("requests", _requests(ranges)).load())
