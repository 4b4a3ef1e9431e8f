"""How long stars take to become known: the first fetch run that listed each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.functions import dates as D
from starmetrics.sources import pages as P


def star_listing_delay(events: DataFrame, listings: DataFrame) -> DataFrame:
    """For every star, the first listing at or after its time, and the days until then.

    ``listings`` are star rows with their ``run_id`` (``pages.star_rows``).  Stars and listings go
    through one aggregation by star: the earliest listing is a minimum, so nothing is joined or
    sorted, and a star listed by many runs costs one row per task.
    """
    star = ["repo", "user_id", "starred_at"]
    known = events.select(*star, F.lit(None).cast("timestamp").alias("listed_at"), F.lit(None).cast("bigint").alias("first_run"))
    listed = listings.select(*star, F.col("extracted_at").alias("listed_at"), F.col("run_id").alias("first_run"))
    after = F.when(F.col("listed_at") >= F.col("starred_at"), F.struct("listed_at", "first_run"))
    first = known.unionByName(listed).where(F.col("starred_at").isNotNull()).groupBy(*star).agg(F.min(after).alias("first"))
    return first.select(*star, "first.first_run", "first.listed_at").withColumn(
        "delay_days", D.micros_to_days(D.elapsed_micros("listed_at", "starred_at")))


# DuckDB SQL stating the same result, on the page queries' SQL.
STAR_LISTING_DELAY_SQL = f"""
with l as ({P.STAR_ROWS_ALL_RUNS_SQL}),
s as (
    select repo, user_id, starred_at from l where starred_at is not null
    union
    select repo, user_id, starred_at from star_events where repo in (select repo from repo_sources) and starred_at is not null
),
f as (
    select * from l where extracted_at >= starred_at
    qualify row_number() over (partition by repo, user_id, starred_at order by extracted_at, run_id) = 1
)
select s.repo, s.user_id, s.starred_at, f.run_id as first_run, f.extracted_at as listed_at,
       (epoch_us(f.extracted_at) - epoch_us(s.starred_at))::double / 86400000000.0::double as delay_days
from s left join f on f.repo = s.repo and f.user_id = s.user_id and f.starred_at = s.starred_at
"""
