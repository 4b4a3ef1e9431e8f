"""Declared data-quality checks and the report that decides what a refresh publishes.

All checks of one model run in a single pass (one count per column, grouped by
the unique column if there is one).  The report is a small
table with one row per check, the only thing a refresh collects.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Columns every star model declares not-null.
STAR_NOT_NULL = ["user_login", "user_id", "repo", "starred_at"]


class QualityError(RuntimeError):
    """Raised by ``assert_passed`` when a declared check fails."""


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per column: NULL count and whether the check passed."""
    columns = list(columns)
    counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
    rows = counts.unpivot([], columns, "column_name", "null_count")
    return rows.select("column_name", "null_count", (F.col("null_count") == 0).alias("passed"))


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


@dataclass
class ModelChecks:
    """The checks declared on one model."""

    df: DataFrame
    not_null: list[str] = field(default_factory=list)
    unique: str | None = None


def _check_rows(model: str, checks: ModelChecks) -> DataFrame:
    """All checks of one model in one pass: rows are counted by the unique column, then over its values."""
    counts = [F.count_if(F.col(c).isNull()).alias(f"not_null {c}") for c in checks.not_null]
    if checks.unique is None:
        found = checks.df.agg(*counts)
    else:
        per_value = checks.df.groupBy(F.col(checks.unique).alias("value")).agg(F.count("*").alias("rows"), *counts)
        repeated = F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1))
        found = per_value.agg(
            *(F.coalesce(F.sum(f"not_null {c}"), F.lit(0)).cast("bigint").alias(f"not_null {c}") for c in checks.not_null),
            repeated.alias(f"unique {checks.unique}"))
    name = F.split("name", " ")
    return found.unpivot([], found.columns, "name", "failures").select(
        F.lit(model).alias("model"), name[1].alias("column_name"), name[0].alias("check"), "failures")


def quality_report(models: Mapping[str, ModelChecks]) -> DataFrame:
    """One row per declared check: (model, column_name, check, failures).

    not_null failures are NULL rows; unique failures are distinct non-NULL
    values that occur more than once.
    """
    return reduce(DataFrame.unionByName, [_check_rows(name, checks) for name, checks in models.items()])


def assert_passed(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """Raise ``QualityError`` listing every failed check of a report.

    The report has one row per declared check, so collecting it is bounded.
    """
    failed = [
        (r["model"], r["column_name"], r["check"], r["failures"])
        for r in report.where(F.col("failures") > 0).collect()
    ]
    if failed:
        details = "; ".join(f"{m}.{c} {k}: {n}" for m, c, k, n in failed)
        raise QualityError(f"{len(failed)} check(s) failed: {details}")
    return []


# DuckDB SQL stating the same result for the not-null check of the staged star columns.
CHECK_NOT_NULL_SQL = """
with e as (select * from star_events where repo in (select repo from repo_sources))
select column_name, null_count, null_count = 0 as passed from (
    select 'user_login' as column_name, count(*) filter (where user_login is null)::bigint as null_count from e
    union all select 'user_id', count(*) filter (where user_id is null)::bigint from e
    union all select 'repo', count(*) filter (where repo is null)::bigint from e
    union all select 'starred_at', count(*) filter (where starred_at is null)::bigint from e
)
"""

# DuckDB SQL stating the same result: user ids repeated in the user-activity model.
CHECK_UNIQUE_SQL = """
with e as (select * from star_events where repo in (select repo from repo_sources)),
a as (select user_login, user_id from e group by user_login, user_id)
select user_id, count(*)::bigint as occurrences from a
where user_id is not null group by user_id having count(*) > 1
"""
