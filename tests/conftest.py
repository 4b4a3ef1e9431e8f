"""Shared fixtures: one local Spark session and small star-event builders.

The stored test tables live under the folder named by TEST_DATA_DIR (holding
sf0.001, sf0.01 and sf0.1); there is no default.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starmetrics.schemas import PAGE_SCHEMA, SOURCE_SCHEMA, STAR_SCHEMA
from starmetrics.session import local_session

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    """'2024-01-01 12:00:00' as a UTC instant."""
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="starmetrics-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def star_rows(spark, rows):
    """Star events from (login, id, repo, starred_at text) tuples."""
    full = [
        (login, uid, repo, ts(when), f"https://avatars.test/u/{uid}", f"https://profiles.test/{login}",
         ts("2024-01-08 06:00:00"))
        for login, uid, repo, when in rows
    ]
    return spark.createDataFrame(full, STAR_SCHEMA)


def source_rows(spark, repos):
    return spark.createDataFrame([(r, "raw_" + r.replace("/", "_"), None) for r in repos], SOURCE_SCHEMA)


def page_rows(spark, rows):
    """Landed pages from (request_id, run_id, repo, page, status, link, body, fetched_at text) tuples."""
    return spark.createDataFrame([(*r[:7], ts(r[7])) for r in rows], PAGE_SCHEMA)


# Golden events: five sources o/a..o/e, calendar 2024-01-01 to 2024-01-08.
GOLDEN = [
    ("ada", 1, "o/a", "2024-01-01 00:00:00"),
    ("ada", 1, "o/b", "2024-01-02 12:00:00"),
    ("ada", 1, "o/c", "2024-01-04 00:00:00"),
    ("ada", 1, "o/d", "2024-01-06 00:00:00"),
    ("ada", 1, "o/e", "2024-01-07 00:00:00"),
    ("bo", 2, "o/a", "2024-01-01 23:30:00"),
    ("bo", 2, "o/b", "2024-01-01 23:30:00"),
    ("cy", 3, "o/a", "2024-01-03 08:00:00"),
    ("di", 4, "o/a", "2024-01-03 12:00:00"),
    ("di", 4, "o/c", "2024-01-04 12:00:00"),
    ("ed", 5, "o/b", "2022-01-05 00:00:00"),
    ("ed", 5, "o/c", "2024-01-05 00:00:00"),
]
GOLDEN_REPOS = ["o/a", "o/b", "o/c", "o/d", "o/e"]
GOLDEN_START = dt.date(2024, 1, 1)
GOLDEN_AS_OF = dt.date(2024, 1, 8)
