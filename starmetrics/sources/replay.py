"""Recorded responses in place of the listing service, to fetch a landed run again without a network.

The k-th request for a page gets the k-th answer that was landed for it; later ones get none.
"""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.session import scratch_path
from starmetrics.sources.listing import Response
from starmetrics.sources.star_listing import StarListing


def _response(answer) -> Response:
    return Response(answer["status"], answer["link_header"], answer["body"], 0.0, answer["request_id"])


class RecordedRows:
    """Answers from the column ``recorded`` of the request rows (see ``recorded_answers``)."""

    def get(self, request, token: str | None, attempt: int) -> Response | None:
        recorded = request.recorded
        return None if recorded is None or attempt >= len(recorded) else _response(recorded[attempt])


def recorded_answers(pages: DataFrame) -> DataFrame:
    """(repo, page, recorded): the landed answers of each page of one run, in the order of their arrival."""
    answers = F.array_sort(F.collect_list(F.struct("fetched_at", "request_id", "status", "link_header", "body")))
    return pages.groupBy("repo", "page").agg(answers.alias("recorded"))


def _folder(repo: str) -> str:
    return hashlib.sha256(repo.encode()).hexdigest()


def record(pages: DataFrame) -> str:
    """Store the answers of one run with a folder per source, and return the path for ``RecordedListing``."""
    path = scratch_path(pages.sparkSession, "recorded")
    recorded_answers(pages).withColumn("source", F.sha2("repo", 256)).repartition("source").write.partitionBy("source").parquet(path)
    return path


class RecordedFolder:
    """Answers from the folders that ``record`` wrote; a task reads those of its source once."""

    def __init__(self, path: str) -> None:
        self.path, self.repo, self.pages = path, None, {}

    def get(self, request, token: str | None, attempt: int) -> Response | None:
        if request.repo != self.repo:
            self.repo, self.pages = request.repo, self._read(f"{self.path}/source={_folder(request.repo)}")
        recorded = self.pages.get(request.page, [])
        return _response(recorded[attempt]) if attempt < len(recorded) else None

    def _read(self, folder: str) -> dict[int, list]:
        system, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return {}
        table = pq.read_table(path, filesystem=system, columns=["page", "recorded"], partitioning=None)
        return {row["page"]: row["recorded"] for row in table.to_pylist()}


class RecordedListing(StarListing):
    """The star listing answered from the folder that the option ``recorded`` names."""

    @classmethod
    def name(cls) -> str:
        return "recorded_star_listing"

    def transport(self) -> RecordedFolder:
        return RecordedFolder(self.options["recorded"])
