"""Atomic, versioned writes on a plain file system.

Every write goes to a new subfolder of its destination and becomes visible only once a numbered commit
file references it. An interrupted job therefore leaves the previous output intact, and no job has to
overwrite or delete anything. Concurrent writers to the same destination are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from studytide.sources import files

VERSION = "version"
COMMITS = "_commits"


class Version(NamedTuple):
    """A single write to ``folder``, with its commit metadata in ``facts``."""

    folder: str
    name: str
    facts: dict

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"


def iter_versions_desc(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions of ``folder``, newest first. Commit files are read lazily."""
    for commit_number in range(_count_commits(spark, folder), 0, -1):
        yield Version(
            folder, **files.read_json(spark, _commit_path(folder, commit_number))
        )


def get_latest_version(spark: SparkSession, folder: str) -> Version | None:
    return next(iter_versions_desc(spark, folder), None)


def get_current_path(spark: SparkSession, folder: str) -> str | None:
    """Return the latest committed version's path, ``folder`` itself if another tool wrote it, or ``None``."""
    if version := get_latest_version(spark, folder):
        return version.path
    return (
        folder
        if files.exists(spark, folder)
        and not files.exists(spark, f"{folder}/{COMMITS}")
        else None
    )


@contextmanager
def new_version(spark: SparkSession, folder: str, **facts: object) -> Iterator[Version]:
    """Yield a version with an unused path, and commit it with its metadata if the block succeeds."""
    commit_number = _count_commits(spark, folder) + 1
    version = Version(
        folder, f"{VERSION}={commit_number:08d}-{uuid.uuid4().hex[:8]}", facts
    )
    files.make_folder(spark, f"{folder}/{COMMITS}")
    yield version
    files.write_json(
        spark,
        _commit_path(folder, commit_number),
        {"name": version.name, "facts": version.facts},
    )


def _commit_path(folder: str, commit_number: int) -> str:
    return f"{folder}/{COMMITS}/{commit_number:08d}.json"


def _count_commits(spark: SparkSession, folder: str) -> int:
    """Count commits by binary search to avoid a directory listing. Relies on commit numbers having no gaps."""

    def is_missing(commit_number: int) -> bool:
        return not files.exists(spark, _commit_path(folder, commit_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 4
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 4, key=is_missing)
