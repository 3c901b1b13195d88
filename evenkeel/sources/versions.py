"""Numbered versions of an output, which become visible only once committed.

Each write goes to a new subdirectory, and its commit marker is written last. An interrupted job therefore
leaves the previous version readable, and no data is ever overwritten or deleted. Concurrent writers to
the same directory are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from evenkeel.sources.storage import Storage

COMMIT_MARKER = "_FINISHED"
# Written to a version when the next one starts. While it is absent, a cached listing ending at that version is valid.
_SUCCESSOR_MARKER = "_FOLLOWED"

_TAG = r"[\w.-]+"
_VERSION_NAME = re.compile(rf"v(\d+)-({_TAG})")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    tag: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionStore:
    """Manages the versions in one directory, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder).rstrip("/")
        self.storage = Storage(spark, self.folder)
        self._listed: list[Version] = []

    def newest(self, tag: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by tag."""
        candidates = (
            version
            for version in reversed(self.started())
            if tag in (None, version.tag)
        )
        return next(filter(self._is_finished, candidates), None)

    def finished(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(filter(self._is_finished, self.started()))

    def started(self) -> list[Version]:
        """Return all versions, committed or not, oldest first. The listing is cached until another writer changes it."""
        last_path = self._listed[-1].path if self._listed else None
        if (
            last_path is None
            or self.storage.exists(f"{last_path}/{_SUCCESSOR_MARKER}")
            or not self.storage.exists(last_path)
        ):
            matches = filter(
                None, map(_VERSION_NAME.fullmatch, self.storage.names(self.folder))
            )
            self._listed = sorted(
                Version(int(match[1]), match[2], f"{self.folder}/{match[0]}")
                for match in matches
            )
        return self._listed

    @contextmanager
    def writing(self, tag: str) -> Iterator[Version]:
        """Yield a new version and commit it if the block succeeds."""
        if not re.fullmatch(_TAG, tag):
            raise ValueError(
                f"{tag!r} may hold only letters, digits, dots, hyphens and underscores."
            )
        existing_versions = self.started()
        if existing_versions:
            self.storage.write_text(f"{existing_versions[-1].path}/{_SUCCESSOR_MARKER}")
        number = existing_versions[-1].number + 1 if existing_versions else 1
        version = Version(number, tag, f"{self.folder}/v{number:06d}-{tag}")
        self.storage.make_folder(version.path)
        self._listed = [*existing_versions, version]
        yield version
        self.storage.write_text(f"{version.path}/{COMMIT_MARKER}")

    def _is_finished(self, version: Version) -> bool:
        return self.storage.exists(f"{version.path}/{COMMIT_MARKER}")
