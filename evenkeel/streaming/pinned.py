"""Pin a live table to the settings used by its first load.

An incremental load recomputes only the affected rows. Changing the settings would silently mix rows computed under
two different configurations in one table.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from evenkeel.errors import SettingsError
from evenkeel.sources.versions import VersionStore


class PinnedSettings:
    """Settings that the data in ``folder`` depends on. Construction fails if they differ from the pinned values."""

    def __init__(self, spark: SparkSession, folder: str, **settings):
        self._folder = folder
        self._versions = VersionStore(spark, f"{folder}/settings")
        self._values = {
            name: json.dumps(value, default=asdict) for name, value in settings.items()
        }
        self._unpinned()

    def pin(self) -> None:
        """Persist any settings that are not yet pinned. Call this before a load writes any data."""
        for name in self._unpinned():
            with self._versions.writing(name) as version:
                self._versions.storage.write_text(
                    f"{version.path}/value.json", self._values[name]
                )

    def _unpinned(self) -> list[str]:
        latest_versions = {name: self._versions.newest(name) for name in self._values}
        for record in filter(None, latest_versions.values()):
            pinned = self._versions.storage.read_text(f"{record.path}/value.json")
            requested = self._values[record.tag]
            if json.loads(pinned) != json.loads(requested):
                raise SettingsError(
                    f"The table in {self._folder} was built with {record.tag} = {pinned}, not {requested}. "
                    "Other settings need a folder of their own."
                )
        return [name for name, record in latest_versions.items() if record is None]
