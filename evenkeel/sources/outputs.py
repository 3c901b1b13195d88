"""Publish a job's output tables and read them back losslessly."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.runtime import run_concurrently
from evenkeel.sources.versions import Version, VersionStore

# Escape quotes by doubling them, and preserve surrounding whitespace and microsecond precision.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

# Holds the name of the current run, for use by external tools.
POINTER_FILE = "CURRENT"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new folder as CSV with a header."""
    rows.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. A mismatched header or malformed row fails instead of producing nulls."""
    # Unquoted empty fields are null for any nullValue. A sentinel that never occurs preserves quoted empty strings.
    strict_options = {
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**CSV_DIALECT, **strict_options).csv(path)


_WRITERS = {"csv": write_csv, "parquet": lambda rows, path: rows.write.parquet(path)}
_READERS = {
    "csv": read_csv,
    "parquet": lambda spark, path, schema: spark.read.schema(schema).parquet(path),
}


class Output:
    """A job's versioned output folder, with tables stored as CSV with a header or as Parquet.

    A rerun replaces all tables of the previous run atomically: readers see the latest completed
    run, never a mix of runs or a partial write.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "csv"):
        self.spark = spark
        self._format = file_format
        self._versions = VersionStore(spark, folder)

    def publish(self, **tables: DataFrame | Callable[[str], None]) -> None:
        """Write the tables concurrently, creating the folder and replacing the previous output.

        For a table with a custom layout, pass a function that writes it to a given path.
        """
        write = _WRITERS[self._format]
        writers = {
            name: table if callable(table) else partial(write, table)
            for name, table in tables.items()
        }
        with self._versions.writing(self._format) as run:
            run_concurrently(
                self.spark,
                [
                    partial(writer, f"{run.path}/{name}")
                    for name, writer in writers.items()
                ],
            )
        self._versions.storage.write_text(
            f"{self._versions.folder}/{POINTER_FILE}", f"{run.name}\n"
        )

    def current(self) -> Version | None:
        """Return the latest completed run, or None if there is none."""
        return self._versions.newest()

    def holds(self, name: str) -> bool:
        """Return whether the latest completed run, if any, contains the table."""
        current = self.current()
        return current is not None and self._versions.storage.exists(
            f"{current.path}/{name}"
        )

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table from the latest completed run."""
        current = self._required_run()
        return _READERS[current.tag](self.spark, f"{current.path}/{name}", schema)

    def read_untyped(self, name: str) -> DataFrame:
        """Read a table from the latest completed run without an explicit schema. CSV columns are read as strings."""
        current = self._required_run()
        return self.spark.read.load(
            f"{current.path}/{name}", current.tag, **CSV_DIALECT, multiLine=True
        )

    def publish_and_reload(self, **tables: DataFrame) -> DataFrame:
        """Publish the tables and return the first one, reloaded from storage."""
        self.publish(**tables)
        name, df = next(iter(tables.items()))
        return self.read(name, df.schema)

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded and abandoned runs, which a retention job may delete."""
        current = self.current()
        return [
            version.path
            for version in self._versions.started()
            if current and version < current
        ]

    def _required_run(self) -> Version:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"No finished run in {self._versions.folder}.")
        return current
