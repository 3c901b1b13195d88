"""A keyed, partitioned Parquet table that supports batch upserts and deletes."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.operators.rows import get_latest_records, create_local_df
from evenkeel.runtime import get_max_broadcast_rows
from evenkeel.sources.versions import VersionStore

# Compact a partition's small files once this many loads have written to it, which bounds the files opened per read.
LOADS_PER_SNAPSHOT = 32
# Compaction skips older files as long as each is at least this many times the size of all newer files combined.
SIZE_RATIO = 4

# Initial bucket count of a bucketed table. Buckets are split once their average size exceeds BUCKET_BYTES.
KEY_BUCKETS = 16
BUCKET_BYTES = 32 << 20
# Maximum number of lookup values pushed down to Parquet, which then skips non-matching pages of the sorted files.
PUSHED_VALUES = 1_000
# Below this average partition size in bytes, there are too few pages for predicate pushdown to pay off.
PAGED_BYTES = 1 << 20

_LOAD, _SNAPSHOT = "load-", "snapshot"
# Manifest stored with each version. Maps each partition to the versions that hold its live files.
_PARTITIONS_FILE = "partitions.json"
# Statistics stored with each version: the bucket count and the approximate table size in bytes.
_SIZES_FILE = "sizes.json"


def month_of(column: str) -> Column:
    """Return the month of a date or timestamp column as a yyyyMM integer, such as 202403."""
    date_col = F.col(column).cast("date")
    return F.year(date_col) * 100 + F.month(date_col)


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning on one key column, with a bucket count that grows with the table."""

    column: str


@dataclass(frozen=True)
class _State:
    contents: dict[str, list[str]]
    n_buckets: int = KEY_BUCKETS
    n_bytes: int = 0


class StoredTable:
    """A merge-on-read table: each load writes only the rows it changes, and reads return the latest row per key.

    ``partition`` is either an integer expression derived from the keys, such as ``month_of`` a key column, or
    ``HashBuckets``. Reads given lookup rows in ``like`` scan only the partitions of those rows. Bucket size stays
    stable as the table grows, so the cost of such a read depends only on the requested keys. Files are sorted by
    the keys, so looking up a few values of the first key also skips most of a large partition.

    Commits are atomic and idempotent: a load's id is recorded in the same step that makes its rows visible,
    so replaying a load is a no-op and interrupting one loses no data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | HashBuckets,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._partition = partition
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"
        self._versions = VersionStore(spark, folder)

    def applied_loads(self) -> list[str]:
        """Return the ids of the applied loads in commit order."""
        return [
            version.tag.removeprefix(_LOAD)
            for version in self._versions.finished()
            if version.tag != _SNAPSHOT
        ]

    def is_new(self) -> bool:
        """Return True if no load has been applied yet."""
        return self._versions.newest() is None

    def has(self, load_id: str) -> bool:
        return self._versions.newest(_LOAD + load_id) is not None

    def read(
        self, like: DataFrame | None = None, on: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``like`` on the keys or on the key expressions in ``on``.

        ``like`` is read twice, so materialize it first if it is expensive to compute.
        """
        return self._merged(*self._opened(like, on, is_exact=True))

    def history(
        self, like: DataFrame | None = None, on: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Return all stored versions of the rows that ``read`` returns, without a shuffle. For tables without deletes.

        Use this when the caller aggregates the rows anyway: the highest ``load_no`` per key is the current version. If
        ``like`` is too large to broadcast, the result also includes the other rows of the scanned partitions.
        """
        rows, _ = self._opened(like, on, is_exact=False)
        return rows.select(*self.columns, F.col("_version").alias("load_no"))

    def changed_by(self, load_id: str) -> DataFrame:
        """Return the rows that a load inserted, updated or deleted, with a ``load_no`` that increases across loads."""
        load_version = self._versions.newest(_LOAD + load_id)
        rows = self._scan([f"{load_version.path}/rows"] if load_version else [])
        return rows.select(*self.columns, F.col("_version").alias("load_no"))

    def commit(
        self, load_id: str, rows: DataFrame, delete_where: Column | bool = False
    ) -> None:
        """Apply a load of upserts and deletes, unless already applied. ``rows`` must have at most one row per key."""
        if self.has(load_id):
            return
        state = self._write(_LOAD + load_id, rows, delete_where, self._state())
        if (
            isinstance(self._partition, HashBuckets)
            and state.n_bytes > state.n_buckets * BUCKET_BYTES
        ):
            self._split_buckets(state)
        else:
            self._merge_small_files(state)

    def newer(self, rows: DataFrame, version_col: str) -> DataFrame:
        """Filter the materialized ``rows`` to those with a new key or a higher ``version_col`` than the stored row."""
        stored_df = self.read(like=rows).select(
            F.struct(*self.keys, version_col).alias("stored")
        )
        key_conditions = [F.col(name) == F.col("stored")[name] for name in self.keys]
        return rows.join(
            stored_df,
            [*key_conditions, F.col(version_col) <= F.col("stored")[version_col]],
            "left_anti",
        )

    def obsolete_paths(self) -> list[str]:
        """Return the partition directories superseded by a snapshot, which a retention job may delete."""
        live_dirs = set(self._folders(self._state().contents))
        list_names = self._versions.storage.names
        data_dirs = (f"{version.path}/rows" for version in self._versions.finished())
        partition_dirs = (
            f"{data_dir}/{name}"
            for data_dir in data_dirs
            for name in list_names(data_dir)
            if name.startswith("part=")
        )
        return [folder for folder in partition_dirs if folder not in live_dirs]

    def _opened(
        self, like: DataFrame | None, on: Sequence[str | Column], is_exact: bool
    ) -> tuple[DataFrame, dict]:
        """Return the stored rows matching ``like`` and the manifest entries of the scanned partitions."""
        state = self._state()
        if like is None or not state.contents:
            return self._scan(self._folders(state.contents)), state.contents
        lookup_counts = dict(
            like.groupBy(self._part(state).alias("part")).count().collect()
        )
        contents = {
            name: state.contents[name]
            for part in lookup_counts
            if (name := f"part={part}") in state.contents
        }
        rows = self._scan(self._folders(contents))
        if not contents:
            return rows, contents
        is_large = state.n_buckets > KEY_BUCKETS or state.n_bytes > PAGED_BYTES * len(
            state.contents
        )
        if is_large and self.keys[0] in (
            name for name in on or self.keys if isinstance(name, str)
        ):
            rows = rows.where(self._may_match(like))
        can_broadcast = sum(lookup_counts.values()) <= get_max_broadcast_rows(
            self.spark
        )
        if can_broadcast or is_exact:
            join_key = F.struct(*(on or self.keys))
            lookup_df = like.select(join_key.alias("_wanted"))
            rows = rows.join(
                F.broadcast(lookup_df) if can_broadcast else lookup_df,
                join_key == F.col("_wanted"),
                "left_semi",
            )
        return rows, contents

    def _may_match(self, like: DataFrame) -> Column:
        """Build a Parquet pushdown predicate on the first key. It is always true if ``like`` has too many values."""
        key = F.col(self.keys[0])
        values = [
            value
            for (value,) in like.select(key).dropna().distinct().take(PUSHED_VALUES + 1)
        ]
        return (
            key.isNull() | key.isin(values)
            if len(values) <= PUSHED_VALUES
            else F.lit(True)
        )

    def _split_buckets(self, state: _State) -> None:
        """Rewrite the table into half-full buckets, so it must double in size before the next split."""
        rows = self._merged(self._scan(self._folders(state.contents)), state.contents)
        self._write(
            _SNAPSHOT,
            rows,
            False,
            _State({}, n_buckets=2 * state.n_bytes // BUCKET_BYTES),
        )

    def _merge_small_files(self, state: _State) -> None:
        """In partitions written by many loads, compact the files that are small relative to the older ones."""
        to_compact, retained, n_bytes = {}, dict(state.contents), state.n_bytes
        for part, versions in state.contents.items():
            if sum(_LOAD in version for version in versions) >= LOADS_PER_SNAPSHOT:
                sizes = [
                    self._versions.storage.size(folder)
                    for folder in self._folders({part: versions})
                ]
                is_small = [
                    size < SIZE_RATIO * sum(sizes[i + 1 :])
                    for i, size in enumerate(sizes[:-2])
                ]
                start = [*is_small, True].index(True)
                to_compact[part], retained[part], n_bytes = (
                    versions[start:],
                    versions[:start],
                    n_bytes - sum(sizes[start:]),
                )
        if to_compact:
            # Keep tombstones as long as an older file may still contain the deleted row.
            tombstone_parts = [
                part.removeprefix("part=") for part in to_compact if retained[part]
            ]
            rows = get_latest_records(
                self._scan(self._folders(to_compact)), self.keys, "_version"
            )
            rows = rows.where(
                ~F.col("_deleted")
                | self._part(state).cast("string").isin(tombstone_parts)
            )
            retained = {
                part: versions for part, versions in retained.items() if versions
            }
            self._write(
                _SNAPSHOT,
                rows,
                F.col("_deleted"),
                replace(state, contents=retained, n_bytes=n_bytes),
            )

    def _part(self, state: _State) -> Column:
        if isinstance(self._partition, HashBuckets):
            return F.pmod(F.hash(self._partition.column), F.lit(state.n_buckets))
        return self._partition

    def _state(self) -> _State:
        latest = self._versions.newest()
        storage = self._versions.storage
        if latest is None:
            return _State({})
        stats = f"{latest.path}/{_SIZES_FILE}"
        stats = json.loads(storage.read_text(stats)) if storage.exists(stats) else {}
        return _State(
            json.loads(storage.read_text(f"{latest.path}/{_PARTITIONS_FILE}")), **stats
        )

    def _folders(self, contents: dict[str, list[str]]) -> list[str]:
        return [
            f"{self._versions.folder}/{version}/rows/{part}"
            for part in contents
            for version in contents[part]
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merged(self, rows: DataFrame, contents: dict[str, list[str]]) -> DataFrame:
        if any(len(versions) > 1 for versions in contents.values()):
            rows = get_latest_records(rows, self.keys, "_version")
        return rows.where(~F.col("_deleted")).select(*self.columns)

    def _write(
        self, tag: str, rows: DataFrame, is_deleted: Column | bool, base_state: _State
    ) -> _State:
        storage = self._versions.storage
        with self._versions.writing(tag) as version:
            metadata_cols = [
                F.lit(version.number).cast("long").alias("_version"),
                F.lit(is_deleted).alias("_deleted"),
            ]
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output_df = rows.select(
                *self.columns, *metadata_cols, self._part(base_state).alias("part")
            ).hint("rebalance", "part")
            output_df.sortWithinPartitions("part", *self.keys).write.partitionBy(
                "part"
            ).parquet(f"{version.path}/rows")
            parts = (
                name
                for name in storage.names(f"{version.path}/rows")
                if name.startswith("part=")
            )
            contents = base_state.contents | {
                part: [*base_state.contents.get(part, []), version.name]
                for part in parts
            }
            stats = {
                "n_buckets": base_state.n_buckets,
                "n_bytes": base_state.n_bytes + storage.size(f"{version.path}/rows"),
            }
            storage.write_text(
                f"{version.path}/{_PARTITIONS_FILE}", json.dumps(contents)
            )
            storage.write_text(f"{version.path}/{_SIZES_FILE}", json.dumps(stats))
        return _State(contents, **stats)
