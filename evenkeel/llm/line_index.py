"""Incremental line-level deduplication across documents, using only built-in Spark functions.

Previously seen lines are stored LSM-style as *runs*: tables of 128-bit hashes, bucketed and sorted by hash. Each
batch is anti-joined against every run with a bucketed sort-merge join, so the index is read but never shuffled. The
remaining hashes are written as a new level-0 run. When a level is full, its runs are compacted into one run on the
next level, so both the run count and the write amplification grow only logarithmically with the number of batches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.documents import text_or_empty
from evenkeel.runtime import new_scratch_path, materialize_as_table, get_parallelism
from evenkeel.sources.versions import Version, VersionStore

MIN_CHARS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"

_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high bigint, low bigint, owner bigint"
_CLEANED_SCHEMA = (
    "doc_id bigint, text string, n_lines bigint, dropped array<int>, load_id string"
)
_NAME_PATTERN = re.compile(r"\w[\w.-]*")
_RUN_TAG_PATTERN = re.compile(r"level(\d+)-buckets(\d+)-(.+)")
# Rows are keyed by document id (``owner``) plus a text hash, because several rows may share an id.
_ROW_KEY_COLUMNS = ["owner", "text_hash"]
_MAX_DOC_ID = (1 << 63) - 1


def _owner_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("owner")


def _with_row_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        _owner_id(),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty(),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the row key, ``line_no`` and hash of each line with at least ``min_chars`` characters after trimming."""
    lines = _with_row_keys(docs).select(
        *_ROW_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(
        *_ROW_KEY_COLUMNS,
        "line_no",
        F.explode(F.array(F.btrim("line", F.lit(WHITE_SPACE)))).alias("bare"),
    )
    # For ASCII input, lower() gives the same result as translate() and is many times faster.
    is_ascii = F.length("bare") == F.octet_length("bare")
    key = F.when(is_ascii, F.lower("bare")).otherwise(
        F.translate("bare", ascii_uppercase, ascii_lowercase)
    )
    keyed = lines.where(F.length("bare") >= min_chars).withColumn("key", key)
    return keyed.select(
        *_ROW_KEY_COLUMNS,
        "line_no",
        *(
            F.xxhash64(F.lit(hash_col), "key").alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
    )


def _estimate_batch_bounds(docs: DataFrame, n_batches: int) -> list[int]:
    """Estimate the inclusive upper id bound of every batch except the last."""
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    bounds = (
        quantiles
        and docs.select(F.percentile_approx(_owner_id(), quantiles, 100)).first()[0]
    )
    return sorted(set(bounds or []))


def _checksum(lines: DataFrame) -> list[int]:
    """Return an order-independent checksum of the line hashes and their owners."""
    return [
        value or 0
        for value in lines.agg(
            F.count("*"), F.sum(F.hash(*_HASH_COLUMNS, "owner"))
        ).first()
    ]


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, new_hashes: DataFrame
) -> DataFrame:
    """Drop the ``lines`` with no match in ``new_hashes`` on hash and owner. The hash alone is never a join key."""
    duplicates = lines.join(new_hashes, [*_HASH_COLUMNS, "owner"], "left_anti")
    duplicates = duplicates.groupBy(_ROW_KEY_COLUMNS).agg(
        F.collect_set("line_no").alias("dropped")
    )
    joined = (
        _with_row_keys(docs)
        .join(duplicates, _ROW_KEY_COLUMNS, "left")
        .withColumn("lines", F.split("text", "\n"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined.select(
        "doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.sort_array("dropped"), F.array()).alias("dropped"),
    )


@dataclass(frozen=True)
class IndexRun:
    """A committed run. For a level-0 run, ``name`` identifies the batch whose new lines it contains."""

    level: int
    n_buckets: int
    name: str
    path: str

    @classmethod
    def of(cls, version: Version) -> IndexRun:
        level, n_buckets, name = _RUN_TAG_PATTERN.fullmatch(version.tag).groups()
        return cls(int(level), int(n_buckets), name, f"{version.path}/hashes")


class LineIndex:
    """A persistent index of the lines in all batches added so far. Supports only one writer at a time.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; keys shorter than ``min_chars`` are
    ignored. A level is compacted once it has ``runs_per_level`` runs. Runs are visible only after they are committed,
    so an interrupted job can be restarted. New runs use more buckets if the session has more shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_chars: int = MIN_CHARS,
        runs_per_level: int = 2,
    ):
        if runs_per_level < 2:
            raise ValueError("It takes at least two runs to fill a level.")
        self._spark = spark
        self._versions = VersionStore(spark, folder)
        self._min_chars = min_chars
        self._runs_per_level = runs_per_level

    def runs(self) -> list[IndexRun]:
        """Return the active runs, highest level first.

        Together they contain each line once. A compacted run supersedes the earlier runs on the level below it.
        """
        active_runs = []
        for run in self._history():
            active_runs = [
                *(other for other in active_runs if other.level != run.level - 1),
                run,
            ]
        return active_runs

    def obsolete_paths(self) -> list[str]:
        """Return the paths of runs superseded by compaction, which a retention job may delete between batches.

        Replaying a batch requires its own runs, so those of the latest batch are excluded.
        """
        history = self._history()
        active_runs = self.runs()
        batch_by_run = {
            run: run.name.rpartition(".")[0] for run in history if run.level == 0
        }
        latest_batch = next(reversed(batch_by_run.values()), None)
        return [
            run.path
            for run in history
            if run not in active_runs and batch_by_run.get(run) != latest_batch
        ]

    def add(self, docs: DataFrame, name: str, n_batches: int = 1) -> DataFrame:
        """Add documents to the index and return them with duplicate lines removed.

        Returns ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and the ``dropped`` line numbers.

        A key is retained only in the first batch that contains it, and within that batch only in the smallest
        ``doc_id``, which keeps all of its lines with that key. Lines are split on line feeds and numbered from 0.
        Documents are indexed in ``n_batches`` batches of ascending ids, which limits the work lost on failure without
        affecting the result. The call is idempotent: adding the same documents under the same ``name`` reuses the
        first attempt's batches and returns the same result. Different documents under that name are rejected.

        A null or empty text is one empty line. Rows that share an id count as one owner and each produce an output
        row; a null id sorts last. Texts and lines may have any length, no other column is read, and empty input
        gives empty output.
        """
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} may hold only letters, digits, underscores and, after those, dots and hyphens."
            )
        bounds = self._remembered(
            f"bounds/{name}", lambda: _estimate_batch_bounds(docs, n_batches)
        )
        batch = sum(
            ((F.col("owner") > bound).cast("int") for bound in bounds), F.lit(0)
        )
        lines = materialize_as_table(
            _hash_lines(docs, self._min_chars).withColumn("batch", batch), "batch"
        )
        checksum = _checksum(lines)
        if self._remembered(f"checksums/{name}", lambda: checksum) != checksum:
            raise ValueError(
                f"The index holds other documents under the name {name!r}."
            )
        batch_runs = [
            self._enter(lines.where(F.col("batch") == batch_no), f"{name}.{batch_no}")
            for batch_no in range(len(bounds) + 1)
        ]
        return _drop_duplicate_lines(
            docs,
            lines,
            self._spark.read.schema(_RUN_SCHEMA).parquet(
                *(run.path for run in batch_runs)
            ),
        )

    def _remembered(
        self, relative_path: str, compute: Callable[[], list[int]]
    ) -> list[int]:
        """Return the persisted result of ``compute``, computing and saving it if missing or partially written."""
        storage = self._versions.storage
        path = f"{self._versions.folder}/{relative_path}"
        if not (storage.exists(path) and storage.read_text(path).endswith("\n")):
            storage.write_text(path, " ".join(map(str, compute())) + "\n")
        return [int(value) for value in storage.read_text(path).split()]

    def _history(self) -> list[IndexRun]:
        return [IndexRun.of(version) for version in self._versions.finished()]

    def _enter(self, lines: DataFrame, name: str) -> IndexRun:
        """Get or create a batch's level-0 run: its previously unseen line hashes, each with its smallest ``owner``."""
        for run in self._history():
            if (run.level, run.name) == (0, name):
                return run
        self._compact()
        new_hashes = (
            lines.groupBy(_HASH_COLUMNS)
            .agg(F.min("owner").alias("owner"))
            .repartition(self._n_buckets(), *_HASH_COLUMNS)
        )
        for run in self.runs():
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        return self._write(new_hashes, 0, name)

    def _compact(self) -> None:
        while runs := self.runs():
            lowest_level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(lowest_level_runs) < self._runs_per_level:
                break
            merged = reduce(
                DataFrame.union, map(self._read, lowest_level_runs)
            ).repartition(self._n_buckets(), *_HASH_COLUMNS)
            self._write(merged, lowest_level_runs[0].level + 1, "merged")

    def _n_buckets(self) -> int:
        return max(
            [get_parallelism(self._spark), *(run.n_buckets for run in self.runs())]
        )

    def _write(self, hashes: DataFrame, level: int, name: str) -> IndexRun:
        # Spark supports bucketing only for catalog tables. Dropping an external table leaves its files in place.
        n_buckets = self._n_buckets()
        table_name = f"line_run_{uuid.uuid4().hex}"
        with self._versions.writing(
            f"level{level}-buckets{n_buckets}-{name}"
        ) as version:
            run = IndexRun.of(version)
            hashes.write.bucketBy(n_buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            ).saveAsTable(table_name, "parquet", path=self._url(run))
            self._spark.sql(f"DROP TABLE {table_name}")
        return run

    def _read(self, run: IndexRun) -> DataFrame:
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_cols = ", ".join(_HASH_COLUMNS)
        bucket_spec = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {run.n_buckets} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION ?",
            [self._url(run)],
        )
        hashes = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return hashes

    def _url(self, run: IndexRun) -> str:
        return self._versions.storage.qualified(run.path)


class DeduplicatedCorpus:
    """An incrementally updated table of line-deduplicated documents, for use with ``streaming.feeds.follow``.

    Each load is indexed first, and its rows become visible once fully written. If the job fails between the two
    steps, the retry reuses the load's existing runs, so the load is not deduplicated against itself.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = MIN_CHARS):
        self.index = LineIndex(spark, f"{folder}/index", min_chars)
        self._spark = spark
        self._loads = VersionStore(spark, f"{folder}/loads")

    def apply(self, load_id: str, docs: DataFrame) -> None:
        """Ingest one load with the semantics of ``LineIndex.add``. Reapplying a ``load_id`` is a no-op."""
        if self._loads.newest(load_id) is None:
            deduplicated = self.index.add(docs, load_id).withColumn(
                "doc_id", F.col("doc_id").cast("long")
            )
            with self._loads.writing(load_id) as load:
                deduplicated.withColumn("load_id", F.lit(load_id)).write.parquet(
                    f"{load.path}/rows"
                )

    def read(self) -> DataFrame:
        """Return the rows of all committed loads, each with its ``load_id``."""
        paths = [f"{load.path}/rows" for load in self._loads.finished()]
        return self._spark.read.schema(_CLEANED_SCHEMA).parquet(*paths)


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, n_batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a corpus with ``LineIndex.add``, using a new index in the shared scratch directory."""
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-index"), min_chars
    )
    return index.add(docs, "corpus", n_batches)
