"""Spark runtime utilities: session setup, shared storage, skew-safe joins and task size limits."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
GROUP_ROWS_KEY = "spark.evenkeel.groupRows"
DEFAULT_GROUP_ROWS = 30_000
BROADCAST_ROWS_KEY = "spark.evenkeel.broadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
FILE_BYTES_KEY = "spark.evenkeel.fileBytes"
DEFAULT_FILE_BYTES = 32 << 20
MAX_CONCURRENT_JOBS = 6


def build_session(
    app_name: str = "evenkeel", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and partition counts come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Studies and streams run many similar queries; these settings speed up planning and reuse generated code.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="evenkeel-")
    if (
        checkpoint_dir is None
        or urlparse(shared_dir).path.strip("./") not in checkpoint_dir
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet, so that later reads benefit from column and partition pruning.

    Also use this for the state of iterative joins. A checkpoint inherits its plan's size estimate, and joins
    multiply those estimates until planning takes hours, whereas a table's actual size is known.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for the broadcast side of a join."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def _is_small(df: DataFrame, row_bytes: int = 0) -> bool:
    n_rows = df.count()
    return (
        n_rows <= get_max_broadcast_rows(df.sparkSession)
        and n_rows * row_bytes <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its row count is within the limit; otherwise it is shuffled."""
    df = materialize(df)
    return F.broadcast(df) if _is_small(df) else df


def salt(spark: SparkSession, *columns: str | Column) -> Column:
    """Hash ``columns`` into a salt that spreads a skewed key across all tasks. The columns must vary within the key."""
    return F.pmod(F.xxhash64(*columns), F.lit(4 * get_parallelism(spark))).cast("int")


class Lookup:
    """A lookup table with few rows per key, for joining to a DataFrame with arbitrarily skewed keys.

    A small table is broadcast. Otherwise the DataFrame is salted and each lookup row is replicated to the salt
    values that occur for its key, which scans the DataFrame twice. For a table with wide rows, pass
    ``row_bytes`` so that the broadcast check considers size in bytes as well as row count.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], row_bytes: int = 0):
        self.table = materialize(table)
        self._keys = list(keys)
        self._is_small = _is_small(self.table, row_bytes)

    def join(
        self, df: DataFrame, salt_cols: Sequence[str | Column], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table. ``salt_cols`` must vary among rows with the same join key."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        salted = df.withColumn("_salt", salt(df.sparkSession, *salt_cols))
        replicated = (
            salted.select(*self._keys, "_salt").distinct().join(self.table, self._keys)
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``table`` with a single-use ``Lookup``."""
    return Lookup(table, keys).join(df, salt_cols, how)


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task processes at once. Larger groups are split into chunks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, str(DEFAULT_GROUP_ROWS)))


def file_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of a raw file that one task reads. Larger files are split into ranges of this size."""
    return int(spark.conf.get(FILE_BYTES_KEY, str(DEFAULT_FILE_BYTES)))


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses every core, or the session's shuffle partition count if that is higher."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if _is_local(spark) and spark.conf.get(conf_key, None) is None:
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(conf_key)))


def repartition_for_compute(
    df: DataFrame, *keys: str | Column, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys`` before a CPU-intensive step.

    Adaptive query execution sizes partitions by bytes and would coalesce such work onto a few cores. ``in_ranges``
    uses range partitioning to keep adjacent keys in the same task, which runs the last stage of ``df`` twice.
    """
    if in_ranges:
        return df.repartitionByRange(get_parallelism(df.sparkSession), *keys)
    # Spark would optimize away the repartition after an aggregation on the same keys; repeating a key prevents that.
    return df.repartition(get_parallelism(df.sparkSession), *keys, keys[-1])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
