"""Connect live tables to streams and backfill them from historical data.

A live table exposes an idempotent ``apply(load_id, df)`` method. Its state is kept in stored
tables rather than the streaming state store, because a watermark would drop late rows and a
state store without a watermark grows without bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.runtime import run_concurrently
from evenkeel.sources.tables import SCHEMAS

# The column that defines arrival order for each table.
ARRIVAL_ORDER = {
    "trades": "received_at",
    "price_bars": "received_at",
    "report_files": "exported_at",
    "sheet_rows": "sheet_row_id",
    "signal_scores": "scored_at",
}

REPLAY_LOADS = 3


class LiveTable(Protocol):
    def apply(self, load_id: str, df: DataFrame) -> None:
        """Apply one load. Repeating a ``load_id`` is a no-op."""

    def read(self) -> DataFrame:
        """Return the table as of its last completed load."""


def read_inboxes(
    spark: SparkSession, input_dirs: Mapping[str, str], max_files: int | None = None
) -> DataFrame:
    """Union each table's Parquet input directory into one stream. ``feed`` identifies each row's source table."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    streams = [
        spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(folder)
        .withColumn("feed", F.lit(table))
        for table, folder in input_dirs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)


def follow(
    stream: DataFrame, table: LiveTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Write the stream to a live table every ``interval``, or process all available data and stop if it is unset.

    Always use the same checkpoint with the same table: a retried micro-batch keeps its ID, and the
    table skips any work already committed under that ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.apply(f"batch-{batch_id}", batch_df)
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_loads: int = REPLAY_LOADS
) -> Sequence[DataFrame]:
    """Split rows into loads of similar size, ordered by ``arrival_col``."""
    quantiles = [i / n_loads for i in range(1, n_loads)]
    (boundaries,) = df.agg(
        F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()
    arrival_type = df.schema[arrival_col].dataType
    loads, remaining_df = [], df
    for boundary in boundaries or []:
        is_within_boundary = F.col(arrival_col) <= F.lit(boundary).cast(arrival_type)
        loads.append(remaining_df.where(is_within_boundary))
        remaining_df = df.where(~is_within_boundary)
    return [*loads, remaining_df]


def replay(
    history: Mapping[str, DataFrame],
    table: LiveTable,
    folder: str,
    n_loads: int = REPLAY_LOADS,
) -> None:
    """Backfill a live table by streaming historical data through it in arrival order.

    Like a scheduled job, the stream stops after each load and resumes from its checkpoint.
    """
    spark = next(iter(history.values())).sparkSession
    input_dirs = {name: f"{folder}/inbox/{name}" for name in history}
    loads = {
        name: split_by_arrival(df, ARRIVAL_ORDER[name], n_loads)
        for name, df in history.items()
    }
    for i in range(n_loads):
        pending_writes = {
            input_dirs[name]: splits[i]
            for name, splits in loads.items()
            if i < len(splits)
        }
        run_concurrently(
            spark,
            [
                partial(df.write.mode("append").parquet, path)
                for path, df in pending_writes.items()
            ],
        )
        follow(
            read_inboxes(spark, input_dirs), table, f"{folder}/checkpoint"
        ).awaitTermination()
