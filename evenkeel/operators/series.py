"""Skew-tolerant window operations over ordered groups.

A plain window sends all rows of a key to one task, so ``Series`` counts the rows per key first. Short series
use a plain window, at the cost of one shuffle. Long series are split into consecutive chunks:

* row numbers and running aggregates are computed per chunk, then adjusted using a small table of
  aggregates over the preceding chunks;
* sliding windows are computed per chunk, with overlapping rows replicated from neighbouring chunks.

Both paths produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from evenkeel.operators.rows import with_group_columns
from evenkeel.runtime import (
    broadcast_if_small,
    get_max_group_rows,
    materialize,
    repartition_for_compute,
    get_parallelism,
)

# Maximum number of long-series keys to collect to the driver. Above this, all series are treated as long.
MAX_LISTED_KEYS = 1_000

_CHUNK_COLUMN = "_piece"

Step = Callable[[DataFrame], DataFrame]
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered by ``order_by``, split into short and long series."""

    keys: tuple[str, ...]
    order_by: tuple[str | Column, ...]
    short: DataFrame | None
    long: DataFrame | None
    is_numbered: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        counts_df: DataFrame | None = None,
    ) -> Series:
        """Split ``rows`` into short and long series. Without keys, all rows form one long series.

        This scans the key columns once, so materialize ``rows`` first if they are expensive to compute. To skip
        the scan, pass precomputed counts as ``counts_df``, whose ``n_rows`` column is summed per key.
        """
        all_long = cls(tuple(keys), tuple(order_by), None, rows)
        if not keys:
            return all_long
        key_hash = F.xxhash64(*keys)
        source_df, row_count = (
            (rows, F.count("*")) if counts_df is None else (counts_df, F.sum("n_rows"))
        )
        sizes_df = source_df.groupBy(key_hash.alias("key_hash")).agg(
            row_count.alias("count")
        )
        skewed_keys = sizes_df.where(
            F.col("count") > get_max_group_rows(rows.sparkSession)
        ).take(MAX_LISTED_KEYS + 1)
        if len(skewed_keys) > MAX_LISTED_KEYS:
            return all_long
        if not skewed_keys:
            return replace(
                all_long, short=repartition_for_compute(rows, *keys), long=None
            )
        is_long = key_hash.isin([row.key_hash for row in skewed_keys])
        return replace(
            all_long,
            short=repartition_for_compute(rows.where(~is_long), *keys),
            long=rows.where(is_long),
        )

    def rows(self) -> DataFrame:
        """Return the union of the short and long series."""
        if self.long is None:
            return self.short
        long_df = self.long.drop(_CHUNK_COLUMN)
        return long_df if self.short is None else self.short.unionByName(long_df)

    def map(self, transform: Step, on_long: Step | None = None) -> Series:
        """Apply a key-preserving transform. If given, ``on_long`` is used instead for long series."""
        return self._apply(transform, on_long or transform, is_numbered=False)

    def with_columns(self, columns: dict[str, Column]) -> Series:
        """Add columns computed from row-level expressions."""
        return replace(
            self.map(lambda rows: rows.withColumns(columns)),
            is_numbered=self.is_numbered,
        )

    def where(self, condition: Column) -> Series:
        return self.map(lambda rows: rows.where(condition))

    def select(self, *columns: str) -> Series:
        """Keep only the keys, the row numbering and ``columns``, which must include the ordering columns."""
        selected_columns = {*self.keys, *columns, "row_no", "n_rows", _CHUNK_COLUMN}
        projected = self.map(
            lambda rows: rows.select(
                *[name for name in rows.columns if name in selected_columns]
            )
        )
        return replace(projected, is_numbered=self.is_numbered)

    def reordered(
        self, order_by: Sequence[str | Column], within: Sequence[str] = ()
    ) -> Series:
        """Return the same rows with a new ordering, optionally adding ``within`` to the partition keys."""
        regrouped = replace(self, keys=(*self.keys, *within), order_by=tuple(order_by))
        return regrouped.map(lambda rows: rows.drop(_CHUNK_COLUMN))

    def numbered(self) -> Series:
        """Add the zero-based row number ``row_no`` and the series length ``n_rows``."""
        if self.is_numbered:
            return self

        def number_short(rows: DataFrame) -> DataFrame:
            row_no = F.row_number().over(self._window()).cast("long") - 1
            return rows.withColumns(
                {"row_no": row_no, "n_rows": F.count("*").over(self._whole_window())}
            )

        return self._apply(number_short, self._number_long, is_numbered=True)

    def with_totals(self, **aggregates: Column) -> Series:
        """Add whole-series aggregates to every row of the series."""

        def add_totals_short(rows: DataFrame) -> DataFrame:
            return rows.withColumns(
                {
                    name: agg.over(self._whole_window())
                    for name, agg in aggregates.items()
                }
            )

        def add_totals_long(rows: DataFrame) -> DataFrame:
            rows = materialize(rows)
            totals_df = rows.groupBy(*self.keys).agg(
                *[agg.alias(name) for name, agg in aggregates.items()]
            )
            return _join_summary(rows, totals_df, self.keys)

        return self._apply(add_totals_short, add_totals_long)

    def sliding(self, transform: WindowStep, before: int = 0, after: int = 0) -> Series:
        """Add columns with ``transform(rows, window)``, which may look ``before`` rows back and ``after`` ahead."""
        return self._slide(
            lambda rows, keys: transform(
                rows, Window.partitionBy(*keys).orderBy(*self.order_by)
            ),
            before,
            after,
        )

    def sliding_arrays(
        self, compute: Callable[[pa.Table], dict], columns: str, before: int
    ) -> Series:
        """Like ``sliding``, but ``compute`` returns ``columns`` as arrays for a chunk of rows in ascending order."""
        transform = partial(
            with_group_columns, order_by=self.order_by, compute=compute, columns=columns
        )
        return self._slide(transform, before, after=0)

    def sums_so_far(self, **values: str) -> Series:
        """Add cumulative sums up to and including the current row. The input columns must not contain nulls."""
        return self._running(
            values,
            F.sum,
            lambda offset, chunk_sum: F.coalesce(offset, F.lit(0)) + chunk_sum,
            last=0,
        )

    def highest_before(self, **values: str) -> Series:
        """Add the running maximum over all preceding rows, which is null on the first row of a series."""
        return self._running(values, F.max, F.greatest, last=-1)

    def _slide(
        self,
        transform: Callable[[DataFrame, Sequence[str]], DataFrame],
        before: int,
        after: int,
    ) -> Series:
        def slide_long(rows: DataFrame) -> DataFrame:
            chunk_size = max(get_max_group_rows(rows.sparkSession), before, after)
            chunk_ids = F.expr(
                f"sequence(greatest(row_no - {after}, 0) div {chunk_size}, (row_no + {before}) div {chunk_size})"
            )
            replicated_df = (
                rows if self.is_numbered else self._number_long(rows)
            ).withColumn(_CHUNK_COLUMN, F.explode(chunk_ids))
            result_df = transform(replicated_df, (*self.keys, _CHUNK_COLUMN)).where(
                f"{_CHUNK_COLUMN} = row_no div {chunk_size}"
            )
            return result_df if self.is_numbered else result_df.drop("row_no", "n_rows")

        return self._apply(lambda rows: transform(rows, self.keys), slide_long)

    def _running(
        self, values: dict[str, str], aggregate: Callable, combine: Callable, last: int
    ) -> Series:
        def accumulate_short(rows: DataFrame) -> DataFrame:
            frame = self._window().rowsBetween(Window.unboundedPreceding, last)
            return rows.withColumns(
                {name: aggregate(value).over(frame) for name, value in values.items()}
            )

        def accumulate_long(rows: DataFrame) -> DataFrame:
            chunked_df = materialize(self._in_pieces(rows))
            summary_df = chunked_df.groupBy(*self.keys, _CHUNK_COLUMN).agg(
                *[aggregate(v).alias(n) for n, v in values.items()]
            )
            preceding_chunks = self._piece_window().rowsBetween(
                Window.unboundedPreceding, -1
            )
            prefix_df = summary_df.withColumns(
                {name: aggregate(name).over(preceding_chunks) for name in values}
            )
            frame = self._window(_CHUNK_COLUMN).rowsBetween(
                Window.unboundedPreceding, last
            )
            return _join_summary(
                chunked_df, prefix_df, (*self.keys, _CHUNK_COLUMN)
            ).withColumns(
                {
                    name: combine(F.col(name), aggregate(value).over(frame))
                    for name, value in values.items()
                }
            )

        return self._apply(accumulate_short, accumulate_long)

    def _in_pieces(self, rows: DataFrame) -> DataFrame:
        """Assign chunk IDs that are non-decreasing within each series, reusing existing IDs if present."""
        if _CHUNK_COLUMN in rows.columns:
            return rows
        partitioned_df = rows.repartitionByRange(
            get_parallelism(rows.sparkSession), *self.keys, *self.order_by
        )
        return partitioned_df.withColumn(_CHUNK_COLUMN, F.spark_partition_id())

    def _number_long(self, rows: DataFrame) -> DataFrame:
        if _CHUNK_COLUMN in rows.columns:
            chunked_df = rows.withColumn(
                "_position", F.row_number().over(self._window(_CHUNK_COLUMN))
            )
        else:
            sorted_df = self._in_pieces(rows).sortWithinPartitions(
                *self.keys, *self.order_by
            )
            chunked_df = sorted_df.withColumn(
                "_position", F.monotonically_increasing_id()
            )
        # Range partition boundaries are non-deterministic, so both uses below must read the same materialized result.
        chunked_df = materialize(chunked_df.drop("row_no", "n_rows"))
        sizes_df = chunked_df.groupBy(*self.keys, _CHUNK_COLUMN).agg(
            F.count("*").alias("size"), F.min("_position").alias("start")
        )
        running_window = self._piece_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._piece_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets_df = sizes_df.select(
            *self.keys,
            _CHUNK_COLUMN,
            (F.sum("size").over(running_window) - F.col("size") - F.col("start")).alias(
                "_offset"
            ),
            F.sum("size").over(full_window).alias("n_rows"),
        )
        joined_df = _join_summary(chunked_df, offsets_df, (*self.keys, _CHUNK_COLUMN))
        return joined_df.withColumn(
            "row_no", F.col("_position") + F.col("_offset")
        ).drop("_position", "_offset")

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order_by)

    def _whole_window(self) -> WindowSpec:
        return self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _piece_window(self) -> WindowSpec:
        """Return a window over the per-chunk summary rows of each series."""
        return Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)

    def _apply(self, on_short: Step, on_long: Step, **changes) -> Series:
        return replace(
            self,
            short=None if self.short is None else on_short(self.short),
            long=None if self.long is None else on_long(self.long),
            **changes,
        )


def _join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join one summary row per key onto ``rows``. The join is null-safe to match window partitioning."""
    summary = broadcast_if_small(
        summary.withColumn("_key", F.struct(*keys)).drop(*keys)
    )
    return rows.withColumn("_key", F.struct(*keys)).join(summary, "_key").drop("_key")
