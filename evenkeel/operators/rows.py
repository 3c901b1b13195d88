"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from evenkeel.runtime import Lookup, repartition_for_compute

_ARRAY_TYPES = (list, np.ndarray, pa.Array, pa.ChunkedArray)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version: str | Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key.

    Uses an aggregation, so duplicates are reduced map-side before the shuffle.
    """
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(payload, version).alias("_newest"))
        .select(*keys, "_newest.*")
    )


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator expression, which blocks predicate pushdown.

    With a plain projection, every downstream filter on such a column would re-evaluate it (e.g. re-parse text).
    """
    new_columns = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(new_columns)))


def cross_join_constants(rows: DataFrame, **constants: Sequence) -> DataFrame:
    """Cross join the rows with every combination of the given constants, adding one column per keyword."""
    for name, values in constants.items():
        rows = rows.withColumn(name, F.explode(F.lit(list(values))))
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model coefficients, that can be read without running a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


class GroupBatcher:
    """Splits groups into batches of about ``size`` rows. Only multi-batch groups are kept in the lookup table."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], size: int):
        batch_counts = rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / size).alias("n_batches")
        )
        self._large = Lookup(batch_counts.where("n_batches > 1"), keys)

    def _counted(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        return self._large.join(rows, salt_columns, "left").fillna(1, ["n_batches"])

    def deal(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Add ``n_batches`` and assign each row a ``batch`` by hashing ``salt_columns``."""
        return self._counted(rows, salt_columns).withColumn(
            "batch", F.pmod(F.xxhash64(*salt_columns), F.col("n_batches"))
        )

    def copy(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Replicate each row to every ``batch`` of its group. ``salt_columns`` should distinguish the input rows."""
        batch_ids = F.explode(F.sequence(F.lit(0), F.col("n_batches") - 1))
        return (
            self._counted(rows, salt_columns)
            .withColumn("batch", batch_ids)
            .drop("n_batches")
        )


def assign_batches(
    rows: DataFrame, keys: Sequence[str], salt_columns: Sequence[str], size: int
) -> DataFrame:
    """Hash each group into batches of about ``size`` rows, adding ``n_batches`` and ``batch``."""
    return GroupBatcher(rows, keys, size).deal(rows, salt_columns)


def replicate_to_batch_pairs(
    rows: DataFrame, keys: Sequence[str], salt_columns: Sequence[str], size: int
) -> DataFrame:
    """Replicate rows once per batch pair they belong to in their group, keyed by ``low_batch`` and ``high_batch``."""
    replicated_df = assign_batches(rows, keys, salt_columns, size).withColumn(
        "other", F.explode(F.expr("sequence(0, n_batches - 1)"))
    )
    pair_columns = {
        "low_batch": F.least("batch", "other"),
        "high_batch": F.greatest("batch", "other"),
    }
    return replicated_df.withColumns(pair_columns).drop("other")


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[dict, pa.Table], dict | None],
    columns: str,
) -> DataFrame:
    """Apply ``compute(key, rows)`` to each group. The caller must bound the group size.

    ``compute`` returns a dict of values for ``columns``, or None to emit no rows. Scalars and the
    keys are repeated on every output row, and omitted columns are null.
    """
    schema = _build_output_schema(rows, keys, columns)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in keys}
        result = compute(key, group)
        return (
            arrow_schema.empty_table()
            if result is None
            else _to_arrow_table(key | result, arrow_schema)
        )

    return map_groups(rows, keys, process_group, schema)


def apply_across_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[Iterator[tuple]], Iterable[dict]],
    columns: str,
) -> DataFrame:
    """Like ``apply_per_group``, but call ``compute`` once per partition so that groups can share work.

    ``compute`` takes an iterator of ``(key, rows)`` pairs and yields results that include their keys.
    Rows are range-partitioned and sorted by key, so the first key should identify the groups that can share work.
    """
    schema = _build_output_schema(rows, keys, columns)
    arrow_schema = to_arrow_schema(schema)

    def slice_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            end = 0
            for key, key_rows in groupby(batch.select(keys).to_pylist()):
                start, end = end, end + len(list(key_rows))
                yield key, batch[start:end]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(slice_by_key(batches), lambda keyed_slice: keyed_slice[0])
        for result in compute(
            (key, pa.Table.from_batches([batch for _, batch in slices]))
            for key, slices in groups
        ):
            yield from _to_arrow_table(result, arrow_schema).to_batches()

    return (
        repartition_for_compute(rows, *keys, in_ranges=True)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, _to_nullable_schema(schema))
    )


def _build_output_schema(
    rows: DataFrame, keys: Sequence[str], columns: str
) -> StructType:
    return StructType(
        [rows.schema[name] for name in keys] + StructType.fromDDL(columns).fields
    ).toNullable()


def _to_arrow_table(result: dict, schema: pa.Schema) -> pa.Table:
    values = dict.fromkeys(schema.names) | result
    arrays = {
        name: value for name, value in values.items() if isinstance(value, _ARRAY_TYPES)
    }
    n_rows = max(map(len, arrays.values()))
    repeated_scalars = {
        name: [value] * n_rows for name, value in values.items() if name not in arrays
    }
    return pa.table(arrays | repeated_scalars, schema=schema)


def with_columns(rows: pa.Table, values: dict, added_schema: pa.Schema) -> pa.Table:
    """Append the fields of ``added_schema`` to an Arrow table, filled from ``values``. NaN becomes null."""
    for field in added_schema:
        rows = rows.append_column(
            field, pa.array(values[field.name], field.type, from_pandas=True)
        )
    return rows


def with_group_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    compute: Callable[[pa.Table], dict],
    columns: str,
) -> DataFrame:
    """Add ``columns`` from the dict of arrays ``compute`` returns for each bounded, sorted group. NaN becomes null."""
    added_schema = StructType.fromDDL(columns)
    added_arrow_schema = to_arrow_schema(added_schema)
    sort_keys = [
        (name, "ascending") if isinstance(name, str) else name for name in order_by
    ]

    def process_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys) if sort_keys else group
        return with_columns(group, compute(group), added_arrow_schema)

    return map_groups(
        rows, keys, process_group, StructType(rows.schema.fields + added_schema.fields)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Transform each bounded group as an Arrow table, repartitioning first to use all cores."""
    return (
        repartition_for_compute(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: transform(group), _to_nullable_schema(schema))
    )


def map_cogroups(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    transform: Callable,
    schema: StructType,
) -> DataFrame:
    """Like ``map_groups``, but ``transform`` also gets the matching group of ``other_df``. Either side may be empty."""
    left, right = (
        repartition_for_compute(df, *keys).groupBy(*keys) for df in (rows, other_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: transform(left_group, right_group),
        _to_nullable_schema(schema),
    )


def _to_nullable_schema(schema: StructType) -> StructType:
    """Make top-level fields nullable. Nested nullability is preserved so arrays and maps can pass through unchanged."""
    return StructType([StructField(field.name, field.dataType) for field in schema])
