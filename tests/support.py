"""Test helpers for building small tables and comparing results."""

import csv
import io
import math
from collections import defaultdict
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from evenkeel.plans.catalog import cross_check_sql
from evenkeel.sources.tables import SCHEMAS


def write_table(data_dir, name, rows):
    """Write tuples to Parquet using the schema of the named input table."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE shape ({SCHEMAS[name].replace('timestamp_ntz', 'timestamp').replace('binary', 'blob')})"
        )
        schema = connection.sql("FROM shape").to_arrow_table().schema
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        f"{data_dir}/{name}.parquet",
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame):
    return df.toArrow().to_pylist()


@cache
def sql_rows(data_dir, query, **filters):
    """Run the query's reference SQL in DuckDB, with optional per-table filters, and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path}' WHERE {filters.get(path.stem, 'true')}"
            )
        return connection.sql(cross_check_sql()[query]).to_arrow_table().to_pylist()


def published_tables(output_dir):
    """Return the table names in the latest completed run under ``output_dir``."""
    run_dir = max(output_dir.glob("v*/_FINISHED")).parent
    return {path.name for path in run_dir.iterdir() if path.is_dir()}


def read_published_csv(output_dir, name):
    """Read a published table with the standard library CSV reader, as an external consumer would."""
    part_files = (max(output_dir.glob("v*/_FINISHED")).parent / name).glob("*.csv")
    return [
        row
        for path in sorted(part_files)
        for row in csv.DictReader(io.StringIO(path.read_bytes().decode(), newline=""))
    ]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return dict(groups)


def only(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. Floats may differ by ``tolerance`` (absolute) or 1e-9 (relative)."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return [
            (value is None, str(value) if isinstance(value, list) else value)
            for name, value in sorted(row.items())
            if name not in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if name in float_columns and None not in (value, actual_row[name]):
                is_equal = math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=tolerance
                ) or repr(actual_row[name]) == repr(value)
            else:
                is_equal = actual_row[name] == value
            assert (
                is_equal
            ), f"{name} differs:\n     got {actual_row}\n  wanted {expected_row}"
