"""Tests that long series split into chunks give the same results as a standard Spark window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evenkeel.operators import series as series_module
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.series import Series
from tests.support import assert_rows_equal


@pytest.fixture
def rows(spark, tiny_groups):
    rng = random.Random(1)
    sizes = {"hot": 500, None: 40, "just long": 13, "just short": 12, "single": 1}
    values = [
        (key, ts, rng.randint(-9, 9))
        for key, size in sizes.items()
        for ts in rng.sample(range(10**9), size)
    ]
    return create_local_df(
        spark, rng.sample(values, len(values)), "key string, at bigint, value bigint"
    )


def neighbours(rows, window):
    return rows.withColumn("nearby", F.sum("value").over(window.rowsBetween(-30, 3)))


@pytest.mark.parametrize(
    ("keys", "most_listed"), [(["key"], 1000), (["key"], 1), ([], 1000)]
)
def test_series_operations_match_standard_window_functions(
    rows, no_broadcasts, monkeypatch, keys, most_listed
):
    monkeypatch.setattr(series_module, "MAX_LISTED_KEYS", most_listed)
    actual = (
        Series.of(rows, keys, [F.desc("at")])
        .sliding(neighbours, before=30, after=3)
        .where(F.col("value") != 0)
        .numbered()
        .sums_so_far(so_far="value")
        .highest_before(record="nearby")
        .with_totals(total=F.sum("value"))
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("at"))
    expected_columns = {
        "row_no": F.row_number().over(window) - 1,
        "n_rows": F.count("*").over(Window.partitionBy(*keys)),
        "so_far": F.sum("value").over(window),
        "record": F.max("nearby").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "total": F.sum("value").over(Window.partitionBy(*keys)),
    }
    assert_rows_equal(
        actual.rows(),
        neighbours(rows, window).where("value != 0").withColumns(expected_columns),
    )


def test_window_partition_is_bounded_by_chunk_size_plus_overlap(rows):
    def add_partition_size(rows, window):
        return rows.withColumn(
            "held",
            F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        )

    counts_df = (
        Series.of(rows, ["key"], ["at"])
        .sliding(add_partition_size, before=2, after=1)
        .rows()
    )
    assert counts_df.agg(F.max("held")).first()[0] == 12 + 2 + 1


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_summaries_are_broadcast_only_if_small(rows, request, may_broadcast):
    if not may_broadcast:
        request.getfixturevalue("no_broadcasts")
    numbered_df = Series.of(rows, ["key"], ["at"]).numbered().rows()
    window = Window.partitionBy("key")
    expected_columns = {
        "row_no": F.row_number().over(window.orderBy("at")) - 1,
        "n_rows": F.count("*").over(window),
    }
    assert (
        "Broadcast" in numbered_df._jdf.queryExecution().executedPlan().toString()
    ) == may_broadcast
    assert_rows_equal(numbered_df, rows.withColumns(expected_columns))


def test_empty_input_returns_no_rows(rows):
    for keys in ["key"], []:
        assert (
            Series.of(rows.limit(0), keys, ["at"])
            .sliding(neighbours, 30, 3)
            .numbered()
            .rows()
            .count()
            == 0
        )
