"""Tests that published outputs and stored tables stay consistent across reruns, replays and failures."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from evenkeel.operators.rows import create_local_df
from evenkeel.runtime import (
    materialize,
    new_scratch_path,
    materialize_as_table,
    get_shared_dir,
)
from evenkeel.sources import stored_table
from evenkeel.sources.outputs import Output
from evenkeel.sources.storage import Storage
from evenkeel.sources.stored_table import HashBuckets, StoredTable
from tests.awkward_tables import DST_TRANSITION, NAMES
from tests.support import assert_rows_equal


def fail_on_compute(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.repartition(2).where(
        F.raise_error(F.concat(F.lit("stopped "), F.spark_partition_id())).isNull()
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    names = [
        *NAMES,
        None,
        "two\nlines",
        "cr\rlf\r\n",
        '"',
        '""',
        "\\N",
        "null",
        "\ufeffmarked",
        "\t",
        "\x00",
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7e308, math.nan, math.inf, -math.inf, None]
    times = [
        DST_TRANSITION,
        datetime(1678, 1, 1, 0, 0, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    rows = [
        (
            name,
            i,
            numbers[i % 7],
            times[i % 4],
            date(2024, 2, 29),
            Decimal("-0.0001"),
            i % 2 == 0,
        )
        for i, name in enumerate(names)
    ]
    df = create_local_df(
        spark,
        rows,
        "name string, no int, x double, at timestamp_ntz, day date, pnl decimal(38,4), flag boolean",
    )
    assert_rows_equal(
        Output(spark, tmp_path / "not/yet/there").publish_and_reload(table=df), df
    )


def test_publish_replaces_output_only_on_success(spark, tmp_path):
    output = Output(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.read("numbers", "id bigint")
    output.publish(numbers=spark.range(5))
    with pytest.raises(Exception, match="stopped"):
        output.publish(numbers=spark.range(9), other=fail_on_compute(spark.range(9)))
    assert output.read("numbers", "id bigint").count() == 5
    assert output.publish_and_reload(numbers=spark.range(2)).count() == 2
    assert len(output.obsolete_paths()) == 2
    assert (tmp_path / "CURRENT").read_text() == "v000003-csv\n"


def open_table(spark, table_dir):
    return StoredTable(
        spark, table_dir, "key int, value int", ["key"], F.floor(F.col("key") / 100)
    )


def make_entries(spark, values):
    return create_local_df(spark, values.items(), "key int, value int")


def test_upserts_and_deletes_are_atomic_and_idempotent(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert table.read().count() == 0
    table.commit("first", make_entries(spark, {1: 10, 2: 20, 3: 30}))
    with pytest.raises(Exception, match="stopped"):
        table.commit("second", fail_on_compute(make_entries(spark, {1: 99})))
    assert dict(table.read().collect()) == {1: 10, 2: 20, 3: 30}

    reopened = open_table(spark, tmp_path)
    reopened.commit(
        "second",
        make_entries(spark, {1: 11, 2: None, 4: 40}),
        delete_where=F.isnull("value"),
    )
    reopened.commit("first", make_entries(spark, {1: 10, 2: 20, 3: 30}))
    assert dict(reopened.read().collect()) == {1: 11, 3: 30, 4: 40}
    assert reopened.applied_loads() == ["first", "second"]


def test_snapshots_preserve_rows_and_load_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "LOADS_PER_SNAPSHOT", 2)
    table = open_table(spark, tmp_path)
    for i in 0, 1, 2, 0:
        table.commit(
            f"n{i}", make_entries(spark, {i: 1, 9: i, i - 1: None}), F.isnull("value")
        )
    assert dict(table.read().collect()) == {2: 1, 9: 2}
    assert len(table.obsolete_paths()) == 2


def test_reads_and_snapshots_prune_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "LOADS_PER_SNAPSHOT", 2)
    table = open_table(spark, tmp_path)
    table.commit("wide", make_entries(spark, {1: 1, 2: 1, 101: 1, 201: 1}))
    table.commit("narrow", make_entries(spark, {1: 2}))
    assert [path.name for path in tmp_path.glob("*snapshot/rows/part=*")] == ["part=0"]
    matched_df = table.read(like=make_entries(spark, {1: 0, 201: 0, 301: 0}))
    assert dict(matched_df.collect()) == {1: 2, 201: 1}
    assert sorted(Path(file).parent.name for file in matched_df.inputFiles()) == [
        "part=0",
        "part=2",
    ]


def test_compacts_small_loads_without_rewriting_large_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "LOADS_PER_SNAPSHOT", 3)
    table = StoredTable(spark, tmp_path, "key int, value int", ["key"], F.lit(0))
    table.commit(
        "large", spark.range(20_000).selectExpr("int(id) AS key", "hash(id) AS value")
    )
    table.commit("a", make_entries(spark, {1: None, 2: 5}), F.isnull("value"))
    table.commit("b", make_entries(spark, {2: 6}))
    assert sorted(
        Path(path).parents[1].name[8:] for path in table.obsolete_paths()
    ) == ["load-a", "load-b"]
    assert table.read().count() == 19_999
    assert dict(table.read(like=make_entries(spark, {1: 0, 2: 0})).collect()) == {2: 6}


def test_bucket_splitting_limits_bytes_read_by_key_lookups(
    spark, tmp_path, monkeypatch
):
    def reopen_table():
        return StoredTable(
            spark,
            tmp_path,
            "owner long, day long, value long",
            ["owner", "day"],
            HashBuckets("owner"),
        )

    def get_input_bytes(df):
        return sum(
            Path(file.removeprefix("file://")).stat().st_size
            for file in df.inputFiles()
        )

    monkeypatch.setattr(stored_table, "BUCKET_BYTES", 20_000)
    columns = [
        "nullif(id div 50, 7) AS owner",
        "id % 50 AS day",
        "xxhash64(id) AS value",
    ]
    history_df = spark.range(500_000).selectExpr(*columns)
    reopen_table().commit("history", history_df)
    batch_df = materialize(
        history_df.where("day = 3 AND coalesce(owner, 7) % 200 = 7").withColumn(
            "value", F.col("day")
        )
    )
    reopen_table().commit("today", batch_df)
    matched_df = reopen_table().read(like=batch_df, on=["owner"])
    full_df = reopen_table().read()
    assert tuple(matched_df.selectExpr("count(*)", "count_if(value = 3)").first()) == (
        50 * 50,
        50,
    )
    assert full_df.count() == 500_000
    assert get_input_bytes(matched_df) < 0.15 * get_input_bytes(full_df)
    assert "In(owner" in matched_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("most_pushed", "scanned_share"), [(1_000, 0.15), (1, 1)])
def test_predicate_pushdown_skips_most_pages_of_large_partition(
    spark, tmp_path, monkeypatch, most_pushed, scanned_share
):
    monkeypatch.setattr(stored_table, "PUSHED_VALUES", most_pushed)
    table = StoredTable(
        spark,
        tmp_path,
        "symbol string, tick long, value long",
        ["symbol", "tick"],
        F.lit(202401),
    )
    history_df = spark.range(900_000).selectExpr(
        "string(id % 300) AS symbol", "id AS tick", "xxhash64(id) AS value"
    )
    table.commit("history", history_df)
    lookup_df = materialize(history_df.where("symbol IN ('17', '250')"))
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        matched_df = table.read(like=lookup_df)
        assert sorted(matched_df.collect()) == sorted(lookup_df.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        6_000
        <= scan.metrics().apply("numOutputRows").value()
        <= scanned_share * 900_000
    )


def test_directory_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    writer_a = open_table(spark, tmp_path)
    writer_b = open_table(spark, tmp_path)
    writer_a.commit("a", make_entries(spark, {1: 1}))
    listed_dirs, original_names = [], Storage.names
    monkeypatch.setattr(
        Storage,
        "names",
        lambda storage, folder: listed_dirs.append(folder)
        or original_names(storage, folder),
    )
    writer_a.commit("b", make_entries(spark, {2: 2}))
    assert str(tmp_path) not in listed_dirs
    writer_b.commit("c", make_entries(spark, {3: 3}))
    writer_a.commit("d", make_entries(spark, {1: 4}))
    assert dict(writer_b.read().collect()) == {1: 4, 2: 2, 3: 3}


def test_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="may hold only"):
        open_table(spark, tmp_path).commit("../elsewhere", make_entries(spark, {1: 1}))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize_as_table(df.join(df, "id").join(df, "id"))
    assert (
        len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= 100
    )
    assert sorted(df.collect()) == [(0,), (1,), (2,)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
