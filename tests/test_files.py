"""Tests for distributed file listing and reading, and for parallel writes to a single large file."""

import random
from pathlib import Path

import pytest
from pyspark.sql import Row

from evenkeel.errors import NoUsableInputError
from evenkeel.operators.rows import create_local_df
from evenkeel.runtime import get_shared_dir
from evenkeel.sources import single_files
from evenkeel.sources.listing import Tree
from evenkeel.sources.raw_files import read_raw
from evenkeel.sources.single_files import write_csv_per_key, write_lines
from evenkeel.sources.storage import Storage

FILES = {
    "a.csv": b"1",
    "_b 50%.csv": b"2",
    "_SUCCESS": b"marker",
    ".hidden.csv": b"3",
    "empty.csv": b"",
    "ação [1]+#.csv": b"\xff\x00",
    "sub/c.csv": b"4",
    "_private/deep/d.txt.gz": b"5",
}
SKIPPED_FILES = {"_SUCCESS", ".hidden.csv", "empty.csv"}


@pytest.fixture
def root(tmp_path):
    for name, content in (FILES | {".a.csv.crc": b""}).items():
        (tmp_path / "ré 100%" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "ré 100%" / name).write_bytes(content)
    return tmp_path / "ré 100%"


def contents(files_df, prefix):
    return {
        row.path.removeprefix(f"{prefix}/"): row.content and bytes(row.content)
        for row in files_df.collect()
    }


@pytest.mark.parametrize(
    ("pattern", "recursive"),
    [
        ("", True),
        (r"/*\[1?*", True),
        *((glob, False) for glob in ("/", "/_b 50%.csv", "/*.csv", "/{s,_p}*/[cd]*")),
    ],
)
def test_distributed_listing_matches_filesystem_listing(
    spark, root, pattern, recursive
):
    listing = Storage(spark, str(root)).file_sizes(f"{root}{pattern}", recursive)
    expected = {
        name: None if name in SKIPPED_FILES else FILES[name]
        for name in (p.split("100%/")[1] for p, _ in listing)
    }
    assert (
        contents(read_raw(spark, f"{root}{pattern}", recursive), f"file:{root}")
        == expected
        != {}
    )


def test_unsupported_filesystem_fallback_returns_same_rows(spark, root, monkeypatch):
    (root / "sub/_e.csv").write_bytes(b"6")
    distributed_result = contents(read_raw(spark, f"{root}/sub"), f"file:{root}")
    assert (
        contents(read_raw(spark, f"{root}/{{sub/c,sub/_e}}.csv"), f"file:{root}")
        == distributed_result
    )
    monkeypatch.setattr(Storage, "real_url", lambda *_: "unknown://store/folder")
    assert Tree.at(spark, f"{root}/sub") is None
    assert (
        contents(read_raw(spark, f"{root}/sub"), f"file:{root}") == distributed_result
    )
    assert distributed_result == {"sub/c.csv": b"4", "sub/_e.csv": b"6"}


def test_resolves_viewfs_mounts_and_raises_when_no_files_match(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports/_a.csv").write_bytes(b"1")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.desk.link./in", tmp_path.as_uri()
    )
    assert Tree.at(spark, "viewfs://desk/in/reports").url.startswith("file:")
    assert contents(
        read_raw(spark, "viewfs://desk/in/reports"), "viewfs://desk/in"
    ) == {"reports/_a.csv": b"1"}
    for pattern in "nowhere", "reports/*.xls":
        with pytest.raises(NoUsableInputError):
            read_raw(spark, f"{tmp_path}/{pattern}")


def test_py4j_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(args[0]) or original_send(*args, **kwargs),
    )
    n_calls = {}
    for n_files in 3, 3000:
        for i in range(n_files):
            (tmp_path / f"{n_files}/{i % 50}").mkdir(parents=True, exist_ok=True)
            (tmp_path / f"{n_files}/{i % 50}/_{i}.csv").write_text("x")
        calls.clear()
        assert (
            read_raw(spark, f"{tmp_path}/{n_files}", True)
            .where("content = binary('x')")
            .count()
            == n_files
        )
        n_calls[n_files] = sum(command.startswith("c\n") for command in calls)
    assert 0 < n_calls[3000] <= n_calls[3]


@pytest.mark.parametrize(
    "route", ["placed by tasks", "streamed by a task", "streamed through Hadoop"]
)
def test_writes_one_sorted_file_per_key_from_bounded_part_files(
    spark, tmp_path, monkeypatch, route
):
    if route != "placed by tasks":
        monkeypatch.setattr(single_files, "_MOUNTED", "elsewhere:")
    if route == "streamed through Hadoop":
        monkeypatch.setattr(Storage, "real_url", lambda *_: "unknown://store/folder")
    row_counts = {"hot": 900, "a:b": 101, "small": 100, "one": 1}
    shared_dir = Path(get_shared_dir(spark))
    rows = [
        (key, i, f"é;{i}") for key, n_rows in row_counts.items() for i in range(n_rows)
    ]
    df = create_local_df(
        spark,
        random.Random(0).sample(rows, len(rows)),
        "key string, no int, text string",
    )
    existing_parts = set(shared_dir.glob("parts-*/*/*.csv"))
    write_csv_per_key(
        df.repartition(3), "key", ["no"], str(tmp_path / "out"), part_rows=100, sep=";"
    )

    for key, n_rows in row_counts.items():
        (file,) = (tmp_path / "out" / f"key={key}".replace(":", "%3A")).glob("[!.]*")
        assert file.read_bytes().decode() == "no;text\n" + "".join(
            f'{i};"é;{i}"\n' for i in range(n_rows)
        )
    part_sizes = [
        part.read_bytes().count(b"\n")
        for part in set(shared_dir.glob("parts-*/*/*.csv")) - existing_parts
    ]
    assert sum(part_sizes) == 1001 and max(part_sizes) <= 150


@pytest.mark.parametrize("n_lines", [0, 1, 5000])
def test_write_lines_prepends_header_and_does_not_overwrite(spark, tmp_path, n_lines):
    lines_df = spark.range(n_lines).selectExpr(
        "-id AS place", "concat('nº ', id) AS line"
    )
    path = tmp_path / "a/b.txt"
    write_lines(lines_df, ["place"], str(path), ["Título", "x"])
    assert path.read_bytes().decode().split("\n") == [
        "Título",
        "x",
        *(f"nº {i}" for i in range(n_lines)[::-1]),
        "",
    ]
    with pytest.raises(FileExistsError):
        write_lines(lines_df, ["place"], str(path))


def test_part_writes_are_order_independent_and_idempotent(tmp_path):
    for name, offset in ("cc", 4), ("bbb", 1), ("a", 0), ("bbb", 1), ("a", 0):
        (tmp_path / name).write_text(name)
        single_files._write_part_at_offset(
            b"> ",
            Row(
                path=f"file:{tmp_path}/{name}",
                target=f"file:{tmp_path}/whole",
                offset=offset,
            ),
        )
    assert (tmp_path / "whole").read_text() == "> abbbcc"
