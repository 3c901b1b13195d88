"""Tests that reading reports by byte range gives the same results as reading whole files."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.runtime import FILE_BYTES_KEY
from evenkeel.sources import line_ranges, raw_files
from evenkeel.sources.large_sheets import read_sheet_records
from evenkeel.sources.listing import Tree
from evenkeel.sources.reports import validate_records
from evenkeel.sources.storage import Storage
from evenkeel.studies.ingest import ReportInput
from tests.support import assert_rows_equal, group_rows, collect_rows

RANGE_BYTES = 199
HEADER = "Estratégia;Data;Ativo;Resultado"


def trades(amount_template="({no},50)"):
    """Generate synthetic trade lines, including blank lines, lines with extra fields and invalid dates."""
    lines = [
        f'"s;{i % 3}";{i % 33}/01/2024;x;{amount_template.format(no=i)}'
        + ";" * (i % 11 == 0)
        for i in range(60)
    ]
    return [line if i % 7 else "" for i, line in enumerate(lines)]


TREE = {
    "1/master.csv": "\r\n".join(
        [HEADER, *trades(), f"long;01/02/2024;{'x' * 900};1"]
    ).encode("utf-8-sig"),
    "1/strategies/_late accent.csv": "\r".join(
        ["Extrato", "", "x;Data;y;Lucro", *trades(), "é"]
    ).encode("latin-1"),
    "1/strategies/point 50%.csv": "\n".join([HEADER, *trades("{no}.25"), ""]).encode(),
    "1/strategies/small.csv": f"{HEADER}\na;01/02/2024;x;1,5".encode(),
    "2/master.csv": "\n".join([HEADER, *trades()]).encode() + b"\n\xff",
    "2/strategies/marked.csv": "\n".join(["Data;a;b;Lucro", *trades()]).encode(
        "utf-8-sig"
    )
    + b"\n\xff",
    "2/strategies/blank.csv": b"\n" * 500,
    "2/strategies/empty.csv": b"",
    "3/strategies/twice.csv": "\n".join([HEADER, *trades()]).encode(),
    "3/strategies/twice.csv.csv": f"{HEADER}\na;01/02/2024;x;7".encode(),
}


@pytest.fixture
def root(spark, tmp_path):
    for name, content in TREE.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    spark.conf.set(FILE_BYTES_KEY, RANGE_BYTES)
    yield tmp_path
    spark.conf.unset(FILE_BYTES_KEY)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\r", b"\n", b"\r\n", b"a", b"\x0b\x85", b"longer"])),
    *[st.integers(1, 9)] * 3,
)
def test_each_line_is_read_exactly_once_for_any_split_boundaries(
    fragments, range_bytes, probe_bytes, chunk_bytes
):
    content = b"".join(fragments)
    file = pa.BufferReader(content + b"\nwritten after the listing")
    offsets = range(0, len(content), range_bytes)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(line_ranges, "_PROBE_BYTES", probe_bytes)
        patch.setattr(line_ranges, "_STRETCH_BYTES", chunk_bytes)
        ranges = (
            line_ranges.iter_lines_in_range(
                file, start, start + range_bytes, len(content)
            )
            for start in offsets
        )
        assert [
            line for chunks in ranges for lines in chunks for line in lines
        ] == content.splitlines()


def test_large_file_is_split_across_tasks(spark, root):
    tree = Tree.at(spark, f"{root}/1/master.csv")
    lines = collect_rows(
        line_ranges.read_raw_lines(tree, tree.files(spark)).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    sorted_lines = sorted(lines, key=lambda line: (line["split"], line["position"]))
    assert [line["content"] for line in sorted_lines] == TREE[
        "1/master.csv"
    ].splitlines()
    assert len(group_rows(lines, "split")) > 5 and len(group_rows(lines, "task")) > 1


def test_range_reads_match_whole_file_reads_for_mixed_file_sizes(
    spark, root, no_broadcasts
):
    range_input = ReportInput.of_tree(spark, str(root), "per_file")
    whole_file_input = ReportInput.of_files(
        raw_files.read_portfolio_tree(spark, str(root)), "per_file"
    )
    records = collect_rows(range_input.records)
    assert_rows_equal(records, collect_rows(whole_file_input.records))
    assert {row["decimal_mark"] for row in records} == {",", "."}
    assert {row["outcome"] for row in records} == {
        "kept",
        "bad_date",
        "too_long",
        "unusable",
    }
    skipped_files = collect_rows(range_input.left_out()["skipped_files"])
    assert_rows_equal(
        skipped_files, collect_rows(whole_file_input.left_out()["skipped_files"])
    )
    assert sorted(row["reason"] for row in skipped_files) == [
        "empty",
        "no_amount",
        "no_date",
        "no_strategy",
        "replaced",
    ]
    assert (
        max(len(row["file_bytes"] or b"") for row in collect_rows(range_input.files))
        < 500
    )


def test_large_non_report_file_is_listed_as_skipped_without_being_read(spark, root):
    (root / "4").mkdir()
    (root / "4/a.csv").write_bytes(TREE["1/strategies/small.csv"])
    (root / "4/backup.zip").write_bytes(bytes(range(256)))
    report_input = ReportInput.of_folder(spark, f"{root}/4", portfolio_id=4)
    assert report_input.records.select(
        "portfolio_id", "strategy", "outcome"
    ).collect() == [(4, "a", "kept")]
    skipped_df = report_input.left_out()["skipped_files"].select(
        "file_name", "reason", "columns_found"
    )
    assert skipped_df.collect() == [("backup.zip", "not_a_report", "")]


@pytest.mark.parametrize("tasks_can_open", [True, False])
def test_hidden_sheet_file_is_copied_only_if_tasks_cannot_open_it(
    spark, root, monkeypatch, tasks_can_open
):
    (root / "_desk.csv").write_bytes(TREE["1/master.csv"])
    expected = collect_rows(
        validate_records(raw_files.read_master_sheet(spark, f"{root}/_desk.csv")).drop(
            "file_id"
        )
    )
    if tasks_can_open:
        monkeypatch.delattr(Storage, "copy")
    else:
        monkeypatch.setattr(Storage, "real_url", lambda *_: "unknown://store/folder")
    assert_rows_equal(
        collect_rows(
            read_sheet_records(spark, f"{root}/_desk.csv", portfolio_id=1).drop(
                "file_id"
            )
        ),
        expected,
    )
