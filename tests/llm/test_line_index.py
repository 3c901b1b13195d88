"""Test the LSM-style line hash index against an in-memory dictionary of all lines."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenkeel.llm.line_index import DeduplicatedCorpus, LineIndex, dedup_lines
from evenkeel.streaming.feeds import follow
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

LINES = [
    *(random_text(i, 4) for i in range(40)),
    *(
        "All Rights Reserved",
        " \tall rights reserved\r",
        " all rights reserved",
        "\x0ball rights reserved\x0c",
    ),
    *(
        "ÉCOLE NORMALE",
        "école normale",
        "École normale",
        "KELVIN KELVIN",
        "kelvin kelvin",
    ),
    *("123456789", " 123456789 ", "1234567890", "😀" * 9, "😀" * 10, "", "   "),
]


def make_corpus(seed, ids):
    rng = random.Random(seed)
    return [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randrange(1, 7)))) for doc_id in ids
    ]


def reference_dedup(rows, owners=None, batch=0):
    """Deduplicate lines across documents, updating ``owners`` in place with each key's first (batch, doc_id)."""
    owners, result = {} if owners is None else owners, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        owner = (batch, doc_id)
        dropped = [
            i
            for i, key in enumerate(keys)
            if len(key) >= 10 and owners.setdefault(key, owner) != owner
        ]
        dropped_set = set(dropped)
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in dropped_set),
                len(lines),
                dropped,
            )
        )
    return sorted(result, key=repr)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("n_batches", [1, 6])
def test_dedup_matches_reference_for_any_batch_count(spark, no_broadcasts, n_batches):
    rows = (
        make_corpus(0, range(-20, 60))
        + list(enumerate(EDGE_CASE_TEXTS, 100))
        + make_corpus(1, [None, None, 7, -20])
    )
    rows += [(200, "said twice here\nSaid twice here")] * 2 + [
        (201, "said twice here\n")
    ]
    assert collect_sorted(
        dedup_lines(table(spark, rows), n_batches=n_batches)
    ) == reference_dedup(rows)


def test_handles_long_texts_hot_keys_and_empty_input(spark):
    many_lines = "\n".join(f"numbered line {i}" for i in range(60_000))
    rows = [
        (0, many_lines),
        (1, f"own\n{many_lines}"),
        (2, random_text(0, 200_000)),
        (3, random_text(0, 200_000).upper()),
    ]
    rows += [(doc_id, f"Accept our cookies\n{doc_id}") for doc_id in range(4, 3000)]
    assert collect_sorted(
        dedup_lines(table(spark, rows), n_batches=2)
    ) == reference_dedup(rows)
    assert collect_sorted(dedup_lines(table(spark, []))) == []


def test_earlier_batches_take_precedence_across_compactions(spark, tmp_path):
    owners = {}
    levels = []
    results = []
    index_dir = str(tmp_path / "it's a 100% index")
    for batch in range(6):
        rows, index = make_corpus(
            batch, range(90 - 10 * batch, 93 - 10 * batch)
        ), LineIndex(spark, index_dir)
        results.append(collect_sorted(index.add(table(spark, rows), f"day-{batch}")))
        assert results[-1] == reference_dedup(rows, owners, batch)
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0], [2, 0, 0]]

    files = [
        pq.read_table(file)
        for run in index.runs()
        for file in tmp_path.joinpath(run.path).glob("*.parquet")
    ]
    assert sum(map(len, files)) == len(owners)
    assert all(
        file == file.sort_by([("high", "ascending"), ("low", "ascending")])
        for file in files
    )
    written_paths = {str(path) for path in tmp_path.glob("*/v*/hashes")}
    assert set(index.obsolete_paths()) == written_paths - {
        run.path for run in index.runs()
    }
    assert (
        collect_sorted(index.add(table(spark, make_corpus(1, range(80, 83))), "day-1"))
        == results[1]
    )
    assert [run.level for run in index.runs()] == levels[-1]
    assert not spark.catalog.listTables(pattern="line_run*")


def test_failed_job_resumes_and_runs_are_joined_without_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = make_corpus(0, range(50))
    original_write = LineIndex._write
    plans = []

    def fail_on_last_batch(index, hashes, level, name):
        if name == "all.3":
            plans.append(hashes._jdf.queryExecution().executedPlan().toString())
            raise ConnectionError("made up for the test")
        return original_write(index, hashes, level, name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LineIndex, "_write", fail_on_last_batch)
        LineIndex(spark, tmp_path).add(table(spark, rows), "all", n_batches=4)
    assert collect_sorted(
        LineIndex(spark, tmp_path).add(table(spark, rows, 5), "all", n_batches=4)
    ) == reference_dedup(rows)
    assert LineIndex(spark, tmp_path).obsolete_paths() == []
    (plan,) = plans
    assert (plan.count("SortMergeJoin"), plan.count("Bucketed: true")) == (2, 2)
    assert plan.rindex("Exchange") < plan.index("Bucketed: true")


def test_stream_failure_between_index_and_output_writes_loses_no_lines(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        stream = spark.readStream.schema("doc_id long, text string").parquet(
            f"{tmp_path}/inbox"
        )
        follow(
            stream,
            DeduplicatedCorpus(spark, f"{tmp_path}/store"),
            f"{tmp_path}/checkpoint",
        ).awaitTermination()

    def add_then_fail(index, docs, name, original_add=LineIndex.add):
        original_add(index, docs, name)
        raise ConnectionError("made up for the test")

    batches = [make_corpus(0, range(20, 30)), make_corpus(1, [*range(10), None])]
    owners = {}
    assert DeduplicatedCorpus(spark, f"{tmp_path}/store").read().collect() == []
    table(spark, batches[0]).select("doc_id", "text").write.parquet(f"{tmp_path}/inbox")
    run_stream()
    table(spark, batches[1]).select("doc_id", "text").write.mode("append").parquet(
        f"{tmp_path}/inbox"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(LineIndex, "add", add_then_fail)
        run_stream()
    run_stream()
    corpus = DeduplicatedCorpus(spark, f"{tmp_path}/store")
    corpus.apply("batch-1", table(spark, batches[1]))
    for batch, rows in enumerate(batches):
        assert collect_sorted(
            corpus.read().where(f"load_id = 'batch-{batch}'").drop("load_id")
        ) == reference_dedup(rows, owners, batch)


def test_retry_reuses_batches_from_first_attempt(spark, tmp_path):
    rows = make_corpus(0, range(20))
    index = LineIndex(spark, tmp_path)
    index.add(table(spark, rows), "all", n_batches=2)
    assert collect_sorted(index.add(table(spark, rows), "all")) == reference_dedup(rows)


def test_rejects_conflicting_or_invalid_name_without_modifying_index(spark, tmp_path):
    rows = [(1, "a line of its own"), (2, "and another line")]
    index = LineIndex(spark, tmp_path)
    index.add(table(spark, rows), "monday")
    for conflicting_rows in [(3, "nobody has this line")], [
        (2, rows[0][1]),
        (1, rows[1][1]),
    ]:
        with pytest.raises(ValueError, match="other documents"):
            index.add(table(spark, conflicting_rows), "monday")
    with pytest.raises(ValueError, match="only letters"):
        index.add(table(spark, rows), "../monday")
    assert len(index.runs()) == 1
    assert collect_sorted(
        index.add(table(spark, rows[::-1]), "monday")
    ) == reference_dedup(rows)
