"""Tests for settings file parsing, job restarts and the CLI."""

from contextlib import closing

import pytest

from evenkeel.__main__ import main
from evenkeel.errors import SettingsError
from evenkeel.plans import allocation, catalog, models
from evenkeel.settings import (
    IndicatorSettings,
    AllocationLimits,
    LotSettings,
    SignalSettings,
    TradingSettings,
)
from evenkeel.sources.tables import read_table
from evenkeel.streaming.catalog import LIVE_TABLES
from evenkeel.studies import runner
from evenkeel.studies.signals import WITH_ALL_EXTRAS
from tests import plain_reader
from tests.support import (
    assert_rows_equal,
    group_rows,
    read_published_csv,
    sql_rows,
    read_table_rows,
)

SETTINGS = """
[signal]
input = "charts"
format = "chart_exports"
model_inputs = ["k", "d"]
barriers = { profit = 0.9, loss = 0.9 }
boosting = { rounds = 2 }

[capped]
input = "strategies"
format = "strategy_folder"
output = "weights"
budget = 10

[lots]
input = "missing.csv"
format = "master_sheet"
"""


@pytest.fixture
def workspace(awkward_dir, tmp_path):
    """Create a typical user workspace with raw input files and a settings file."""
    reports = [
        file
        for file in read_table_rows(awkward_dir, "report_files")
        if file["portfolio_id"] == 6
    ]
    charts = [
        file
        for file in read_table_rows(awkward_dir, "bar_files")
        if file["bar_file_id"] == 1
    ]
    for subdir, files in ("strategies", reports), ("charts", charts):
        (tmp_path / subdir).mkdir()
        for file in files:
            (tmp_path / subdir / file["file_name"]).write_bytes(file["file_bytes"])
    (tmp_path / "settings.toml").write_text(SETTINGS)
    return tmp_path


def load(workspace, *modes):
    return runner.load_jobs(
        modes, workspace / "settings.toml", str(workspace), str(workspace / "out")
    )


def test_packaged_settings_match_defaults():
    jobs = runner.load_jobs(list(runner.STUDIES), None, "in", "out")
    defaults = [
        SignalSettings(),
        AllocationLimits(21),
        LotSettings(),
        IndicatorSettings(),
        TradingSettings(gap=7),
    ]
    assert [job.settings for job in jobs] == [*defaults, WITH_ALL_EXTRAS, None]
    assert [job.decimal_mark for job in jobs] == [
        None,
        ",",
        ",",
        None,
        None,
        None,
        "per_file",
    ]


@pytest.mark.parametrize(
    ("mode", "change", "complaint"),
    [
        ("genetic", ("", ""), "Unknown mode: genetic"),
        ("capped", ("budget", "budjet"), "Unknown setting: budjet"),
        ("capped", ("budget = 10", "budget = -1"), "must be positive"),
        ("capped", ("budget = 10", 'budget = "ten"'), "budget"),
        ("capped", ("budget = 10", "min_share = 0.3"), "smallest share"),
        ("capped", ("budget = 10", 'decimal_mark = ";"'), "decimal mark is one of"),
        (
            "signal",
            ("boosting = { rounds = 2 }", 'decimal_mark = "."'),
            "Unknown setting: decimal_mark",
        ),
        (
            "signal",
            ("boosting = { rounds = 2 }", "windows = { long = 1 }"),
            "at least two bars",
        ),
        ("signal", ("boosting = { rounds = 2 }", "gap = -1"), "cannot be negative"),
        (
            "lots",
            ('format = "master_sheet"', "search = { mutation_rate = 2 }"),
            "chances from 0 to 1",
        ),
        ("signal", ("chart_exports", "master_sheet"), "Unknown format"),
        ("lots", ('input = "missing.csv"', ""), "no input"),
        ("lots", ("[lots]", "[lots"), "Cannot read"),
    ],
)
def test_invalid_settings_are_rejected_before_reading_data(
    workspace, mode, change, complaint
):
    (workspace / "settings.toml").write_text(SETTINGS.replace(*change))
    with pytest.raises(SettingsError, match=complaint):
        load(workspace, mode)


def test_restart_skips_completed_modes_and_reruns_interrupted_mode(spark, workspace):
    jobs = load(workspace, "signal", "lots", "capped")
    progress_dir = str(workspace / "progress")
    with closing(runner.run_jobs(spark, jobs, progress_dir)) as interrupted_run:
        assert next(interrupted_run).status == "ran"
    # Simulate the partial output of a run that was interrupted mid-write.
    (workspace / "out/weights/v000001-csv/weights").mkdir(parents=True)
    (workspace / "out/weights/v000001-csv/weights/part-0.csv").write_text(
        "portfolio_id,str"
    )

    outcomes = list(runner.run_jobs(spark, jobs, progress_dir))
    assert [outcome.status for outcome in outcomes] == ["skipped", "no_input", "ran"]
    assert sorted(map(tuple, runner.summarise(spark, outcomes).collect())) == [
        ("capped", 6, 1, 0),
        ("lots", 0, 0, 0),
        ("signal", 131, 1, 0),
    ]
    assert {
        row["label"]
        for row in read_published_csv(workspace / "out/signal", "labelled_features")
    } == {"0"}
    assert [
        outcome.status for outcome in runner.run_jobs(spark, jobs[:1], progress_dir)
    ] == ["ran"]


def test_restart_with_changed_settings_reruns_mode(spark, workspace):
    progress_dir = str(workspace / "progress")
    next(runner.run_jobs(spark, load(workspace, "signal"), progress_dir))
    (workspace / "settings.toml").write_text(SETTINGS.replace("0.9", "0.01"))
    assert (
        next(runner.run_jobs(spark, load(workspace, "signal"), progress_dir)).status
        == "ran"
    )


def test_simulated_restart_reports_saved_output_counts(spark, awkward_dir):
    labelled_df = models.signal_study(spark, awkward_dir)
    n_strategies = len(
        group_rows(
            plain_reader.preferred_matrix(awkward_dir), "portfolio_id", "strategy"
        )
    )
    assert sorted(
        map(tuple, allocation.study_runner(spark, awkward_dir).collect())
    ) == [
        ("capped", n_strategies, 5, 2),
        ("lots", n_strategies, 5, 2),
        ("signal", labelled_df.count(), 3, 0),
    ]


def test_cli_commands(spark, workspace, awkward_dir, capsys, monkeypatch):
    monkeypatch.setattr("evenkeel.__main__.build_session", lambda: spark)
    dir_args = ["--input-dir", str(workspace), "--output-dir", str(workspace / "out")]
    assert (
        main(
            ["run", "capped", "--settings", str(workspace / "settings.toml"), *dir_args]
        )
        == 0
    )
    assert sum(
        float(row["optimal_weight"])
        for row in read_published_csv(workspace / "out/weights", "weights")
    ) == pytest.approx(10)
    assert main(["inspect", str(workspace / "charts")]) == main(["list"]) == 0
    assert main(["query", "linear_cost_model", "--data-dir", awkward_dir]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("capped: ran", "20_period", "spread_bps", *catalog.queries())
    )
    assert (
        main(["run", "nonsense", *dir_args])
        == main(["query", "nonsense", "--data-dir", awkward_dir])
        == 2
    )


def test_cli_review_reads_saved_study_outputs(spark, workspace, monkeypatch):
    monkeypatch.setattr("evenkeel.__main__.build_session", lambda: spark)
    args = ["signal", "capped", "--settings", str(workspace / "settings.toml")]
    args += ["--input-dir", str(workspace), "--output-dir", str(workspace / "out")]
    assert main(["review", *args]) == 2
    assert main(["run", *args]) == main(["review", *args]) == 0
    assert len(read_published_csv(workspace / "out/weights/review", "summary")) == 6
    assert (
        len(read_published_csv(workspace / "out/signal/exploration", "z_scores")) == 131
    )
    assert {
        row["feature"]
        for row in read_published_csv(workspace / "out/signal/review", "importances")
    } == {"k", "d"}


def test_cli_follow_streams_inbox_into_live_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("evenkeel.__main__.build_session", lambda: spark)
    inbox_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    for name in "trades", "strategy_weights", "price_bars":
        read_table(spark, awkward_dir, name).write.parquet(f"{inbox_dir}/{name}")
    for _ in range(2):
        assert (
            main(["follow", "equity", "--inbox", inbox_dir, "--store", store_dir]) == 0
        )
    assert (
        main(
            [
                "follow",
                "scores",
                "--inbox",
                inbox_dir,
                "--store",
                str(tmp_path / "scores"),
            ]
        )
        == 2
    )
    _, open_table = LIVE_TABLES["equity"]
    assert_rows_equal(
        open_table(spark, store_dir, inbox_dir).read(),
        sql_rows(awkward_dir, "stream_equity_monitor"),
        1e-6,
    )
