"""A run of several studies does shared work once. All reports, results and costs are made up for the tests."""

import re
import sys
from datetime import datetime

import numpy as np

from evenkeel.kernels.dominance import assign_pareto_fronts
from evenkeel.operators.export_inputs import input_values, label_exports
from evenkeel.operators.ledger import DailyResults
from evenkeel.operators.series_models import predict_per_series
from evenkeel.settings import (
    AllocationLimits,
    LotSettings,
    SearchSettings,
    SignalSettings,
)
from evenkeel.sources.tables import read_table
from evenkeel.studies import runner
from tests.support import read_published_csv, write_table


def run_on_sheet(spark, work_dir, lines, *job_specs):
    content = "\n".join(["data;strategy;resultado;note", *lines]).encode()
    write_table(
        work_dir,
        "report_files",
        [(1, 1, "master", "master.csv", datetime(2024, 2, 1), content)],
    )
    settings = {
        "capped": AllocationLimits(),
        "lots": LotSettings(2, SearchSettings(population=4, generations=1)),
    }
    jobs = [
        runner.Job(
            mode,
            f"{work_dir}/report_files.parquet",
            "table",
            f"{work_dir}/{i}",
            settings[mode],
            decimal_separator,
        )
        for i, (mode, decimal_separator) in enumerate(job_specs)
    ]
    return [
        outcome.status
        for outcome in runner.run_jobs(spark, jobs, f"{work_dir}/progress")
    ]


def test_reports_are_parsed_once_per_decimal_separator(spark, tmp_path, monkeypatch):
    calls = []
    original_of_reports = DailyResults.of_reports
    monkeypatch.setattr(
        DailyResults,
        "of_reports",
        lambda trades: calls.append(trades) or original_of_reports(trades),
    )
    lines = [
        "01/01/2024;a;1,5;",
        "01/01/2024;a;1,5;",
        "02/01/2024;a;;",
        "03/01/2024;;7;",
        ";a;7;",
        "",
    ]
    assert (
        run_on_sheet(
            spark, tmp_path, lines, ("capped", ","), ("lots", "."), ("lots", ",")
        )
        == ["ran"] * 3
    )
    assert len(calls) == 2
    assert [
        float(read_published_csv(tmp_path / job, "lots")[0]["total_profit"])
        for job in "12"
    ] == [60, 6]


def test_every_mode_returns_no_input_for_empty_reports(spark, tmp_path):
    assert (
        run_on_sheet(spark, tmp_path, [], ("capped", ","), ("lots", ","))
        == ["no_input"] * 2
    )


def test_export_labelling_and_prediction_share_a_shuffle(spark, awkward_dir, capsys):
    settings = SignalSettings()
    labelled_df = label_exports(read_table(spark, awkward_dir, "bar_files"), settings)
    predict_per_series(labelled_df, input_values(settings)).explain("formatted")
    assert len(re.findall(r"\) Exchange\n", capsys.readouterr().out)) == 2


def test_pareto_front_assignment_is_vectorized_across_sets():
    def count_c_calls(n_sets):
        costs = np.array([[[0, 1, 1, 1, 2]], [[1, 0, 0, 1, 2]]]).repeat(n_sets, axis=1)
        sort_order = costs.argsort(kind="stable")
        is_duplicate = ~np.diff(costs, prepend=-1).any(axis=0)
        events, previous_profiler = [], sys.getprofile()
        sys.setprofile(lambda _, event, __: events.append(event))
        try:
            front_ranks = assign_pareto_fronts(sort_order, is_duplicate, 5)
        finally:
            sys.setprofile(previous_profiler)
        assert front_ranks.tolist() == [[0, 0, 5, 1, 2]] * n_sets
        return events.count("c_call")

    assert count_c_calls(30) == count_c_calls(1)
