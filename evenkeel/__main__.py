"""Command-line entry point. Run with ``python -m evenkeel`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from evenkeel.errors import ValidationError, NoUsableInputError, SettingsError
from evenkeel.plans import catalog
from evenkeel.runtime import build_session
from evenkeel.settings import DECIMAL_MARKS, SIGNAL_CONFIDENCE, LiveSettings
from evenkeel.sources.delimited import audit_schemas
from evenkeel.sources.outputs import Output
from evenkeel.sources.raw_files import read_in_chunks
from evenkeel.streaming import feeds
from evenkeel.streaming.catalog import LIVE_TABLES
from evenkeel.studies import runner, signals


def run_studies(arguments: argparse.Namespace) -> int:
    jobs = runner.load_jobs(
        arguments.modes, arguments.settings, arguments.input_dir, arguments.output_dir
    )
    spark = build_session()
    outcomes = list(runner.run_jobs(spark, jobs, f"{arguments.output_dir}/progress"))
    for outcome in outcomes:
        print(
            f"{outcome.job.mode}: {outcome.status}"
            + (f", saved in {outcome.path}" if outcome.path else "")
        )
        if outcome.path:
            Output(spark, outcome.job.output).read_untyped(
                outcome.job.study.report
            ).show(arguments.rows, 40)
    runner.summarise(spark, outcomes).show()
    return int(any(outcome.path is None for outcome in outcomes))


def review_study(arguments: argparse.Namespace) -> int:
    for job in runner.load_jobs(
        arguments.modes, arguments.settings, arguments.input_dir, arguments.output_dir
    ):
        runner.run_job_review(build_session(), job).show(arguments.rows, 40)
        print(f"{job.mode}: reviewed in {job.output}/review")
    return 0


def score_exports(arguments: argparse.Namespace) -> int:
    files = runner.BAR_READERS[arguments.format](build_session(), arguments.path)
    ranked_df = signals.run_export_scoring(
        files, arguments.models, arguments.output_dir, arguments.confidence
    )
    ranked_df.orderBy("signal_rank").show(arguments.rows)
    return 0


def run_query(arguments: argparse.Namespace) -> int:
    query = catalog.queries().get(arguments.name)
    if query is None:
        raise SettingsError(
            f"Unknown query: {arguments.name}. The list command shows them all."
        )
    result_df = query(build_session(), arguments.data_dir)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows)
    return 0


def follow_feeds(arguments: argparse.Namespace) -> int:
    signal_settings = runner.load_signal_settings(arguments.settings)
    settings = LiveSettings(
        signal_settings, arguments.confidence, arguments.decimal_mark
    )
    spark = build_session()
    sources, open_table = LIVE_TABLES[arguments.table]
    stream = feeds.read_inboxes(
        spark,
        {name: f"{arguments.inbox}/{name}" for name in sources},
        arguments.max_files,
    )
    table = open_table(spark, arguments.store, arguments.inbox, settings)
    feeds.follow(
        stream, table, f"{arguments.store}/checkpoint", arguments.every
    ).awaitTermination()
    table.read().show()
    return 0


def list_queries(_: argparse.Namespace) -> int:
    for name, query in catalog.queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return 0


def inspect_files(arguments: argparse.Namespace) -> int:
    files = read_in_chunks(build_session(), arguments.path)
    audit_schemas(files, "path").orderBy("path", "column_no").show(
        arguments.rows, truncate=False
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evenkeel", description="Trading research on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    study_parser = argparse.ArgumentParser(add_help=False)
    study_parser.add_argument(
        "modes", nargs="+", metavar="mode", help=", ".join(runner.STUDIES)
    )
    study_parser.add_argument(
        "--settings", help="a TOML file; by default the packaged studies.toml"
    )
    study_parser.add_argument(
        "--input-dir", default=".", help="where relative input paths start"
    )
    study_parser.add_argument(
        "--output-dir",
        required=True,
        help="where relative output paths start and progress is kept",
    )
    study_parser.add_argument(
        "--rows",
        type=int,
        default=30,
        help="how many rows of each mode's report to print",
    )
    run = subparsers.add_parser(
        "run",
        parents=[study_parser],
        help="run studies from a settings file, resuming after a stop",
    )
    run.set_defaults(command=run_studies)
    review = subparsers.add_parser(
        "review",
        parents=[study_parser],
        help="review what studies saved, without running them",
    )
    review.set_defaults(command=review_study)

    score = subparsers.add_parser(
        "score", help="rank chart exports by their newest bar, under saved models"
    )
    score.add_argument("path", help="the exports")
    score.add_argument("--format", choices=runner.BAR_READERS, default="chart_exports")
    score.add_argument(
        "--models",
        required=True,
        metavar="FOLDER",
        help="the output of the models mode",
    )
    score.add_argument("--output-dir", required=True)
    score.add_argument(
        "--confidence",
        type=float,
        default=SIGNAL_CONFIDENCE,
        help="a signal's least chance of profit",
    )
    score.add_argument(
        "--rows", type=int, default=20, help="how many of the best exports to print"
    )
    score.set_defaults(command=score_exports)

    query = subparsers.add_parser("query", help="run one query over a folder of tables")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet to a new folder"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to print when not saving"
    )
    query.set_defaults(command=run_query)

    follow = subparsers.add_parser(
        "follow", help="keep a stored table current from arriving Parquet files"
    )
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument(
        "--inbox",
        required=True,
        help="holds a folder for each input table, named after it",
    )
    follow.add_argument(
        "--store",
        required=True,
        help="a folder for this table and its checkpoint alone",
    )
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "5 minutes"; without it, stop when caught up',
    )
    follow.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    follow.add_argument(
        "--settings",
        help="a TOML file whose signal section gives the windows, barriers and split",
    )
    follow.add_argument(
        "--confidence",
        type=float,
        default=SIGNAL_CONFIDENCE,
        help="a signal's least chance of profit",
    )
    follow.add_argument(
        "--decimal-mark",
        choices=DECIMAL_MARKS,
        default=",",
        help="of amounts in the reports table",
    )
    follow.set_defaults(command=follow_feeds)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=list_queries
    )

    inspect = subparsers.add_parser(
        "inspect", help="show the columns, types and first values of raw files"
    )
    inspect.add_argument("path", help="a file or a folder")
    inspect.add_argument(
        "--rows", type=int, default=200, help="how many columns to print"
    )
    inspect.set_defaults(command=inspect_files)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except (
        SettingsError,
        NoUsableInputError,
        ValidationError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"evenkeel: {error}", file=sys.stderr)
        return 2


if __name__ == "__main__":
    sys.exit(main())
