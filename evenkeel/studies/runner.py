"""Run studies from a single settings file and resume interrupted runs."""

from __future__ import annotations

import hashlib
import logging
import tomllib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass
from functools import partial
from importlib import resources
from itertools import takewhile
from pathlib import Path
from types import NoneType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import NoUsableInputError, SettingsError
from evenkeel.operators.allocation import INFEASIBLE
from evenkeel.operators.rows import create_local_df
from evenkeel.settings import (
    DECIMAL_MARKS,
    IndicatorSettings,
    AllocationLimits,
    LotSettings,
    SignalSettings,
    TradingSettings,
)
from evenkeel.sources import raw_files
from evenkeel.sources.outputs import Output
from evenkeel.sources.tables import SCHEMAS
from evenkeel.sources.versions import VersionStore
from evenkeel.studies import allocations, charts, signals, trading
from evenkeel.studies.ingest import ReportInput, run_restatement

log = logging.getLogger(__name__)

REVIEWED_MODES = ("signal", "capped", "lots")

_ALL_DONE = "done"

# Maps the type of a setting's default to its accepted TOML types and the type to cast them to.
_NUMBER = ((int, float), float)
_TOML_TYPES = {
    int: ((int,), int),
    float: _NUMBER,
    NoneType: _NUMBER,
    tuple: ((list,), tuple),
}

# A reader takes a SparkSession and a path. Trade report readers also take ``decimal_mark``.
Reader = Callable[..., DataFrame | ReportInput]


def _table_reader(table_name: str) -> Reader:
    return lambda spark, path: spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _report_input_reader(read_files: Reader) -> Reader:
    return lambda spark, path, decimal_mark: ReportInput.of_files(
        read_files(spark, path), decimal_mark
    )


BAR_READERS = {
    "table": _table_reader("bar_files"),
    "chart_exports": raw_files.read_chart_exports,
    "daily_exports": charts.read_daily_exports,
}
REPORT_READERS = {
    "table": _report_input_reader(_table_reader("report_files")),
    "master_sheet": partial(ReportInput.of_sheet, portfolio_id=1),
    "desk_sheet": ReportInput.of_sheet,
    "strategy_folder": ReportInput.of_folder,
    "portfolio_tree": ReportInput.of_tree,
}


@dataclass(frozen=True)
class Study:
    """Definition of a mode: its readers, entry point, main ``table``, entity key (``unit``) and ``report`` table."""

    readers: Mapping[str, Reader]
    settings_type: type | None
    run: Callable
    table: str
    unit: str
    report: str


STUDIES = {
    "signal": Study(
        readers=BAR_READERS,
        settings_type=SignalSettings,
        run=signals.run_signal_study,
        table="labelled_features",
        unit="bar_file_id",
        report="test_report",
    ),
    "capped": Study(
        readers=REPORT_READERS,
        settings_type=AllocationLimits,
        run=allocations.run_capped_study,
        table="weights",
        unit="portfolio_id",
        report="active_weights",
    ),
    "lots": Study(
        readers=REPORT_READERS,
        settings_type=LotSettings,
        run=allocations.run_lot_study,
        table="lots",
        unit="portfolio_id",
        report="straightest_solutions",
    ),
    "exports": Study(
        readers={"table": _table_reader("price_bars")},
        settings_type=IndicatorSettings,
        run=charts.run_daily_exports,
        table="daily_bars",
        unit="symbol",
        report="index",
    ),
    "trading": Study(
        readers=BAR_READERS,
        settings_type=TradingSettings,
        run=trading.run_trading_study,
        table="capital_curves",
        unit="bar_file_id",
        report="accounts",
    ),
    "models": Study(
        readers=BAR_READERS,
        settings_type=SignalSettings,
        run=signals.save_export_models,
        table="models",
        unit="bar_file_id",
        report="models",
    ),
    "restate": Study(
        readers=REPORT_READERS,
        settings_type=None,
        run=run_restatement,
        table="strategies",
        unit="file_id",
        report="strategies",
    ),
}


@dataclass(frozen=True)
class Job:
    """A mode with its paths and settings. ``decimal_mark`` is set only for modes that read trade reports."""

    mode: str
    input: str
    input_format: str
    output: str
    settings: object
    decimal_mark: str | None = None

    @property
    def study(self) -> Study:
        return STUDIES[self.mode]

    @property
    def fingerprint(self) -> str:
        """Hash of all paths and settings, so a restart never reuses output from a different configuration."""
        return f"{self.mode}-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class JobResult:
    """A job's status: ``ran``, ``skipped`` (completed before an interruption) or ``no_input`` (``path`` is None)."""

    job: Job
    status: str
    path: str | None = None


def _load_sections(settings_file: str | None) -> dict:
    source = (
        Path(settings_file)
        if settings_file
        else resources.files(__package__) / "studies.toml"
    )
    try:
        sections = tomllib.loads(source.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"Cannot read the settings in {source}: {error}") from error
    _reject_unknown("section", sections, STUDIES)
    return sections


def load_signal_settings(settings_file: str | None) -> SignalSettings:
    """Load the signal mode's settings without its I/O keys, for live tables that must match that study."""
    section = _load_sections(settings_file).get("signal", {})
    io_keys = ("input", "format", "output")
    return _build_settings(
        SignalSettings,
        {name: value for name, value in section.items() if name not in io_keys},
    )


def load_jobs(
    modes: Sequence[str], settings_file: str | None, input_dir: str, output_dir: str
) -> list[Job]:
    """Build and validate a job per mode without reading any data. Defaults to the packaged settings file."""
    _reject_unknown("mode", modes, STUDIES)
    sections, jobs = _load_sections(settings_file), []
    for mode in dict.fromkeys(modes):
        study = STUDIES[mode]
        section = dict(sections.get(mode, {}))
        if "input" not in section:
            raise SettingsError(f"The settings name no input for mode {mode}.")
        input_format = section.pop("format", "table")
        # Daily exports are written by another mode, so their path is relative to the output directory.
        input_path = _resolve_path(
            output_dir if input_format == "daily_exports" else input_dir,
            section.pop("input"),
        )
        output_path = _resolve_path(output_dir, section.pop("output", mode))
        _reject_unknown("format", [input_format], study.readers)
        decimal_mark = (
            str(section.pop("decimal_mark", ","))
            if study.readers is REPORT_READERS
            else None
        )
        if decimal_mark not in (None, *DECIMAL_MARKS):
            raise SettingsError(
                f"The decimal mark is one of {', '.join(map(repr, DECIMAL_MARKS))}, not {decimal_mark!r}."
            )
        jobs.append(
            Job(
                mode,
                input_path,
                input_format,
                output_path,
                _build_settings(study.settings_type, section),
                decimal_mark,
            )
        )
    if len({job.output for job in jobs}) < len(jobs):
        raise SettingsError("Each mode needs an output folder of its own.")
    return jobs


def _reject_unknown(kind: str, names: Iterable[str], allowed: Iterable[str]) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise SettingsError(
            f"Unknown {kind}: {', '.join(unknown)}. Choose from: {', '.join(allowed)}."
        )


def _resolve_path(base_dir: str, path: str) -> str:
    return path if path.startswith("/") or ":/" in path else f"{base_dir}/{path}"


def _build_settings(settings_type: type | None, values: Mapping):
    defaults = (
        {field.name: field.default for field in fields(settings_type)}
        if settings_type
        else {}
    )
    _reject_unknown("setting", values, defaults)

    def convert(name: str, value):
        default = defaults[name]
        if is_dataclass(default) and isinstance(value, dict):
            return _build_settings(type(default), value)
        accepted_types, cast = _TOML_TYPES.get(type(default), ((), None))
        if type(value) not in accepted_types:
            raise SettingsError(
                f"Setting {name} takes a value like {default!r}, not {value!r}."
            )
        return cast(value)

    return settings_type and settings_type(
        **{name: convert(name, value) for name, value in values.items()}
    )


def run_job(
    spark: SparkSession, job: Job, report_cache: dict[tuple, ReportInput] | None = None
) -> DataFrame:
    """Run a job, overwrite its previous output and return its main table.

    Jobs that share a ``report_cache`` parse their common trade reports only once. Other inputs are
    always re-read, because an earlier job may have written them.
    """
    cache = (
        report_cache
        if report_cache is not None and job.study.readers is REPORT_READERS
        else {}
    )
    cache_key = job.input, job.input_format, job.decimal_mark
    if cache_key not in cache:
        cache[cache_key] = _read_input(spark, job)
    return job.study.run(
        cache[cache_key], job.output, *([job.settings] if job.settings else [])
    )


def run_mode(
    spark: SparkSession,
    mode: str,
    settings_file: str | None,
    input_dir: str,
    output_dir: str,
) -> DataFrame:
    """Load a single mode from a settings file and run it with ``run_job``."""
    return run_job(spark, *load_jobs([mode], settings_file, input_dir, output_dir))


def run_jobs(
    spark: SparkSession, jobs: Sequence[Job], checkpoint_dir: str
) -> Iterator[JobResult]:
    """Run the jobs sequentially, yielding a result after each.

    A job is checkpointed only after its output is complete. If the previous run was interrupted,
    the jobs it completed are skipped; if it ran to the end, all jobs run again.
    """
    checkpoints = VersionStore(spark, checkpoint_dir)
    tags_newest_first = (version.tag for version in reversed(checkpoints.finished()))
    completed_fingerprints = set(
        takewhile(lambda tag: tag != _ALL_DONE, tags_newest_first)
    )
    report_cache = {}
    for job in jobs:
        output = Output(spark, job.output)
        if job.fingerprint in completed_fingerprints and output.current():
            yield JobResult(job, "skipped", output.current().path)
            continue
        try:
            with checkpoints.writing(job.fingerprint):
                run_job(spark, job, report_cache)
        except NoUsableInputError as error:
            log.warning("Mode %s saved nothing: %s", job.mode, error)
            yield JobResult(job, "no_input")
        else:
            yield JobResult(job, "ran", output.current().path)
    with checkpoints.writing(_ALL_DONE):
        log.info("All modes have run.")


def _read_input(spark: SparkSession, job: Job) -> DataFrame | ReportInput:
    options = {"decimal_mark": job.decimal_mark} if job.decimal_mark else {}
    try:
        return job.study.readers[job.input_format](spark, job.input, **options)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise NoUsableInputError(f"{job.input} does not exist.") from error
        raise


def run_job_review(spark: SparkSession, job: Job) -> DataFrame:
    """Review a job's latest output, publish the results to its ``review`` subfolder and return their main table."""
    if job.mode not in REVIEWED_MODES:
        raise SettingsError(
            f"Mode {job.mode} has no review. Choose from: {', '.join(REVIEWED_MODES)}."
        )
    if job.mode != "signal":
        return allocations.run_saved_review(
            _read_input(spark, job), job.output, f"{job.output}/review"
        )
    return signals.run_export_review(
        signals.load_saved_exports(spark, job.output), job.output, job.settings
    )


def summarise(spark: SparkSession, results: Sequence[JobResult]) -> DataFrame:
    """Read back each mode's saved output and count its rows and distinct units. Modes without input report zeros."""
    rows = create_local_df(
        spark,
        [(result.job.mode,) for result in results],
        "mode string, unit string, status string",
    )
    for job in (result.job for result in results if result.path):
        saved = Output(spark, job.output).read_untyped(job.study.table)
        status = F.col("status") if "status" in saved.columns else F.lit(None)
        rows = rows.union(
            saved.select(F.lit(job.mode), F.col(job.study.unit).cast("string"), status)
        )
    return (
        rows.groupBy("mode", "unit", "status")
        .agg(F.count("unit").alias("n_rows"))
        .groupBy("mode")
        .agg(
            F.sum("n_rows").alias("saved_rows"),
            F.count("unit").alias("n_units"),
            F.count_if(F.col("status") == INFEASIBLE).alias("infeasible_units"),
        )
    )
