"""Tests that extra columns in chart exports are preserved and can be used as model inputs."""

import json
from datetime import timedelta

import numpy as np
import pytest

from evenkeel.operators.rows import create_local_df
from evenkeel.plans import models
from evenkeel.settings import MODEL_INPUTS, Boosting, SignalSettings, FeatureWindows
from evenkeel.sources.tables import SCHEMAS
from evenkeel.studies import signals
from tests import plain_reader
from tests.awkward_tables import START
from tests.support import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    read_published_csv,
)

HEADER = "time,high,low,close,9_period,20_period,k,d"
FAST_BOOSTING = Boosting(rounds=8, learning_rate=0.4)


def reference_labels(closes):
    def compute_label(close, future_closes):
        return next(
            (
                1 if price >= close * 1.05 else -1
                for price in future_closes
                if not close * 0.96 < price < close * 1.05
            ),
            0,
        )

    return [
        compute_label(close, closes[i + 1 : i + 8]) for i, close in enumerate(closes)
    ]


@pytest.fixture(scope="module")
def exports(spark):
    """Synthetic exports. In the first, volume leaks the label; the second has nulls, text and edge-case column names."""
    rng = np.random.default_rng(0)
    closes = (100 * np.exp(np.cumsum(rng.normal(0, 0.02, 500)))).tolist()
    bars = [
        f"{START + timedelta(days=day)},{close + 1},{close - 1},{close},99,98,{rng.uniform(0, 99)},50"
        for day, close in enumerate(closes)
    ]
    contents = [
        [
            f"{HEADER},Volume",
            *(
                f"{bar},{5000 + label}"
                for bar, label in zip(bars, reference_labels(closes))
            ),
        ],
        [
            f"{HEADER},r.s.i `%,note,,label,symbol,symbol",
            *(f"{bar},{i % 50 or ''},hi,1,2,{i},x" for i, bar in enumerate(bars)),
        ],
        [HEADER, *bars],
    ]
    rows = [
        (i, f"s{i}", f"s{i}.csv", "\n".join(lines).encode())
        for i, lines in enumerate(contents)
    ]
    return create_local_df(spark, rows, SCHEMAS["bar_files"])


def test_study_trains_on_named_extra_column_and_review_ranks_it_first(
    spark, exports, tmp_path
):
    settings = SignalSettings(boosting=FAST_BOOSTING, model_inputs=("k", "volume"))
    labelled_df = signals.run_signal_study(exports, tmp_path, settings)
    assert (
        labelled_df.count()
        == labelled_df.where(
            "prediction = label AND extras.volume = 5000 + label"
        ).count()
        == 301
    )
    assert {
        (row["symbol"], row["missing_columns"])
        for row in read_published_csv(tmp_path, "skipped_files")
    } == {
        ("s1", "volume"),
        ("s2", "volume"),
    }
    signals.run_export_review(
        signals.load_saved_exports(spark, tmp_path), tmp_path, settings
    )
    features_by_rank = group_rows(
        read_published_csv(tmp_path / "review", "importances"), "importance_rank"
    )
    assert features_by_rank["1"][0]["feature"] == "extra_volume"


def test_wildcard_selects_numeric_extra_columns_per_file(exports, tmp_path, request):
    settings = SignalSettings(boosting=FAST_BOOSTING, model_inputs=("d", "*"))
    result = collect_rows(signals.run_input_study(exports, tmp_path, settings))
    input_stats = {(row["symbol"], row["input_name"]): row for row in result}
    assert {key: row["train_rows"] for key, row in input_stats.items()} == {
        **dict.fromkeys([("s0", "d"), ("s0", "volume"), ("s2", "d")], 240),
        **dict.fromkeys([("s1", "d"), ("s1", "r.s.i `%"), ("s1", "symbol")], 236),
    }
    stat_columns = ("is_extra", "label_corr", "importance")
    assert [
        input_stats["s0", "volume"][name] for name in stat_columns
    ] == pytest.approx([True, 1, 1])
    assert [input_stats["s2", "d"][name] for name in stat_columns] == [False, None, 0]
    saved_extras = {
        (row["symbol"], row["line_no"]): row["extras"]
        for row in read_published_csv(tmp_path, "labelled_features")
    }
    assert json.loads(saved_extras["s1", "300"]) == {
        "note": "hi",
        "r.s.i `%": "49",
        "symbol": "299",
    }
    assert (
        json.loads(saved_extras["s0", "300"]).keys(),
        saved_extras["s2", "300"],
    ) == ({"volume"}, "{}")
    request.getfixturevalue("tiny_groups")
    assert_rows_equal(signals.run_input_study(exports, tmp_path, settings), result)


def test_supports_many_files_with_distinct_indicator_columns(spark, tmp_path):
    # Synthetic data: each file has a uniquely named indicator that leaks the label.
    closes = [
        100 * 1.06 ** abs(day % 20 - 10) * (1 + day % 3 / 999) for day in range(44)
    ]
    bar_values = zip(range(44), closes, reference_labels(closes))
    body = "".join(
        f"\n{START + timedelta(days=day)},200,90,{close},9,8,50,50,{label}"
        for day, close, label in bar_values
    )
    rows = [
        (i, f"s{i}", f"s{i}.csv", f"{HEADER},Indicator {i}{body}".encode())
        for i in range(1500)
    ]
    settings = SignalSettings(
        boosting=Boosting(rounds=1),
        model_inputs=("k", "*"),
        windows=FeatureWindows(3, 2, 2, 2, 1),
    )
    result = signals.run_input_study(
        create_local_df(spark, rows, SCHEMAS["bar_files"]), tmp_path, settings
    )
    assert sorted(
        result.select("bar_file_id", "input_name", "train_rows", "importance").collect()
    ) == [
        (i, name, 32, importance)
        for i in range(1500)
        for name, importance in ((f"indicator {i}", 1), ("k", 0))
    ]
    assert (
        signals.load_saved_exports(spark, tmp_path)
        .selectExpr("max(size(extras))")
        .first()[0]
        == 1
    )


def test_review_separates_exports_with_same_symbol_and_pools_only_shared_inputs(
    spark, exports, tmp_path
):
    settings = SignalSettings(boosting=Boosting(rounds=1), model_inputs=("k", "*"))
    signals.run_signal_study(
        exports.selectExpr("* EXCEPT (symbol)", "'same' AS symbol"), tmp_path, settings
    )
    signals.run_export_review(
        signals.load_saved_exports(spark, tmp_path), tmp_path, settings
    )
    stationarity = group_rows(
        read_published_csv(tmp_path / "exploration", "stationarity"), "symbol"
    )
    assert stationarity.keys() == {"same #0", "same #1", "same #2"}
    assert_rows_equal(
        *(
            [row | {"symbol": ""} for row in stationarity[name]]
            for name in ("same #0", "same #2")
        )
    )
    assert [
        row["feature"] for row in read_published_csv(tmp_path / "review", "importances")
    ] == ["k"]


def test_report_statistics_match_saved_training_rows(spark, data_dir, tmp_path):
    result = group_rows(
        collect_rows(models.extra_input_study(spark, data_dir, str(tmp_path))),
        "bar_file_id",
    )
    train_rows_by_file = group_rows(
        [
            row
            for row in read_published_csv(tmp_path, "labelled_features")
            if row["is_test"] == "false"
        ],
        "bar_file_id",
    )
    files = {
        file["bar_file_id"]: file for file in plain_reader.files(data_dir, "bar_files")
    }
    assert result.keys() == set(map(int, train_rows_by_file))
    for file_id, inputs in result.items():
        names, rows = files[file_id]["column_names"], train_rows_by_file[str(file_id)]
        fields_by_line = {
            str(record["line_no"]): record["fields"]
            for record in files[file_id]["records"]
            if record["fields"]
        }
        extras = {
            name: [
                plain_reader.number(fields_by_line[row["line_no"]][names.index(name)])
                for row in rows
            ]
            for name in set(names) - {"", "time", *plain_reader.BAR_NAMES}
            if any(
                plain_reader.number(fields[names.index(name)]) is not None
                for fields in fields_by_line.values()
            )
        }
        values_by_input = extras | {
            name: [float(row[name]) for row in rows] for name in MODEL_INPUTS
        }
        labels = [int(row["label"]) for row in rows]
        assert {row["input_name"]: row["is_extra"] for row in inputs} == {
            name: name in extras for name in values_by_input
        }
        assert round(sum(row["importance"] for row in inputs), 9) in (0, 1)
        for row in inputs:
            values = values_by_input[row["input_name"]]
            correlation = (
                np.corrcoef(values, labels)[0, 1]
                if np.ptp(values) and np.ptp(labels)
                else None
            )
            assert (
                row["train_rows"],
                row["mean_value"],
                row["label_corr"],
            ) == pytest.approx((len(values), np.mean(values), correlation))
