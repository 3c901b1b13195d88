"""Tests that distributed per-series training matches single-task training and shares its passes across series."""

import uuid

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from evenkeel.kernels import trees
from evenkeel.operators import classifier, series_models
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.series import Series
from evenkeel.operators.series_models import fit_distributed, predict_per_series
from evenkeel.runtime import materialize
from evenkeel.settings import Boosting
from tests.support import assert_rows_equal, collect_rows

FAST_BOOSTING = Boosting(rounds=3, depth=2, learning_rate=0.4)


def make_synthetic_series(spark, lengths):
    """Return training data and each series' in-memory forest. Series have one to three features, with ties and nulls."""
    rows, forests = [], {}
    for series_idx, (symbol, n_rows) in enumerate(lengths.items()):
        rng = np.random.default_rng(series_idx)
        inputs = rng.normal(size=(1 + series_idx % 3, n_rows)).round(2)
        classes = np.digitize(
            inputs.sum(axis=0) + rng.normal(0, 0.5, n_rows), [-0.5, 0.5]
        )
        inputs[0, ::9] = -np.inf
        forests[symbol] = trees.fit_in_memory(inputs, classes, FAST_BOOSTING).as_lists()
        values = np.where(np.isfinite(inputs), inputs, None).T.tolist()
        rows += [
            (symbol, row_no, int(classes[row_no]) - 1, values[row_no])
            for row_no in range(n_rows)
        ]
    df = create_local_df(
        spark, rows, "symbol string, row_no bigint, label int, inputs array<double>"
    )
    return materialize(df.repartition(3)), forests


def fit(training_df, seat_rows):
    return {
        row.pop("symbol"): row
        for row in collect_rows(
            fit_distributed(training_df, "symbol", FAST_BOOSTING, seat_rows)
        )
    }


@pytest.mark.parametrize("loses_its_cache", [False, True])
def test_distributed_fit_matches_in_memory_fit(
    spark, monkeypatch, no_broadcasts, loses_its_cache
):
    monkeypatch.setattr(classifier, "ROUNDS_PER_CHECKPOINT", 2)
    if loses_its_cache:
        monkeypatch.setattr(StorageLevel, "MEMORY_AND_DISK", StorageLevel.NONE)
    else:
        monkeypatch.setattr(series_models, "PEERS", 5)
    training_df, expected_forests = make_synthetic_series(
        spark, {"hot": 500, None: 70, "mostly empty seats": 6, "single": 1}
    )
    assert fit(training_df, seat_rows=100 if loses_its_cache else 5) == expected_forests


def test_job_count_does_not_grow_with_number_of_long_series(spark):
    sc, job_counts = spark.sparkContext, []
    for n_series in 2, 100:
        training_df, expected_forests = make_synthetic_series(
            spark, {f"s{i}": 60 for i in range(n_series)}
        )
        sc.setJobGroup(job_group := uuid.uuid4().hex, "counted")
        assert fit(training_df, seat_rows=25) == expected_forests
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    # Adaptive query execution may run a small join's stage as a separate job.
    assert 0 < job_counts[1] <= job_counts[0] + 2


def test_chunked_predictions_match_single_task_including_untrained_series(
    spark, request
):
    df, _ = make_synthetic_series(spark, {"long": 150, "short": 20, "untrained": 60})
    df = df.withColumn(
        "is_test", F.expr("row_no > 119 OR symbol = 'untrained'")
    ).withColumnRenamed("row_no", "at")

    def collect_predictions():
        return collect_rows(
            predict_per_series(
                Series.of(df, ["symbol"], ["at"]), F.col("inputs"), FAST_BOOSTING
            )
        )

    single_task_predictions = collect_predictions()
    assert {
        row["symbol"] for row in single_task_predictions if row["prediction"] is None
    } == {"untrained"}
    request.getfixturevalue("tiny_groups")
    assert_rows_equal(collect_predictions(), single_task_predictions, tolerance=0)
