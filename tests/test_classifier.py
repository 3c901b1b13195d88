"""Check that the boosted classifier learns, is reproducible and does not leak test data into training."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from evenkeel.errors import NoUsableInputError, SettingsError
from evenkeel.kernels import trees
from evenkeel.operators import classifier, validation
from evenkeel.operators.bars import BAR_VALUE_COLUMNS, FEATURES
from evenkeel.operators.classifier import SignalModel
from evenkeel.operators.labels import (
    PROBABILITY_COLUMNS,
    build_labelled_series,
    build_labelled_table,
)
from evenkeel.operators.rows import create_local_df
from evenkeel.plans import models
from evenkeel.runtime import GROUP_ROWS_KEY, materialize
from evenkeel.settings import MODEL_INPUTS, Boosting, SignalSettings
from evenkeel.sources.tables import read_table
from evenkeel.studies import signals
from tests import plain_reader
from tests.awkward_tables import START
from tests.support import (
    assert_rows_equal,
    group_rows,
    only,
    published_tables,
    collect_rows,
    read_published_csv,
    sql_rows,
    write_table,
)

FAST_BOOSTING = Boosting(rounds=8, learning_rate=0.4)


def log_loss(rows):
    return np.mean(
        [-math.log(row[PROBABILITY_COLUMNS[row["label"] + 1]]) for row in rows]
    )


def baseline_log_loss(train_rows, test_rows):
    counts = Counter(row["label"] for row in train_rows)
    return np.mean(
        [
            -math.log(max(counts[row["label"]] / len(train_rows), 1e-15))
            for row in test_rows
        ]
    )


def assert_learns(train_rows):
    majority_count = max(Counter(row["label"] for row in train_rows).values())
    if len(train_rows) >= 100 and majority_count <= 0.8 * len(train_rows):
        assert (
            sum(row["prediction"] == row["label"] for row in train_rows)
            > majority_count
        )


def test_each_round_matches_exact_greedy_search():
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, 9, (3, 600)).astype(float)
    classes = (inputs[0] + inputs[1] * inputs[2] / 4 + rng.normal(0, 2, 600)).astype(
        int
    ).clip(0, 14) // 5
    forest = trees.fit_in_memory(
        inputs, classes, Boosting(rounds=8, depth=3, learning_rate=0.5)
    )

    def grow_tree(node_mask, gradient, hessian, depth):
        def node_score(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        splits = [
            (node_mask & (values <= threshold), node_mask & (values > threshold))
            for values in inputs
            for threshold in range(8)
        ]
        valid_splits = [
            split for split in splits if min(hessian[mask].sum() for mask in split) >= 1
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(node_score, split)), default=None
        )
        if (
            depth == 0
            or best_split is None
            or sum(map(node_score, best_split)) - node_score(node_mask) <= 1e-6
        ):
            return (
                node_mask * -gradient[node_mask].sum() / (hessian[node_mask].sum() + 1)
            )
        return sum(grow_tree(mask, gradient, hessian, depth - 1) for mask in best_split)

    margins = np.log(np.bincount(classes) / 600)[:, None] + np.zeros(600)
    for round_no in range(8):
        probs = np.exp(margins) / np.exp(margins).sum(axis=0)
        updates = [
            grow_tree(
                np.ones(600, bool), p - (classes == class_idx), 2 * p * (1 - p), 3
            )
            / 2
            for class_idx, p in enumerate(probs)
        ]
        assert forest.rounds(round_no, round_no + 1).contribution(
            inputs
        ) == pytest.approx(np.array(updates), abs=1e-4)
        margins += updates


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic DataFrame whose label depends only on the ``cause`` column."""
    values = np.random.default_rng(1).normal(size=(3000, 2))
    rows = [
        (cause, noise, 5.0, int(cause > 0.4) - int(cause < -0.6))
        for cause, noise in values
    ]
    return create_local_df(
        spark, rows, "cause double, noise double, constant double, label int"
    )


PLANTED_SIGNAL_SETTINGS = SignalSettings(
    boosting=FAST_BOOSTING, model_inputs=("noise", "constant", "cause")
)


def test_learns_synthetic_signal(spark, planted):
    model = classifier.fit(planted, PLANTED_SIGNAL_SETTINGS)
    assert classifier.score(planted, model).where("prediction = label").count() > 2900
    ranking = {
        row.feature: row for row in classifier.importances(spark, model).collect()
    }
    assert ranking["cause"].importance_rank == 1
    assert ranking["constant"].importance == 0


def test_learns_from_low_variance_feature_with_large_offset(spark, planted):
    low_variance_df = planted.withColumn("cause", 80.06 + F.tanh("cause") / 20)
    model = classifier.fit(low_variance_df, PLANTED_SIGNAL_SETTINGS)
    assert (
        classifier.importances(spark, model)
        .where("importance_rank = 1")
        .first()
        .feature
        == "cause"
    )
    assert (
        classifier.score(low_variance_df, model).where("prediction = label").count()
        > 2900
    )


@pytest.mark.parametrize("condition", ["true", "cause > 2.2 OR cause < -2.6"])
def test_distributed_fit_matches_in_memory_fit(planted, tiny_groups, condition):
    train_df = planted.where(condition).withColumn(
        "noise", F.when(F.col("noise") < 1, F.round("noise", 1))
    )
    rows = collect_rows(train_df)
    inputs = np.array(
        [
            [-math.inf if row[name] is None else row[name] for row in rows]
            for name in PLANTED_SIGNAL_SETTINGS.model_inputs
        ]
    )
    in_memory_forest = trees.fit_in_memory(
        inputs, np.array([row["label"] + 1 for row in rows]), FAST_BOOSTING
    )
    distributed_forest = classifier.fit_param_grid(
        train_df, PLANTED_SIGNAL_SETTINGS.model_inputs, [Boosting(3, 4), FAST_BOOSTING]
    )[FAST_BOOSTING].forest
    for attr in "prior", "feature", "threshold", "gain", "leaf":
        assert np.array_equal(
            getattr(in_memory_forest, attr), getattr(distributed_forest, attr)
        )


def test_model_is_independent_of_partitioning_and_other_models(planted, monkeypatch):
    standalone_forest = classifier.fit(planted, PLANTED_SIGNAL_SETTINGS).forest
    monkeypatch.setattr(classifier, "MIN_PARTITIONS", 9)
    monkeypatch.setattr(classifier, "REDUCE_FAN_IN", 3)
    other_df = planted.withColumns({"model_no": F.lit(2), "cause": F.col("cause") * 9})
    combined_df = (
        planted.orderBy("noise").withColumn("model_no", F.lit(1)).unionByName(other_df)
    )
    batched_forest = classifier.fit_many(
        combined_df,
        PLANTED_SIGNAL_SETTINGS.model_inputs,
        {1: FAST_BOOSTING, 2: Boosting(rounds=2, depth=1)},
    )[1].forest
    for attr in "feature", "threshold", "leaf":
        assert np.array_equal(
            getattr(standalone_forest, attr), getattr(batched_forest, attr)
        )


def test_missing_cache_blocks_are_recomputed(planted, monkeypatch):
    cached_forest = classifier.fit(planted, PLANTED_SIGNAL_SETTINGS).forest
    monkeypatch.setattr(classifier, "ROUNDS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(StorageLevel, "MEMORY_AND_DISK", StorageLevel.NONE)
    monkeypatch.setattr(StorageLevel, "MEMORY_AND_DISK_DESER", StorageLevel.NONE)
    assert np.array_equal(
        classifier.fit(planted, PLANTED_SIGNAL_SETTINGS).forest.leaf, cached_forest.leaf
    )


def test_save_load_round_trip_preserves_scores(spark, planted, tmp_path):
    assert SignalModel.load(spark, tmp_path) is None
    model = classifier.fit(planted, PLANTED_SIGNAL_SETTINGS)
    model.save(spark, tmp_path)
    assert (
        classifier.score(planted, SignalModel.load(spark, tmp_path)).collect()
        == classifier.score(planted, model).collect()
    )


def test_single_class_and_empty_input(spark, planted):
    model = classifier.fit(planted.where("label = 1"), PLANTED_SIGNAL_SETTINGS)
    assert classifier.score(planted, model).where("prediction != 1").count() == 0
    assert [
        row.importance for row in classifier.importances(spark, model).collect()
    ] == [0, 0, 0]
    assert classifier.fit(planted.limit(0), PLANTED_SIGNAL_SETTINGS) is None
    assert (
        classifier.score(planted, None).count()
        == classifier.importances(spark, None).count()
        == 0
    )


def test_holdout_rows_do_not_leak_into_training(spark, awkward_dir):
    labelled_df = materialize(
        build_labelled_table(read_table(spark, awkward_dir, "price_bars"))
    )
    corrupted_df = labelled_df.withColumns(
        {name: F.expr(f"if(is_test, 1, {name})") for name in ("label", "k")}
    )
    (model, _), (other_model, _) = (
        signals.fit_and_test(df, SignalSettings(boosting=FAST_BOOSTING))
        for df in (labelled_df, corrupted_df)
    )
    assert np.array_equal(model.forest.leaf, other_model.forest.leaf)


def test_pooled_model_beats_class_prior_baseline_and_matches_review_report(
    spark, sample_dir, tmp_path
):
    split = group_rows(sql_rows(sample_dir, "labelled_features"), "is_test")
    scored = collect_rows(models.boosted_signal_classifier(spark, sample_dir))
    assert_rows_equal(
        only(scored, "symbol", "bar_time", "label"),
        only(split[True], "symbol", "bar_time", "label"),
    )
    assert log_loss(scored) < 0.97 * baseline_log_loss(split[False], scored)
    probs = np.array([[row[name] for name in PROBABILITY_COLUMNS] for row in scored])
    assert probs.sum(axis=1) == pytest.approx(1)
    assert list(probs.argmax(axis=1) - 1) == [row["prediction"] for row in scored]

    class_names = ["loss", "timeout", "profit"]
    expected = []
    for label, label_rows in group_rows(scored, "label").items():
        for prediction in -1, 0, 1:
            above_threshold = [
                row["prob_profit"] > 0.6
                for row in label_rows
                if row["prediction"] == prediction
            ]
            expected.append(
                (
                    class_names[label + 1],
                    class_names[prediction + 1],
                    len(label_rows),
                    len(above_threshold),
                    sum(above_threshold),
                )
            )
    assert sorted(
        map(
            tuple,
            models.model_review_report(spark, sample_dir, str(tmp_path)).collect(),
        )
    ) == sorted(expected)
    majority_label = Counter(row["label"] for row in split[False]).most_common(1)[0][0]
    assert sum(row["prediction"] == row["label"] for row in scored) > sum(
        row["label"] == majority_label for row in scored
    )
    assert published_tables(tmp_path) == {
        "confusions",
        "probabilities",
        "importances",
        "threshold_precision",
    }


def test_feature_importances(spark, awkward_dir):
    ranking = sorted(
        collect_rows(models.feature_importance(spark, awkward_dir)),
        key=lambda row: -row["importance"],
    )
    assert {row["feature"] for row in ranking} == set(MODEL_INPUTS)
    assert [row["importance_rank"] for row in ranking] == list(range(1, 10))
    assert sum(row["importance"] for row in ranking) == pytest.approx(1)
    assert ranking[0]["train_rows"] == sum(
        not row["is_test"] for row in sql_rows(awkward_dir, "labelled_features")
    )


def check_symbol_models(predictions, data_dir):
    labelled = sql_rows(data_dir, "labelled_features")
    trained_symbols = {row["symbol"] for row in labelled if not row["is_test"]}
    columns = ("symbol", "bar_time", "label", "is_test")
    assert_rows_equal(
        only(predictions, *columns),
        only([row for row in labelled if row["symbol"] in trained_symbols], *columns),
    )
    for rows in group_rows(predictions, "symbol").values():
        train_rows = group_rows(rows, "is_test")[False]
        assert {row["prediction"] for row in rows} <= {
            row["label"] for row in train_rows
        }
        assert_learns(train_rows)


def test_model_per_symbol(spark, data_dir, tmp_path):
    predictions = collect_rows(
        models.per_symbol_classifiers(spark, data_dir, str(tmp_path))
    )
    check_symbol_models(predictions, data_dir)
    supports = [
        int(row["support"])
        for row in read_published_csv(tmp_path, "test_report")
        if row["row_name"] == "accuracy"
    ]
    assert sum(supports) == sum(row["is_test"] for row in predictions)


def test_large_symbols_are_fitted_independently_across_tasks(
    spark, awkward_dir, tiny_groups, tmp_path
):
    bars_df = read_table(spark, awkward_dir, "price_bars")
    settings = SignalSettings(boosting=FAST_BOOSTING)
    predictions_df = signals.run_symbol_models(bars_df, tmp_path, settings)
    check_symbol_models(collect_rows(predictions_df), awkward_dir)
    single_symbol_df = signals.run_symbol_models(
        bars_df.where("symbol = 'cycle'"), tmp_path, settings
    )
    assert_rows_equal(single_symbol_df, predictions_df.where("symbol = 'cycle'"))
    spark.conf.unset(GROUP_ROWS_KEY)
    assert_rows_equal(
        signals.run_symbol_models(bars_df, tmp_path, settings), predictions_df
    )


def test_walk_forward(spark, sample_dir, tmp_path):
    labelled = sorted(
        sql_rows(sample_dir, "labelled_features"), key=lambda row: row["bar_time"]
    )
    rows_with_label_year = [
        (row, horizon_row["bar_time"].year)
        for rows in group_rows(labelled, "symbol").values()
        for row, horizon_row in zip(rows, rows[7:])
    ]
    folds = collect_rows(
        models.walk_forward_validation(spark, sample_dir, str(tmp_path))
    )
    first_label_year = min(label_year for _, label_year in rows_with_label_year)
    assert {fold["test_year"] for fold in folds} == {
        row["bar_time"].year
        for row in labelled
        if row["bar_time"].year > first_label_year
    }

    published_by_year = group_rows(
        read_published_csv(tmp_path, "probabilities"), "test_year"
    )
    for fold in folds:
        train_rows = [
            row
            for row, label_year in rows_with_label_year
            if label_year < fold["test_year"]
        ]
        test_rows = [
            row for row in labelled if row["bar_time"].year == fold["test_year"]
        ]
        scores = [
            {name: float(row[name]) for name in PROBABILITY_COLUMNS}
            | {"label": int(row["label"])}
            for row in published_by_year[str(fold["test_year"])]
        ]
        assert (fold["train_rows"], fold["test_rows"]) == (
            len(train_rows),
            len(test_rows),
        )
        assert fold["baseline_log_loss"] == pytest.approx(
            baseline_log_loss(train_rows, test_rows)
        )
        assert fold["log_loss"] == pytest.approx(log_loss(scores))
        assert (
            fold["log_loss"] < fold["baseline_log_loss"]
            or len(train_rows) < 5000
            or len(test_rows) < 1000
        )
    latest_fold = max(folds, key=lambda fold: fold["test_year"])
    assert latest_fold["log_loss"] < latest_fold["baseline_log_loss"]


def test_tuning_refits_trial_with_lowest_validation_loss(spark, awkward_dir):
    labelled = build_labelled_series(read_table(spark, awkward_dir, "price_bars"))
    trials_df, model = validation.tune_hyperparameters(
        labelled, depths=(1, 2), learning_rates=(0.001, 0.4), round_counts=(2, 8)
    )
    best, *others = trials_df.orderBy("trial_rank").collect()
    assert len(others) == 7
    assert (best.learning_rate, best.rounds) == (0.4, 8)
    assert all(
        best.validation_log_loss <= trial.validation_log_loss
        and trial.test_log_loss is None
        for trial in others
    )
    assert (len(model.forest.leaf), model.forest.depth) == (best.rounds, best.depth)
    assert model.train_rows + best.test_rows == labelled.rows().count()


def test_tuning_saves_all_trials_and_evaluated_model(spark, sample_dir, tmp_path):
    trials = sorted(
        collect_rows(models.classifier_tuning(spark, sample_dir, str(tmp_path))),
        key=lambda row: row["trial_rank"],
    )
    assert (
        len(group_rows(trials, "depth", "learning_rate", "rounds"))
        == len(read_published_csv(tmp_path, "trials"))
        == 18
    )
    assert trials == sorted(trials, key=lambda row: row["validation_log_loss"])

    split = group_rows(sql_rows(sample_dir, "labelled_features"), "is_test")
    model = SignalModel.load(spark, tmp_path / "model")
    assert (model.train_rows, len(model.forest.leaf)) == (
        len(split[False]),
        trials[0]["rounds"],
    )
    probs = model.forest.probabilities(
        np.array([[row[name] for row in split[True]] for name in model.inputs])
    ).T
    scored = [
        row | dict(zip(PROBABILITY_COLUMNS, row_probs))
        for row, row_probs in zip(split[True], probs)
    ]
    assert trials[0]["test_log_loss"] == pytest.approx(log_loss(scored))
    assert log_loss(scored) < baseline_log_loss(split[False], scored)


def test_latest_bars_are_ranked_by_saved_model(spark, awkward_dir, tmp_path):
    ranked = sorted(
        collect_rows(models.latest_bar_scoring(spark, awkward_dir, str(tmp_path))),
        key=lambda row: row["signal_rank"],
    )
    labelled = sql_rows(awkward_dir, "labelled_features")
    model = SignalModel.load(spark, tmp_path / "model")
    assert model.train_rows == sum(row["horizon_complete"] for row in labelled)

    latest_bars = [
        max(rows, key=lambda row: row["bar_time"])
        for rows in group_rows(labelled, "symbol").values()
    ]
    probs = model.forest.probabilities(
        np.array([[row[name] for row in latest_bars] for name in model.inputs])
    ).T
    scored = sorted(
        (
            row | dict(zip(PROBABILITY_COLUMNS, row_probs))
            for row, row_probs in zip(latest_bars, probs)
        ),
        key=lambda row: (-row["prob_profit"], row["symbol"]),
    )
    expected = [
        row | {"is_signal": row["prob_profit"] > 0.55, "signal_rank": rank}
        for rank, row in enumerate(scored, 1)
    ]
    assert_rows_equal(ranked, only(expected, *ranked[0]))


def test_signal_study(spark, data_dir, tmp_path):
    # To reuse the reference SQL, load each file as one symbol in price_bars, deriving timestamps from line order.
    bars = plain_reader.read_bars(data_dir)
    price_bar_rows = []
    file_ids_with_open = {
        file["bar_file_id"]
        for file in plain_reader.files(data_dir, "bar_files")
        if "open" in file["column_names"]
    }
    for idx, bar in enumerate(bars):
        is_dropped = bar["bar_time"] is None or (
            bar["bar_file_id"] in file_ids_with_open and bar["open_price"] is None
        )
        values = [
            None if is_dropped else 1.0,
            *[bar[name] for name in BAR_VALUE_COLUMNS[1:]],
        ]
        price_bar_rows.append(
            (idx, str(bar["bar_file_id"]), START + timedelta(days=idx), *values, START)
        )
    write_table(tmp_path, "price_bars", price_bar_rows)
    expected = [
        row | bars[(row["bar_time"] - START).days]
        for row in sql_rows(str(tmp_path), "labelled_features")
    ]

    result = collect_rows(models.signal_study(spark, data_dir, str(tmp_path / "out")))
    columns = (
        "bar_file_id",
        "line_no",
        "symbol",
        "bar_time",
        "close_price",
        *FEATURES,
        "label",
        "is_test",
    )
    assert_rows_equal(only(result, *columns), only(expected, *columns))
    assert_learns(group_rows(result, "is_test")[False])
    for rows in group_rows(result, "bar_file_id").values():
        assert {row["prediction"] is None for row in rows} == {
            all(row["is_test"] for row in rows)
        }
    assert len(read_published_csv(tmp_path / "out", "labelled_features")) == len(result)
    assert {"-1", "0", "1", "accuracy"} <= {
        row["row_name"] for row in read_published_csv(tmp_path / "out", "test_report")
    }


def test_signal_study_raises_on_unusable_input(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "bar_files")
    with pytest.raises(NoUsableInputError):
        signals.run_signal_study(files_df.where("bar_file_id >= 3"), tmp_path)
    with pytest.raises(SettingsError, match="volume"):
        signals.run_signal_study(
            files_df, tmp_path, SignalSettings(model_inputs=("k", "volume"))
        )
    assert not list(tmp_path.iterdir())
