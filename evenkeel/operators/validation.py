"""Walk-forward validation and hyperparameter tuning for the classifier, without look-ahead bias."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain, product

import numpy as np
from pyspark.sql import DataFrame, Row, WindowSpec
from pyspark.sql import functions as F

from evenkeel.operators import classifier
from evenkeel.operators.classifier import SignalModel
from evenkeel.operators.evaluation import is_correct, log_loss, fraction_where
from evenkeel.operators.labels import OUTCOMES, PROBABILITY_COLUMNS
from evenkeel.operators.rows import cross_join_constants, create_local_df
from evenkeel.operators.series import Series
from evenkeel.runtime import materialize
from evenkeel.settings import SignalSettings

# The hyperparameter grid, and the fraction of each series' training rows held out for validation.
DEPTHS = (2, 3, 4)
LEARNING_RATES = (0.05, 0.15)
ROUND_COUNTS = (25, 50, 100)
VALIDATION_FRACTION = 0.2

_CLASS_SHARE_COLUMNS = tuple(f"share_{outcome}" for outcome in OUTCOMES.values())
_TRIALS_SCHEMA = """
    trial_rank int, depth int, learning_rate double, rounds int,
    validation_rows bigint, validation_log_loss double, validation_accuracy double,
    test_rows bigint, test_log_loss double, test_accuracy double"""


def score_walk_forward(
    labelled: Series, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Score each calendar year with a model fitted only on rows whose label horizon ended before that year."""
    horizon = settings.barriers.horizon

    def add_year_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        horizon_end_year = F.year(F.lead("bar_time", horizon).over(window))
        return df.withColumns(
            {"test_year": F.year("bar_time"), "known_in": horizon_end_year}
        )

    projected = labelled.select("bar_time", "label", *settings.model_inputs)
    rows = materialize(projected.sliding(add_year_columns, after=horizon).rows())
    years = [row.test_year for row in rows.select("test_year").distinct().collect()]
    train_df = rows.withColumn(
        "model_no", F.explode(F.lit(years).cast("array<int>"))
    ).where("known_in < model_no")
    models = classifier.fit_many(
        train_df, settings.model_inputs, dict.fromkeys(years, settings.boosting)
    )

    train_stats = create_local_df(
        rows.sparkSession,
        [
            (year, model.train_rows, *np.exp(model.forest.prior))
            for year, model in models.items()
        ],
        "test_year int, train_rows bigint, "
        + ", ".join(f"{name} double" for name in _CLASS_SHARE_COLUMNS),
    )
    scored = classifier.score_many(
        rows.withColumn("model_no", F.col("test_year")), models
    )
    return scored.join(train_stats, "test_year").select(
        "test_year",
        *labelled.keys,
        "bar_time",
        "label",
        *PROBABILITY_COLUMNS,
        "prediction",
        "train_rows",
        *_CLASS_SHARE_COLUMNS,
    )


def summarize_walk_forward(scores: DataFrame) -> DataFrame:
    """Compute each year's log loss and accuracy, and the baseline log loss of predicting the training class priors."""
    return scores.groupBy("test_year", "train_rows").agg(
        F.count("*").alias("test_rows"),
        F.avg(log_loss(_CLASS_SHARE_COLUMNS)).alias("baseline_log_loss"),
        F.avg(log_loss()).alias("log_loss"),
        fraction_where(is_correct()).alias("accuracy"),
    )


def tune_hyperparameters(
    labelled: Series,
    settings: SignalSettings = SignalSettings(),
    depths: Sequence[int] = DEPTHS,
    learning_rates: Sequence[float] = LEARNING_RATES,
    round_counts: Sequence[int] = ROUND_COUNTS,
) -> tuple[DataFrame, SignalModel | None]:
    """Rank a hyperparameter grid by validation log loss, and refit the best model on all training rows.

    The latest training rows of each series form the validation set, after a gap of one horizon. A model
    with fewer boosting rounds is a prefix of one with more, so each combination of depth and learning
    rate is fitted only once. Only the best model is evaluated on the test set.
    """
    rows = materialize(
        labelled.numbered().select("label", "is_test", *settings.model_inputs).rows()
    )
    train_df = rows.where(~F.col("is_test"))
    validation_start = F.floor(
        F.col("n_rows") * (1.0 - settings.test_share) * (1.0 - VALIDATION_FRACTION)
    )
    fit_df = train_df.where(
        F.col("row_no") + settings.barriers.horizon < validation_start
    )

    param_grid = [
        replace(
            settings.boosting,
            rounds=max(round_counts),
            depth=depth,
            learning_rate=learning_rate,
        )
        for depth, learning_rate in product(depths, learning_rates)
    ]
    models = classifier.fit_param_grid(fit_df, settings.model_inputs, param_grid)
    trials = {
        replace(params, rounds=rounds): replace(
            model, forest=model.forest.rounds(0, rounds)
        )
        for rounds, (params, model) in product(sorted(round_counts), models.items())
    }
    validation_metrics = _evaluate_models(
        train_df.where(F.col("row_no") >= validation_start), list(trials.values())
    )

    ranking, best_model = [], None
    for params, metrics in sorted(
        zip(trials, validation_metrics), key=lambda trial: round(trial[1].log_loss, 9)
    ):
        test_metrics = []
        if best_model is None:
            best_model = classifier.fit(train_df, replace(settings, boosting=params))
            test_metrics = _evaluate_models(rows.where("is_test"), [best_model])
        ranking.append(
            (
                len(ranking) + 1,
                params.depth,
                params.learning_rate,
                params.rounds,
                *metrics,
                *chain(*test_metrics),
            )
        )
    return create_local_df(rows.sparkSession, ranking, _TRIALS_SCHEMA), best_model


def _evaluate_models(df: DataFrame, models: Sequence[SignalModel]) -> list[Row]:
    """Return the row count, log loss and accuracy on ``df`` for each model, in the order of ``models``."""
    if not models:
        return []
    scored = classifier.score_many(
        cross_join_constants(df, model_no=range(len(models))), dict(enumerate(models))
    )
    metrics = scored.groupBy("model_no").agg(
        F.count("*"), F.avg(log_loss()).alias("log_loss"), fraction_where(is_correct())
    )
    return metrics.orderBy("model_no").drop("model_no").collect()
