"""Evaluate predicted class probabilities against actual labels.

``scored`` always contains ``label`` and either the three probabilities or a ``prediction``. ``keys``
lists the grouping columns, such as model or symbol, and may be empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.numeric import safe_ratio, sum_where
from evenkeel.operators.bars import BAR_KEYS
from evenkeel.operators.labels import (
    LOSS,
    OUTCOMES,
    PROBABILITY_COLUMNS,
    PROFIT,
    TIMEOUT,
)
from evenkeel.operators.rows import cross_join_constants, get_latest_records
from evenkeel.operators.series import Series
from evenkeel.runtime import lookup_join, materialize

SCORE_KEYS = ("model_name", *BAR_KEYS)

# Confidence thresholds to compare, in percent, and the precision (win rate) that signals must exceed.
THRESHOLD_PCTS = (35, 40, 45, 50, 55, 60)
TARGET_PRECISION = 0.5

CALIBRATION_BINS = 10
MIN_PROBABILITY = 1e-15


def has_valid_probabilities() -> Column:
    return reduce(and_, (F.col(name).between(0.0, 1.0) for name in PROBABILITY_COLUMNS))


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest score per model and bar. An invalid one is dropped, with no fallback to an older score."""
    latest_scores = get_latest_records(
        score_log.select(*SCORE_KEYS, "score_id", *PROBABILITY_COLUMNS),
        SCORE_KEYS,
        "score_id",
    )
    return latest_scores.where(has_valid_probabilities())


def predicted_label() -> Column:
    """Return the label with the highest probability, breaking ties by the lowest label."""
    loss, timeout, profit = map(F.col, PROBABILITY_COLUMNS)
    return (
        F.when(loss >= F.greatest(timeout, profit), LOSS)
        .when(timeout >= profit, TIMEOUT)
        .otherwise(PROFIT)
    )


def value_for_label(label: Column, values: Sequence[Column]) -> Column:
    """Select the entry for ``label`` from the three per-class ``values``."""
    return F.get(F.array(*values), label - LOSS)


def outcome_name(label_col: str) -> Column:
    return value_for_label(
        F.col(label_col), [F.lit(name) for name in OUTCOMES.values()]
    )


def log_loss(probability_cols: Sequence[str] = PROBABILITY_COLUMNS) -> Column:
    """Return the per-row log loss: the negative log of the probability assigned to the actual label."""
    label_probability = value_for_label(
        F.col("label"), [F.col(name) for name in probability_cols]
    )
    return -F.log(F.greatest(label_probability, F.lit(MIN_PROBABILITY)))


def is_correct() -> Column:
    return F.col("prediction") == F.col("label")


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that satisfy ``condition``."""
    return F.avg(condition.cast("int"))


def confusion_matrix(
    scored: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return all nine ``actual``/``predicted`` outcome pairs per key, with ``n_rows`` and a count per condition.

    ``actual_rows`` and ``predicted_rows`` are each cell's row and column totals.
    """
    count_aggs = {"n_rows": F.count("*")} | {
        name: F.count_if(condition) for name, condition in conditions.items()
    }
    cell_counts = scored.groupBy(*keys, "label", "prediction").agg(
        *[count.alias(name) for name, count in count_aggs.items()]
    )
    in_row = outcome_name("label") == F.col("actual")
    in_column = outcome_name("prediction") == F.col("predicted")
    return (
        cross_join_constants(
            cell_counts, actual=OUTCOMES.values(), predicted=OUTCOMES.values()
        )
        .groupBy(*keys, "actual", "predicted")
        .agg(
            sum_where(in_row, "n_rows").alias("actual_rows"),
            sum_where(in_column, "n_rows").alias("predicted_rows"),
            *[sum_where(in_row & in_column, name).alias(name) for name in count_aggs],
        )
    )


def classification_report(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per actual or predicted label, plus accuracy and macro/weighted averages."""
    cell_counts = scored.groupBy(*keys, "label", "prediction").count()
    is_actual = F.col("label") == F.col("class")
    is_predicted = F.col("prediction") == F.col("class")
    n_correct, n_actual, n_predicted = (
        sum_where(condition, "count")
        for condition in (is_correct(), is_actual, is_predicted)
    )
    per_class = (
        cell_counts.withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*keys, "class")
        .agg(
            safe_ratio(n_correct, n_predicted).alias("precision"),
            safe_ratio(n_correct, n_actual).alias("recall"),
            safe_ratio(2 * n_correct, n_actual + n_predicted).alias("f1"),
            n_actual.alias("support"),
        )
    )

    # Every report row is a weighted mean over classes. Accuracy equals support-weighted recall.
    row_names = F.array(
        F.col("class").cast("string"),
        F.lit("accuracy"),
        F.lit("macro avg"),
        F.lit("weighted avg"),
    )
    weight = F.when(
        F.col("row_name").isin("accuracy", "weighted avg"), F.col("support")
    ).otherwise(1)

    def weighted_mean(metric: str) -> Column:
        value = F.when(F.col("row_name") == "accuracy", F.col("recall")).otherwise(
            F.col(metric)
        )
        return (F.sum(value * weight) / F.sum(weight)).alias(metric)

    return (
        per_class.withColumn("row_name", F.explode(row_names))
        .groupBy(*keys, "row_name")
        .agg(
            weighted_mean("precision"),
            weighted_mean("recall"),
            weighted_mean("f1"),
            F.sum("support").alias("support"),
        )
    )


def threshold_precision(
    scored: DataFrame,
    keys: Sequence[str],
    threshold_pcts: Sequence[int] = THRESHOLD_PCTS,
) -> DataFrame:
    """Compute the count and precision of buy signals above each threshold, omitting thresholds with no signals."""
    return (
        cross_join_constants(scored, threshold_pct=threshold_pcts)
        .where(F.col("prob_profit") > F.col("threshold_pct") / 100.0)
        .groupBy(*keys, "threshold_pct")
        .agg(
            F.count("*").alias("n_signals"),
            F.count_if(F.col("label") == PROFIT).alias("n_wins"),
        )
        .withColumn("precision", F.col("n_wins") / F.col("n_signals"))
        .withColumn("meets_goal", F.col("precision") > TARGET_PRECISION)
    )


def precision_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall at each distinct profit probability, flagging the lowest that exceeds the target precision."""
    cutoff_counts = scored.groupBy(*keys, F.col("prob_profit").alias("cutoff")).agg(
        F.count("*").alias("signals"),
        F.count_if(F.col("label") == PROFIT).alias("wins"),
        F.lit(1).alias("step"),
    )
    qualifying_cutoff = F.when(F.col("precision") > TARGET_PRECISION, F.col("cutoff"))
    return (
        Series.of(materialize(cutoff_counts), keys, [F.desc("cutoff")])
        .sums_so_far(cutoff_no="step", n_signals="signals", n_wins="wins")
        .with_columns({"precision": F.col("n_wins") / F.col("n_signals")})
        .with_totals(all_wins=F.sum("wins"), goal_cutoff=F.min(qualifying_cutoff))
        .rows()
        .select(
            *keys,
            "cutoff_no",
            "cutoff",
            "n_signals",
            "n_wins",
            "precision",
            safe_ratio("n_wins", "all_wins").alias("recall"),
            F.col("cutoff").eqNullSafe(F.col("goal_cutoff")).alias("is_goal_cutoff"),
        )
    )


def calibration_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare mean predicted probability with observed frequency, per outcome and equal-width probability bin."""
    outcome_structs = ", ".join(
        f"('{name}', prob_{name} AS p, label = {label})"
        for label, name in OUTCOMES.items()
    )
    bin_no = F.least(
        F.floor(F.col("p") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    ).cast("int")
    return (
        scored.selectExpr(
            *keys, f"inline(array({outcome_structs})) AS (outcome, p, hit)"
        )
        .groupBy(*keys, "outcome", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_scores"),
            F.avg("p").alias("mean_probability"),
            fraction_where(F.col("hit")).alias("observed_share"),
        )
    )


def get_confident_signals(
    scores: DataFrame, labels: DataFrame, confidence: float
) -> DataFrame:
    """Return scores above ``confidence`` with their entry price and outcome, which are null if no bar matches."""
    signals = materialize(
        scores.where(F.col("prob_profit") > confidence).select(
            *SCORE_KEYS, "prob_profit"
        )
    )
    signal_counts = signals.groupBy("model_name").agg(
        F.count("*").alias("model_signals")
    )
    outcomes = labels.select(
        *BAR_KEYS, "close_price", "label", "bars_to_touch", "horizon_complete"
    )
    return (
        lookup_join(signals, signal_counts, ["model_name"], BAR_KEYS)
        .join(outcomes, list(BAR_KEYS), "left")
        .select(
            *SCORE_KEYS,
            "prob_profit",
            *outcomes.drop(*BAR_KEYS).columns,
            "model_signals",
        )
    )


def compare_models_pairwise(scored: DataFrame) -> DataFrame:
    """Compare each pair of models on the bars that both scored.

    Bars are pre-aggregated by ``panel``: the set of models that scored a bar and their predictions.
    Models are then paired on this small aggregate rather than per bar.
    """
    panel = F.sort_array(
        F.collect_list(F.struct("model_name", "prediction")).over(
            Window.partitionBy(*BAR_KEYS)
        )
    )
    panel_totals = (
        scored.withColumn("panel", panel)
        .where(F.size("panel") > 1)
        .groupBy("panel", "model_name", "prediction")
        .agg(
            F.count("*").alias("bars"),
            F.sum(log_loss()).alias("loss"),
            F.count_if(is_correct()).alias("correct"),
        )
    )
    model = F.col("model_name")
    other_model = F.col("rival.model_name")
    is_model_a = model < other_model
    is_model_b = model > other_model
    n_bars = sum_where(is_model_a, "bars")
    return (
        panel_totals.withColumn("rival", F.explode("panel"))
        .where(model != other_model)
        .groupBy(
            F.least(model, other_model).alias("model_a"),
            F.greatest(model, other_model).alias("model_b"),
        )
        .agg(
            n_bars.alias("n_bars"),
            (sum_where(is_model_a, "loss") / n_bars).alias("log_loss_a"),
            (sum_where(is_model_b, "loss") / n_bars).alias("log_loss_b"),
            (sum_where(is_model_a, "correct") / n_bars).alias("accuracy_a"),
            (sum_where(is_model_b, "correct") / n_bars).alias("accuracy_b"),
            (
                sum_where(is_model_a & F.expr("prediction = rival.prediction"), "bars")
                / n_bars
            ).alias("agreement"),
        )
    )
