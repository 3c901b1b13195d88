"""Track daily precision (win rate) per model from signal scores and the later bars that determine their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.bars import BAR_KEYS, BAR_VALUE_COLUMNS
from evenkeel.operators.evaluation import SCORE_KEYS, has_valid_probabilities
from evenkeel.operators.labels import LOSS, PROFIT, TIMEOUT
from evenkeel.operators.rows import get_latest_records
from evenkeel.runtime import materialize, run_concurrently
from evenkeel.settings import SIGNAL_CONFIDENCE, Barriers
from evenkeel.sources.stored_table import StoredTable, month_of
from evenkeel.sources.tables import SCHEMAS
from evenkeel.streaming.bars import LiveLabels
from evenkeel.streaming.pinned import PinnedSettings

_METRICS_SCHEMA = """
    model_name string, signal_day date, n_signals bigint, n_wins bigint, n_losses bigint,
    n_timeouts bigint, n_pending bigint, precision double"""


def _without_unused_values(df: DataFrame) -> DataFrame:
    """Null out bar values that labeling does not need. Rows with a null ``bar_time`` stay intact for quarantine."""
    unused_cols = [
        name for name in (*BAR_VALUE_COLUMNS, "received_at") if name != "close_price"
    ]
    return df.withColumns(
        {name: F.when(F.isnull("bar_time"), F.col(name)) for name in unused_cols}
    )


class LivePrecision:
    """Daily precision per model from one stream of bars and scores. A score may arrive before or after its bar."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        confidence: float = SIGNAL_CONFIDENCE,
        barriers: Barriers = Barriers(),
    ):
        self.labels = LiveLabels(spark, folder, barriers)
        self.scores = StoredTable(
            spark,
            f"{folder}/scores",
            SCHEMAS["signal_scores"],
            SCORE_KEYS,
            month_of("bar_time"),
        )
        keys = ["model_name", "signal_day"]
        self.figures = StoredTable(
            spark, f"{folder}/figures", _METRICS_SCHEMA, keys, F.year("signal_day")
        )
        self.confidence = confidence
        self._settings = PinnedSettings(spark, folder, confidence=confidence)

    def apply(self, load_id: str, df: DataFrame) -> None:
        if self.figures.has(load_id):
            return
        self._settings.pin()
        # Filters are not pushed down to a micro-batch's source files, so each step would otherwise scan both feeds.
        df = materialize(_without_unused_values(df))

        def upsert_labels() -> None:
            self.labels.apply(load_id, df.where("feed = 'price_bars'"))

        def upsert_scores() -> None:
            latest_scores = get_latest_records(
                df.where("feed = 'signal_scores'").select(*self.scores.columns),
                SCORE_KEYS,
                "score_id",
            )
            self.scores.commit(
                load_id, self.scores.newer(materialize(latest_scores), "score_id")
            )

        run_concurrently(df.sparkSession, [upsert_labels, upsert_scores])
        self.figures.commit(
            load_id,
            self._changed_figures(load_id),
            delete_where=F.col("n_signals") == 0,
        )

    def _changed_figures(self, load_id: str) -> DataFrame:
        """Recompute metrics for the days on which this load changed a label or a score."""
        day = F.col("bar_time").cast("date")
        labels, scores = (
            table.changed_by(load_id).select("bar_time")
            for table in (self.labels.table, self.scores)
        )
        changed_days = materialize(
            labels.union(scores).select(day.alias("bar_time")).distinct()
        )
        is_signal = has_valid_probabilities() & (F.col("prob_profit") > self.confidence)
        is_settled = is_signal & F.isnotnull("settled_time")
        outcomes = {"n_wins": PROFIT, "n_losses": LOSS, "n_timeouts": TIMEOUT}
        return (
            self.scores.read(like=changed_days, on=[day])
            .join(
                self.labels.table.read(like=changed_days, on=[day]),
                list(BAR_KEYS),
                "left",
            )
            .groupBy("model_name", day.alias("signal_day"))
            .agg(
                F.count_if(is_signal).alias("n_signals"),
                *[
                    F.count_if(is_settled & (F.col("label") == label)).alias(name)
                    for name, label in outcomes.items()
                ],
                F.count_if(is_signal & ~is_settled).alias("n_pending"),
            )
            .withColumn(
                "precision",
                F.try_divide("n_wins", F.col("n_signals") - F.col("n_pending")),
            )
        )

    def read(self) -> DataFrame:
        return self.figures.read()
