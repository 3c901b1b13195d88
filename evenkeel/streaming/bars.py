"""Live tables built from price bars: current bars, features, labels, scores and the labelled table.

A new, late or corrected bar can only affect rows within one window of it. The tables are partitioned by
month and track monthly bar counts per symbol. A load therefore scans only the months that those windows
overlap, runs the batch operators on them, and upserts the rows that changed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.functions.numeric import finite_or_null
from evenkeel.operators import classifier
from evenkeel.operators.bars import (
    BAR_KEYS,
    BAR_VALUE_COLUMNS,
    FEATURES,
    current_bars,
    is_complete,
    is_oversold,
    with_features,
)
from evenkeel.operators.classifier import SignalModel
from evenkeel.operators.labels import (
    LABELLED_COLUMNS,
    PROBABILITY_COLUMNS,
    with_labels,
    with_train_test_split,
)
from evenkeel.operators.series import Series
from evenkeel.runtime import (
    get_max_broadcast_rows,
    lookup_join,
    materialize,
    run_concurrently,
)
from evenkeel.settings import (
    SIGNAL_CONFIDENCE,
    Barriers,
    SignalSettings,
    FeatureWindows,
)
from evenkeel.sources.stored_table import HashBuckets, StoredTable, month_of
from evenkeel.sources.tables import SCHEMAS
from evenkeel.streaming.pinned import PinnedSettings

_BAR_SCHEMA = "symbol string, bar_time timestamp_ntz, bar_id bigint"
_MONTH_KEYS = ["symbol", "month"]


def _double_fields(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def _month() -> Column:
    return F.trunc(F.col("bar_time").cast("date"), "month").alias("month")


def _month_row_count() -> Column:
    """Return a month's row count, falling back to ``n_bars`` for older stores that did not record ``n_rows``."""
    return F.coalesce("n_rows", "n_bars")


class _BarTable(ABC):
    """A table with one row per bar, plus a quarantine table for records with a null ``bar_time``."""

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        self.table = StoredTable(
            spark,
            f"{folder}/bars",
            f"{_BAR_SCHEMA}, {columns}",
            BAR_KEYS,
            month_of("bar_time"),
        )
        arrival_year = F.year("received_at")
        self.quarantine = StoredTable(
            spark, f"{folder}/timeless", SCHEMAS["price_bars"], ["bar_id"], arrival_year
        )

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        updates = [
            lambda: self.update(load_id, batch_df.where(F.isnotnull("bar_time"))),
            lambda: self.quarantine.commit(
                load_id, batch_df.where(F.isnull("bar_time")).distinct()
            ),
        ]
        run_concurrently(batch_df.sparkSession, updates)

    @abstractmethod
    def update(self, load_id: str, batch_df: DataFrame) -> None:
        """Upsert a batch of records that all have a non-null ``bar_time``."""


class CurrentBars(_BarTable):
    """The record with the highest ``bar_id`` for each bar, regardless of load order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            f"received_at timestamp_ntz, {_double_fields(BAR_VALUE_COLUMNS)}",
        )

    def update(self, load_id: str, batch_df: DataFrame) -> None:
        if not self.table.has(load_id):
            self.table.commit(
                load_id, self.table.newer(materialize(current_bars(batch_df)), "bar_id")
            )

    def read(self) -> DataFrame:
        return self.table.read()


class _WindowedBars(_BarTable):
    """Bars with their input ``value_cols`` and the derived columns in ``derived_schema``.

    Derived columns are computed from the preceding ``window_size`` bars, or the following ones if ``looks_ahead``
    is set. Only bars matching ``count_condition`` count toward the window size. The first load pins ``settings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        value_cols: Sequence[str],
        derived_schema: str,
        window_size: int,
        looks_ahead: bool = False,
        count_condition: str = "true",
        **settings,
    ):
        super().__init__(
            spark, folder, f"{_double_fields(value_cols)}, {derived_schema}"
        )
        schema = "symbol string, month date, n_bars bigint, n_rows bigint"
        self.months = StoredTable(
            spark, f"{folder}/months", schema, _MONTH_KEYS, HashBuckets("symbol")
        )
        self._inputs = [*BAR_KEYS, "bar_id", *value_cols]
        self._settings = PinnedSettings(spark, folder, **settings)
        self._span = window_size
        self._looks_ahead = looks_ahead
        self._counts = F.expr(count_condition)
        self._derived = [
            name for name in self.table.columns if name not in self._inputs
        ]

    @abstractmethod
    def _derive(self, bars: Series) -> DataFrame:
        """Return all bars with the derived columns added."""

    def update(self, load_id: str, batch_df: DataFrame) -> None:
        # The monthly counts are committed last, so a retry after a failure scans the same months.
        if self.months.has(load_id):
            return
        self._settings.pin()
        batch_df = batch_df.where(F.isnotnull("symbol")).select(self._inputs)
        # As in ``current_bars``, a record with a null ``bar_id`` produces a bar with null values.
        has_id = F.isnotnull("bar_id")
        cleaned_cols = {
            name: F.when(has_id, finite_or_null(F.col(name)))
            for name in self._inputs
            if name in BAR_VALUE_COLUMNS
        }
        compute_changes = (
            self._first_changes if self.table.is_new() else self._later_changes
        )
        bars_df, months_df = compute_changes(batch_df.withColumns(cleaned_cols))
        self.table.commit(load_id, bars_df)
        self.months.commit(load_id, months_df)

    def _first_changes(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the bars and monthly counts of the initial load. All rows are new, so no lookup or diff is needed."""
        months_df = materialize(self._tally(batch_df, "bar_id"))
        counts_df = months_df.select("symbol", F.col("n_versions").alias("n_rows"))
        series = Series.of(batch_df, ["symbol"], ["bar_time"], counts_df)
        return (
            self._derive(series.map(lambda df: current_bars(df, F.struct("bar_id")))),
            months_df,
        )

    def _later_changes(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the bars changed by an incremental load, and the updated counts for the months in that load."""
        batch_months_df = materialize(
            batch_df.groupBy("symbol", _month()).agg(F.count("*").alias("n_rows"))
        )
        months_df = materialize(self._months_in_reach(batch_months_df))
        versions_df = self._with_stored(batch_df, months_df)
        derived_df = self._derive(self._current(versions_df, months_df))
        changed_df = derived_df.where(
            F.col("is_revised") & ~F.struct(*self._derived).eqNullSafe(F.col("stored"))
        )
        return changed_df, self._tally(versions_df, "bar_id", "load_no").join(
            batch_months_df, _MONTH_KEYS, "left_semi"
        )

    def _with_stored(self, batch_df: DataFrame, months_df: DataFrame) -> DataFrame:
        """Union the batch with the stored versions of the given months, nesting their derived columns in ``stored``."""
        stored_df = self.table.history(
            like=months_df.withColumnRenamed("month", "bar_time"),
            on=["symbol", _month()],
        )
        stored_df = stored_df.select(
            *self._inputs, "load_no", F.struct(*self._derived).alias("stored")
        )
        return stored_df.unionByName(batch_df, allowMissingColumns=True)

    def _current(self, versions_df: DataFrame, months_df: DataFrame) -> Series:
        """Return the current bars with ``is_revised``, shuffled in as one null-time marker row per revised month."""
        markers_df = months_df.where("is_revised").select(*_MONTH_KEYS, "is_revised")
        combined_df = versions_df.unionByName(markers_df, allowMissingColumns=True)
        version_order = F.struct("bar_id", "load_no")

        def flag_short_series(short_df: DataFrame) -> DataFrame:
            month_window = Window.partitionBy("symbol", F.coalesce("month", _month()))
            flagged_df = short_df.withColumn(
                "is_revised", F.max("is_revised").over(month_window)
            )
            return current_bars(flagged_df.drop("month"), version_order).drop("load_no")

        def flag_long_series(long_df: DataFrame) -> DataFrame:
            bars_df = current_bars(
                long_df.drop("month", "is_revised"), version_order
            ).withColumn("month", _month())
            return materialize(
                lookup_join(
                    bars_df, markers_df, _MONTH_KEYS, ["bar_time"], "left"
                ).drop("month", "load_no")
            )

        # If ``months_df`` is too large to broadcast, ``versions_df`` includes extra rows that its counts do not cover.
        counts_df = (
            months_df
            if months_df.count() <= get_max_broadcast_rows(months_df.sparkSession)
            else None
        )
        return Series.of(combined_df, ["symbol"], ["bar_time"], counts_df).map(
            flag_short_series, flag_long_series
        )

    def _tally(self, versions_df: DataFrame, *version_cols: str) -> DataFrame:
        """Count window-eligible bars (``n_bars``), all current bars (``n_rows``) and ``n_versions`` per symbol and month."""
        latest = F.max(F.struct(*version_cols, (~self._counts).alias("is_skipped")))
        bars_df = versions_df.groupBy(*BAR_KEYS).agg(
            latest.alias("newest"), F.count("*").alias("n_versions")
        )
        return bars_df.groupBy("symbol", _month()).agg(
            F.count_if(~F.col("newest.is_skipped")).alias("n_bars"),
            F.count("*").alias("n_rows"),
            F.sum("n_versions").alias("n_versions"),
        )

    def _months_in_reach(self, batch_months_df: DataFrame) -> DataFrame:
        """Return the months in the batch, plus those separated from one of them by fewer than ``window_size`` bars.

        Months on one side contain rows that may change and are flagged ``is_revised``. Months on the other side only
        provide window context for those rows. ``n_rows`` counts a month's stored bars plus its incoming records.
        """
        months_df = self.months.read(like=batch_months_df, on=["symbol"]).unionByName(
            batch_months_df, allowMissingColumns=True
        )
        months_df = months_df.groupBy(_MONTH_KEYS).agg(
            F.coalesce(F.max("n_bars"), F.lit(0)).alias("n_bars"),
            F.sum(_month_row_count()).alias("n_rows"),
            F.bool_or(F.isnull("n_bars")).alias("is_touched"),
        )

        def is_within_window(order: Column) -> Column:
            running_window = Window.partitionBy("symbol").orderBy(order)
            cumulative_bars = F.sum("n_bars").over(running_window)
            gap_bars = (
                cumulative_bars
                - F.col("n_bars")
                - F.max(F.when(F.col("is_touched"), cumulative_bars)).over(
                    running_window
                )
            )
            return F.coalesce(gap_bars < self._span, F.lit(False))

        within_after = is_within_window(F.asc("month"))
        within_before = is_within_window(F.desc("month"))
        flags = {
            "is_revised": within_before if self._looks_ahead else within_after,
            "is_needed": within_before | within_after,
        }
        return (
            months_df.withColumns(flags)
            .where("is_needed")
            .select(*_MONTH_KEYS, "is_revised", "n_rows")
        )


class LiveFeatures(_WindowedBars):
    """Features and an oversold alert for each bar."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: FeatureWindows = FeatureWindows(),
    ):
        super().__init__(
            spark,
            folder,
            BAR_VALUE_COLUMNS,
            _double_fields(FEATURES),
            windows.warm_up,
            windows=windows,
        )
        self.windows = windows

    def _derive(self, bars: Series) -> DataFrame:
        return with_features(bars, self.windows).rows()

    def read(self) -> DataFrame:
        alert = is_oversold().alias("is_oversold")
        return self.table.read().select(
            *BAR_KEYS, "bar_id", "close_price", *FEATURES, alert
        )


class LiveScores(_WindowedBars):
    """Predictions from a saved model for each complete bar. A bar's score is cleared if it becomes incomplete.

    The table stores its own copy of the model, so a restart after retraining never mixes scores from two models.
    Features are computed with the windows that the model was trained with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        confidence: float = SIGNAL_CONFIDENCE,
    ):
        self.confidence = confidence
        pinned_model = SignalModel.load(spark, f"{folder}/scored_with")
        self.model = pinned_model or SignalModel.load(spark, model_folder)
        if self.model and not pinned_model:
            self.model.save(spark, f"{folder}/scored_with")
        window_size = self.model.windows.warm_up if self.model else 0
        super().__init__(
            spark,
            folder,
            BAR_VALUE_COLUMNS,
            _double_fields(["z_score_200", *PROBABILITY_COLUMNS]),
            window_size,
        )

    def _derive(self, bars: Series) -> DataFrame:
        if self.model is None:
            raise FileNotFoundError("No saved model to score bars with.")
        scored_df = classifier.score(
            with_features(bars, self.model.windows).rows(), self.model
        )
        return scored_df.withColumns(
            {name: F.when(is_complete(), F.col(name)) for name in PROBABILITY_COLUMNS}
        )

    def read(self) -> DataFrame:
        is_signal = (F.col("prob_profit") > self.confidence).alias("is_signal")
        scored_df = self.table.read().where(F.isnotnull("prob_profit"))
        return scored_df.select(
            *BAR_KEYS, "z_score_200", *PROBABILITY_COLUMNS, is_signal
        )


class LiveLabels(_WindowedBars):
    """Barrier labels. A bar stays pending, with a null ``settled_time``, until a barrier is hit or the horizon ends."""

    def __init__(
        self, spark: SparkSession, folder: str, barriers: Barriers = Barriers()
    ):
        derived_schema = "label int, horizon_complete boolean, settled_time timestamp_ntz, exit_close double"
        count_condition = "close_price IS NOT NULL"
        super().__init__(
            spark,
            folder,
            ["close_price"],
            derived_schema,
            barriers.horizon,
            True,
            count_condition,
            barriers=barriers,
        )
        self.barriers = barriers

    def _derive(self, bars: Series) -> DataFrame:
        # Bars with a null close go into separate series, so a single pass handles both kinds.
        partitioned_bars = bars.with_columns({"has_close": self._counts}).reordered(
            ["bar_time"], within=["has_close"]
        )
        labelled_df = with_labels(partitioned_bars, self.barriers).rows()
        return labelled_df.withColumns(
            {name: F.when(F.col("has_close"), F.col(name)) for name in self._derived}
        )

    def read(self) -> DataFrame:
        """Return the settled bars."""
        return (
            self.table.read()
            .where(F.isnotnull("settled_time"))
            .drop("bar_id", "horizon_complete")
        )


class LabelledStore:
    """The labelled table: live features, whose change feed drives live labels over the complete bars.

    The train/test split shifts with every new bar of a symbol, so it is computed at read time rather than stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: SignalSettings = SignalSettings(),
    ):
        self.features = LiveFeatures(spark, folder, settings.windows)
        self.labels = LiveLabels(spark, f"{folder}/labels", settings.barriers)
        self.settings = settings

    def apply(self, load_id: str, batch_df: DataFrame) -> None:
        # An incremental load is filtered from a larger feed, so materialize it to scan that feed only once.
        # Skip this for the initial load, where it would copy the full history.
        if not self.features.table.is_new() and not self.features.months.has(load_id):
            batch_df = materialize(batch_df)
        self.features.apply(load_id, batch_df)
        # The labels table treats each changed row as a correction, with a null close if the bar is incomplete.
        correction_cols = {
            "bar_id": F.col("load_no"),
            "close_price": F.when(is_complete(), F.col("close_price")),
        }
        self.labels.update(
            load_id,
            self.features.table.changed_by(load_id).withColumns(correction_cols),
        )

    def read(self) -> DataFrame:
        label_cols = ("label", "horizon_complete")
        features_table = self.features.table
        labels_df = self.labels.table.history().select(
            *BAR_KEYS, *label_cols, F.col("load_no").alias("label_no")
        )
        # Union both tables' versions so they share the series' single shuffle, which carries only columns used downstream.
        combined_df = labels_df.unionByName(
            features_table.history(), allowMissingColumns=True
        )
        # Each bar has a row in both tables.
        counts_df = self.features.months.read().select(
            "symbol", (2 * _month_row_count()).alias("n_rows")
        )
        versions = Series.of(combined_df, ["symbol"], ["bar_time"], counts_df)
        latest_features = [
            F.max_by(name, "load_no").alias(name)
            for name in features_table.columns
            if name not in BAR_KEYS
        ]
        latest_labels = [F.max_by(name, "label_no").alias(name) for name in label_cols]

        # Row numbering materializes a long series with all its columns, so join its features only afterwards.
        def join_features(long_df: DataFrame) -> DataFrame:
            features_df = (
                versions.long.where(F.isnotnull("load_no"))
                .groupBy(*BAR_KEYS)
                .agg(*latest_features)
            )
            return long_df.join(features_df, list(BAR_KEYS), "left")

        bars = versions.map(
            lambda short_df: short_df.groupBy(*BAR_KEYS).agg(
                *latest_features, *latest_labels
            ),
            lambda long_df: long_df.where(F.isnotnull("label_no"))
            .groupBy(*BAR_KEYS)
            .agg(*latest_labels),
        )
        split_bars = with_train_test_split(
            bars.where(F.isnotnull("label")), self.settings
        )
        return (
            split_bars.map(lambda short_df: short_df, join_features)
            .rows()
            .select(*LABELLED_COLUMNS)
        )


def diff_labels(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two versions of the labelled table, classifying each row as added, removed, relabelled or kept."""
    change_type = (
        F.when(F.isnull("old_label"), "added")
        .when(F.isnull("label"), "removed")
        .when(F.col("old_label") != F.col("label"), "relabelled")
        .otherwise("kept")
    )
    return (
        old_df.select(*BAR_KEYS, F.col("label").alias("old_label"))
        .join(
            new_df.select(*BAR_KEYS, "label", "z_score_200", "vol_ratio", "is_test"),
            list(BAR_KEYS),
            "full",
        )
        .withColumn("change", change_type)
    )
