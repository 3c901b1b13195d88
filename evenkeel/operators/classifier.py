"""Training, scoring and persistence for the gradient-boosted loss/timeout/profit classifier.

MLlib's boosted trees only support binary classification and fit one model per job. Here the training
rows stay binned and cached on the executors, each pass reduces them to fixed-size gradient histograms,
and several models can share the same passes. The result is identical to fitting in a single task.
See ``series_models`` to fit one model per series for any number of series.
"""

from __future__ import annotations

import gc
import json
import math
import threading
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.kernels import trees
from evenkeel.kernels.trees import N_CLASSES, build_histogram
from evenkeel.operators.evaluation import predicted_label
from evenkeel.operators.labels import LOSS, PROBABILITY_COLUMNS
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.series import Series
from evenkeel.runtime import lookup_join, materialize, get_shared_dir
from evenkeel.settings import Boosting, SignalSettings, FeatureWindows
from evenkeel.sources.versions import VersionStore

# Minimum number of training partitions, and the target range of rows per partition.
MIN_PARTITIONS = 4
MIN_PARTITION_ROWS = 15_000
MAX_PARTITION_ROWS = 2_000_000

# Approximate number of rows per block for binning, caching and aggregation.
BLOCK_ROWS = 20_000

# Bin edges are first narrowed down to log-scale buckets. This is the bucket count per doubling of the value.
BUCKETS_PER_OCTAVE = 256

# Maximum number of histograms merged at a single treeReduce node.
REDUCE_FAN_IN = 64

# Checkpoint interval. Limits how many boosting rounds are replayed to recompute a lost block.
ROUNDS_PER_CHECKPOINT = 10

FOREST_SCHEMA = """
    rounds int, prior array<double>, feature array<int>, threshold array<double>, gain array<double>,
    leaf array<double>"""

_SAVED_MODEL_SCHEMA = (
    f"inputs array<string>, train_rows bigint, windows string, {FOREST_SCHEMA}"
)
_OBJECTS_WORTH_FREEZING = 20_000
_FROZEN_SECONDS = 5


@dataclass(frozen=True)
class SignalModel:
    """A fitted classifier with its input columns and the feature ``windows`` used in training."""

    inputs: tuple[str, ...]
    train_rows: int
    forest: trees.Forest
    windows: FeatureWindows = FeatureWindows()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, replacing any previous model in ``folder``."""
        row = (
            self.inputs,
            self.train_rows,
            json.dumps(asdict(self.windows)),
            *self.forest.as_lists().values(),
        )
        model_df = create_local_df(spark, [row], _SAVED_MODEL_SCHEMA)
        with VersionStore(spark, folder).writing("model") as version:
            model_df.write.parquet(f"{version.path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SignalModel | None:
        """Load the latest model from ``folder``, or return None if there is none."""
        latest_version = VersionStore(spark, folder).newest()
        if latest_version is None:
            return None
        row = (
            spark.read.schema(_SAVED_MODEL_SCHEMA)
            .parquet(f"{latest_version.path}/trees")
            .first()
        )
        windows = FeatureWindows(**json.loads(row.windows or "{}"))
        return cls(
            tuple(row.inputs),
            row.train_rows,
            trees.Forest.from_lists(row.asDict()),
            windows,
        )


# A block of training rows: (model_no, binned features, class indices, current margins per forest).
_Block = tuple[int, np.ndarray, np.ndarray, dict[int, np.ndarray]]
# The current round's trees and their open nodes, keyed by ``model_no`` and then by forest index.
_RoundForests = dict[int, dict[int, tuple[trees.Forest, np.ndarray]]]


def fit(
    train_df: DataFrame, settings: SignalSettings = SignalSettings()
) -> SignalModel | None:
    """Fit one model on ``train_df``, or return None if it is empty. Materialize ``train_df`` first."""
    model = fit_param_grid(train_df, settings.model_inputs, [settings.boosting]).get(
        settings.boosting
    )
    return model and replace(model, windows=settings.windows)


def fit_param_grid(
    train_df: DataFrame, inputs: Sequence[str], param_grid: Sequence[Boosting]
) -> dict[Boosting, SignalModel]:
    """Fit one model per hyperparameter set on the same rows, which are shuffled and binned only once."""
    models = _fit_models(
        train_df.withColumn("model_no", F.lit(0)), inputs, {0: param_grid}
    )
    return {params: model for (_, params), model in models.items()}


def fit_many(
    train_df: DataFrame, inputs: Sequence[str], params_by_model: Mapping[int, Boosting]
) -> dict[int, SignalModel]:
    """Fit one model per ``model_no`` in ``train_df``, each on its own rows, sharing passes over the data."""
    models = _fit_models(
        train_df,
        inputs,
        {model_no: [params] for model_no, params in params_by_model.items()},
    )
    return {model_no: model for (model_no, _), model in models.items()}


def _fit_models(
    train_df: DataFrame,
    inputs: Sequence[str],
    param_grids: Mapping[int, Sequence[Boosting]],
) -> dict[tuple[int, Boosting], SignalModel]:
    train_df = train_df.select("model_no", "label", *inputs)
    counts = defaultdict(lambda: np.zeros(N_CLASSES, np.int64))
    for model_no, label, count in (
        train_df.groupBy("model_no", "label").count().collect()
    ):
        counts[model_no][label - LOSS] = count
    if not counts:
        return {}
    edges = _collect_bin_edges(train_df, inputs)
    builders = {
        (model_no, params): trees.ForestBuilder(counts[model_no], len(inputs), params)
        for model_no in counts
        for params in param_grids[model_no]
    }

    n_partitions = get_partition_count(
        train_df.sparkSession, int(sum(map(sum, counts.values())))
    )
    shuffled = train_df.repartition(n_partitions)
    packed = shuffled.mapInArrow(
        partial(_pack_blocks, inputs, edges),
        "model_no int, bins binary, classes binary",
    )
    _run_boosting_rounds(
        [(model_no, builder) for (model_no, _), builder in builders.items()], packed
    )
    return {
        (model_no, params): SignalModel(
            tuple(inputs), int(counts[model_no].sum()), builder.result(edges[model_no])
        )
        for (model_no, params), builder in builders.items()
    }


def _run_boosting_rounds(
    builders: list[tuple[int, trees.ForestBuilder]], packed: DataFrame
) -> None:
    """Run one pass over the blocks per boosting round and tree level, sending tasks only that round's trees.

    There are many short passes, so this uses an RDD to skip query planning, which would double their runtime.
    """

    def get_active_trees(round_no: int, level: int = 0) -> _RoundForests:
        active_trees = defaultdict(dict)
        for forest_idx, (model_no, builder) in enumerate(builders):
            if round_no < builder.boosting.rounds and level < builder.boosting.depth:
                active_trees[model_no][forest_idx] = (
                    builder.trees(round_no),
                    builder.open_nodes,
                )
        return dict(active_trees)

    get_shared_dir(packed.sparkSession)
    blocks = packed.rdd.map(partial(_unpack_block, get_active_trees(0)))
    cached_rdds = []
    reduce_depth = math.ceil(math.log(blocks.getNumPartitions(), REDUCE_FAN_IN))
    try:
        for round_no in range(max(builder.boosting.rounds for _, builder in builders)):
            # A serialized storage level would compress the margins every round and decompress them every pass.
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if round_no % ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            for level in range(max(builder.boosting.depth for _, builder in builders)):
                histograms = blocks.mapPartitions(
                    partial(
                        _compute_histograms, get_active_trees(round_no, level), level
                    )
                )
                for forest_idx, histogram in histograms.treeReduce(
                    _merge_histograms, reduce_depth
                ).items():
                    builders[forest_idx][1].split(round_no, level, histogram)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_margins, get_active_trees(round_no)))
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


def get_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` training rows."""
    parallelism = min(
        n_rows // MIN_PARTITION_ROWS, spark.sparkContext.defaultParallelism
    )
    return max(MIN_PARTITIONS, parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS))


def compute_bin_edge_values(train_df: DataFrame, key: str, inputs: Column) -> DataFrame:
    """Return, per key and ``input_no``, each ``value`` at a rank that ``trees.fit_in_memory`` uses as a bin edge.

    Values are counted in narrow buckets, and only buckets containing such a rank are sorted. Keys must not be null.
    """

    def next_edge_sql(rank: str) -> str:
        return f"(greatest((({rank}) * {trees.N_BINS} + n_values - 1) div n_values, 1) * n_values) div {trees.N_BINS}"

    neg_inf = F.lit(-math.inf)
    bucket_keys = [key, "input_no", "range"]
    values = train_df.select(
        key,
        F.xxhash64(inputs).alias("scatter"),
        F.posexplode(inputs).alias("input_no", "value"),
    )
    values = values.withColumn("value", F.nanvl(F.coalesce("value", neg_inf), neg_inf))
    magnitude = (
        F.rint((F.log2(F.abs("value")) - math.log2(math.ulp(0))) * BUCKETS_PER_OCTAVE)
        + 1
    )
    values = values.withColumn(
        "range", F.coalesce(F.signum("value") * magnitude, F.lit(0.0))
    )

    input_window = Window.partitionBy(key, "input_no")
    count = F.col("count")
    rank_cols = {
        "n_below": F.sum(count).over(input_window.orderBy("range")) - count,
        "n_values": F.sum(count).over(input_window),
    }
    edge_buckets = (
        values.groupBy(bucket_keys)
        .count()
        .withColumns(rank_cols)
        .where(f"{next_edge_sql('n_below')} < n_below + count")
    )
    edge_candidates = materialize(
        lookup_join(values, edge_buckets.drop("count"), bucket_keys, ["scatter"]).drop(
            "scatter"
        )
    )
    ranked = Series.of(edge_candidates, bucket_keys, ["value"]).numbered().rows()
    return ranked.where(
        f"n_below + row_no = {next_edge_sql('n_below + row_no')}"
    ).select(key, "input_no", "value")


def _collect_bin_edges(
    train_df: DataFrame, inputs: Sequence[str]
) -> dict[int, np.ndarray]:
    edges_df = compute_bin_edge_values(
        train_df, "model_no", F.array(*(F.col(name).cast("double") for name in inputs))
    )
    quantiles = defaultdict(lambda: [[] for _ in inputs])
    for row in edges_df.collect():
        quantiles[row.model_no][row.input_no].append(row.value)
    return {
        model_no: trees.pad_bin_edges(input_quantiles)
        for model_no, input_quantiles in quantiles.items()
    }


def _to_input_matrix(rows: pa.RecordBatch, inputs: Sequence[str]) -> np.ndarray:
    """Return the inputs as an ``[input, row]`` matrix, replacing missing values with ``-inf``."""
    return np.fmax(
        np.array(
            [rows[name].to_numpy(zero_copy_only=False) for name in inputs], np.float64
        ),
        -np.inf,
    )


def _pack_blocks(
    inputs: Sequence[str], edges: dict, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush_buffer(model_no: int) -> pa.RecordBatch:
        bins, classes = (
            np.concatenate(chunks, axis=-1).tobytes()
            for chunks in zip(*buffers.pop(model_no))
        )
        return pa.record_batch(
            {
                "model_no": pa.array([model_no], pa.int32()),
                "bins": [bins],
                "classes": [classes],
            }
        )

    buffers = defaultdict(list)
    for batch in batches:
        model_nos = batch["model_no"].to_numpy()
        values = _to_input_matrix(batch, inputs)
        classes = (batch["label"].to_numpy() - LOSS).astype(np.uint8)
        for model_no in np.unique(model_nos):
            mask = model_nos == model_no
            buffers[model_no].append(
                (trees.to_bins(values[:, mask], edges[model_no]), classes[mask])
            )
            if (
                sum(len(chunk_classes) for _, chunk_classes in buffers[model_no])
                >= BLOCK_ROWS
            ):
                yield flush_buffer(model_no)
    yield from map(flush_buffer, list(buffers))


def _unpack_block(first_round: _RoundForests, packed: Row) -> _Block:
    classes = np.frombuffer(packed.classes, np.uint8)
    margins = dict.fromkeys(
        first_round[packed.model_no], np.zeros((N_CLASSES, len(classes)))
    )
    return (
        packed.model_no,
        np.frombuffer(packed.bins, np.uint8).reshape(-1, len(classes)),
        classes,
        margins,
    )


def _update_margins(finished: _RoundForests, block: _Block) -> _Block:
    model_no, bins, classes, margins = block
    new_trees = finished.get(model_no, {}).items()
    return (
        model_no,
        bins,
        classes,
        {
            forest_idx: round_trees.added_to(margins[forest_idx], bins)
            for forest_idx, (round_trees, _) in new_trees
        },
    )


def pause_full_collections() -> None:
    """Exclude a worker's loaded modules from garbage collection for a few seconds.

    The worker runs a collection after each task, and scanning those objects takes longer than a training pass.
    """
    if len(gc.get_objects(generation=2)) > _OBJECTS_WORTH_FREEZING:
        gc.freeze()
        unfreeze_timer = threading.Timer(_FROZEN_SECONDS, gc.unfreeze)
        unfreeze_timer.daemon = True
        unfreeze_timer.start()


def _compute_histograms(
    growing: _RoundForests, level: int, blocks: Iterable[_Block]
) -> Iterator[dict]:
    pause_full_collections()
    histograms = defaultdict(int)
    for model_no, bins, classes, margins in blocks:
        for forest_idx, (round_trees, open_nodes) in growing.get(model_no, {}).items():
            histograms[forest_idx] += build_histogram(
                bins, classes, margins[forest_idx], round_trees, level, open_nodes
            )
    yield histograms


def _merge_histograms(some: dict, others: dict) -> dict:
    return {
        forest_idx: some.get(forest_idx, 0) + others.get(forest_idx, 0)
        for forest_idx in some.keys() | others.keys()
    }


def score(rows: DataFrame, model: SignalModel | None) -> DataFrame:
    """Add the three class probabilities and ``prediction``. Return no rows if ``model`` is None."""
    return score_many(
        rows.withColumn("model_no", F.lit(0)), {0: model} if model else {}
    ).drop("model_no")


def score_many(rows: DataFrame, models: Mapping[int, SignalModel]) -> DataFrame:
    """Score each row with the model for its ``model_no``. Rows with no matching model are dropped."""
    inputs = sorted({name for model in models.values() for name in model.inputs})

    @F.pandas_udf(", ".join(f"{name} double" for name in PROBABILITY_COLUMNS))
    def predict_proba(batch: pd.DataFrame) -> pd.DataFrame:
        result = np.empty((len(batch), N_CLASSES))
        for model_no, row_indices in batch.groupby("model_no").indices.items():
            model = models[model_no]
            values = np.array(
                [batch[name].to_numpy()[row_indices] for name in model.inputs],
                np.float64,
            )
            result[row_indices] = model.forest.probabilities(values).T
        return pd.DataFrame(result, columns=list(PROBABILITY_COLUMNS))

    return (
        rows.where(F.col("model_no").isin(list(models)))
        .withColumn("probabilities", predict_proba(F.struct("model_no", *inputs)))
        .select(*rows.columns, "probabilities.*")
        .withColumn("prediction", predicted_label())
    )


def importances(spark: SparkSession, model: SignalModel | None) -> DataFrame:
    """Return feature importances as each input's share of the total split gain, ranked in descending order."""
    ranking = []
    if model:
        gain_shares = zip(model.inputs, model.forest.importances(len(model.inputs)))
        gain_shares = sorted(gain_shares, key=lambda entry: (-entry[1], entry[0]))
        ranking = [
            (name, model.train_rows, share, rank)
            for rank, (name, share) in enumerate(gain_shares, start=1)
        ]
    return create_local_df(
        spark,
        ranking,
        "feature string, train_rows bigint, importance double, importance_rank int",
    )
