"""Per-series gradient-boosted classifiers that scale to any number and length of series.

A series of ordinary length is fitted in one task. The training rows of a long series are split into *shards*
(``seat`` in column and parameter names), each a binned block cached on an executor. At every tree level, the shards
of a series all-reduce their histograms, so each gets the series totals and chooses the same splits. All series share
these shuffles, and no histogram, split or tree is collected to the driver. With only a few long series, the shuffles
are skipped and the histograms are aggregated as they are for a pooled model. All paths produce the same trees.

Features are passed as one ``inputs`` array per row, so each series may have its own feature set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.kernels import trees
from evenkeel.kernels.trees import N_CLASSES, Forest, ForestBuilder, build_histogram
from evenkeel.operators import classifier
from evenkeel.operators.classifier import FOREST_SCHEMA, pause_full_collections
from evenkeel.operators.labels import (
    LOSS,
    OUTCOMES,
    PROBABILITY_COLUMNS,
    is_training_row,
)
from evenkeel.operators.rows import (
    GroupBatcher,
    map_cogroups,
    apply_per_group,
    create_local_df,
    with_columns,
    with_group_columns,
)
from evenkeel.operators.series import Series
from evenkeel.runtime import (
    get_max_group_rows,
    lookup_join,
    materialize,
    repartition_for_compute,
)
from evenkeel.settings import Boosting

# A series of up to this multiple of the group row limit is fitted in one task. This also sets the shard size.
SINGLE_TASK_SIZE_FACTOR = 4
# Maximum fan-out of a shard's histogram per hop. Series with more shards are all-reduced in several hops.
PEERS = 8
# Up to this many long series use the pooled model's training passes, which cost one stage per tree level.
MAX_SHARED_FIT_SERIES = 8

_PREDICTION_SCHEMA = f"prediction int, {', '.join(f'{name} double' for name in PROBABILITY_COLUMNS)}, importances array<double>"

# (series key, series hash, fan-out per hop, shard ID). The shard ID is read as digits with the fan-out as base.
_ShardKey = tuple[object, int, int, int]
# (destination shard, (gradient histogram, tree state)). Tree state is only set in a shard's message to itself.
_Message = tuple[_ShardKey, tuple[np.ndarray, tuple | None]]


def predict_per_series(
    labelled: Series, inputs: Column, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit one model per series on its training rows, and add ``prediction`` and class probabilities to all rows.

    ``inputs`` is a numeric array whose length is constant within a series. The first row of each series also gets the
    feature ``importances``, in the order of that array. All added columns are null for a series without training rows.
    """
    labelled = labelled.numbered()
    (key,), is_training = labelled.keys, is_training_row(labelled.rows())
    df = labelled.rows().withColumns(
        {"inputs": inputs.cast("array<double>"), "is_fitted": is_training}
    )

    def predict_short(short_df: DataFrame) -> DataFrame:
        return with_group_columns(
            short_df, [key], [], partial(_fit_and_predict, boosting), _PREDICTION_SCHEMA
        )

    if labelled.long is None:
        return predict_short(df)
    df, max_task_rows = materialize(df), SINGLE_TASK_SIZE_FACTOR * get_max_group_rows(
        df.sparkSession
    )
    long_df = df.where(F.col("n_rows") > max_task_rows)
    forests_df = _fit_long_series(
        long_df.where("is_fitted"), key, boosting, max_task_rows
    )
    return predict_short(df.where(F.col("n_rows") <= max_task_rows)).unionByName(
        _predict_in_chunks(long_df, key, forests_df, max_task_rows)
    )


def fit_per_series(training: Series, boosting: Boosting = Boosting()) -> DataFrame:
    """Fit one forest per series on all its ``label`` and ``inputs`` rows, returned in ``FOREST_SCHEMA`` columns."""
    (key,), df = training.keys, training.numbered().rows()

    def fit(_: dict, series: pa.Table) -> dict:
        forest = trees.fit_in_memory(
            _to_input_matrix(series), series["label"].to_numpy() - LOSS, boosting
        )
        return {name: [values] for name, values in forest.as_lists().items()}

    if training.long is None:
        return apply_per_group(df, [key], fit, FOREST_SCHEMA)
    df, max_task_rows = materialize(df), SINGLE_TASK_SIZE_FACTOR * get_max_group_rows(
        df.sparkSession
    )
    long_forests_df = _fit_long_series(
        df.where(F.col("n_rows") > max_task_rows), key, boosting, max_task_rows
    )
    return apply_per_group(
        df.where(F.col("n_rows") <= max_task_rows), [key], fit, FOREST_SCHEMA
    ).unionByName(long_forests_df)


def score_per_key(
    rows: DataFrame, key: str, forests_df: DataFrame, salt_columns: Sequence[str]
) -> DataFrame:
    """Score each row's ``inputs`` with its key's forest, adding class probabilities (null if there is no forest).

    Skewed keys are split into batches by hashing ``salt_columns``, and the forest is replicated to each batch.
    """
    batcher = GroupBatcher(rows, [key], get_max_group_rows(rows.sparkSession))
    added_schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)
    )
    added_arrow_schema = to_arrow_schema(added_schema)

    def score(batch: pa.Table, forest_table: pa.Table) -> pa.Table:
        probabilities = np.full((N_CLASSES, batch.num_rows), np.nan)
        if batch.num_rows and forest_table.num_rows:
            probabilities = Forest.from_lists(
                forest_table.to_pylist()[0]
            ).probabilities(_to_input_matrix(batch))
        return with_columns(
            batch.drop_columns("batch"),
            dict(zip(PROBABILITY_COLUMNS, probabilities)),
            added_arrow_schema,
        )

    batched_df = batcher.deal(rows, salt_columns).select(*rows.columns, "batch")
    replicated_forests_df = batcher.copy(
        forests_df.select(key, *StructType.fromDDL(FOREST_SCHEMA).names), [key]
    )
    return map_cogroups(
        batched_df,
        replicated_forests_df,
        [key, "batch"],
        score,
        StructType([*rows.schema, *added_schema]),
    )


def _to_input_matrix(rows: pa.Table, n_inputs: int = -1) -> np.ndarray:
    """Return ``inputs`` as a matrix of shape ``(n_inputs, n_rows)``, with missing values replaced by ``-inf``."""
    values = rows["inputs"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.fmax(values.reshape(rows.num_rows, n_inputs).T, -np.inf, order="C")


def _predict(forest: Forest | None, rows: pa.Table) -> dict:
    importances = [None] * rows.num_rows
    if forest is None:
        return dict.fromkeys(
            ["prediction", *PROBABILITY_COLUMNS, "importances"], importances
        )
    features = _to_input_matrix(rows)
    for first_row_index in np.flatnonzero(rows["row_no"].to_numpy() == 0):
        importances[first_row_index] = forest.importances(len(features))
    probabilities = forest.probabilities(features)
    return {
        "prediction": probabilities.argmax(axis=0) + LOSS,
        **dict(zip(PROBABILITY_COLUMNS, probabilities)),
        "importances": importances,
    }


def _fit_and_predict(boosting: Boosting, series: pa.Table) -> dict:
    training_rows = series.filter(series["is_fitted"])
    classes = training_rows["label"].to_numpy() - LOSS
    return _predict(
        (
            trees.fit_in_memory(_to_input_matrix(training_rows), classes, boosting)
            if len(classes)
            else None
        ),
        series,
    )


def _predict_in_chunks(
    rows: DataFrame, key: str, forests_df: DataFrame, size: int
) -> DataFrame:
    """Predict in chunks of ``size`` rows, replicating each forest to every chunk of its series."""
    chunked_df = rows.withColumn("piece", F.expr(f"row_no div {size}"))
    added_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    chunk_keys_df = chunked_df.where(F.col("row_no") % size == 0).select(
        F.col(key).alias("owner"), "piece"
    )
    replicated_forests_df = forests_df.join(
        chunk_keys_df, F.col(key).eqNullSafe(F.col("owner"))
    )
    added_arrow_schema = to_arrow_schema(added_schema)

    def predict(chunk: pa.Table, forest_table: pa.Table) -> pa.Table:
        forest = (
            Forest.from_lists(forest_table.to_pylist()[0])
            if forest_table.num_rows
            else None
        )
        return with_columns(
            chunk.drop_columns("piece"), _predict(forest, chunk), added_arrow_schema
        )

    return map_cogroups(
        chunked_df,
        materialize(replicated_forests_df),
        [key, "piece"],
        predict,
        StructType([*rows.schema, *added_schema]),
    )


def _fit_long_series(
    training_df: DataFrame, key: str, boosting: Boosting, seat_rows: int
) -> DataFrame:
    """Fit the same forests as ``fit_distributed``, skipping its shuffles for a few series with equal feature counts."""
    series_keys = (
        training_df.select(key, F.size("inputs"))
        .distinct()
        .take(MAX_SHARED_FIT_SERIES + 1)
    )
    feature_counts = {n_inputs for _, n_inputs in series_keys}
    if len(series_keys) > MAX_SHARED_FIT_SERIES or len(feature_counts) != 1:
        return fit_distributed(training_df, key, boosting, seat_rows)
    input_columns = {
        f"input_{i}": F.col("inputs")[i] for i in range(feature_counts.pop())
    }
    model_no = F.coalesce(
        *(
            F.when(F.col(key).eqNullSafe(series), i)
            for i, (series, _) in enumerate(series_keys)
        )
    )
    training_df = training_df.withColumns({"model_no": model_no, **input_columns})
    models = classifier.fit_many(
        training_df,
        list(input_columns),
        dict.fromkeys(range(len(series_keys)), boosting),
    )
    forest_rows = [
        (series_keys[i][0], *model.forest.as_lists().values())
        for i, model in models.items()
    ]
    return create_local_df(
        training_df.sparkSession,
        forest_rows,
        f"{training_df.select(key).schema.toDDL()}, {FOREST_SCHEMA}",
    )


def fit_distributed(
    training_df: DataFrame, key: str, boosting: Boosting, seat_rows: int
) -> DataFrame:
    """Fit one forest per key from ``row_no``, ``label`` and ``inputs``, returned in ``FOREST_SCHEMA`` columns.

    ``seat_rows`` is the target shard size. The number of Spark jobs depends only on the number of boosting rounds.
    ``training_df`` is read several times, so materialize it first.
    """
    spark = training_df.sparkSession
    schema = StructType([training_df.schema[key], *StructType.fromDDL(FOREST_SCHEMA)])
    # Wrap the key in a struct to make the joins null-safe.
    training_df = training_df.select(
        F.struct(key).alias("series"), "row_no", "label", "inputs"
    )
    class_counts = F.array(
        *(F.count_if(F.col("label") == label) for label in OUTCOMES)
    ).alias("class_counts")
    sizes_df = materialize(
        training_df.groupBy("series").agg(F.count("*").alias("n_rows"), class_counts)
    )
    n_rows, max_series_rows = sizes_df.agg(F.sum("n_rows"), F.max("n_rows")).first()
    if not n_rows:
        return spark.createDataFrame([], schema)

    n_hops = next(
        hops for hops in count(1) if PEERS**hops * seat_rows >= max_series_rows
    )
    base = F.ceil(F.pow(F.col("n_rows") / seat_rows, 1 / n_hops))
    sizes_df = sizes_df.withColumn("base", base).withColumn(
        "n_seats", F.pow("base", F.lit(n_hops)).cast("long")
    )
    n_partitions = min(
        sizes_df.agg(F.sum("n_seats")).first()[0],
        classifier.get_partition_count(spark, n_rows),
    )
    shards = _run_boosting_rounds(
        _build_shards(training_df, sizes_df).rdd.map(_unpack_shard),
        n_partitions,
        n_hops,
        boosting,
    )
    try:
        return materialize(
            spark.createDataFrame(
                shards.flatMap(partial(_extract_forest, boosting)), schema
            )
        )
    finally:
        shards.unpersist()


def _build_shards(training_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Return one row per shard, including empty shards, with features binned using series-wide bin edges."""
    edges = classifier.compute_bin_edge_values(
        training_df, "series", F.col("inputs")
    ).groupBy("series", "input_no")
    edges = edges.agg(F.collect_list("value").alias("values")).groupBy("series")
    edges = edges.agg(
        F.sort_array(F.collect_list(F.struct("input_no", "values")))["values"].alias(
            "edges"
        )
    )
    shards_df = sizes_df.join(edges, "series").withColumn(
        "home", F.abs(F.hash("series").cast("long"))
    )
    shards_df = shards_df.withColumn(
        "seat_no", F.explode(F.expr("sequence(0, n_seats - 1)"))
    )
    assigned_df = lookup_join(
        training_df, sizes_df.select("series", "n_seats"), ["series"], ["row_no"]
    )
    assigned_df = assigned_df.select(
        "series",
        (F.col("row_no") % F.col("n_seats")).alias("seat_no"),
        "label",
        "inputs",
    )

    def pack_shard(rows: pa.Table, seat: pa.Table) -> pa.Table:
        bin_edges = trees.pad_bin_edges(seat["edges"][0].as_py())
        bins = trees.to_bins(_to_input_matrix(rows, len(bin_edges)), bin_edges)
        classes = (rows["label"].to_numpy() - LOSS).astype(np.uint8)
        return pa.table(
            [*seat.columns, [bins.tobytes()], [classes.tobytes()]], schema=arrow_schema
        )

    schema = StructType(
        [*shards_df.schema, *StructType.fromDDL("bins binary, classes binary")]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return map_cogroups(
        assigned_df, shards_df, ["series", "seat_no"], pack_shard, schema
    )


def _unpack_shard(packed: Row) -> tuple[_ShardKey, dict]:
    classes = np.frombuffer(packed.classes, np.uint8)
    return (packed.series[0], packed.home, packed.base, packed.seat_no), {
        "class_counts": np.array(packed.class_counts),
        "edges": trees.pad_bin_edges(packed.edges),
        "bins": np.frombuffer(packed.bins, np.uint8).reshape(
            len(packed.edges), len(classes)
        ),
        "classes": classes,
        "margins": np.zeros((N_CLASSES, len(classes))),
        "trees": None,
    }


def _get_shard_partition(seat: _ShardKey) -> int:
    _, series_hash, _, shard_id = seat
    return series_hash + shard_id


def _run_boosting_rounds(
    shards: RDD, n_partitions: int, n_hops: int, boosting: Boosting
) -> RDD:
    """Run all rounds and return the final shards. Messages and shards are co-partitioned, so unions need no shuffle.

    Shards are unchanged between checkpoints: the messages carry the tree state, and margins are recomputed from it.
    """

    def partition_by_shard(mail: RDD) -> RDD:
        return mail.partitionBy(n_partitions, _get_shard_partition)

    def checkpoint_and_replace(new_rdd: RDD, old_rdd: RDD) -> RDD:
        new_rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        new_rdd.count()
        old_rdd.unpersist()
        return new_rdd

    shards = checkpoint_and_replace(partition_by_shard(shards).mapValues(dict), shards)
    for start_round in range(0, boosting.rounds, classifier.ROUNDS_PER_CHECKPOINT):
        end_round = min(start_round + classifier.ROUNDS_PER_CHECKPOINT, boosting.rounds)
        messages_and_shards, previous_step = shards, None
        for step in product(range(start_round, end_round), range(boosting.depth)):
            messages = partition_by_shard(
                messages_and_shards.mapPartitions(
                    partial(
                        _emit_histograms, boosting, start_round, previous_step, step
                    )
                )
            )
            for hop in range(1, n_hops):
                messages = partition_by_shard(
                    messages.mapPartitions(partial(_relay_messages, hop))
                )
            messages_and_shards = messages.union(shards)
            previous_step = step
        update_state = partial(
            _update_shard_state, boosting, start_round, previous_step
        )
        shards = checkpoint_and_replace(
            messages_and_shards.mapPartitions(update_state, preservesPartitioning=True),
            shards,
        )
    return shards


def _emit_messages(
    seat: _ShardKey, hop: int, histogram: np.ndarray, tree_state: tuple
) -> Iterator[_Message]:
    """Yield a message for this shard and for every shard whose ID differs from it only in digit ``hop``."""
    *key_prefix, base, shard_id = seat
    own_digit = shard_id // base**hop % base
    for digit in range(base):
        yield (*key_prefix, base, shard_id + (digit - own_digit) * base**hop), (
            histogram,
            tree_state if digit == own_digit else None,
        )


def _accumulate_message(
    inbox: dict, seat: _ShardKey, histogram: np.ndarray, tree_state: tuple | None
) -> None:
    previous_histogram, previous_state = inbox.get(seat, (0, None))
    inbox[seat] = previous_histogram + histogram, tree_state or previous_state


def _relay_messages(hop: int, mail: Iterable[_Message]) -> Iterator[_Message]:
    inbox = {}
    for shard_key, payload in mail:
        _accumulate_message(inbox, shard_key, *payload)
    for shard_key, merged_payload in inbox.items():
        yield from _emit_messages(shard_key, hop, *merged_payload)


def _apply_splits(
    boosting: Boosting, answered: tuple | None, items: Iterable
) -> Iterator[tuple[_ShardKey, dict, ForestBuilder]]:
    """Yield each shard with its forest builder, after applying the splits of the ``(round, level)`` in ``answered``.

    ``items`` must contain a partition's messages followed by its shards.
    """
    pause_full_collections()
    inbox = {}
    for shard_key, item in items:
        if isinstance(item, tuple):
            _accumulate_message(inbox, shard_key, *item)
            continue
        histogram, tree_state = (
            inbox.pop(shard_key) if answered else (None, item["trees"])
        )
        builder = ForestBuilder(item["class_counts"], len(item["bins"]), boosting)
        if tree_state:
            builder.resume(tree_state)
        if answered:
            builder.split(*answered, histogram)
        yield shard_key, item, builder


def _compute_margins(
    shard: dict, builder: ForestBuilder, first: int, end: int
) -> np.ndarray:
    return builder.forest.rounds(first, end).added_to(shard["margins"], shard["bins"])


def _emit_histograms(
    boosting: Boosting, first: int, answered: tuple | None, step: tuple, items: Iterable
) -> Iterator:
    round_no, level = step
    for shard_key, shard, builder in _apply_splits(boosting, answered, items):
        margins = _compute_margins(shard, builder, first, round_no)
        histogram = build_histogram(
            shard["bins"],
            shard["classes"],
            margins,
            builder.trees(round_no),
            level,
            builder.open_nodes,
        )
        yield from _emit_messages(shard_key, 0, histogram, builder.progress())


def _update_shard_state(
    boosting: Boosting, first: int, answered: tuple, items: Iterable
) -> Iterator[tuple[_ShardKey, dict]]:
    for shard_key, shard, builder in _apply_splits(boosting, answered, items):
        yield shard_key, shard | {
            "margins": _compute_margins(shard, builder, first, answered[0] + 1),
            "trees": builder.progress(),
        }


def _extract_forest(
    boosting: Boosting, seated: tuple[_ShardKey, dict]
) -> Iterator[tuple]:
    for (series, _, _, shard_id), shard, builder in _apply_splits(
        boosting, None, [seated]
    ):
        if shard_id == 0:
            yield series, *builder.result(shard["edges"]).as_lists().values()
