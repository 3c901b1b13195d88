"""K-d tree sharding: partition documents into shards of near-equal byte size, each a box in metadata space."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.documents import build_passthrough_struct, uniform
from evenkeel.runtime import broadcast_if_small, materialize, salt

# Bounds the size of the tree, which is the only data collected to the driver and broadcast.
MAX_SHARDS = 1_000_000
_N_BINS = 4096
_KEY_PARTS = 3


@dataclass(frozen=True)
class _KdNode:
    """A tree node covering shards ``[shard, end)``, with the total bytes of all preceding shards."""

    shard: int
    end: int
    bytes_before: int

    @property
    def middle(self) -> int:
        return (self.shard + self.end) // 2


@dataclass(frozen=True)
class _MedianSearch:
    """Search state for a node's weighted median: the candidate key range and the bytes below and within it.

    A row's split key is (coordinate on ``axis``, group hash, row hash).
    """

    shard: int
    axis: int
    wanted: float
    low: list[float]
    high: list[float]
    below: int = 0
    between: int = 0

    @property
    def open_part(self) -> int:
        """Index of the first key component on which the candidate rows differ."""
        return next(
            (part for part in range(_KEY_PARTS) if self.low[part] < self.high[part]),
            _KEY_PARTS,
        )

    @property
    def left_bytes(self) -> int:
        """Bytes left of the split if all candidate rows go to the side that minimizes the error from the target."""
        return min(
            self.below,
            self.below + self.between,
            key=lambda n_bytes: abs(n_bytes - self.wanted),
        )

    def is_settled(self, tolerance_bytes: float) -> bool:
        is_single_row = self.open_part == _KEY_PARTS
        is_single_group = self.open_part == _KEY_PARTS - 1
        return is_single_row or (
            is_single_group and abs(self.left_bytes - self.wanted) <= tolerance_bytes
        )


def _split_key() -> Column:
    return F.array(F.get("point", "axis"), "group_hash", "row_hash")


def _bounding_box(array_col: str, length: int) -> list[Column]:
    agg_funcs = {"low": F.min, "high": F.max}
    return [
        F.array(*(agg(F.col(array_col)[i]) for i in range(length))).alias(name)
        for name, agg in agg_funcs.items()
    ]


def _broadcast_node_records(points: DataFrame, records: list[dict]) -> DataFrame:
    return F.broadcast(
        points.sparkSession.createDataFrame(pa.Table.from_pylist(records))
    )


def _narrow_searches(
    points: DataFrame, searches: dict[int, _MedianSearch]
) -> list[_MedianSearch]:
    """Narrow each search to the byte-weighted histogram bin containing its median, in one pass over all nodes."""
    states = _broadcast_node_records(
        points,
        [asdict(search) | {"part": search.open_part} for search in searches.values()],
    )
    candidates = (
        points.join(states, "shard")
        .withColumn("key", _split_key())
        .where("key BETWEEN low AND high")
    )
    value, low, high = (F.get(name, "part") for name in ("key", "low", "high"))
    bins = candidates.groupBy(
        "shard",
        "wanted",
        "below",
        F.floor((value - low) / (high - low) * _N_BINS).alias("bin"),
    )
    bins = bins.agg(F.sum("size").alias("between"), *_bounding_box("key", _KEY_PARTS))
    cumulative_bytes = F.sum("between").over(Window.partitionBy("shard").orderBy("bin"))
    bins = bins.withColumn(
        "below", F.col("below") + cumulative_bytes - F.col("between")
    ).where("below <= wanted")
    median_bins = bins.groupBy("shard").agg(
        F.max_by(F.struct("low", "high", "below", "between"), "bin").alias("bin")
    )
    return [
        replace(searches[row.shard], **row.bin.asDict())
        for row in median_bins.collect()
    ]


def _find_weighted_medians(
    points: DataFrame, searches: list[_MedianSearch], tolerance_bytes: float
) -> list[_MedianSearch]:
    converged = []
    while searches:
        narrowed = _narrow_searches(
            points, {search.shard: search for search in searches}
        )
        converged += [
            search for search in narrowed if search.is_settled(tolerance_bytes)
        ]
        searches = [
            search for search in narrowed if not search.is_settled(tolerance_bytes)
        ]
    return converged


def _split_level(
    points: DataFrame,
    nodes: dict[int, _KdNode],
    n_dimensions: int,
    shard_bytes: float,
    tolerance_bytes: float,
) -> tuple[DataFrame, list[_KdNode]]:
    """Split each node of one tree level along its widest dimension. Empty nodes are not split further."""
    searches = []
    for box in (
        points.groupBy("shard").agg(*_bounding_box("point", n_dimensions)).collect()
    ):
        if node := nodes.get(box.shard):
            axis = max(
                range(n_dimensions), key=lambda dim: box.high[dim] - box.low[dim]
            )
            # Target the cumulative bytes across all shards so that split errors do not accumulate across levels.
            target_left_bytes = max(node.middle * shard_bytes - node.bytes_before, 0.0)
            searches.append(
                _MedianSearch(
                    node.shard,
                    axis,
                    target_left_bytes,
                    [box.low[axis], 0.0, 0.0],
                    [box.high[axis], 1.0, 1.0],
                )
            )
    if not searches:
        return points, []

    splits, children = [], []
    for median in _find_weighted_medians(points, searches, tolerance_bytes):
        node = nodes[median.shard]
        median_goes_left = median.left_bytes > median.below
        splits.append(
            asdict(median) | {"stays": median_goes_left, "right": node.middle}
        )
        children.append(replace(node, end=node.middle))
        children.append(
            _KdNode(node.middle, node.end, node.bytes_before + median.left_bytes)
        )
    goes_right = F.when(F.col("stays"), _split_key() > F.col("high")).otherwise(
        _split_key() >= F.col("low")
    )
    reassigned = points.join(_broadcast_node_records(points, splits), "shard", "left")
    reassigned = reassigned.withColumn(
        "shard", F.when(goes_right, F.col("right")).otherwise(F.col("shard"))
    )
    return materialize(reassigned.select(points.columns)), children


def _assign_slots(points: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, salting the window so that no task processes an entire shard."""
    salted = points.withColumn("piece", salt(points.sparkSession, "row_hash"))
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    offsets = (
        salted.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", (cumulative_count - F.col("count")).alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy("row.doc_id", "row_hash")
    )
    numbered = salted.withColumn("place", row_number).join(
        broadcast_if_small(offsets), ["shard", "piece"]
    )
    return numbered.withColumn("slot", F.col("start") + F.col("place") - 1)


def _find_split_groups(points: DataFrame) -> DataFrame:
    """Return the groups that span multiple shards. Each split divides at most one, so there are fewer than shards."""
    groups = points.groupBy("point", "group_hash").agg(
        (F.min("shard") < F.max("shard")).alias("group_split")
    )
    return F.broadcast(groups.where("group_split"))


def assign_kd_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    group: str | Column = "doc_id",
    tolerance: float = 0.02,
    carry: Sequence[str | Column] = (),
) -> DataFrame:
    """Assign each row to a size-balanced shard using a k-d tree.

    Returns ``doc_id``, the ``carry`` columns, ``size`` in bytes, ``shard``, ``slot`` (contiguous from 0 within each
    shard) and ``group_split``.

    Specify exactly one of ``target_bytes`` and ``n_shards``. Each node is split at the weighted median of the widest
    of the numeric ``dimensions``, normalized to the range of the whole table, until it holds one shard's bytes.
    Medians are exact and computed from histograms of a metadata table; texts are read once and never shuffled.

    Rows with the same coordinates and ``group`` share a shard, unless that would shift a split by more than both
    ``tolerance`` times the shard size and half the largest row; all rows of such a group are flagged ``group_split``.
    A shard deviates from its target size by at most two such shifts, so a text larger than a shard leaves other
    shards empty. Null or non-finite coordinates are treated as the minimum, and null or negative sizes as 0.
    Duplicate rows share a shard but get distinct slots. With very few rows, some shards stay empty. Other input
    columns may have any name, but ``carry`` columns must not collide with the output columns.
    """
    if (target_bytes is None) == (n_shards is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either target_bytes or n_shards."
        )
    coords = [dimension.cast("double") for dimension in dimensions]
    points = docs.select(
        build_passthrough_struct(docs, carry, ["size", "shard", "slot", "group_split"]),
        F.array(*(F.when(F.abs(coord) < math.inf, coord) for coord in coords)).alias(
            "point"
        ),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        uniform(group).alias("group_hash"),
        F.lit(0).cast("long").alias("shard"),
    )
    points = materialize(
        points.withColumn("row_hash", uniform("row.doc_id", "group_hash"))
    )
    size_aggs = [F.sum("size").alias("bytes"), F.max("size").alias("largest")]
    stats = points.agg(*size_aggs, *_bounding_box("point", len(coords))).first()
    if n_shards is None:
        n_shards = max(1, math.ceil((stats.bytes or 0) / target_bytes))
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {n_shards}.")

    normalized_coords = [
        (
            F.coalesce((F.col("point")[dim] - low) / (high - low), F.lit(0.0))
            if low != high
            else F.lit(0.0)
        )
        for dim, (low, high) in enumerate(zip(stats.low, stats.high))
    ]
    points, nodes = points.withColumn("point", F.array(*normalized_coords)), [
        _KdNode(0, n_shards, 0)
    ]
    shard_bytes = (stats.bytes or 0) / n_shards
    tolerance_bytes = max(tolerance * shard_bytes, (stats.largest or 0) / 2)
    while internal_nodes := {
        node.shard: node for node in nodes if node.end - node.shard > 1
    }:
        points, nodes = _split_level(
            points, internal_nodes, len(coords), shard_bytes, tolerance_bytes
        )
    assigned = _assign_slots(points).join(
        _find_split_groups(points), ["point", "group_hash"], "left"
    )
    is_split = F.isnotnull("group_split").alias("group_split")
    return assigned.select(
        "row.*", "size", F.col("shard").cast("int"), "slot", is_split
    )
