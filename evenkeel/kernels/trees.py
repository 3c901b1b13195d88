"""NumPy kernels for three-class histogram-based gradient boosting.

Each pass over the rows sums gradients per tree node, feature and bin, and splits one level of one round's
trees. The sums are fixed-point integers, so the model is the same however the rows are partitioned.
This also makes histogram subtraction exact: only the child with the smaller hessian sum is aggregated,
and its sibling is derived from the parent.

Per-row arrays are laid out as ``[feature, row]`` or ``[class, row]``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np

from evenkeel.settings import Boosting

N_CLASSES = 3
N_BINS = 64
GRADIENT_UNIT = 2.0**-20

# Regularisation: the L2 penalty on leaf values, and the minimum hessian sum and gain required to split.
L2_REGULARISATION = 1.0
MIN_CHILD_WEIGHT = 1.0
MIN_GAIN = 1e-6

# Prior for a class with no training rows, small enough that the class is never predicted.
MIN_CLASS_PRIOR = 1e-15

# Below this row count, a gradient sum and a hessian sum can be packed into one 64-bit integer.
PACKED_ROWS = int(2**31 * GRADIENT_UNIT)

# Trees are traversed in chunks of rounds that take roughly this many comparisons.
_COMPARISONS_PER_CHUNK = 1 << 18
# Chunk size that keeps the gradient and hessian arrays in the CPU cache.
_ROWS_PER_CHUNK = 4096

_CLASS_INDEX = np.arange(N_CLASSES)[:, None]
_ROOT_NODES = np.zeros((1, N_CLASSES), np.uint8)


@dataclass(frozen=True)
class Forest:
    """One tree per round and class, stored as ``[round, class, node]`` arrays with nodes in level order."""

    prior: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    @classmethod
    def from_lists(cls, lists: Mapping) -> Forest:
        shape = (lists["rounds"], N_CLASSES, -1)
        field_names = ("feature", "threshold", "gain", "leaf")
        return cls(
            np.array(lists["prior"]),
            *(np.reshape(lists[name], shape) for name in field_names),
        )

    def as_lists(self) -> dict:
        """Return the number of ``rounds`` and each array as a flat list, for storage in a table."""
        return {"rounds": len(self.leaf)} | {
            name: array.ravel().tolist() for name, array in vars(self).items()
        }

    @property
    def depth(self) -> int:
        return self.feature.shape[2].bit_length()

    def descend(self, inputs: np.ndarray, levels: int) -> np.ndarray:
        """Return each row's node index after ``levels`` splits, as ``[round and class, row]``.

        The branch taken at the root is the least significant bit.
        """
        n_trees = len(self.leaf) * N_CLASSES
        n_nodes = 2**levels - 1
        goes_right = (
            inputs[self.feature[:, :, :n_nodes]] > self.threshold[:, :, :n_nodes, None]
        )
        goes_right = goes_right.reshape(n_trees, n_nodes, inputs.shape[1])
        node_idx = np.zeros((n_trees, inputs.shape[1]), np.uint8)
        path = []
        for level in range(levels):
            decision = goes_right[:, _level_slice(level)]
            for went_right in path:
                decision = (decision[:, 0::2] & ~went_right) | (
                    decision[:, 1::2] & went_right
                )
            path.append(decision)
            node_idx += decision[:, 0].view(np.uint8) * np.uint8(2**level)
        return node_idx

    def contribution(self, inputs: np.ndarray) -> np.ndarray:
        """Return the trees' total contribution to each row's margins."""
        return self.added_to(np.zeros((N_CLASSES, inputs.shape[1])), inputs)

    def added_to(self, margins: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return a copy of ``margins`` with the trees' leaf values added in round order."""
        margins = margins.copy()
        rounds_per_chunk = max(
            _COMPARISONS_PER_CHUNK // (margins.size * 2**self.depth or 1), 1
        )
        for start in range(0, len(self.leaf), rounds_per_chunk):
            chunk = self.rounds(start, start + rounds_per_chunk)
            leaf_indices = chunk.descend(inputs, self.depth)
            for tree_idx, leaves in enumerate(
                chunk.leaf.reshape(len(leaf_indices), -1)
            ):
                margins[tree_idx % N_CLASSES] += leaves.take(
                    leaf_indices[tree_idx], mode="clip"
                )
        return margins

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        # Binning at the forest's own thresholds preserves every split decision and makes the inputs 8x smaller.
        edges = pad_bin_edges(
            [
                self.threshold[self.feature == feature_idx]
                for feature_idx in range(len(inputs))
            ]
        )
        split_bins = (edges[self.feature] < self.threshold[..., None]).sum(
            axis=-1, dtype=np.uint8
        )
        margins = replace(self, threshold=split_bins).contribution(
            to_bins(np.fmax(inputs, -np.inf), edges)
        )
        return softmax(self.prior[:, None] + margins)

    def rounds(self, start: int, end: int) -> Forest:
        """Return the trees for rounds ``start`` (inclusive) to ``end`` (exclusive)."""
        return Forest(
            self.prior,
            *[
                arr[start:end]
                for arr in (self.feature, self.threshold, self.gain, self.leaf)
            ],
        )

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or zeros if there are no splits."""
        gains = np.bincount(self.feature.ravel(), self.gain.ravel(), n_features)
        return gains / (gains.sum() or 1)


def softmax(margins: np.ndarray) -> np.ndarray:
    probs = margins - margins.max(axis=0)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=0)
    return probs


def pad_bin_edges(quantiles: list) -> np.ndarray:
    """Return each feature's distinct finite quantiles as a row of bin edges, padded with infinity to ``N_BINS``."""
    padded = np.full((len(quantiles), N_BINS), np.inf)
    for row, values in zip(padded, map(np.unique, quantiles)):
        edges = values[np.isfinite(values)]
        row[: len(edges)] = edges
    return padded


def to_bins(inputs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    bins = [
        np.searchsorted(feature_edges[:-1], values)
        for feature_edges, values in zip(edges, inputs)
    ]
    return np.array(bins, np.uint8)


def compute_gradients_and_hessians(
    prior: np.ndarray, margins: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return fixed-point log-loss gradients (real part) and hessians (imaginary part), as ``[class, row]``."""
    grad_hess = np.empty(margins.shape, np.complex128)
    for start in range(0, len(classes), _ROWS_PER_CHUNK):
        rows = slice(start, start + _ROWS_PER_CHUNK)
        probs = softmax(prior[:, None] + margins[:, rows])
        gradients = probs - (classes[rows] == _CLASS_INDEX.astype(classes.dtype))
        gradients *= 1 / GRADIENT_UNIT
        grad_hess.real[:, rows] = np.rint(gradients, out=gradients)
        probs *= 1 - probs
        probs *= 2 / GRADIENT_UNIT
        grad_hess.imag[:, rows] = np.rint(probs, out=probs)
    return grad_hess


def build_histogram(
    bins: np.ndarray,
    classes: np.ndarray,
    margins: np.ndarray,
    round_trees: Forest,
    level: int,
    nodes: np.ndarray,
) -> np.ndarray:
    """Sum gradients and hessians for ``nodes`` of a level, as ``[gradient or hessian, node, class, feature, bin]``.

    ``nodes`` selects one child of each node on the previous level, as ``[node, class]``. Other rows are skipped.
    """
    node_idx = round_trees.descend(bins, level)
    # With enough rows, aggregate two features at a time in a joint 2D histogram.
    width = 2 if len(classes) >= 2 * len(nodes) * N_BINS**2 else 1
    bin_codes = bins[::width].astype(np.uint16)
    if width == 2:
        bin_codes[: len(bins) // 2] += bins[1::2] * np.uint16(N_BINS)
    widths = [min(width, len(bins) - start) for start in range(0, len(bins), width)]

    if level == 0:
        cells = bin_codes.astype(np.intp)
        sums = [
            _sum_by_bin(cells, widths, 1, grad_hess)
            for grad_hess in compute_gradients_and_hessians(
                round_trees.prior, margins, classes
            )
        ]
    else:
        is_selected = (node_idx == nodes[:, :, None]).any(axis=0)
        sums = []
        selected_rows = np.flatnonzero(is_selected.any(axis=0))
        grad_hess = compute_gradients_and_hessians(
            round_trees.prior,
            margins.take(selected_rows, axis=1),
            classes.take(selected_rows),
        )
        for class_idx in range(N_CLASSES):
            positions = np.flatnonzero(is_selected[class_idx].take(selected_rows))
            rows = selected_rows.take(positions)
            cells = bin_codes.take(rows, axis=1)
            if len(nodes) > 1:
                cells = cells * np.uint32(len(nodes)) + (
                    node_idx[class_idx].take(rows) & len(nodes) - 1
                )
            sums.append(
                _sum_by_bin(
                    cells.astype(np.intp),
                    widths,
                    len(nodes),
                    grad_hess[class_idx].take(positions),
                )
            )
    sums = np.array(sums).transpose(3, 0, 1, 2)
    return np.array([sums.real, sums.imag], np.int64)


def _sum_by_bin(
    cells: np.ndarray, widths: list[int], n_nodes: int, values: np.ndarray
) -> list[np.ndarray]:
    """Sum ``values`` into ``[feature, bin, node]``.

    Each row of ``cells`` holds flat indices that encode the bins of one or two features, and the node.
    """
    sums = []
    for cell_indices, width in zip(cells, widths):
        histogram = np.zeros((N_BINS,) * width + (n_nodes,), values.dtype)
        np.add.at(histogram.ravel(), cell_indices, values)
        sums += (
            [histogram.sum(axis=0), np.einsum("abn->an", histogram, order="F")]
            if width == 2
            else [histogram]
        )
    return sums


class ForestBuilder:
    """Builds a forest level by level, with bin indices as thresholds. ``open_nodes`` need a histogram next."""

    def __init__(self, class_counts: np.ndarray, n_features: int, boosting: Boosting):
        shape = (boosting.rounds, N_CLASSES, 2**boosting.depth - 1)
        prior = np.log(np.maximum(class_counts / class_counts.sum(), MIN_CLASS_PRIOR))
        leaves = np.zeros((boosting.rounds, N_CLASSES, 2**boosting.depth))
        self.forest = Forest(
            prior,
            np.zeros(shape, np.int16),
            np.zeros(shape, np.uint8),
            np.zeros(shape),
            leaves,
        )
        self.boosting = boosting
        self.open_nodes = _ROOT_NODES
        self._parent_sums = None
        # Appending features does not change the tie-breaking order of the existing ones.
        self.tie_order = np.argsort(
            np.random.default_rng(boosting.seed).random(n_features)
        )

    def progress(self) -> tuple:
        """Return the current training state in plain containers that can be serialised to any task."""
        return vars(self.forest), self.open_nodes, self._parent_sums

    def resume(self, state: tuple) -> None:
        forest_fields, self.open_nodes, self._parent_sums = state
        self.forest = Forest(**forest_fields)

    def trees(self, round_idx: int) -> Forest:
        """Return one round's trees, which may be only partly built."""
        return self.forest.rounds(round_idx, round_idx + 1)

    def split(self, round_idx: int, level: int, sums: np.ndarray) -> None:
        """Apply the best split to each node of a level, given ``build_histogram`` sums for all ``open_nodes`` rows."""
        if level:
            siblings = self._parent_sums - sums
            is_right = self.open_nodes[:, :, None, None] >= len(self.open_nodes)
            sums = np.concatenate(
                [
                    np.where(is_right, siblings, sums),
                    np.where(is_right, sums, siblings),
                ],
                axis=1,
            )
        left_sums = np.cumsum(sums.take(self.tie_order, axis=3), axis=-1).reshape(
            2, 2**level * N_CLASSES, -1
        )
        gradients, hessians = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=1
        )
        best = self.choose(round_idx, level, gradients, hessians)
        self.open_nodes, self._parent_sums = _ROOT_NODES, None
        if level < self.boosting.depth - 1:
            smaller_child = (
                hessians[:, np.arange(len(best)), best]
                .argmin(axis=0)
                .reshape(-1, N_CLASSES)
            )
            self.open_nodes = (
                np.arange(2**level)[:, None] + 2**level * smaller_child
            ).astype(np.uint8)
            self._parent_sums = sums

    def choose(
        self, round_idx: int, level: int, gradients: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        """Record and return the best split of each node on a level. On the last level, also set the leaf values.

        ``gradients`` and ``hessians`` hold the left and right sums of every candidate split, as
        ``[side, node and class, feature and bin]``, with features in ``tie_order``.
        """
        scores = gradients.astype(np.float64)
        weights = hessians.astype(np.float64)
        weights += L2_REGULARISATION / GRADIENT_UNIT
        scores *= scores
        scores /= weights
        split_scores = scores[0] + scores[1]
        below_min_weight = (
            weights < (MIN_CHILD_WEIGHT + L2_REGULARISATION) / GRADIENT_UNIT
        )
        np.copyto(split_scores, 0.0, where=below_min_weight[0] | below_min_weight[1])
        node_idx = np.arange(len(split_scores))
        best = split_scores.argmax(axis=1)
        gain = (split_scores[node_idx, best] - scores[0, :, -1]) * GRADIENT_UNIT
        # A node with insufficient gain splits after the last bin, which sends every row left.
        skip_split = gain <= MIN_GAIN
        gain[skip_split], best[skip_split] = 0, N_BINS - 1

        feature_idx, split_bin = np.divmod(best.reshape(-1, N_CLASSES).T, N_BINS)
        nodes = _level_slice(level)
        self.forest.feature[round_idx, :, nodes] = self.tie_order.take(feature_idx)
        self.forest.threshold[round_idx, :, nodes] = split_bin
        self.forest.gain[round_idx, :, nodes] = gain.reshape(-1, N_CLASSES).T
        if level == self.boosting.depth - 1:
            leaves = (
                -self.boosting.learning_rate
                * gradients[:, node_idx, best].astype(np.float64)
                / weights[:, node_idx, best]
            )
            self.forest.leaf[round_idx] = leaves.reshape(-1, N_CLASSES).T
        return best

    def result(self, edges: np.ndarray) -> Forest:
        """Return the trained forest, with thresholds converted from bin indices to feature values."""
        return replace(
            self.forest, threshold=edges[self.forest.feature, self.forest.threshold]
        )


def _level_slice(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def fit_in_memory(
    inputs: np.ndarray, classes: np.ndarray, boosting: Boosting
) -> Forest:
    """Fit the model for one series that is small enough for a single task."""
    edges = pad_bin_edges(
        np.sort(inputs, axis=1)[:, np.arange(1, N_BINS) * len(classes) // N_BINS]
    )
    builder = ForestBuilder(
        np.bincount(classes, minlength=N_CLASSES), len(inputs), boosting
    )
    grow_trees = _grow_packed if len(classes) < PACKED_ROWS else _grow_by_histograms
    grow_trees(builder, to_bins(inputs, edges), classes)
    return builder.result(edges)


def _grow_by_histograms(
    growth: ForestBuilder, bins: np.ndarray, classes: np.ndarray
) -> None:
    margins = np.zeros((N_CLASSES, len(classes)))
    for round_idx in range(growth.boosting.rounds):
        for level in range(growth.boosting.depth):
            sums = build_histogram(
                bins,
                classes,
                margins,
                growth.trees(round_idx),
                level,
                growth.open_nodes,
            )
            growth.split(round_idx, level, sums)
        margins = growth.trees(round_idx).added_to(margins, bins)


def _grow_packed(growth: ForestBuilder, bins: np.ndarray, classes: np.ndarray) -> None:
    """Grow the trees with a single scatter-add per level, since NumPy call overhead dominates on few rows."""
    n_features, n_rows = bins.shape
    cells = bins[growth.tie_order] + N_BINS * np.arange(n_features)[:, None]
    margins = np.zeros((N_CLASSES, n_rows))
    rows = np.arange(n_rows)
    for round_idx in range(growth.boosting.rounds):
        grad_hess = compute_gradients_and_hessians(
            growth.forest.prior, margins, classes
        )
        node_idx = _CLASS_INDEX
        packed = (
            (grad_hess.real * 2.0**32 + grad_hess.imag)
            .astype(np.int64)
            .repeat(n_features, axis=0)
            .ravel()
        )
        for level in range(growth.boosting.depth):
            sums = np.zeros((2**level * N_CLASSES, n_features, N_BINS), np.int64)
            np.add.at(
                sums.ravel(),
                (node_idx[:, None] * (n_features * N_BINS) + cells).ravel(),
                packed,
            )
            child_sums = np.empty((2, len(sums), n_features * N_BINS), "<i8")
            np.add.accumulate(sums, axis=-1, out=child_sums[0].reshape(sums.shape))
            np.subtract(child_sums[0, :, -1:], child_sums[0], out=child_sums[1])
            unpacked = child_sums.view("<i4")
            best = growth.choose(
                round_idx, level, unpacked[..., 1::2], unpacked[..., 0::2]
            )
            goes_right = cells.take(
                (best // N_BINS * n_rows).take(node_idx) + rows
            ) > best.take(node_idx)
            node_idx = node_idx + len(sums) * goes_right
        margins += growth.forest.leaf[round_idx].T.take(node_idx)
