"""Tests that each histogram pass aggregates only a node's smaller-hessian child and is exact for any block size."""

import numpy as np
import pytest

from evenkeel.kernels import trees
from evenkeel.settings import Boosting


@pytest.mark.parametrize(
    ("n_inputs", "n_rows"), [(3, 200), (1, 40_000), (4, 40_000), (5, 40_000)]
)
def test_histograms_are_exact_and_built_only_for_smaller_children(n_inputs, n_rows):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, trees.N_BINS, (n_inputs, n_rows), np.uint8)
    margins = rng.normal(size=(3, n_rows))
    classes = np.digitize(bins.mean(axis=0) + rng.normal(0, 5, n_rows), [25, 40])
    builder = trees.ForestBuilder(
        np.bincount(classes), n_inputs, Boosting(rounds=1, depth=4)
    )
    grad_hess = trees.compute_gradients_and_hessians(
        builder.forest.prior, margins, classes
    )
    for level in range(4):
        histogram = trees.build_histogram(
            bins, classes, margins, builder.trees(0), level, builder.open_nodes
        )
        node_ids = builder.trees(0).descend(bins, level)
        for node_idx, class_idx, input_idx in np.ndindex(histogram.shape[1:4]):
            in_node = node_ids[class_idx] == builder.open_nodes[node_idx, class_idx]
            for stat_idx, weights in enumerate([grad_hess.real, grad_hess.imag]):
                expected = np.bincount(
                    bins[input_idx, in_node], weights[class_idx, in_node], trees.N_BINS
                )
                assert np.array_equal(
                    histogram[stat_idx, node_idx, class_idx, input_idx], expected
                )
        assert level == 0 or histogram[1, :, :, 0].sum() <= grad_hess.imag.sum() / 2
        builder.split(0, level, histogram)
