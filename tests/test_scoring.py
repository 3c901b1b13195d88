"""Tests that scoring uses single-byte binned inputs and matches a naive traversal of every tree."""

import numpy as np

from evenkeel.kernels import trees
from evenkeel.settings import Boosting


def test_binned_scoring_matches_tree_traversal_on_raw_values(monkeypatch):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(3, 150)).round(1)
    forest = trees.fit_in_memory(
        inputs, np.digitize(inputs[0] + inputs[1], [-0.5, 0.5]), Boosting(12, 3, 0.5)
    )
    inputs[:, :60] = rng.choice([np.nan, np.inf, -np.inf, 1e308, -0.0], (3, 60))
    margins = np.zeros((3, 150))
    for round_idx, class_idx, row_idx in np.ndindex(12, 3, 150):
        node_offset = 0
        for level in range(3):
            node = round_idx, class_idx, 2**level - 1 + node_offset
            node_offset += 2**level * (
                inputs[forest.feature[node], row_idx] > forest.threshold[node]
            )
        margins[class_idx, row_idx] += forest.leaf[round_idx, class_idx, node_offset]

    item_sizes = set()
    original_descend = trees.Forest.descend
    monkeypatch.setattr(
        trees.Forest,
        "descend",
        lambda *args: item_sizes.add(args[-2].itemsize) or original_descend(*args),
    )
    assert np.array_equal(
        forest.probabilities(inputs), trees.softmax(forest.prior[:, None] + margins)
    )
    assert item_sizes == {1}
    assert forest.probabilities(inputs[:, :0]).shape == (3, 0)
