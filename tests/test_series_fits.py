"""Tests that the fast paths for fitting short series and a few long series produce the same forests."""

import numpy as np
import pytest
from pyspark import RDD

from evenkeel.kernels import trees
from evenkeel.operators.series import Series
from evenkeel.operators.series_models import fit_per_series
from evenkeel.settings import Boosting
from tests.support import collect_rows
from tests.test_series_models import FAST_BOOSTING, make_synthetic_series


@pytest.mark.parametrize("n_rows", [1, 300, trees.PACKED_ROWS - 1])
def test_packed_sums_and_full_histograms_produce_same_forest(monkeypatch, n_rows):
    inputs = np.random.default_rng(0).normal(size=(3, n_rows)).round(1)
    boosting = Boosting(6, 4, 5.0)
    classes = np.digitize(inputs[0] * inputs[1], [-0.3, 2])
    packed_forest = trees.fit_in_memory(inputs, classes, boosting)
    monkeypatch.setattr(trees, "PACKED_ROWS", 0)
    assert (
        packed_forest.as_lists()
        == trees.fit_in_memory(inputs, classes, boosting).as_lists()
    )


def test_fitting_few_long_series_avoids_shuffle_per_tree_level(
    spark, tiny_groups, monkeypatch
):
    df, expected_forests = make_synthetic_series(
        spark, {"short": 5, "long": 150, "brief": 9, "small": 7, None: 70}
    )
    monkeypatch.setattr(
        RDD, "partitionBy", lambda *_: pytest.fail("Histograms were shuffled.")
    )
    forests_df = fit_per_series(
        Series.of(df.withColumnRenamed("row_no", "at"), ["symbol"], ["at"]),
        FAST_BOOSTING,
    )
    assert {
        row.pop("symbol"): row for row in collect_rows(forests_df)
    } == expected_forests
