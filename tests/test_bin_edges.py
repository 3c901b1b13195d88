"""Check that bin edges are exact even though only the values near each edge are sorted."""

import numpy as np
from pyspark.sql import functions as F

from evenkeel.kernels.trees import N_BINS
from evenkeel.operators.classifier import compute_bin_edge_values
from evenkeel.operators.rows import create_local_df
from evenkeel.operators.series import Series


def test_bin_edges_are_exact_without_full_sort(spark, monkeypatch):
    rng = np.random.default_rng(0)
    samples = {
        "wide": rng.normal(0, 1000, 20_000),
        "narrow": 80 + rng.random(500) / 1000,
        "extreme": rng.choice(
            [-np.inf, -1e308, -5e-324, -0.0, 0.0, 5e-324, 1.0, 1e308, np.inf, np.nan],
            200,
        ),
        "few": np.array([3.0, -1.0, 2.0]),
    }
    rows = [(name, [value]) for name, values in samples.items() for value in values]
    sorted_row_counts, original_of = [], Series.of
    monkeypatch.setattr(
        Series,
        "of",
        lambda df, *args: sorted_row_counts.append(df.count())
        or original_of(df, *args),
    )
    edges_df = compute_bin_edge_values(
        create_local_df(spark, rows, "name string, inputs array<double>"),
        "name",
        F.col("inputs"),
    )
    assert {(row.name, row.value) for row in edges_df.collect()} == {
        (name, edge)
        for name, values in samples.items()
        for edge in np.sort(np.fmax(values, -np.inf))[
            np.arange(1, N_BINS) * len(values) // N_BINS
        ]
    }
    assert 0 < sum(sorted_row_counts) < len(rows) / 5
