"""Tests for Pareto fronts and layers against a brute-force pairwise dominance check."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from evenkeel.errors import ValidationError
from evenkeel.operators.candidates import check_budget, round_to_lots
from evenkeel.operators.fronts import find_multi_objective_front, mark_pareto_front
from evenkeel.operators.layers import with_pareto_layers
from evenkeel.operators.rows import create_local_df
from evenkeel.plans import candidates
from evenkeel.sources.tables import SCHEMAS
from tests.plain_curves import dominates
from tests.support import assert_rows_equal, group_rows, only, sql_rows


def reference_pareto_fronts(rows, get_objectives):
    result = []
    for portfolio_rows in group_rows(rows, "portfolio_id").values():
        points = list(map(get_objectives, portfolio_rows))

        @cache
        def get_layer(point):
            return 1 + max(
                (get_layer(other) for other in points if dominates(other, point)),
                default=0,
            )

        for row in sorted(portfolio_rows, key=get_objectives, reverse=True):
            result.append(
                row
                | {
                    "layer": get_layer(get_objectives(row)),
                    "dominated_by": sum(
                        dominates(p, get_objectives(row)) for p in points
                    ),
                }
            )
    return result


@pytest.fixture(scope="module")
def points():
    """Five portfolios: random points with many ties, a dominance chain, one wide front, duplicates and a single point."""
    rng = random.Random(5)
    point_sets = [
        [tuple(rng.randrange(14) for _ in "abc") for _ in range(200)],
        [(step, step, step) for step in range(70)],
        [(step, -step, rng.randrange(3)) for step in range(70)],
        [(1, 1, 1)] * 50 + [(0, 2, 0), (0, 1, 1)],
        [(0, 0, 0)],
    ]
    rows = [
        (portfolio_id, candidate_id, *point)
        for portfolio_id, point_set in enumerate(point_sets)
        for candidate_id, point in enumerate(point_set)
    ]
    return [dict(zip(["portfolio_id", "candidate_id", *"abc"], row)) for row in rows]


def make_points_df(spark, points):
    return create_local_df(
        spark,
        [row.values() for row in points],
        "portfolio_id bigint, candidate_id bigint, a int, b int, c int",
    )


def test_candidate_pareto_layers_match_reference(spark, data_dir):
    feasible = [
        row for row in sql_rows(data_dir, "score_candidates") if row["is_feasible"]
    ]
    scored = only(
        feasible, "portfolio_id", "candidate_id", "total_profit", "linearity_r2"
    )
    expected = reference_pareto_fronts(
        scored, lambda row: (row["total_profit"], round(row["linearity_r2"], 9))
    )
    assert_rows_equal(candidates.pareto_layers(spark, data_dir), expected)


@pytest.mark.parametrize("strip_points", [25, None])
def test_large_portfolio_pareto_layers_match_reference(
    spark, points, tiny_groups, strip_points
):
    actual = with_pareto_layers(
        make_points_df(spark, points), F.col("a"), F.col("b"), strip_points
    )
    assert_rows_equal(
        actual, reference_pareto_fronts(points, lambda row: (row["a"], row["b"]))
    )


def test_large_portfolio_pareto_fronts_match_reference(spark, points, tiny_groups):
    def expected_front(objectives):
        return only(
            [
                row
                for row in reference_pareto_fronts(
                    points, lambda row: tuple(row[name] for name in objectives)
                )
                if row["layer"] == 1
            ],
            *points[0],
        )

    df = make_points_df(spark, points)
    assert_rows_equal(
        mark_pareto_front(df, F.col("a"), F.col("b"))
        .rows()
        .where("on_front")
        .select(*df.columns),
        expected_front("ab"),
    )
    assert_rows_equal(
        find_multi_objective_front(df, [F.col(name) for name in "abc"]),
        expected_front("abc"),
    )


@pytest.mark.parametrize(
    ("weights", "lots"),
    [
        ([1, 2, 5], [3, 5, 13]),
        ([1, 1, 1], [7, 7, 7]),
        ([1, 1, 1, 1], [5, 5, 5, 6]),
        ([0, None, -1], [None] * 3),
    ],
)
def test_round_to_lots_matches_known_values(spark, weights, lots):
    weights_df = create_local_df(
        spark,
        [(1, 1, name, weight) for name, weight in zip("abcd", weights)],
        SCHEMAS["candidate_weights"],
    )
    assert [
        row.lots for row in round_to_lots(weights_df).orderBy("strategy").collect()
    ] == lots


def test_check_budget_rejects_wrong_lot_total(spark):
    with pytest.raises(ValidationError, match="Portfolio 2 holds 20 lots"):
        check_budget(
            create_local_df(spark, [(1, 21), (2, 20)], "portfolio_id bigint, lots int"),
            21,
        )
