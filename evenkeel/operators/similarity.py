"""Near-duplicate detection for a ledger's strategies, using locality-sensitive hashing (LSH).

Correlation is the cosine similarity of two centred series, so the probability that they fall on the same side
of a random hyperplane depends only on their correlation (Charikar, 2002). Strategies that match on a whole band
of hyperplanes become candidate pairs, a longer sketch filters out false positives, and exact correlations are
computed for the rest. Band width grows with the ledger, which keeps random collisions proportional to its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.numeric import finite_or_null
from evenkeel.operators.ledger import STRATEGY_KEYS
from evenkeel.operators.rows import with_pushdown_barrier
from evenkeel.runtime import materialize, repartition_for_compute, get_parallelism

MIN_CORRELATION = 0.9
MIN_ACTIVE_DAYS = 20

# Probability that a pair exactly at the correlation threshold collides in no band.
FALSE_NEGATIVE_RATE = 0.005

# Sketch length in 64-bit words, and the Hamming distance tolerance in standard deviations.
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
SKETCH_TOLERANCE = 4

# Buckets with more strategies than this, e.g. from many duplicates, are split across tasks to avoid skew.
STRATEGIES_PER_TILE = 500

# Batch sizes that bound the projection matrices regardless of ledger size.
STRATEGIES_AT_ONCE = 2048
DAYS_AT_ONCE = 512
BANDS_AT_ONCE = 32


@dataclass(frozen=True)
class _RandomHyperplanes:
    """Random hyperplanes for one search. ``agreement`` is the per-plane collision probability of a qualifying pair.

    Each of the ``traded_days`` is one dimension. All strategies are idle on the remaining calendar days, so those
    are collapsed into one extra dimension, scaled by the square root of their count.
    """

    traded_days: np.ndarray
    n_days: int
    agreement: float
    band_bits: int
    seed: int

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(FALSE_NEGATIVE_RATE)
            / math.log1p(-(self.agreement**self.band_bits))
        )

    @property
    def most_differing_bits(self) -> float:
        expected_distance = SKETCH_BITS * (1 - self.agreement)
        return expected_distance + SKETCH_TOLERANCE * math.sqrt(
            expected_distance * self.agreement
        )

    def sign(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compute each strategy's sketch and its LSH bucket in every band."""
        for batch in batches:
            for start in range(0, len(batch), STRATEGIES_AT_ONCE):
                chunk = batch[start : start + STRATEGIES_AT_ONCE]
                buckets = []
                for band in range(0, self.n_bands, BANDS_AT_ONCE):
                    sign_bits = self._sides(
                        chunk,
                        1 + band,
                        min(BANDS_AT_ONCE, self.n_bands - band) * self.band_bits,
                    )
                    buckets.append(
                        sign_bits.reshape(len(chunk), -1, self.band_bits)
                        @ (1 << np.arange(self.band_bits))
                    )
                sketch = np.packbits(self._sides(chunk, 0, SKETCH_BITS), axis=1).view(
                    np.int64
                )
                yield chunk[["id", "portfolio_id"]].assign(
                    sketch=list(sketch), buckets=list(np.hstack(buckets))
                )

    def _sides(
        self, strategies: pd.DataFrame, stream_id: int, n_planes: int
    ) -> np.ndarray:
        """Return the sign bits of each centred series' projections onto random vectors seeded by ``stream_id``."""
        row_index = np.repeat(np.arange(len(strategies)), strategies["day"].map(len))
        day_index = np.searchsorted(
            self.traded_days, np.concatenate(strategies["day"].to_numpy())
        )
        pnl = np.concatenate(strategies["pnl"].to_numpy())
        idle_deviation = -strategies["mean"].to_numpy()[:, None]
        rng = np.random.default_rng([self.seed, stream_id])
        n_traded_days = len(self.traded_days)
        projections = (
            idle_deviation
            * math.sqrt(self.n_days - n_traded_days)
            * rng.standard_normal(n_planes)
        )
        for start in range(0, n_traded_days, DAYS_AT_ONCE):
            deviations = np.repeat(
                idle_deviation, min(DAYS_AT_ONCE, n_traded_days - start), axis=1
            )
            in_block = (day_index >= start) & (day_index < start + DAYS_AT_ONCE)
            deviations[row_index[in_block], day_index[in_block] - start] += pnl[
                in_block
            ]
            projections += deviations @ rng.standard_normal(
                (deviations.shape[1], n_planes)
            )
        return projections > 0


def find_similar_strategies(
    daily_pnl_df: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    seed: int = 42,
    tile_strategies: int = STRATEGIES_PER_TILE,
) -> DataFrame:
    """Return strategy pairs from different portfolios whose daily PnL is correlated over the ledger's full calendar."""
    pnl = F.col("pnl").cast("double")
    history_entry = F.when(
        pnl != 0, F.struct(F.unix_date("trade_day").alias("day"), pnl.alias("pnl"))
    )
    strategies_df = materialize(
        repartition_for_compute(daily_pnl_df, *STRATEGY_KEYS)
        .groupBy(*STRATEGY_KEYS)
        .agg(
            F.collect_list(history_entry).alias("history"),
            F.sum("pnl").cast("double").alias("total"),
            F.min("trade_day").alias("first_day"),
            F.max("trade_day").alias("last_day"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    n_strategies, span_days = strategies_df.agg(
        F.count("*"), F.datediff(F.max("last_day"), F.min("first_day"))
    ).first()
    traded_days_df = strategies_df.select(
        F.explode("history.day").alias("day")
    ).distinct()
    planes = _RandomHyperplanes(
        traded_days=np.sort(traded_days_df.toArrow()["day"].to_numpy()),
        n_days=(span_days or 0) + 1,
        agreement=min(1 - math.acos(min_correlation) / math.pi, 0.99),
        band_bits=max(n_strategies, 256).bit_length() + 2,
        seed=seed,
    )
    n_active_days = F.size("history")
    n_days = planes.n_days
    has_variance = (n_active_days < n_days) | (
        F.array_min("history.pnl") < F.array_max("history.pnl")
    )
    active_df = strategies_df.where(
        (n_active_days >= MIN_ACTIVE_DAYS) & has_variance
    ).withColumn("mean", F.col("total") / n_days)
    pairs_df = _generate_candidate_pairs(
        _assign_lsh_buckets(active_df, planes), planes, tile_strategies
    )
    return _compute_pair_correlations(pairs_df, active_df, n_days).where(
        F.col("correlation") >= min_correlation
    )


def _assign_lsh_buckets(active_df: DataFrame, planes: _RandomHyperplanes) -> DataFrame:
    series_df = active_df.select(
        "id", "portfolio_id", "mean", "history.day", "history.pnl"
    )
    schema = (
        "id bigint, portfolio_id bigint, sketch array<bigint>, buckets array<bigint>"
    )
    signatures_df = materialize(series_df.mapInPandas(planes.sign, schema))
    sketch_words = [
        F.col("sketch")[word].alias(f"word_{word}") for word in range(SKETCH_WORDS)
    ]
    member = F.struct(
        "id", "portfolio_id", F.col("buckets")[0].alias("first_bucket"), *sketch_words
    )
    return signatures_df.select(
        F.posexplode("buckets").alias("band", "bucket"), member.alias("member")
    )


def _generate_candidate_pairs(
    members_df: DataFrame, planes: _RandomHyperplanes, tile_strategies: int
) -> DataFrame:
    shared_buckets_df = (
        members_df.groupBy("band", "bucket")
        .agg(
            F.ceil(F.count("*") / tile_strategies).alias("n_tiles"),
            (F.min("member.portfolio_id") < F.max("member.portfolio_id")).alias(
                "is_shared"
            ),
        )
        .where("is_shared")
    )
    assigned_tile_expr = "pmod(xxhash64(member.id), n_tiles)"
    all_tiles_expr = "explode(sequence(0, n_tiles - 1))"
    tiled_df = members_df.join(shared_buckets_df, ["band", "bucket"]).selectExpr(
        *members_df.columns, assigned_tile_expr, all_tiles_expr
    )
    join_keys = ["band", "bucket", "tile_a", "tile_b"]
    n_partitions = get_parallelism(members_df.sparkSession)
    left_df = tiled_df.toDF("band", "bucket", "a", "tile_a", "tile_b").repartition(
        n_partitions, *join_keys
    )
    right_df = tiled_df.toDF("band", "bucket", "b", "tile_b", "tile_a").repartition(
        n_partitions, *join_keys
    )
    hamming_distance = " + ".join(
        f"bit_count(a.word_{word} ^ b.word_{word})" for word in range(SKETCH_WORDS)
    )
    return (
        left_df.join(right_df, join_keys)
        .where("a.portfolio_id < b.portfolio_id")
        # Exact duplicates collide in every band, so emit them from the first band only.
        .where("band = 0 OR a.first_bucket != b.first_bucket")
        .where(F.expr(hamming_distance) <= planes.most_differing_bits)
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _compute_pair_correlations(
    pairs_df: DataFrame, active_df: DataFrame, n_days: int
) -> DataFrame:
    """Compute exact correlations, centring PnL before multiplying to preserve precision when the mean is large."""
    sum_of_squares = _array_sum(
        F.transform("history.pnl", lambda pnl: (pnl - F.col("mean")) ** 2)
    )
    norm = F.sqrt(
        sum_of_squares + (n_days - F.size("history")) * F.col("mean") ** 2
    ).alias("norm")
    details = F.struct(
        *STRATEGY_KEYS, F.map_from_entries("history").alias("results"), "mean", norm
    )
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            active_df.select(F.col("id").alias(f"id_{side}"), details.alias(side)),
            f"id_{side}",
        )

    def multiply_deviations(_: Column, a: Column, b: Column) -> Column:
        return (F.coalesce(a, F.lit(0.0)) - F.col("a.mean")) * (
            F.coalesce(b, F.lit(0.0)) - F.col("b.mean")
        )

    pairs_df = with_pushdown_barrier(
        pairs_df,
        products=F.map_values(
            F.map_zip_with("a.results", "b.results", multiply_deviations)
        ),
    )
    idle_days_term = (n_days - F.size("products")) * F.expr("a.mean * b.mean")
    cosine = F.try_divide(
        _array_sum(F.col("products")) + idle_days_term, F.expr("a.norm * b.norm")
    )
    return with_pushdown_barrier(pairs_df, cosine=cosine).select(
        F.col("a.portfolio_id").alias("portfolio_a"),
        F.col("a.strategy").alias("strategy_a"),
        F.col("b.portfolio_id").alias("portfolio_b"),
        F.col("b.strategy").alias("strategy_b"),
        F.when(
            finite_or_null(F.col("cosine")).isNotNull(), F.least("cosine", F.lit(1.0))
        ).alias("correlation"),
    )
