"""Pareto dominance for bounded sets of points. Each point is a row of costs, and lower is better."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np

SKYLINE_BATCH_SIZE = 64


def _dominates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    all_no_worse = np.ones((len(left), len(right)), bool)
    any_better = np.zeros_like(all_no_worse)
    for left_cost, right_cost in zip(left.T, np.ascontiguousarray(right.T)):
        all_no_worse &= left_cost[:, None] <= right_cost
        any_better |= left_cost[:, None] < right_cost
    return all_no_worse & any_better


def find_non_dominated(costs: np.ndarray) -> np.ndarray:
    """Return the indices of non-dominated points. Once sorted, a point can only be dominated by earlier ones."""
    remaining, skyline = np.lexsort(costs.T[::-1]), []
    while len(remaining):
        is_non_dominated = ~_dominates(
            costs[remaining[:SKYLINE_BATCH_SIZE]], costs[remaining]
        ).any(axis=0)
        skyline.append(
            remaining[:SKYLINE_BATCH_SIZE][is_non_dominated[:SKYLINE_BATCH_SIZE]]
        )
        remaining = remaining[SKYLINE_BATCH_SIZE:][
            is_non_dominated[SKYLINE_BATCH_SIZE:]
        ]
    return np.concatenate(skyline)


def assign_pareto_fronts(
    sort_orders: np.ndarray, is_duplicate: np.ndarray, min_ranked: int
) -> np.ndarray:
    """Return each point's zero-based Pareto front within its set. Fronts after ``min_ranked`` points may be merged.

    Each set must be sorted. ``sort_orders`` is the stable ascending argsort by each cost, indexed as
    ``[cost, set, point]``. Duplicates of an earlier point dominate nothing and get the set size as their front.
    """
    n_costs, n_sets, n_points = sort_orders.shape
    fronts = np.zeros(is_duplicate.shape, np.min_scalar_type(n_points))
    fronts[is_duplicate] = n_points
    set_offsets = np.arange(n_sets)[:, None] * n_points
    if n_costs == 2:
        # Ordered by the second cost, a point is dominated if a lower index precedes it. Reversing the set order
        # prevents dominance across sets, so each iteration removes one front from every set.
        remaining = (sort_orders[1] + set_offsets)[::-1].ravel()
        remaining = remaining[~is_duplicate.take(remaining)]
        front = 0
        while len(remaining := remaining[remaining > np.minimum.accumulate(remaining)]):
            front += 1
            fronts.put(remaining, front)
        return fronts

    # Track dominators as bitsets with one bit per point. A point is dominated by those that precede it on every cost.
    point_ids = np.arange(n_points)
    bitmasks = np.zeros((n_points, (n_points + 63) // 64), np.int64)
    bitmasks[point_ids, point_ids >> 6] = 1 << (point_ids & 63)
    dominated_by = np.bitwise_or.accumulate(bitmasks) ^ bitmasks
    ranks = np.empty(is_duplicate.shape, np.intp)
    for order in sort_orders[1:]:
        ranks.ravel()[order + set_offsets] = point_ids + set_offsets
        prefix_masks = np.bitwise_or.accumulate(bitmasks.take(order, axis=0), axis=1)
        dominated_by = dominated_by & prefix_masks.reshape(-1, bitmasks.shape[1]).take(
            ranks, axis=0
        )
    dominated_by = np.ascontiguousarray(dominated_by.mT)
    is_unranked = ~is_duplicate
    max_unranked = np.maximum(np.count_nonzero(is_unranked, axis=1) - min_ranked, 0)
    while len(
        active_sets := np.flatnonzero(
            np.count_nonzero(is_unranked, axis=1) > max_unranked
        )
    ):
        unranked_masks = (is_unranked[active_sets] @ bitmasks)[..., None]
        is_unranked[active_sets] &= (
            np.bitwise_or.reduce(dominated_by[active_sets] & unranked_masks, axis=1)
            != 0
        )
        fronts[active_sets] += is_unranked[active_sets]
    return fronts


def longest_increasing_subsequence_lengths(
    values: np.ndarray, known_lengths: np.ndarray
) -> np.ndarray:
    """Return the length of the longest increasing subsequence ending at each of the distinct ``values``.

    Non-zero ``known_lengths`` are used as given, so a point can represent a subsequence computed elsewhere.
    """
    tail_values, tail_lengths, lengths = [-1], [0], []
    for value, length in zip(values.tolist(), known_lengths.tolist()):
        index = bisect_left(tail_values, value)
        length = length or tail_lengths[index - 1] + 1
        lengths.append(length)
        if length > tail_lengths[index - 1]:
            end = bisect_right(tail_lengths, length)
            tail_values[index:end], tail_lengths[index:end] = [value], [length]
    return np.array(lengths)


def find_staircase_points(
    ranks: np.ndarray, lengths: np.ndarray, min_rank: int
) -> np.ndarray:
    """Return the indices of the fewest points that give the longest subsequence below any rank >= ``min_rank``."""
    order = np.argsort(ranks)
    staircase = order[np.diff(np.maximum.accumulate(lengths[order]), prepend=0) > 0]
    return staircase[max(np.searchsorted(ranks[staircase], min_rank) - 1, 0) :]


def sum_preceding_smaller_weights(
    values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each position, return the total weight of earlier positions with a strictly smaller value.

    A smaller value shares a binary prefix with a larger one, followed by a 0 where the larger has a 1.
    Each bit therefore needs one cumulative sum, grouped by prefix.
    """
    values = np.unique(values, return_inverse=True)[1]
    totals = np.zeros(len(values), np.int64)
    for bit in range(int(values.max()).bit_length()):
        order = np.argsort(values >> (bit + 1), kind="stable")
        prefixes = values[order] >> (bit + 1)
        is_bit_set = (values[order] >> bit) & 1
        zero_bit_cumsum = np.concatenate(
            [[0], np.cumsum(weights[order] * (1 - is_bit_set))]
        )
        totals[order] += is_bit_set * (
            zero_bit_cumsum[:-1] - zero_bit_cumsum[np.searchsorted(prefixes, prefixes)]
        )
    return totals
