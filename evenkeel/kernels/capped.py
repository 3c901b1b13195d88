"""Find the capped weights that minimise the allocation score.

Where a curve has a positive slope and net change, the score is a quadratic-over-linear function
and therefore convex, so a log-barrier method finds its global minimum. The solver works in
shares (fractions of the budget).
"""

from __future__ import annotations

import numpy as np

from evenkeel.kernels.curves import Moments
from evenkeel.settings import SLOPE_EPSILON, AllocationLimits

# Decreasing barrier schedule. The last value bounds the relative error that the barrier adds to the score.
BARRIER_STRENGTHS = np.geomspace(1e-1, 1e-10, 7)
MAX_NEWTON_STEPS = 40
MAX_STEP_HALVINGS = 30

# Relative to the initial score: the floor used when scaling the barrier, and the early-stopping threshold.
SMALLEST_SCORE = 1e-5
NEGLIGIBLE_SCORE = 1e-10

# Slope and net change stay this far above 0, relative to their terms, so rounding cannot flip their sign.
SIGN_MARGIN = 1e-9

# Shares within this distance of a bound are snapped to it.
SNAP_TOLERANCE = 1e-7


def equal_weights(n_strategies: int, limits: AllocationLimits) -> np.ndarray:
    return np.full(n_strategies, min(limits.budget / n_strategies, limits.cap))


def optimise_weights(moments: Moments, limits: AllocationLimits) -> np.ndarray:
    """Return weights within ``limits`` that score no worse than equal weights or a greedy allocation by slope."""
    baseline = equal_weights(moments.n_strategies, limits)
    free_limits = limits.above_floor(moments.n_strategies)
    if free_limits is None or moments.n_strategies * free_limits.max_share <= 1 + 1e-9:
        return baseline
    candidates = [allocate_greedily(moments.slopes, free_limits.max_share)]
    for shares in _find_candidate_optima(moments, free_limits, limits.floor):
        candidates += [_snap_to_bounds(shares, free_limits.max_share), shares]
    candidates = [
        np.minimum(limits.floor + shares * free_limits.budget, limits.cap)
        for shares in candidates
    ]
    return min([baseline, *candidates], key=moments.score)


def allocate_greedily(values: np.ndarray, cap: float) -> np.ndarray:
    """Return the capped shares that maximise the weighted sum of ``values``."""
    shares = np.empty(len(values))
    shares[np.argsort(-values, kind="stable")] = np.clip(
        np.round(1 - cap * np.arange(len(values)), 12), 0, cap
    )
    return shares


def _find_candidate_optima(
    moments: Moments, free_limits: AllocationLimits, floor: float
) -> list[np.ndarray]:
    """Return the unpenalised optimum if feasible, else the penalised regions' optima, as shares of the free budget."""
    cap = free_limits.max_share
    epsilon = SLOPE_EPSILON / free_limits.budget
    equal_shares = equal_weights(moments.n_strategies, free_limits) / free_limits.budget
    # Shares sum to 1, so the total contribution of the floor weights can be added to every strategy's coefficients.
    residual_factor, slopes, net_changes = (
        values + values.sum(axis=-1, keepdims=True) * (floor / free_limits.budget)
        for values in (moments.scatter, moments.slopes, moments.rises)
    )
    slope_constraint = _normalise_with_margin(slopes)
    change_constraint = _normalise_with_margin(net_changes)
    x0 = _find_interior_point(slope_constraint, change_constraint, equal_shares, cap)
    if x0 is not None:
        return [
            _minimise_with_barrier(
                residual_factor,
                slopes,
                epsilon,
                np.array([slope_constraint, change_constraint]),
                x0,
                cap,
            )
        ]
    optima = [
        _minimise_with_barrier(
            residual_factor,
            0 * equal_shares,
            1.0,
            np.empty((0, len(equal_shares))),
            equal_shares,
            cap,
        )
    ]
    x0 = _find_interior_point(slope_constraint, slope_constraint, equal_shares, cap)
    if x0 is not None:
        optima.append(
            _minimise_with_barrier(
                residual_factor, slopes, epsilon, slope_constraint[None], x0, cap
            )
        )
    return optima


def _normalise_with_margin(values: np.ndarray) -> np.ndarray:
    return (values - SIGN_MARGIN * np.abs(values)) / (np.abs(values).max() or 1.0)


def _find_interior_point(
    a: np.ndarray, b: np.ndarray, equal_shares: np.ndarray, cap: float
) -> np.ndarray | None:
    """Return shares ``x`` strictly within bounds with ``a @ x > 0`` and ``b @ x > 0``, or None if infeasible."""
    equal_slack = min(equal_shares @ a, equal_shares @ b)
    if equal_slack > 0:
        return equal_shares
    # The smaller sum is maximised at a convex combination of the two objectives, found by bisection.
    low, high = 0.0, 1.0
    for _ in range(40):
        alpha = (low + high) / 2
        shares = allocate_greedily(alpha * a + (1 - alpha) * b, cap)
        low, high = (alpha, high) if shares @ a < shares @ b else (low, alpha)
    x_low, x_high = (
        allocate_greedily(alpha * a + (1 - alpha) * b, cap) for alpha in (low, high)
    )
    gap_low = x_low @ (a - b)
    gap_high = x_high @ (a - b)
    fraction = gap_low / (gap_low - gap_high) if gap_low < 0 < gap_high else 1.0
    x_best = x_low + fraction * (x_high - x_low)
    best_slack = min(x_best @ a, x_best @ b)
    return (
        x_best + (equal_shares - x_best) * best_slack / (best_slack - equal_slack) / 2
        if best_slack > 1e-12
        else None
    )


def _minimise_with_barrier(
    residual_factor: np.ndarray,
    slopes: np.ndarray,
    epsilon: float,
    constraints: np.ndarray,
    shares: np.ndarray,
    cap: float,
) -> np.ndarray:
    """Minimise ``|residual_factor x|^2 / (slopes x + epsilon)`` s.t. ``constraints x > 0``, from an interior point."""

    def compute_slacks(x: np.ndarray) -> np.ndarray:
        return np.concatenate([x, cap - x, constraints @ x])

    def objective(x: np.ndarray, strength: float) -> float:
        residuals = residual_factor @ x
        slacks = compute_slacks(x)
        if slacks.min() <= 0:
            return np.inf
        return (
            residuals @ residuals / (slopes @ x + epsilon)
            - strength * np.log(slacks).sum()
        )

    def try_newton_step(
        x: np.ndarray, strength: float, hessian_strength: float
    ) -> np.ndarray | None:
        """Return the point after one damped Newton step, or None if no step gives a sufficient decrease."""
        residuals = residual_factor @ x
        slope = slopes @ x + epsilon
        adjusted_factor = residual_factor - np.outer(residuals / slope, slopes)
        constraint_grads = constraints / (constraints @ x)[:, None]
        gradient = residuals @ (
            residual_factor + adjusted_factor
        ) / slope - strength * (1 / x - 1 / (cap - x) + constraint_grads.sum(axis=0))
        hessian_factor = np.concatenate(
            [
                adjusted_factor * np.sqrt(2 / slope),
                constraint_grads * np.sqrt(hessian_strength),
            ]
        )
        step = _newton_step(
            hessian_strength * (1 / x**2 + 1 / (cap - x) ** 2), hessian_factor, gradient
        )
        expected_decrease = -gradient @ step
        current_value = objective(x, strength)
        if expected_decrease > strength / 10:
            max_step_size = 0.95 / max(
                (1 - compute_slacks(x + step) / compute_slacks(x)).max(), 0.95
            )
            for step_size in max_step_size / 2.0 ** np.arange(MAX_STEP_HALVINGS):
                if (
                    objective(x + step_size * step, strength)
                    <= current_value - step_size * expected_decrease / 10
                ):
                    return x + step_size * step
        return None

    initial_score = objective(shares, 0)
    previous_strength = None
    for relative_strength in BARRIER_STRENGTHS:
        if (score := objective(shares, 0)) <= NEGLIGIBLE_SCORE * initial_score:
            break
        strength = (
            relative_strength
            * max(score, SMALLEST_SCORE * initial_score)
            / len(compute_slacks(shares))
        )
        # Take the first step with the previous barrier's Hessian to follow the central path without overshooting.
        if (
            previous_strength
            and (next_shares := try_newton_step(shares, strength, previous_strength))
            is not None
        ):
            shares = next_shares
        for _ in range(MAX_NEWTON_STEPS):
            if (next_shares := try_newton_step(shares, strength, strength)) is None:
                break
            shares = next_shares
        previous_strength = strength
    return shares / shares.sum()


def _newton_step(
    diagonal: np.ndarray, factor: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Return the sum-preserving Newton step for a Hessian of ``diag(diagonal) + factor.T @ factor``.

    The factor has about one row per day. With far more strategies than days, the system is solved
    in the factor's row space, so the cost is only linear in the number of strategies.
    """
    scale = 1 / np.sqrt(diagonal)
    factor = factor * scale
    projection_weights = scale**2 / (scale @ scale)
    rhs = np.array([(gradient - gradient @ projection_weights) * scale, scale]).T
    if len(diagonal) <= 2 * len(factor):
        solution = _solve_regularised(factor.T @ factor, rhs)
    else:
        q, r = np.linalg.qr(factor.T)
        rhs_orthogonal = rhs - q @ (q.T @ rhs)
        solution = rhs_orthogonal + q @ (
            _solve_regularised(r @ r.T, q.T @ rhs) - q.T @ rhs_orthogonal
        )
    ascent_direction, constraint_direction = solution.T * scale
    step = (
        constraint_direction * (ascent_direction.sum() / constraint_direction.sum())
        - ascent_direction
    )
    return step - projection_weights * step.sum()


def _solve_regularised(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``(gram + I) x = rhs``, with diagonal jitter so that identical strategies do not make it singular."""
    gram.flat[:: len(gram) + 1] += 1 + 1e-14 * gram.diagonal()
    return np.linalg.solve(gram, rhs)


def _snap_to_bounds(shares: np.ndarray, cap: float) -> np.ndarray:
    """Snap shares that are within tolerance of a bound to it, and rescale the rest to preserve the total."""
    is_free = (shares > SNAP_TOLERANCE) & (shares < cap - SNAP_TOLERANCE)
    snapped = np.where(is_free, shares, np.where(shares > SNAP_TOLERANCE, cap, 0.0))
    snapped[is_free] *= (1 - snapped[~is_free].sum()) / (snapped[is_free].sum() or 1.0)
    return (
        snapped
        if abs(snapped.sum() - 1) < 1e-12
        and 0 <= snapped.min()
        and snapped.max() <= cap
        else shares
    )
