"""Safe arithmetic expressions that return null instead of NaN, infinity or an error."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Types for a single trade amount and for totals. Decimals keep sums exact regardless of order.
AMOUNT_TYPE = "decimal(20,4)"
MONEY_TYPE = "decimal(38,4)"

# A floating-point sum this small relative to its terms is treated as rounding error.
CANCELLATION_TOLERANCE = 1e-14


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum, or 0 rather than null if there are no values."""
    return money_or_zero(F.sum(amount))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def sum_with_tolerance(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum doubles, returning exactly 0 when the terms cancel so that the sign is reliable."""
    total = F.sum(value)
    abs_total = F.sum(F.abs(value))
    if window is not None:
        total = total.over(window)
        abs_total = abs_total.over(window)
    return F.when(F.abs(total) < CANCELLATION_TOLERANCE * abs_total, 0.0).otherwise(
        total
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def stddev_or_null(value: Column | str) -> Column:
    """Return the population standard deviation of a group, or null if the value is constant."""
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value))
