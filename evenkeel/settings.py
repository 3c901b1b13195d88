"""Study settings and their default values."""

from __future__ import annotations

from dataclasses import dataclass

from evenkeel.errors import SettingsError

# Input features of the signal classifier: the stochastic oscillator and every feature except log_ret.
MODEL_INPUTS = (
    "volatility_20",
    "rel_range",
    "ma_spread",
    "z_score_200",
    "vol_ratio",
    "k",
    "d",
    "z_score_9",
    "k_velocity",
)
# Wildcard model input that selects every extra numeric column of a chart export.
ALL_EXTRAS = "*"

# Decimal separator in trade reports: a comma, a point, or inferred per file from the majority of its amounts.
PER_FILE = "per_file"
DECIMAL_MARKS = (",", ".", PER_FILE)

# Lots per portfolio, and the maximum fraction of them that one strategy may hold.
LOT_BUDGET = 21
MAX_SHARE = 0.2

# Allocation score: the penalty for an equity curve that does not rise, and the guard against a near-zero slope.
INFEASIBLE_PENALTY = 1e12
SLOPE_EPSILON = 1e-6

# Decimal places to which R-squared and volatility are rounded when comparing allocations.
R2_DECIMALS = 9
VOLATILITY_DECIMALS = 4

# Profit probability thresholds above which a score is a buy signal or a high-confidence buy signal.
SIGNAL_CONFIDENCE = 0.55
HIGH_CONFIDENCE = 0.60


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class Barriers:
    """Triple-barrier exit rules: take profit at ``profit``, stop out at ``loss``, or time out after ``horizon`` bars."""

    profit: float = 0.05
    loss: float = 0.04
    horizon: int = 7

    def __post_init__(self):
        _require(
            self.profit >= 0 and self.loss >= 0,
            "Barriers are distances and cannot be negative.",
        )
        _require(self.horizon >= 1, "The horizon must be at least one bar.")


@dataclass(frozen=True)
class FeatureWindows:
    """Rolling window sizes in bars. Feature names such as ``z_score_200`` do not change with the window size."""

    long: int = 200
    short: int = 9
    volatility: int = 20
    usual_volatility: int = 100
    velocity: int = 3

    def __post_init__(self):
        window_sizes = (self.long, self.short, self.volatility, self.usual_volatility)
        _require(
            min(window_sizes) >= 2 and self.velocity >= 1,
            "A window must span at least two bars.",
        )

    @property
    def warm_up(self) -> int:
        """The number of preceding bars that can affect a bar's features."""
        return max(
            self.long - 1,
            self.short - 1,
            self.volatility + self.usual_volatility - 1,
            self.velocity,
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a gradient-boosted tree model. ``seed`` breaks ties between equally good splits."""

    rounds: int = 100
    depth: int = 3
    learning_rate: float = 0.05
    seed: int = 42

    def __post_init__(self):
        _require(self.rounds >= 1, "Boosting needs at least one round.")
        _require(1 <= self.depth <= 8, "Tree depth must lie between 1 and 8.")
        _require(self.learning_rate > 0, "The learning rate must be positive.")


@dataclass(frozen=True)
class SignalSettings:
    """Settings for labelling, the train/test split, and the classifier and its input features.

    The last ``gap`` training rows are excluded from fitting. A gap of one horizon prevents test data from leaking
    into the training labels.
    """

    barriers: Barriers = Barriers()
    boosting: Boosting = Boosting()
    model_inputs: tuple[str, ...] = MODEL_INPUTS
    test_share: float = 0.2
    gap: int = 0
    windows: FeatureWindows = FeatureWindows()

    def __post_init__(self):
        _require(self.gap >= 0, "The gap before the test rows cannot be negative.")
        _require(
            len(self.model_inputs) > 0,
            "The classifier needs at least one input column.",
        )
        _require(
            0 <= self.test_share < 1, "The test share must be at least 0 and below 1."
        )


@dataclass(frozen=True)
class LiveSettings:
    """Live table settings: a signal study's windows, barriers and split, the signal threshold and the decimal separator."""

    signal: SignalSettings = SignalSettings()
    confidence: float = SIGNAL_CONFIDENCE
    decimal_mark: str = ","

    def __post_init__(self):
        _require(
            0 <= self.confidence <= 1, "The confidence is a probability from 0 to 1."
        )
        _require(
            self.decimal_mark in DECIMAL_MARKS,
            f"The decimal mark is one of {DECIMAL_MARKS}.",
        )


@dataclass(frozen=True)
class AccountSettings:
    """An account's starting ``capital``, fractional fees and slippage on each buy and sell, and signal threshold."""

    capital: float = 10_000.0
    fees: float = 0.001
    slippage: float = 0.0005
    confidence: float = SIGNAL_CONFIDENCE

    def __post_init__(self):
        _require(self.capital > 0, "The starting capital must be positive.")
        _require(
            0 <= self.fees < 1 and 0 <= self.slippage < 1,
            "Fees and slippage must be at least 0 and below 1.",
        )
        _require(
            0 <= self.confidence <= 1, "The confidence is a probability from 0 to 1."
        )


@dataclass(frozen=True)
class BacktestSettings(AccountSettings):
    """Account settings plus the barriers at which positions are closed."""

    barriers: Barriers = Barriers()


@dataclass(frozen=True)
class TradingSettings(SignalSettings):
    """Settings for a signal study with a backtest on its test set. Labels and exits use the same barriers."""

    backtest: AccountSettings = AccountSettings()


@dataclass(frozen=True)
class IndicatorSettings:
    """Window sizes in days for a chart export's moving averages and its stochastic oscillator's %K and %D lines."""

    moving_averages: tuple[int, ...] = (9, 20, 200)
    k_span: int = 14
    d_span: int = 3

    def __post_init__(self):
        spans = (*self.moving_averages, self.k_span, self.d_span)
        _require(
            all(type(span) is int and span >= 1 for span in spans),
            "A span is a whole number of days from 1.",
        )
        _require(
            len(set(self.moving_averages)) == len(self.moving_averages),
            "A moving average is listed twice.",
        )

    @property
    def warm_up(self) -> int:
        """The number of preceding days that can affect a day's indicators."""
        return max((*self.moving_averages, self.k_span + self.d_span - 1)) - 1


@dataclass(frozen=True)
class AllocationLimits:
    """Allocation constraints: weights sum to ``budget``, and each is between ``min_share`` and ``max_share`` of it."""

    budget: float = 25.0
    max_share: float = MAX_SHARE
    min_share: float = 0.0

    def __post_init__(self):
        _require(self.budget > 0, "The budget must be positive.")
        _require(
            0 < self.max_share <= 1, "The largest share must be above 0 and at most 1."
        )
        _require(
            0 <= self.min_share <= self.max_share,
            "The smallest share must lie between 0 and the largest.",
        )

    @property
    def cap(self) -> float:
        return self.budget * self.max_share

    @property
    def floor(self) -> float:
        return self.budget * self.min_share

    def allow(self, n_strategies: int) -> bool:
        """Return whether the full budget can be allocated to ``n_strategies`` strategies within the bounds."""
        return (
            n_strategies * self.max_share >= 1 - 1e-12
            and n_strategies * self.min_share <= 1 + 1e-12
        )

    def above_floor(self, n_strategies: int) -> AllocationLimits | None:
        """Return the limits on the budget remaining after each strategy gets its minimum, or None if nothing remains."""
        remaining = 1 - n_strategies * self.min_share
        return (
            AllocationLimits(
                self.budget * remaining,
                min((self.max_share - self.min_share) / remaining, 1.0),
            )
            if remaining > 1e-9
            else None
        )


@dataclass(frozen=True)
class SearchSettings:
    """Evolutionary search settings: its size, crossover probability per offspring and mutation probability per weight.

    If ``mutation_rate`` is None, one weight per offspring mutates on average.
    """

    population: int = 100
    generations: int = 200
    seed: int = 42
    crossover_rate: float = 0.9
    mutation_rate: float | None = None

    def __post_init__(self):
        _require(
            self.population >= 2, "The population must hold at least two allocations."
        )
        _require(self.generations >= 0, "The number of generations cannot be negative.")
        rates = (self.crossover_rate, self.mutation_rate or 0)
        _require(
            0 <= min(rates) and max(rates) <= 1,
            "Crossover and mutation rates are chances from 0 to 1.",
        )


@dataclass(frozen=True)
class LotSettings:
    """The number of whole lots to allocate, and the search settings used to optimize the allocation."""

    budget: int = LOT_BUDGET
    search: SearchSettings = SearchSettings()

    def __post_init__(self):
        _require(
            isinstance(self.budget, int) and self.budget >= 1,
            "The budget must be a whole number of lots.",
        )
