"""Row-by-row reference implementations of deduplicated bars, labels and scores."""

import math
from functools import cache
from operator import itemgetter

from evenkeel.operators.labels import PROBABILITY_COLUMNS
from evenkeel.settings import Barriers
from tests.support import group_rows, read_table_rows


def newest(rows, version_column, *keys):
    return [
        max(versions, key=itemgetter(version_column))
        for versions in group_rows(rows, *keys).values()
    ]


@cache
def bars(data_dir):
    """Return each symbol's deduplicated bars in time order, with non-finite values replaced by null."""
    timestamped_rows = [
        row for row in read_table_rows(data_dir, "price_bars") if row["bar_time"]
    ]
    cleaned = [
        {
            name: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for name, value in bar.items()
        }
        for bar in newest(timestamped_rows, "bar_id", "symbol", "bar_time")
    ]
    return group_rows(sorted(cleaned, key=itemgetter("bar_time")), "symbol")


def barrier_outcome(closes, barriers=Barriers()):
    """Return the triple-barrier label for the first close and the number of bars until it resolves."""
    for n_bars, close in enumerate(closes[1 : barriers.horizon + 1], start=1):
        if close >= closes[0] * (1 + barriers.profit):
            return 1, n_bars
        if close <= closes[0] * (1 - barriers.loss):
            return -1, n_bars
    return 0, barriers.horizon


@cache
def scores(data_dir):
    latest = newest(
        read_table_rows(data_dir, "signal_scores"),
        "score_id",
        "model_name",
        "symbol",
        "bar_time",
    )
    return [
        row
        for row in latest
        if all(
            row[name] is not None and 0 <= row[name] <= 1
            for name in PROBABILITY_COLUMNS
        )
    ]
