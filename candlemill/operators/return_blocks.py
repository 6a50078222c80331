"""Matrix arithmetic on a bounded block of return series, as done inside one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNDEFINED_CORRELATION = -2.0

# A variance this small against the sum of squares is rounding noise: the series is constant.
_VARIANCE_EPSILON = 1e-12
# Pairs worked on at a time; few enough to stay in the processor's cache.
_PAIRS_PER_STEP = 100_000


def _scaled_variance(
    n: np.ndarray, total: np.ndarray, squares: np.ndarray
) -> np.ndarray:
    """``n`` squared times the variance, and zero where that is only rounding noise."""
    squares *= n
    spread = squares - np.square(total)
    spread *= spread > _VARIANCE_EPSILON * squares
    return spread


def _pearson(
    has_x: np.ndarray,
    x: np.ndarray,
    has_y: np.ndarray,
    y: np.ndarray,
    y_squared: np.ndarray,
    min_days: int,
) -> np.ndarray:
    """Correlations of the rows of ``x`` with the columns of ``y``, each over the days that both have."""
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    spreads = _scaled_variance(n, sum_x, np.square(x) @ has_y)
    spreads *= _scaled_variance(n, sum_y, has_x @ y_squared)
    scores = n * (x @ y) - sum_x * sum_y
    with np.errstate(divide="ignore", invalid="ignore"):
        scores /= np.sqrt(spreads)
    return np.where((spreads > 0) & (n >= min_days), scores, UNDEFINED_CORRELATION)


@dataclass(frozen=True)
class ReturnBlock:
    """Series as rows and days as columns. Where ``present`` is 0, so is the value."""

    values: np.ndarray
    present: np.ndarray

    @classmethod
    def from_arrow(
        cls, series: pa.Table | pa.RecordBatch, calendar: np.ndarray
    ) -> ReturnBlock:
        """Lay out rows of ``days`` and ``returns`` on an ascending calendar, ignoring other days."""
        days, returns = (
            pc.list_flatten(series[name]).to_numpy() for name in ("days", "returns")
        )
        rows = np.repeat(
            np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
        )
        kept = np.isin(days, calendar)
        cells = rows[kept], np.searchsorted(calendar, days[kept])
        values, present = np.zeros((2, len(series), len(calendar)))
        values[cells], present[cells] = returns[kept], 1
        # Standardising changes no correlation, but keeps the sums below from cancelling.
        counts = np.maximum(present.sum(axis=1, keepdims=True), 1)
        values -= present * values.sum(axis=1, keepdims=True) / counts
        scale = np.sqrt(np.square(values).sum(axis=1, keepdims=True) / counts)
        return cls(values / np.where(scale > 0, scale, 1), present)

    def __len__(self) -> int:
        return len(self.values)

    def correlations(
        self, other: ReturnBlock, min_days: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A few row numbers at a time, with those rows' correlations to every row of ``other``.

        Each pair is measured over its own shared days. With fewer than ``min_days`` of them, or a series
        that is constant there, it is ``INCOMPARABLE``.
        """
        columns = [
            np.ascontiguousarray(part.T)
            for part in (other.present, other.values, np.square(other.values))
        ]
        # Rows that begin on similar days go together, so a step can skip the days that none of them has.
        by_start = np.argsort(
            (self.present.cumsum(axis=1) == 0).sum(axis=1), kind="stable"
        )
        step = max(_PAIRS_PER_STEP // max(len(other), 1), 32)
        for rows in (
            by_start[start : start + step] for start in range(0, len(self), step)
        ):
            (days,) = self.present[rows].any(axis=0).nonzero()
            span = slice(days[0], days[-1] + 1) if len(days) else slice(0)
            others = (part[span] for part in columns)
            yield rows, _pearson(
                self.present[rows, span], self.values[rows, span], *others, min_days
            )


def find_top_peers(
    seekers: pa.Table,
    candidates: pa.Table,
    calendar: np.ndarray,
    min_days: int,
    count: int,
) -> pa.Table:
    """``symbol``, ``peer`` and ``correlation`` for each seeker's ``count`` best other candidates.

    With zero ``min_days`` every seeker gets that many, if need be incomparable ones.
    """
    itself = (
        pc.index_in(seekers["symbol"], candidates["symbol"]).fill_null(-1).to_numpy()
    )
    found = [(itself[:0], itself[:0], np.empty(0))]
    seeking, offered = (
        ReturnBlock.from_arrow(side, calendar) for side in (seekers, candidates)
    )
    for rows, scores in seeking.correlations(offered, min_days) if len(offered) else ():
        (is_candidate,) = np.nonzero(itself[rows] >= 0)
        scores[is_candidate, itself[rows[is_candidate]]] = UNDEFINED_CORRELATION
        best = np.argpartition(scores, -min(count, len(candidates)), axis=1)[:, -count:]
        values = np.take_along_axis(scores, best, axis=1)
        at = np.nonzero((values > UNDEFINED_CORRELATION) | (min_days == 0))
        found.append((rows[at[0]], best[at], values[at].clip(-1, 1)))
    seeker, peer, correlation = map(np.concatenate, zip(*found))
    names = {
        "symbol": seekers["symbol"].take(seeker),
        "peer": candidates["symbol"].take(peer),
    }
    return pa.table({**names, "correlation": correlation})


def find_spanning_edges(
    seekers: pa.Table,
    candidates: pa.Table,
    calendar: np.ndarray,
    min_days: int,
    threshold: float,
) -> pa.Table:
    """At most one link per symbol, from ``node`` to ``parent``, connecting all that correlate enough."""
    symbols = np.concatenate(
        [side["symbol"].to_numpy() for side in (seekers, candidates)]
    )
    names, number = np.unique(symbols, return_inverse=True)
    root = np.arange(len(names))
    seeking, offered = (
        ReturnBlock.from_arrow(side, calendar) for side in (seekers, candidates)
    )
    for rows, scores in seeking.correlations(offered, min_days):
        left, right = np.nonzero(scores >= threshold)
        left = number[rows[left]]
        right = number[len(seekers) + right]
        while (apart := root[left] != root[right]).any():
            left = root[left[apart]]
            right = root[right[apart]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(names))
    ends = (pa.array(end, pa.string()) for end in (names[linked], names[root[linked]]))
    return pa.table(list(ends), names=["node", "parent"])
