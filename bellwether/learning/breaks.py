"""Structural break detection: the minimum-cost segmentation of each series into segments of constant mean.

This is optimal partitioning with functional pruning (Maidstone et al., 2017). The result is the exact
optimum, and pruning keeps the runtime close to linear in the series length.
"""

import numpy as np
from pyspark.sql import DataFrame

from bellwether.operators.recursions import apply_per_series
from bellwether.operators.series import passed_rows

_PRUNE_THRESHOLD = 128


def _prune_candidates(
    starts: np.ndarray, cost: np.ndarray, prefix_sums: np.ndarray
) -> np.ndarray:
    """Keep the candidate segment starts that have a lower cost than every later start for some segment mean."""
    length = starts[None, :] - starts[:, None]
    is_later = length > 0
    length = np.where(is_later, length, 1)
    mean = (prefix_sums[starts][None, :] - prefix_sums[starts][:, None]) / length
    half_width = np.sqrt(
        np.maximum(
            mean**2 + (cost[starts][None, :] - cost[starts][:, None]) / length, 0
        )
    )
    lower_bound = np.where(is_later, mean - half_width, -np.inf).max(axis=1)
    upper_bound = np.where(is_later, mean + half_width, np.inf).min(axis=1)
    return starts[lower_bound < upper_bound]


def segment_bounds(
    values: np.ndarray, min_rows: int, penalty_factor: float
) -> np.ndarray:
    """Return the boundary indices, from 0 to `len(values)`, that minimise squared error plus a per-segment penalty."""
    size, std = len(values), values.std()
    if size < 2 * min_rows or values.min() == values.max() or not 0 < std < np.inf:
        return np.array([0, size])
    # Standardise so that the penalty needs no variance term. The sum of squares is the same for all segmentations.
    prefix_sums = np.concatenate([[0.0], np.cumsum((values - values.mean()) / std)])
    penalty = penalty_factor * np.log(size)
    cost = np.zeros(size + 1)
    last_start = np.zeros(size + 1, dtype=int)
    starts = np.array([0])
    prune_threshold = _PRUNE_THRESHOLD
    # No segment fits between two ends less than `min_rows` apart, so ends are processed in batches of that size.
    for batch_start in range(min_rows, size + 1, min_rows):
        ends = np.arange(batch_start, min(batch_start + min_rows, size + 1))
        length = ends[:, None] - starts
        candidate_costs = np.where(
            length >= min_rows,
            cost[starts]
            - (prefix_sums[ends, None] - prefix_sums[starts]) ** 2 / length,
            np.inf,
        )
        cost[ends], last_start[ends] = (
            candidate_costs.min(axis=1) + penalty,
            starts[candidate_costs.argmin(axis=1)],
        )
        if len(starts) > prune_threshold:
            starts = _prune_candidates(starts, cost, prefix_sums)
            prune_threshold = max(_PRUNE_THRESHOLD, 2 * len(starts))
        starts = np.concatenate([starts, ends])
    bounds = [size]
    while bounds[-1]:
        bounds.append(last_start[bounds[-1]])
    return np.array(bounds[::-1])


def level_segments(
    fact: DataFrame, min_rows: int = 6, penalty_factor: float = 3.0
) -> DataFrame:
    """Return one row per constant-mean segment of each series.

    A break must reduce the squared error by `penalty_factor` * series variance * ln(series length).
    """

    def segment_series(observation_date, value):
        bounds = segment_bounds(value, min_rows, penalty_factor)
        segment_lengths = np.diff(bounds)
        return dict(
            start_date=observation_date[bounds[:-1]],
            end_date=observation_date[bounds[1:] - 1],
            n_rows=segment_lengths,
            mean_value=np.add.reduceat(value, bounds[:-1]) / segment_lengths,
        )

    schema = "start_date date, end_date date, n_rows bigint, mean_value double"
    return apply_per_series(
        passed_rows(fact), "observation_date", segment_series, schema
    )
