"""Recursive time series filters: exponential smoothing and the Hodrick-Prescott filter."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, trunc

from bellwether.operators.recursions import apply_per_series
from bellwether.operators.series import passed_rows


def holt_states(values: np.ndarray, level_gain: float, slope_gain: float) -> np.ndarray:
    """Return the Holt level and slope after each value, initialised with the first value and zero slope.

    The update is linear, so it runs as a prefix scan that doubles the history covered on each pass.
    """
    gain = np.array([level_gain, level_gain * slope_gain])
    transition = np.array([[1.0, 1.0], [0.0, 1.0]]) - gain[:, None]
    states = np.outer(values, gain)
    states[0] = values[0], 0.0
    offset = 1
    while offset < len(values):
        states[offset:] += states[:-offset] @ transition.T
        transition = transition @ transition
        offset = 2 * offset
    return states


def exponential_smoothing(
    fact_df: DataFrame, level_gain: float = 0.5, slope_gain: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing to each series, returning the level, slope and one-step-ahead forecast per row."""

    def smooth(observation_date, value):
        level, slope = holt_states(value, level_gain, slope_gain).T
        forecast = np.concatenate([[np.nan], (level + slope)[:-1]])
        return dict(
            observation_date=observation_date,
            value=value,
            forecast=forecast,
            level=level,
            slope=slope,
        )

    schema = "observation_date date, value double, forecast double, level double, slope double"
    return apply_per_series(passed_rows(fact_df), "observation_date", smooth, schema)


def hodrick_prescott(values: np.ndarray, hp_lambda: float) -> np.ndarray:
    """Solve (I + hp_lambda * D'D) trend = values in linear time, where D is the second-difference operator."""
    size = len(values)
    if size < 3:
        return values
    # The matrix is symmetric pentadiagonal. Pad with two zeros so Gaussian elimination needs no bounds checks.
    weights = np.full(size - 2, hp_lambda)
    diagonal = (1 + np.convolve(weights, [1, 4, 1])).tolist() + [0.0, 0.0]
    off_diag_1 = np.convolve(weights, [-2, -2]).tolist() + [0.0, 0.0]
    off_diag_2 = weights.tolist() + [0.0, 0.0]
    solution = values.tolist() + [0.0, 0.0]
    for row in range(size):
        multiplier_1 = off_diag_1[row] / diagonal[row]
        multiplier_2 = off_diag_2[row] / diagonal[row]
        diagonal[row + 1] -= multiplier_1 * off_diag_1[row]
        diagonal[row + 2] -= multiplier_2 * off_diag_2[row]
        off_diag_1[row + 1] -= multiplier_1 * off_diag_2[row]
        solution[row + 1] -= multiplier_1 * solution[row]
        solution[row + 2] -= multiplier_2 * solution[row]
    for row in reversed(range(size)):
        solved_terms = (
            off_diag_1[row] * solution[row + 1] + off_diag_2[row] * solution[row + 2]
        )
        solution[row] = (solution[row] - solved_terms) / diagonal[row]
    return np.array(solution[:size])


def trend_and_cycle(fact_df: DataFrame, hp_lambda: float = 1600.0) -> DataFrame:
    """Decompose each series' quarterly means into trend and cycle, treating quarters around a gap as consecutive."""

    def decompose(quarter_start, value):
        trend = hodrick_prescott(value, hp_lambda)
        return dict(
            quarter_start=quarter_start, value=value, trend=trend, cycle=value - trend
        )

    quarterly_df = (
        passed_rows(fact_df)
        .groupBy(
            "series_id", trunc("observation_date", "quarter").alias("quarter_start")
        )
        .agg(avg("value").alias("value"))
    )
    return apply_per_series(
        quarterly_df,
        "quarter_start",
        decompose,
        "quarter_start date, value double, trend double, cycle double",
    )
