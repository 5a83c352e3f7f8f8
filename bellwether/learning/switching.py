"""An unsupervised two-state Markov switching model of unemployment rates (Hamilton, 1989), fitted per series.

Each monthly change is modelled as noise around the mean of a hidden state: expansion, or downturn (a rising rate).
Weak priors regularise the fit for series that are short or contain no downturn.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bellwether.functions.dates import month_start
from bellwether.operators.metadata import unemployment_series, filter_by_series
from bellwether.operators.recursions import apply_per_series
from bellwether.operators.series import last_row_per_month, passed_rows

# Priors as pseudo-observations: each state's mean change (as a robust z-score) and expected duration in months.
_PRIOR_MEANS = np.array([0.0, 1.5])
_PRIOR_WEIGHT = 4.0
_PRIOR_MONTHS = np.array([60.0, 12.0])
_OUTLIER_DEVIATIONS = 4.0
_MAX_PASSES = 1000


def _filter(
    likelihood_ratios: list[float], p_enter: float, p_exit: float
) -> tuple[list[float], list[float]]:
    """Run the forward filter and return each month's predicted and filtered downturn probabilities."""
    predicted = []
    filtered = []
    posterior = p_enter / (p_enter + p_exit)
    for ratio in likelihood_ratios:
        prior = posterior * (1 - p_exit) + (1 - posterior) * p_enter
        posterior = prior * ratio / (prior * ratio + 1 - prior)
        predicted.append(prior)
        filtered.append(posterior)
    return predicted, filtered


def _smooth(
    before: list[float], after: list[float], p_enter: float, p_exit: float
) -> np.ndarray:
    """Compute smoothed downturn probabilities from predicted (`before`) and filtered (`after`) ones (Kim, 1994)."""
    smoothed = after.copy()
    for month in reversed(range(len(after) - 1)):
        next_smoothed = smoothed[month + 1]
        next_prior = before[month + 1]
        smoothed[month] *= (1 - p_exit) * next_smoothed / next_prior + p_exit * (
            1 - next_smoothed
        ) / (1 - next_prior)
    return np.clip(smoothed, 0.0, 1.0)


def fit_switching(changes: np.ndarray) -> dict:
    """Fit the model by expectation-maximisation to consecutive monthly changes (NaN where missing)."""
    is_observed = np.isfinite(changes)
    observed = changes[is_observed] if is_observed.any() else np.zeros(1)
    centre = np.median(observed)
    scale = 1.5 * np.quantile(np.abs(observed - centre), 0.6) or observed.std() or 1.0
    z_scores = np.clip(
        np.where(is_observed, changes - centre, 0.0) / scale,
        -_OUTLIER_DEVIATIONS,
        _OUTLIER_DEVIATIONS,
    )
    means, variance, (p_enter, p_exit) = _PRIOR_MEANS, 1.0, 1 / _PRIOR_MONTHS
    smoothed = np.zeros(len(z_scores))
    for _ in range(_MAX_PASSES):
        log_ratios = ((z_scores - means[0]) ** 2 - (z_scores - means[1]) ** 2) / (
            2 * variance
        )
        predicted, filtered = _filter(
            np.exp(np.clip(log_ratios * is_observed, -30, 30)).tolist(), p_enter, p_exit
        )
        previous = smoothed
        smoothed = _smooth(predicted, filtered, p_enter, p_exit)
        if converged := np.abs(smoothed - previous).max() < 1e-3:
            break
        self_transitions = np.sum(
            np.array(filtered[:-1])
            * (1 - p_exit)
            * smoothed[1:]
            / np.array(predicted[1:])
        )
        p_enter = (smoothed[1:].sum() - self_transitions + 1) / (
            (1 - smoothed[:-1]).sum() + _PRIOR_MONTHS[0]
        )
        p_exit = (smoothed[:-1].sum() - self_transitions + 1) / (
            smoothed[:-1].sum() + _PRIOR_MONTHS[1]
        )
        weights = np.stack([1 - smoothed, smoothed]) * is_observed
        means = np.sort(
            (weights @ z_scores + _PRIOR_WEIGHT * _PRIOR_MEANS)
            / (weights.sum(axis=1) + _PRIOR_WEIGHT)
        )
        variance = (
            np.sum(weights * (z_scores - means[:, None]) ** 2) + _PRIOR_WEIGHT
        ) / (is_observed.sum() + _PRIOR_WEIGHT)
    return {
        "downturn_probability": smoothed,
        "filtered_probability": np.array(filtered),
        "expansion_change": centre + scale * means[0],
        "downturn_change": centre + scale * means[1],
        "expansion_months": 1 / p_enter,
        "downturn_months": 1 / p_exit,
        "converged": converged,
    }


def downturn_regimes(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Return monthly downturn probabilities and fitted parameters for each unemployment rate series.

    `downturn_probability` uses the full series; `filtered_probability` uses only months up to the current row.
    The `*_change` columns hold each state's mean monthly change and the `*_months` columns its expected duration.
    `converged` is false if the fit hit the iteration limit.
    """

    def fit_series(month, value):
        offsets = month - month[0]
        monthly_values = np.full(offsets[-1] + 1, np.nan)
        monthly_values[offsets] = value
        fitted = fit_switching(np.diff(monthly_values, prepend=np.nan))
        columns = {
            name: np.broadcast_to(column, monthly_values.shape)[offsets]
            for name, column in fitted.items()
        }
        return dict(month=month, value=value, **columns)

    monthly_rates = last_row_per_month(
        filter_by_series(passed_rows(fact), unemployment_series(dim))
    ).select("series_id", "month", "value")
    schema = (
        "month int, value double, downturn_probability double, filtered_probability double, expansion_change double, "
        "downturn_change double, expansion_months double, downturn_months double, converged boolean"
    )
    fitted = apply_per_series(monthly_rates, "month", fit_series, schema)
    return fitted.withColumn("month", month_start(col("month"))).withColumnRenamed(
        "month", "month_start"
    )
