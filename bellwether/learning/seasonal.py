"""Year-ahead forecasts from an exponential smoothing model selected per series (Hyndman et al., 2008).

Each candidate model has a level, an optional damped trend and optional additive seasonality, on the raw or
log scale. All are fitted in one vectorised pass over a grid of smoothing parameters, and the lowest AICc is selected.
"""

from itertools import product
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from bellwether.operators.frequencies import infer_frequencies
from bellwether.operators.recursions import apply_per_series
from bellwether.operators.series import passed_rows

CONFIDENCE_LEVELS = (80, 95)

_LEVEL_GAINS = (0.1, 0.3, 0.5, 0.7, 0.85, 1.0)
# (has_trend, slope_gain, damping)
_TRENDS = ((False, 0.0, 0.0), (True, 0.02, 0.99), (True, 0.15, 0.9), (True, 0.4, 0.8))
# (has_season, season_gain)
_SEASONS = ((False, 0.0), (True, 0.0), (True, 0.1))
_MODEL_FIELDS = (
    "is_log, level_gain, has_trend, slope_gain, damping, has_season, season_gain"
)

_SPIKE_THRESHOLD = 8.0

# Frequency -> (datetime64 unit, units per step, seasonal period in steps, steps per year)
_CALENDARS = {
    "Daily": ("D", 1, 7, 365),
    "Weekly": ("D", 7, 52, 52),
    "Monthly": ("M", 1, 12, 12),
    "Quarterly": ("M", 3, 4, 4),
    "Annual": ("M", 12, 1, 1),
}


def _mask_spikes(values: np.ndarray) -> np.ndarray:
    """Replace single-point spikes, such as those caused by a misplaced decimal point, with NaN."""
    observed_idx = np.flatnonzero(np.isfinite(values))
    diffs = np.diff(values[observed_idx])
    if len(diffs) < 6:
        return values
    from_prev, from_next = diffs[:-1], -diffs[1:]
    height = np.where(
        from_prev * from_next > 0, np.minimum(np.abs(from_prev), np.abs(from_next)), 0.0
    )
    cleaned = values.copy()
    cleaned[
        observed_idx[1:-1][height > _SPIKE_THRESHOLD * np.quantile(np.abs(diffs), 0.8)]
    ] = np.nan
    return cleaned


def _seasonal_effects(
    values: np.ndarray, seasons: np.ndarray, period: int
) -> np.ndarray:
    """Estimate seasonal effects from each season's median first difference; robust to trends and level shifts."""
    observed_idx = np.flatnonzero(np.isfinite(values))
    diffs = np.diff(values[observed_idx])
    diff_seasons = seasons[observed_idx[1:]]
    observed_seasons = np.unique(diff_seasons)
    median_diffs = np.zeros(period)
    median_diffs[observed_seasons] = [
        np.median(diffs[diff_seasons == season]) for season in observed_seasons
    ]
    median_diffs[observed_seasons] -= median_diffs.sum() / max(len(observed_seasons), 1)
    effects = np.cumsum(median_diffs)
    return effects - effects.mean()


def _candidate_models(observed: np.ndarray, period: int) -> np.recarray:
    """Build the grid of models that the series has enough observations to fit."""
    logs = (0, 1) if observed.min() > 0 else (0,)
    trends = _TRENDS if len(observed) >= 10 else _TRENDS[:1]
    seasons = _SEASONS if period > 1 and len(observed) >= 3 * period else _SEASONS[:1]
    grid = [
        (log, gain, *trend, *season)
        for log, gain, trend, season in product(logs, _LEVEL_GAINS, trends, seasons)
    ]
    return np.rec.fromrecords(grid, names=_MODEL_FIELDS)


def _fit_candidates(
    values: np.ndarray, seasons: np.ndarray, models: np.recarray, period: int
) -> tuple[np.ndarray, ...]:
    """Return the final level, slope and seasonal components and the one-step errors, with one column per model."""
    is_log, level_gain, _, slope_gain, damping, has_season, season_gain = (
        models[name] for name in models.dtype.names
    )
    scales = [values, np.log(values)] if is_log.any() else [values]
    series = np.stack(scales, axis=1)[:, is_log]
    seasonal = (
        np.stack(
            [_seasonal_effects(scale, seasons, period) for scale in scales], axis=1
        )[:, is_log]
        * has_season
    )
    level = series[0] - seasonal[seasons[0]]
    slope = np.zeros(len(models))
    errors = []
    for t, is_observed in enumerate(np.isfinite(values[1:]), start=1):
        slope *= damping
        level += slope
        if is_observed:
            error = series[t] - level - seasonal[seasons[t]]
            level += level_gain * error
            slope += slope_gain * error
            seasonal[seasons[t]] += season_gain * error
            errors.append(error)
    return level, slope, seasonal, np.array(errors or [np.zeros(len(models))])


def _describe_model(model: np.record) -> str:
    parts = [
        "level",
        *["trend"] * int(model.has_trend),
        *["season"] * int(model.has_season),
    ]
    return "+".join(parts) + (" (log)" if model.is_log else "")


def choose_and_forecast(values: np.ndarray, seasons: np.ndarray, period: int) -> dict:
    """Select the best model for `values` (evenly spaced, NaN where missing) and forecast to the end of `seasons`."""
    n_values = np.isfinite(values).sum()
    values = _mask_spikes(values)
    observed = values[np.isfinite(values)]
    models = _candidate_models(observed, period)
    n_obs = len(observed)
    level, slope, seasonal, errors = _fit_candidates(values, seasons, models, period)

    # Clip the errors so that one-off level shifts don't dominate model selection or interval width.
    abs_errors = np.abs(errors)
    variance = np.mean(
        np.minimum(abs_errors, 4 * np.quantile(abs_errors, 0.9, axis=0)) ** 2, axis=0
    )
    n_params = 2 + 2 * models.has_trend + period * models.has_season
    penalty = 2 * n_params * n_obs / np.maximum(n_obs - n_params - 1, 1)
    jacobian_term = (
        2 * models.is_log * np.log(observed[1:]).sum() if models.is_log.any() else 0.0
    )
    best = np.argmin((n_obs - 1) * np.log(variance + 1e-300) + jacobian_term + penalty)

    model = models[best]
    horizon = np.arange(1, len(seasons) - len(values) + 1)
    damping_sums = np.cumsum(model.damping**horizon)
    forecast = (
        level[best]
        + damping_sums * slope[best]
        + seasonal[seasons[len(values) :], best]
    )
    variance_weights = np.concatenate(
        [[1.0], (model.level_gain + model.slope_gain * damping_sums[:-1]) ** 2]
    )
    # Scale by the observed fraction, since steps with no observation (e.g. Sundays) add no error variance.
    variance_weights[1:] *= n_obs / len(values)
    std_error = np.sqrt(
        variance[best]
        * np.cumsum(variance_weights)
        * n_obs
        / max(n_obs - n_params[best], 1)
    )
    inverse = np.exp if model.is_log else np.asarray
    summary = {
        "model": _describe_model(model),
        "n_values": n_values,
        "n_spikes": n_values - n_obs,
        "n_candidates": len(models),
    }
    result = {name: np.full(len(horizon), value) for name, value in summary.items()}
    result |= {"horizon": horizon, "forecast": inverse(forecast)}
    for percent in CONFIDENCE_LEVELS:
        margin = (
            NormalDist().inv_cdf(0.5 + percent / 200) * std_error
            if n_obs >= 3
            else np.nan
        )
        result[f"lower_{percent}"], result[f"upper_{percent}"] = inverse(
            forecast - margin
        ), inverse(forecast + margin)
    return result


def _forecast_series(
    observation_date: np.ndarray, value: np.ndarray, frequency: np.ndarray
) -> dict:
    observed_dates = observation_date[np.isfinite(value)]
    value = value[np.isfinite(value)]
    if len(observed_dates) == 0:
        return {}
    unit, step, period, steps_per_year = _CALENDARS[frequency[0]]
    times = observed_dates.astype(f"datetime64[{unit}]").astype(np.int64)
    # Anchor weekly buckets on the last observation's weekday. Values in the same bucket are averaged.
    anchor = times[-1] % step if unit == "D" else 0
    buckets = (times - anchor) // step
    counts = np.bincount(buckets - buckets[0])
    resampled = np.where(
        counts > 0,
        np.bincount(buckets - buckets[0], value) / np.maximum(counts, 1),
        np.nan,
    )

    buckets = np.arange(buckets[0], buckets[-1] + 1 + steps_per_year)
    dates = (
        (buckets * step + anchor).astype(f"datetime64[{unit}]").astype("datetime64[D]")
    )
    week_of_year = np.minimum(
        (dates - dates.astype("datetime64[Y]")).astype(np.int64) // 7, 51
    )
    seasons = week_of_year if frequency[0] == "Weekly" else buckets % period
    result = choose_and_forecast(resampled, seasons, period)
    result |= {
        "period_start": dates[-steps_per_year:],
        "frequency": np.full(steps_per_year, frequency[0]),
    }
    if frequency[0] == "Daily" and len(resampled) > 2 * period:
        is_observed_weekday = np.isin(seasons[-steps_per_year:], times % period)
        result = {name: column[is_observed_weekday] for name, column in result.items()}
    return result


def seasonal_forecasts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Forecast each series one year ahead from its full history, at its own frequency and with prediction intervals.

    Daily series use day-of-week seasonality and are forecast only for weekdays that have observations. All other
    seasonality is yearly. `n_spikes` counts how many of the `n_values` observations were excluded as outliers.
    Short series skip trend and seasonal models (see `n_candidates`); those with under three values get no intervals.
    """
    interval_fields = ", ".join(
        f"lower_{percent} double, upper_{percent} double"
        for percent in CONFIDENCE_LEVELS
    )
    schema = (
        f"period_start date, horizon int, frequency string, model string, forecast double, {interval_fields}, "
        "n_values int, n_spikes int, n_candidates int"
    )
    observations = passed_rows(fact).join(infer_frequencies(fact, dim), "series_id")
    return apply_per_series(observations, "observation_date", _forecast_series, schema)
