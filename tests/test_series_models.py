"""Test per-series models against brute-force references and synthetic series with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from bellwether.learning import breaks, filters, forecasts, seasonal, switching
from bellwether.operators.metadata import with_downturn_flag
from bellwether.operators.recursions import apply_per_series
from bellwether.rules import UNEMPLOYMENT_UNITS
from bellwether.sources.tables import read_table, read_tables
from tests.helpers import (
    roc_auc,
    make_fact_df,
    fact_row,
    make_df,
    month,
    to_sorted_pandas,
    setting,
    run_reference_sql,
)


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def fact(spark, data_dir):
    return read_table(spark, data_dir, "fact_observations")


@pytest.fixture
def histories(data_dir) -> dict[str, pd.Series]:
    rows = run_reference_sql(data_dir, "passed_rows", "series_id", "observation_date")
    return {
        series_id: group.set_index("observation_date").value
        for series_id, group in rows.groupby("series_id")
    }


def group_by_series(df, order: str) -> dict[str, pd.DataFrame]:
    return dict(list(to_sorted_pandas(df, order).groupby("series_id")))


@pytest.mark.parametrize("batch_rows", ["1", "4", "10000"])
def test_apply_per_series_passes_complete_sorted_series_for_any_batch_size(
    spark, batch_rows
):
    def concat_steps(step):
        return {"seen": ["".join(map(str, step))]} if len(step) != 3 else {}

    sizes = {f"S{i:02d}": 1 + i % 9 for i in range(60)}
    rows = [
        (series_id, step)
        for series_id, size in sizes.items()
        for step in reversed(range(size))
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        actual = apply_per_series(
            make_df(spark, rows, "series_id string, step int"),
            "step",
            concat_steps,
            "seen string",
        ).collect()
    assert sorted(actual) == [
        (series_id, "012345678"[:size])
        for series_id, size in sizes.items()
        if size != 3
    ]


def test_exponential_smoothing_matches_row_by_row_recursion(fact, histories):
    actual = group_by_series(filters.exponential_smoothing(fact), "observation_date")
    assert actual.keys() == histories.keys()
    for series_id, values in histories.items():
        states = [(np.nan, values.iloc[0], 0.0)]
        for value in values.iloc[1:]:
            _, level, slope = states[-1]
            new_level = 0.5 * value + 0.5 * (level + slope)
            states.append(
                (level + slope, new_level, 0.1 * (new_level - level) + 0.9 * slope)
            )
        tolerance = 1e-11 * values.abs().max()
        np.testing.assert_allclose(
            actual[series_id][["forecast", "level", "slope"]],
            states,
            rtol=0,
            atol=tolerance,
        )


def test_trend_and_cycle_match_dense_solver(fact, histories):
    actual = group_by_series(filters.trend_and_cycle(fact), "quarter_start")
    assert actual.keys() == histories.keys()
    for series_id, values in histories.items():
        means = (
            values.groupby(lambda day: day.year * 4 + (day.month - 1) // 3)
            .mean()
            .to_numpy()
        )
        second_diff = np.diff(np.eye(len(means)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(means)) + 1600 * second_diff.T @ second_diff, means
        )
        expected = np.column_stack([means, trend, means - trend])
        tolerance = 1e-9 * values.abs().max()
        np.testing.assert_allclose(
            actual[series_id][["value", "trend", "cycle"]],
            expected,
            rtol=0,
            atol=tolerance,
        )


def test_autoregression_matches_per_series_ridge_regression(fact, histories):
    actual = group_by_series(forecasts.autoregressive_forecast(fact), "step")
    eligible = {
        name: values
        for name, values in histories.items()
        if len(values) >= 36 and np.ptp(np.diff(values)) > 0
    }
    assert actual.keys() == eligible.keys()
    for series_id, values in eligible.items():
        drift = np.diff(values).mean()
        centred = np.diff(values) - drift
        lags = np.column_stack([centred[2:-1], centred[1:-2], centred[:-3]])
        weights = np.linalg.solve(
            lags.T @ lags + 0.001 * (centred @ centred) * np.eye(3),
            lags.T @ centred[3:],
        )
        for _ in range(3):
            centred = np.append(centred, weights @ centred[:-4:-1])
        np.testing.assert_allclose(
            actual[series_id][["a1", "a2", "a3"]], [weights] * 3, atol=1e-9
        )
        np.testing.assert_allclose(
            actual[series_id].forecast,
            values.iloc[-1] + np.cumsum(drift + centred[-3:]),
        )
        assert set(actual[series_id].last_date) == {values.index[-1]}


def segmentation_cost(values: np.ndarray, lengths) -> float:
    penalty = 3 * values.var() * np.log(len(values))
    return sum(
        len(segment) * segment.var() + penalty
        for segment in np.split(values, np.cumsum(lengths)[:-1])
    )


def min_segmentation_cost(values: np.ndarray) -> float:
    """Return the minimum segmentation cost using dynamic programming without pruning."""
    centred = values - values.mean()
    penalty = 3 * values.var() * np.log(len(values))
    sums, squares = (
        np.concatenate([[0], np.cumsum(terms)]) for terms in (centred, centred**2)
    )
    min_costs = np.concatenate([[0], np.full(len(values), np.inf)])
    for end in range(6, len(values) + 1):
        start = np.arange(end - 5)
        error = (
            squares[end]
            - squares[start]
            - (sums[end] - sums[start]) ** 2 / (end - start)
        )
        min_costs[end] = np.min(min_costs[start] + error + penalty)
    return min_costs[-1]


def test_segments_cover_each_series_at_minimum_cost(fact, histories):
    actual = group_by_series(breaks.level_segments(fact), "start_date")
    assert actual.keys() == histories.keys()
    for series_id, values in histories.items():
        segments, ends = actual[series_id], actual[series_id].n_rows.cumsum().to_numpy()
        assert list(segments.start_date) == list(values.index[ends - segments.n_rows])
        assert list(segments.end_date) == list(values.index[ends - 1]) and ends[
            -1
        ] == len(values)
        means = [segment.mean() for segment in np.split(values.to_numpy(), ends[:-1])]
        np.testing.assert_allclose(
            segments.mean_value, means, atol=1e-12 * values.abs().max()
        )
        if len(values) < 12 or values.nunique() == 1:
            assert len(segments) == 1
        else:
            assert segments.n_rows.min() >= 6
            assert segmentation_cost(
                values.to_numpy(), segments.n_rows
            ) == pytest.approx(min_segmentation_cost(values.to_numpy()))


@pytest.mark.parametrize("seed", range(6))
def test_pruning_preserves_optimal_segmentation(seed):
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=1500)
    for values in (
        noise,
        noise.cumsum(),
        noise + np.repeat(rng.normal(size=30), 50),
        (noise > 2).astype(float),
    ):
        assert segmentation_cost(
            values, np.diff(breaks.segment_bounds(values, 6, 3.0))
        ) == pytest.approx(min_segmentation_cost(values))


def test_switching_model_detects_synthetic_downturns(spark):
    is_downturn = np.tile(np.repeat([False, True], [60, 12]), 4)
    rate = 8 + np.cumsum(
        np.where(is_downturn, 0.25, -0.05)
        + np.random.default_rng(2).normal(0, 0.08, 288)
    )
    fact = make_fact_df(spark, RATE=rate, FLAT=[4] * 30, SINGLE=[4], INDEX=range(50))
    dim_rows = [
        (name, None, None, UNEMPLOYMENT_UNITS, None)
        for name in ("RATE", "FLAT", "SINGLE")
    ]
    dim = make_df(spark, dim_rows * 2, "dim_series")
    actual = group_by_series(switching.downturn_regimes(fact, dim), "month_start")
    assert {name: len(rows) for name, rows in actual.items()} == {
        "RATE": 288,
        "FLAT": 30,
        "SINGLE": 1,
    }
    assert np.mean((actual["RATE"].downturn_probability > 0.5) == is_downturn) > 0.97
    assert actual["RATE"].downturn_change.iloc[0] == pytest.approx(0.25, abs=0.05)
    assert actual["RATE"].downturn_months.iloc[0] == pytest.approx(12, abs=4)
    assert (
        actual["FLAT"].downturn_probability.max() < 0.5
        and actual["RATE"].converged.all()
    )


def test_switching_model_reports_non_convergence_at_iteration_limit(monkeypatch):
    monkeypatch.setattr(switching, "_MAX_PASSES", 1)
    assert not switching.fit_switching(np.repeat([0.0, 1.0], [40, 9]))["converged"]


def test_switching_model_agrees_with_held_out_labels(spark, small_dir):
    fact, dim, labels = read_tables(
        spark, small_dir, "fact_observations", "dim_series", "downturn_labels"
    )
    regimes = switching.downturn_regimes(fact, dim).withColumnRenamed(
        "month_start", "observation_date"
    )
    scored = to_sorted_pandas(
        with_downturn_flag(regimes.join(labels, "series_id", "left_semi"), labels),
        "series_id",
    )
    assert roc_auc(scored.downturn_probability, scored.in_downturn) > 0.9


def test_model_selection_identifies_series_components(spark):
    rng = np.random.default_rng(4)
    time = np.arange(132)
    wave = 200 + 0.5 * time + 20 * np.sin(time * np.pi / 6)
    quarterly = [
        fact_row("QUARTERLY", month(3 * index), 50 + 9 * (index % 4 == 3))
        for index in range(24)
    ]
    fact = make_fact_df(
        spark,
        WAVE=wave[:120] + rng.normal(size=120),
        NOISE=rng.normal(size=120),
        SINGLE=[4],
    )
    fact = fact.unionByName(make_df(spark, quarterly, "fact_observations"))
    dim = make_df(
        spark,
        [
            ("SINGLE", None, "Annual", None, None),
            ("QUARTERLY", None, "Daily", None, None),
        ],
        "dim_series",
    )
    actual = group_by_series(seasonal.seasonal_forecasts(fact, dim), "horizon")

    assert actual["WAVE"].model.iloc[0].startswith("level+trend+season")
    assert list(actual["WAVE"].period_start) == [
        month(index) for index in range(120, 132)
    ]
    np.testing.assert_allclose(actual["WAVE"].forecast, wave[120:], atol=4)
    assert actual["NOISE"].model.iloc[0] == "level"
    np.testing.assert_allclose(actual["QUARTERLY"].forecast, [50, 50, 50, 59], atol=0.1)
    assert (
        list(actual["SINGLE"].forecast) == [4]
        and actual["SINGLE"].upper_95.isna().all()
    )


def test_daily_and_weekly_forecasts_use_all_rows_at_native_frequency(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(140)]
    rows = [
        fact_row("DAILY", day, 900 if day == days[50] else 10 + day.weekday())
        for day in days
        if day.weekday() < 5
    ]
    rows += [fact_row("WEEKLY", day, 3) for day in days[5::7]]
    fact = make_df(spark, rows, "fact_observations")
    dim = make_df(spark, [], "dim_series")
    daily, weekly = group_by_series(
        seasonal.seasonal_forecasts(fact, dim), "horizon"
    ).values()
    assert (set(daily.n_values), set(daily.n_spikes), len(daily)) == (
        {100},
        {1},
        52 * 5,
    )
    np.testing.assert_allclose(
        daily.forecast, [10 + day.weekday() for day in daily.period_start], atol=0.01
    )
    assert list(weekly.period_start) == [
        days[138] + timedelta(weeks=horizon) for horizon in range(1, 53)
    ]
    assert (
        set(weekly.n_values) == {20}
        and weekly.n_candidates.max() < daily.n_candidates.min()
    )


def test_year_ahead_forecasts_beat_naive_baseline_with_calibrated_intervals(
    spark, large_dir
):
    fact, dim = read_tables(spark, large_dir, "fact_observations", "dim_series")
    cutoff = month(0, 2024)
    predictions = to_sorted_pandas(
        seasonal.seasonal_forecasts(fact.where(col("observation_date") < cutoff), dim),
        "series_id",
    )
    rows = run_reference_sql(large_dir, "passed_rows", "series_id", "observation_date")
    baseline = (
        rows[rows.observation_date < cutoff]
        .groupby("series_id")
        .value.last()
        .rename("last_value")
    )
    test_rows = rows[rows.observation_date >= cutoff].rename(
        columns={"observation_date": "period_start"}
    )
    held_out = (
        predictions.merge(test_rows, on=["series_id", "period_start"])
        .join(baseline, on="series_id")
        .dropna()
    )

    mae = (
        held_out[["forecast", "last_value"]]
        .sub(held_out.value, axis=0)
        .abs()
        .groupby(held_out.series_id)
        .mean()
    )
    assert (mae.forecast / mae.last_value).median() < 1
    assert held_out.value.between(
        held_out.lower_80, held_out.upper_80
    ).mean() == pytest.approx(0.80, abs=0.08)
    assert held_out.value.between(
        held_out.lower_95, held_out.upper_95
    ).mean() == pytest.approx(0.95, abs=0.05)
