"""Tests for models trained across series: accuracy on held-out rows and absence of data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, lit, when, year

from bellwether.learning import classifiers, factors, forecasts, nowcast
from bellwether.learning.convergence import ConvergenceWarning
from bellwether.learning.linear import fit_probability
from bellwether.operators.series import passed_rows
from bellwether.session import checkpoint
from bellwether.sources.tables import read_table, read_tables
from tests.helpers import (
    roc_auc,
    assert_same_rows,
    utc_timestamp,
    make_fact_df,
    fact_row,
    make_df,
    month,
    to_sorted_pandas,
    run_reference_sql,
)

KEY_COLUMNS = ("series_id", "observation_date")


def double_values_from(fact_df, start_date: date):
    return fact_df.withColumn(
        "value",
        when(col("observation_date") >= start_date, 2).otherwise(1) * col("value"),
    )


def test_pooled_model_beats_naive_forecast(spark, large_dir):
    result = to_sorted_pandas(
        forecasts.pooled_backtest(read_table(spark, large_dir, "fact_observations")),
        *KEY_COLUMNS,
    )
    scaled_errors = (
        result[["predicted", "naive"]]
        .sub(result.actual, axis=0)
        .abs()
        .div(result.scale, axis=0)
    )
    mase = scaled_errors.groupby(result.series_id).mean().mean()
    assert mase.predicted <= 0.98 * mase.naive


def test_backtest_returns_held_out_rows_for_series_with_enough_history(spark, odd_dir):
    rows = run_reference_sql(odd_dir, "passed_rows", *KEY_COLUMNS)
    rows["naive"] = rows.groupby("series_id").value.shift()
    training = rows[rows.observation_date < forecasts.TEST_FROM]
    naive_errors = (training.value - training.naive).abs().groupby(training.series_id)
    scales = naive_errors.mean()[
        (naive_errors.size() >= 24) & (naive_errors.mean() > 0)
    ].rename("scale")
    expected = rows.drop(training.index).join(scales, on="series_id", how="inner")

    result = to_sorted_pandas(
        forecasts.pooled_backtest(read_table(spark, odd_dir, "fact_observations")),
        *KEY_COLUMNS,
    )
    assert (
        result[list(KEY_COLUMNS)].values.tolist()
        == expected[list(KEY_COLUMNS)].values.tolist()
    )
    np.testing.assert_allclose(
        result[["actual", "naive", "scale"]], expected[["value", "naive", "scale"]]
    )


def test_forecast_ignores_target_and_future_values(spark, tiny_dir):
    fact_df = read_table(spark, tiny_dir, "fact_observations")
    cutoff_date = date(2024, 7, 1)
    baseline_df, perturbed_df = (
        forecasts.pooled_backtest(input_df)
        .where(col("observation_date") <= cutoff_date)
        .drop("actual")
        for input_df in (fact_df, double_values_from(fact_df, cutoff_date))
    )
    assert_same_rows(perturbed_df, baseline_df)


def test_downturns_are_detected_in_held_out_years(spark, large_dir):
    fact_df, labels_df = read_tables(
        spark, large_dir, "fact_observations", "downturn_labels"
    )
    result = to_sorted_pandas(
        classifiers.downturn_probabilities(fact_df, labels_df), *KEY_COLUMNS
    )
    assert (
        not result.duplicated(list(KEY_COLUMNS)).any()
        and result.probability.between(0, 1).all()
    )
    assert roc_auc(result.probability, result.in_downturn) >= 0.88


def test_downturn_score_ignores_future_values_and_held_out_labels(spark, small_dir):
    fact_df, labels_df = read_tables(
        spark, small_dir, "fact_observations", "downturn_labels"
    )
    cutoff_date = date(2023, 1, 1)
    training_labels_df = labels_df.where(col("start_date") < classifiers.SCORE_FROM)
    baseline_df, perturbed_df = (
        classifiers.downturn_probabilities(*inputs)
        .where(col("observation_date") < cutoff_date)
        .drop("in_downturn")
        for inputs in (
            (fact_df, labels_df),
            (double_values_from(fact_df, cutoff_date), training_labels_df),
        )
    )
    assert_same_rows(perturbed_df, baseline_df)


def test_faulty_values_are_detected_in_held_out_years(spark, large_dir):
    result = to_sorted_pandas(
        classifiers.fault_probabilities(
            read_table(spark, large_dir, "fact_observations")
        ),
        *KEY_COLUMNS,
    )
    assert result.probability.between(0, 1).all()
    assert roc_auc(result.probability, result.is_failed) >= 0.9


def test_fault_score_ignores_held_out_flags(spark, odd_dir):
    fact_df = read_table(spark, odd_dir, "fact_observations")
    flag = col("quality_flag")
    is_training = col("observation_date") < classifiers.SCORE_FROM
    flipped_flag = (
        when(is_training, flag)
        .when(flag == "PASSED", "FAILED")
        .when(flag == "FAILED", "PASSED")
        .otherwise(flag)
    )
    baseline_df, perturbed_df = (
        classifiers.fault_probabilities(input_df).drop("is_failed")
        for input_df in (fact_df, fact_df.withColumn("quality_flag", flipped_flag))
    )
    assert_same_rows(perturbed_df, baseline_df)


def test_rows_are_scored_even_if_no_value_has_ever_failed(spark):
    result = to_sorted_pandas(
        classifiers.fault_probabilities(make_fact_df(spark, A=range(10)), month(8)),
        *KEY_COLUMNS,
    )
    assert list(result.probability) == pytest.approx([0.1, 0.1])


@pytest.mark.filterwarnings("error::bellwether.learning.convergence.ConvergenceWarning")
def test_logistic_fit_converges_on_separable_classes_with_small_margin(spark):
    df = make_df(
        spark, [(step / 1000, step > 20) for step in range(40)], "x double, y boolean"
    )
    scored = to_sorted_pandas(
        df.withColumn("probability", fit_probability(df, ["x"], col("y"))), "x"
    )
    assert ((scored.probability > 0.5) == scored.y).all()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_common_factor_matches_first_singular_vector(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    changes = run_reference_sql(data_dir, "month_changes", "series_id")
    panel = changes.pivot(index="month_start", columns="series_id", values="change")
    panel = panel.loc[:, (panel.count() >= 24) & (panel.nunique() > 1)].dropna(
        how="all"
    )
    singular_vector = np.linalg.svd(((panel - panel.mean()) / panel.std()).fillna(0))[
        0
    ][:, 0]

    result = to_sorted_pandas(
        factors.common_factor(read_table(spark, data_dir, "fact_observations")),
        "month_start",
    )
    assert (
        dict(zip(result.month_start, result.n_series)) == panel.count(axis=1).to_dict()
    )
    np.testing.assert_allclose(
        result.factor,
        singular_vector * np.sign(singular_vector[np.abs(singular_vector).argmax()]),
        atol=1e-8,
    )


def test_multi_pass_factors_match_svd_and_warn_if_not_converged(spark, monkeypatch):
    rng = np.random.default_rng(6)
    matrix = (rng.normal(size=(80, 2)) * [3, 2]) @ rng.normal(
        size=(2, 50)
    ) + rng.normal(size=(80, 50))
    cells = [
        (f"S{row}", period, score) for (row, period), score in np.ndenumerate(matrix)
    ]
    result = factors.leading_factors(
        make_df(spark, cells, "series_id string, period int, score double"),
        2,
        cells=400,
    )
    _, singular_values, singular_vectors = np.linalg.svd(matrix)
    np.testing.assert_allclose(result.strengths, singular_values[:2] ** 2, rtol=1e-6)
    np.testing.assert_allclose(
        np.abs(singular_vectors[:2] @ result.directions), np.eye(2), atol=1e-4
    )
    monkeypatch.setattr(factors, "_MAX_PASSES", 1)
    with pytest.warns(ConvergenceWarning):
        factors.leading_factors(
            make_df(spark, cells, "series_id string, period int, score double"),
            2,
            cells=400,
        )


def test_nowcast_updates_as_indicators_arrive_and_stops_at_release(spark):
    # All series derive from one growth path. Its last quarter, a contraction, is only available in the raw feed.
    rng = np.random.default_rng(8)
    last_load_ts = utc_timestamp("2025-04-10T06:00:00")
    gdp = 100 * np.exp(np.cumsum([*rng.normal(0.005, 0.01, 57), -0.015]))
    fact_rows = [
        fact_row("GDP", month(3 * quarter, 2011), gdp[quarter], captured=last_load_ts)
        for quarter in range(57)
    ]
    arrival_ts = utc_timestamp("2025-05-20T06:00:00")
    release_ts = utc_timestamp("2025-06-25T06:00:00")
    late_arrival_ts = utc_timestamp("2025-06-01T06:00:00")
    feed_rows = [("GDP", release_ts, 0, "2025-04-01", str(gdp[-1]), release_ts)]
    feed_rows += [("GDP", arrival_ts, 0, "2025-04-01", ".", arrival_ts)]
    dim_rows = [("GDP", None, "Quarterly", None, None)] * 2
    for name in "ABCDEFGH":
        levels = gdp ** rng.uniform(0.5, 2) * np.exp(rng.normal(0, 0.001, 58))
        fact_rows += [
            fact_row(
                name, month(index, 2011), levels[index // 3], captured=last_load_ts
            )
            for index in range(171)
        ]
        feed_rows += [
            (name, arrival_ts, 0, "2025-04-01", str(levels[-1]), arrival_ts)
        ] * 2
        feed_rows += [
            (
                name,
                utc_timestamp("2025-05-01T06:00:00"),
                0,
                "2025-04-01",
                "999",
                late_arrival_ts,
            )
        ]
        dim_rows += [(name, None, "Monthly", None, None)]
    tables = {
        "fact_observations": fact_rows,
        "raw_observations": feed_rows,
        "dim_series": dim_rows,
    }
    result = to_sorted_pandas(
        nowcast.nowcasts(
            *[make_df(spark, rows, name) for name, rows in tables.items()]
        ),
        "as_of_date",
    )

    assert result.status.iloc[-1] == "published"
    result = result.dropna(subset="nowcast")
    assert set(zip(result.series_id, result.quarter_start)) == {
        ("GDP", date(2025, 4, 1))
    }
    assert list(result.as_of_date) == list(
        pd.date_range(last_load_ts, release_ts, inclusive="left").date
    )
    before, after = (
        result[(result.as_of_date >= arrival_ts.date()) == has_arrived]
        for has_arrived in (False, True)
    )
    assert (set(before.indicators_reporting), set(after.indicators_reporting)) == (
        {0},
        {8},
    )
    assert before.nowcast.nunique() == after.nowcast.nunique() == 1
    assert abs(after.nowcast.iloc[0] - gdp[-1]) < 0.4 * abs(
        before.nowcast.iloc[0] - gdp[-1]
    )


def final_standardized_errors(nowcasts_df, actuals: pd.DataFrame) -> pd.DataFrame:
    """Return the absolute errors of each quarter's final nowcast and last-value baseline, in standard errors."""
    final_nowcasts = (
        to_sorted_pandas(nowcasts_df.dropna(), "as_of_date")
        .groupby(["series_id", "quarter_start"])
        .last()
        .reset_index()
    )
    scored = final_nowcasts.merge(
        actuals, left_on=["series_id", "quarter_start"], right_on=list(KEY_COLUMNS)
    )
    assert len(scored) > 100
    return (
        scored[["nowcast", "last_value"]]
        .sub(scored.value, axis=0)
        .abs()
        .div(scored.standard_error, axis=0)
    )


@pytest.fixture(scope="module")
def nowcasts_on_the_feed(spark, large_dir):
    tables = read_tables(
        spark, large_dir, "fact_observations", "raw_observations", "dim_series"
    )
    return checkpoint(nowcast.nowcasts(*tables))


@pytest.fixture(scope="module")
def misses_on_the_feed(nowcasts_on_the_feed, large_dir) -> pd.DataFrame:
    return final_standardized_errors(
        nowcasts_on_the_feed,
        run_reference_sql(large_dir, "current_readings", *KEY_COLUMNS),
    )


def test_nowcasts_cover_exactly_the_quarterly_series_with_an_estimate_or_skip_reason(
    nowcasts_on_the_feed, large_dir
):
    result = to_sorted_pandas(nowcasts_on_the_feed, "series_id")
    audit = run_reference_sql(large_dir, "frequency_audit", "series_id")
    regular_series = audit.dropna(subset="inferred_frequency")
    assert (
        regular_series.series_id.isin(result.series_id)
        == (regular_series.inferred_frequency == "Quarterly")
    ).all()
    assert (result.nowcast.notna() == result.status.isin(["estimated", "pooled"])).all()
    assert set(result.status) >= {"estimated", "discontinued"}


def test_nowcast_fits_full_history_and_uses_pooled_estimate_for_new_series(spark):
    def run_nowcasts(early_growth: float) -> pd.DataFrame:
        growth = np.where(
            np.arange(141) < 40, early_growth, 0.01
        ) + np.random.default_rng(3).normal(0, 0.01, 141)
        rows = [
            fact_row("OLD", month(3 * index, 1990), level)
            for index, level in enumerate(np.exp(growth.cumsum()))
        ]
        rows += [
            fact_row("NEW", month(0, 2025), 100),
            fact_row("NEW", month(9, 2024), None),
        ]
        tables = {"fact_observations": rows, "raw_observations": [], "dim_series": []}
        nowcasts_df = nowcast.nowcasts(
            *[make_df(spark, rows, name) for name, rows in tables.items()]
        )
        return to_sorted_pandas(
            nowcasts_df.withColumn("growth", col("nowcast") / col("last_value")),
            "series_id",
        )

    low_growth = run_nowcasts(-0.02)
    high_growth = run_nowcasts(0.04)
    assert (
        list(low_growth.status) == ["pooled", "estimated"]
        and (high_growth.growth > low_growth.growth + 0.005).all()
    )


def test_nowcasts_beat_last_published_value_with_calibrated_standard_errors(
    misses_on_the_feed,
):
    assert misses_on_the_feed.nowcast.median() < misses_on_the_feed.last_value.median()
    assert (misses_on_the_feed.nowcast < 2).mean() > 0.85


@pytest.mark.xfail(
    strict=True,
    reason="growth stalls in the feed's quarters, which suits the last value",
)
def test_nowcasts_beat_last_published_value_by_ten_percent(misses_on_the_feed):
    assert (
        misses_on_the_feed.nowcast.median()
        < 0.9 * misses_on_the_feed.last_value.median()
    )


def test_nowcasts_beat_last_published_value_by_thirty_percent_in_typical_year(
    spark, large_dir
):
    fact_df, dim_df = read_tables(spark, large_dir, "fact_observations", "dim_series")
    observation_date = col("observation_date")
    start_date = date(2019, 1, 1)
    # Replay the year: indicators arrive on their observation dates, and quarterly values with a two-month lag.
    is_quarterly = col("series_id").isin(
        dim_df.where("frequency = 'Quarterly'").select("series_id")
    )
    arrival_ts = (
        when(is_quarterly, date_add(observation_date, 65))
        .otherwise(observation_date)
        .cast("timestamp")
    )
    feed_df = passed_rows(fact_df).where(year(observation_date) == start_date.year)
    feed_df = feed_df.withColumns(
        {"captured_ts": arrival_ts, "landed_ts": arrival_ts, "obs_index": lit(0)}
    )
    feed_df = feed_df.withColumns(
        {
            "date_text": observation_date.cast("string"),
            "value_text": col("value").cast("string"),
        }
    )
    history_df = fact_df.where(observation_date < start_date).withColumn(
        "captured_date", lit(start_date)
    )

    nowcasts_df = nowcast.nowcasts(
        history_df, feed_df.drop("observation_date", "value"), dim_df
    )
    errors = final_standardized_errors(
        nowcasts_df, run_reference_sql(large_dir, "passed_rows", *KEY_COLUMNS)
    )
    assert errors.nowcast.median() < 0.7 * errors.last_value.median()
