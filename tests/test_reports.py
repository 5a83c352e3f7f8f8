"""Tests for report edge cases on small, hand-checkable inputs."""

from datetime import date, timedelta

import numpy as np

from bellwether.analytics import (
    cycles,
    inventory,
    load_quality,
    regimes,
    resampling,
    revisions,
    timing,
)
from bellwether.jobs.flags import find_decimal_errors
from bellwether.operators.series import passed_rows
from bellwether.sources.tables import read_table
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    utc_timestamp,
    collect_column,
    make_fact_df,
    fact_row,
    make_df,
    month,
    to_sorted_pandas,
    to_sorted_rows,
    run_reference_sql,
)


def create_feed_df(spark, *captures: dict[str, str]):
    """Create a raw feed with one capture of series A per day, each given as a date-to-value mapping."""
    rows = [
        (
            "A",
            DEFAULT_TIMESTAMP + timedelta(day_offset),
            obs_index,
            *observation,
            DEFAULT_TIMESTAMP,
        )
        for day_offset, capture in enumerate(captures)
        for obs_index, observation in enumerate(capture.items())
    ]
    return make_df(spark, rows, "raw_observations")


def test_calendar_base_date_allows_one_week_lookback_and_handles_leap_days(spark):
    days = [
        date(2023, 2, 28),
        date(2023, 3, 1),
        date(2024, 2, 29),
        date(2024, 3, 8),
        date(2024, 3, 9),
    ]
    days += [date(2025, 2, 28), date(2025, 3, 7)]
    changes_df = resampling.calendar_changes(
        make_df(spark, [fact_row("A", day, 1) for day in days], "fact_observations")
    )
    assert collect_column(changes_df, "base_date") == [
        None,
        None,
        days[0],
        days[1],
        None,
        None,
        days[2],
    ]


def test_missing_months_are_forward_filled_and_interpolated(spark):
    panel_df = resampling.monthly_panel(
        make_fact_df(spark, A=[None, 1, None, None, 7, None])
    )
    assert to_sorted_rows(panel_df.drop("series_id")) == [
        (month(1), 1.0, 1.0, 1.0, 0),
        (month(2), None, 1.0, 3.0, 1),
        (month(3), None, 1.0, 5.0, 2),
        (month(4), 7.0, 7.0, 7.0, 0),
    ]


def test_monthly_gaps_count_rows_dropped_by_staging(spark):
    rows = [
        fact_row("A", month(0), 1),
        fact_row("A", month(2), 1, "FAILED"),
        fact_row("A", month(4), 1),
    ]
    dim_df = make_df(spark, [("A", None, " MONTHLY ", None, None)] * 2, "dim_series")
    gaps_df = inventory.monthly_gaps(
        make_df(spark, [*rows, fact_row("A", month(9), None)], "fact_observations"),
        dim_df,
    )
    assert to_sorted_rows(gaps_df) == [("A", month(1), month(3), 3, 1)]


def test_national_regime_is_forward_filled_without_limit(spark):
    rows = [fact_row("UNRATE", month(1), 4), fact_row("UNRATE", month(2), 6)]
    rows += [
        fact_row("A", day, 1)
        for day in (month(0), month(2) - timedelta(1), month(2), month(900))
    ]
    fact_df = make_df(spark, rows, "fact_observations")
    joined_df = regimes.with_national_regime(
        passed_rows(fact_df).where("series_id = 'A'"), fact_df
    )
    assert collect_column(joined_df, "economic_regime") == [
        None,
        "NORMAL",
        "RECESSION SIGNAL",
        "RECESSION SIGNAL",
    ]


def test_warning_streak_spans_days_without_runs_and_ends_on_passing_rerun(spark):
    statuses = [
        (1, "WARNING"),
        (2, "WARNING"),
        (9, "WARNING"),
        (10, "WARNING"),
        (10, "PASSED"),
        (11, "WARNING"),
    ]
    log_rows = [
        (date(2025, 5, day), DEFAULT_TIMESTAMP, "A", 1, 0, 1, float(day), status)
        for day, status in statuses
    ]
    streaks_df = load_quality.warning_streaks(
        make_df(spark, log_rows, "quality_run_log")
    )
    assert to_sorted_rows(streaks_df) == [
        ("A", date(2025, 5, 1), date(2025, 5, 9), 3, 1.0, False)
    ]


def test_reverted_value_is_new_version_and_single_capture_value_is_transient(spark):
    feed_df = create_feed_df(
        spark,
        *[{"2025-05-01": text} for text in ("1", ".", "1.0", "10", "1", "2", "2", "1")]
    )
    history_df = revisions.version_history(feed_df)
    assert collect_column(history_df, "value", "version") == [1, 10, 1, 2, 1]
    assert collect_column(history_df, "n_captures", "version") == [2, 1, 1, 2, 1]
    expected_row = (
        "A",
        date(2025, 5, 1),
        DEFAULT_TIMESTAMP + timedelta(3),
        10.0,
        1.0,
        DEFAULT_TIMESTAMP + timedelta(4),
    )
    assert to_sorted_rows(revisions.transient_values(history_df)) == [expected_row]


def test_capture_without_valid_values_counts_all_dates_as_dropped(spark):
    first = {"2025-03-01": "1", "2025-04-01": "2"}
    second = {"2025-03-01": "1.0", "2025-04-01": "3", "2025-05-01": "4"}
    changes_df = revisions.capture_changes(
        create_feed_df(spark, first, second, {"2025-05-01": "."}, first)
    )
    counts = [row[3:] for row in to_sorted_rows(changes_df)]
    assert counts == [(2, 0, 0, 0), (1, 1, 1, 0), (0, 0, 0, 3), (2, 0, 0, 0)]


def test_late_arriving_capture_does_not_overwrite_newer_value(spark):
    rows = [
        (
            "A",
            utc_timestamp("2025-07-02T00:00"),
            0,
            "2025-05-01",
            "2",
            utc_timestamp("2025-07-02T00:01"),
        )
    ]
    rows += [
        (
            "A",
            utc_timestamp("2025-07-01T00:00"),
            0,
            "2025-05-01",
            "1",
            utc_timestamp("2025-07-20T00:00"),
        )
    ]
    cutoffs = [utc_timestamp("2025-07-02T00:01"), utc_timestamp("2025-08-01T00:00")]
    as_of_df = revisions.values_as_of(make_df(spark, rows, "raw_observations"), cutoffs)
    assert to_sorted_rows(as_of_df.select("as_of_ts", "value")) == [(cutoffs[1], 2.0)]


def test_release_lags_exclude_first_capture_and_backfilled_dates(spark):
    feed_df = create_feed_df(
        spark,
        {"2025-04-01": "1"},
        {"2025-06-01": "3"},
        {"2025-06-01": "3", "2025-05-01": "2"},
    )
    assert to_sorted_rows(revisions.release_lags(feed_df)) == [
        ("A", 1, 29, 29.0, 29, DEFAULT_TIMESTAMP + timedelta(1))
    ]


def test_turning_points_alternate_and_keep_the_higher_of_two_peaks(spark):
    fact_df = make_fact_df(spark, A=[0, 1, 5, 3, 4, 6, 2, 1, 1, 2, 3], FLAT=[1] * 9)
    turning_points_df = cycles.turning_points(
        fact_df, reach=2, min_phase=2, min_cycle=4
    )
    assert to_sorted_rows(turning_points_df) == [
        ("A", month(5), "peak", 6.0, None, None),
        ("A", month(7), "trough", 1.0, 2, -5.0),
    ]


def test_turning_points_are_detected_in_annual_and_quarterly_series(spark):
    annual_rows = [
        fact_row("A", month(12 * index), value)
        for index, value in enumerate([1, 3, 2, 4])
    ]
    quarterly_rows = [
        fact_row("Q", month(3 * index), value)
        for index, value in enumerate([1, 5, 2, 3, 4, 6, 5, 4])
    ]
    turning_points_df = cycles.turning_points(
        make_df(spark, annual_rows + quarterly_rows, "fact_observations")
    )
    expected = [
        ("A", month(12), "peak"),
        ("A", month(24), "trough"),
        ("Q", month(15), "peak"),
    ]
    assert [row[:3] for row in to_sorted_rows(turning_points_df)] == expected


def test_detected_cycles_have_full_windows_minimum_durations_and_correct_signs(
    spark, small_dir
):
    fact_df = read_table(spark, small_dir, "fact_observations")
    turning_points = to_sorted_pandas(
        cycles.turning_points(fact_df), "series_id", "month_start"
    )
    by_series = turning_points.groupby("series_id")
    phases = turning_points.dropna()
    assert len(phases) > 300 and (turning_points.turn != by_series.turn.shift()).all()
    assert (
        phases.phase_months.min() >= 5
        and (turning_points.phase_months + by_series.phase_months.shift()).min() >= 15
    )
    assert (
        np.sign(phases.phase_change) == np.where(phases.turn == "peak", 1, -1)
    ).all()
    date_ranges = (
        run_reference_sql(small_dir, "month_values", "series_id")
        .groupby("series_id")
        .month_start.agg(["min", "max"])
    )
    for point in turning_points.join(date_ranges, on="series_id").itertuples():
        assert min(
            point.month_start - point.min, point.max - point.month_start
        ) >= timedelta(150)


def test_detects_adjacent_and_trailing_decimal_errors_but_not_valid_values_or_level_shifts(
    spark,
):
    fact_df = make_fact_df(
        spark,
        AROUND=[4, 4, 40, 4, 40, 4, 4],
        JUMP=[4, 4, 4, 4, 40, 40, 40, 40],
        LAST=[4, 4.1, 4, 41],
        PAIR=[4, 4, 41, 40, 4, 4],
        SMALL=[-4, -0.04, -4],
        SPIKE=[4, 4, 20, 4, 0, 4],
    )
    assert to_sorted_rows(
        find_decimal_errors(fact_df).select("series_id", "observation_date", "shift")
    ) == [
        ("AROUND", month(2), 1),
        ("AROUND", month(4), 1),
        ("LAST", month(3), 1),
        ("PAIR", month(2), 1),
        ("PAIR", month(3), 1),
        ("SMALL", month(1), -2),
    ]


def test_only_leading_series_granger_causes_national_rate(spark):
    rng = np.random.default_rng(1)
    random_walk = rng.normal(size=121).cumsum()
    noise = rng.normal(0, 0.3, (2, 120))
    fact_df = make_fact_df(
        spark,
        UNRATE=random_walk[:-1],
        COPY=2 * random_walk[:-1],
        LEADS=random_walk[1:] + noise[0],
        WITH=random_walk[:-1] + noise[1],
    )
    f_statistics = dict(
        to_sorted_rows(timing.granger_tests(fact_df).select("series_id", "f_statistic"))
    )
    assert (
        f_statistics["LEADS"] > 100
        and f_statistics["WITH"] < 4
        and f_statistics["COPY"] is None
    )
    leads_df = (
        timing.lead_lag_correlation(fact_df)
        .where("correlation > 0.8")
        .select("series_id", "lead_months")
    )
    assert dict(to_sorted_rows(leads_df)) == {
        "UNRATE": 0,
        "COPY": 0,
        "LEADS": 1,
        "WITH": 0,
    }
