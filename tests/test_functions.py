"""Tests comparing column expressions with plain Python. The malformed strings are synthetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, struct

from bellwether.functions import dates, formulas, keys, metrics, parsing
from bellwether.operators.observations import filter_usable, validate_observations
from tests.helpers import utc_timestamp, collect_column, evaluate, make_df, setting

VALID_NUMBER_TEXTS = [
    "4.2",
    "-4",
    "+4.",
    ".5",
    "007",
    "1e3",
    "1.E-2",
    " 4.2 ",
    "\t4\r\n",
    "\x0b1\x0c",
]
VALID_NUMBER_TEXTS += ["1e999", "-inf", "Infinity"]
INVALID_NUMBER_TEXTS = [
    "n/a",
    "1,234",
    "4.2d",
    "4.2f",
    "4.2%",
    "0x1p3",
    "−4",
    "1_000",
    "٤",
    "\xa04",
    "e3",
    "1e",
    "- 4",
    " .",
]


def evaluate_on_strings(spark, column_fn, texts) -> list:
    return evaluate(
        spark, column_fn(col("text")), "text string", [(text,) for text in texts]
    )


def test_parse_number_returns_nearest_double(spark):
    assert evaluate_on_strings(spark, parsing.parse_number, VALID_NUMBER_TEXTS) == [
        float(text) for text in VALID_NUMBER_TEXTS
    ]
    assert all(
        map(
            math.isnan,
            evaluate_on_strings(spark, parsing.parse_number, ["nan", "NaN", "-nan"]),
        )
    )


def test_parse_number_returns_null_for_invalid_text_of_any_length(spark):
    texts = [*INVALID_NUMBER_TEXTS, ".", "", None, "1" * 500_000 + "x", " " * 500_000]
    assert evaluate_on_strings(spark, parsing.parse_number, texts) == [None] * len(
        texts
    )


def test_parse_date_accepts_only_complete_valid_dates(spark):
    invalid_dates = [
        "2025-02-30",
        "2023-02-29",
        "2025-03",
        "2024",
        "2025-Q2",
        "2025-3-01",
        " 2025-03-01",
        "2025-03-01\n",
    ]
    invalid_dates += ["2025-03-01T00", "0000-01-01", "２０２５-03-01", None]
    assert evaluate_on_strings(
        spark, parsing.parse_date, ["2024-02-29", *invalid_dates]
    ) == [date(2024, 2, 29), *[None] * len(invalid_dates)]


def test_parse_instant_requires_utc_offset(spark):
    texts = [
        "2025-07-01T06:00:00.123456+00:00",
        "2025-07-01T01:30+05:30",
        "2025-07-01T06:00:00Z",
    ]
    expected = [
        utc_timestamp("2025-07-01T06:00:00.123456"),
        utc_timestamp("2025-06-30T20:00:00"),
        utc_timestamp("2025-07-01T06:00:00"),
    ]
    assert evaluate_on_strings(
        spark, parsing.parse_instant, [*texts, "2025-07-01T06:00:00"]
    ) == [*expected, None]


def test_validation_reports_first_matching_rejection_reason(spark):
    texts = [
        ("bad", "."),
        ("bad", None),
        ("bad", ""),
        ("bad", " ."),
        ("2025-02-30", "1"),
        ("2025-01-01", " 1 "),
    ]
    df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(texts)],
        "id int, date_text string, value_text string",
    )
    assert collect_column(validate_observations(df), "status", "id") == [
        "missing"
    ] * 3 + ["not_numeric", "bad_date", "ok"]
    assert [tuple(row) for row in filter_usable(df).collect()] == [
        (5, date(2025, 1, 1), 1.0)
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_dates_and_timestamps_use_utc_in_any_session_time_zone(spark, zone):
    timestamps = [
        utc_timestamp("2025-03-09T10:30:00"),
        utc_timestamp("2025-07-04T23:59:59.999999"),
        utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    rows = [(ts,) for ts in timestamps]
    with setting(spark, "spark.sql.session.timeZone", zone):
        assert evaluate(spark, dates.utc_day("ts"), "ts timestamp", rows) == [
            ts.date() for ts in timestamps
        ]
        formatted = evaluate(
            spark, dates.format_utc_timestamp("ts"), "ts timestamp", rows
        )
    assert formatted == [ts.isoformat(timespec="microseconds") for ts in timestamps]


def test_extracts_folder_date_and_series_id_from_object_key(spark):
    object_keys = [
        "raw/2025/07/01/A_B_2025-07-01.json",
        "raw/2025/07/01/sub_folder/plain",
        "raw/2025/02/30/X_1",
        "raw/X",
    ]
    assert evaluate_on_strings(spark, keys.folder_date, object_keys) == [
        date(2025, 7, 1),
        date(2025, 7, 1),
        None,
        None,
    ]
    assert evaluate_on_strings(spark, keys.name_series_id, object_keys) == [
        "A",
        "plain",
        "X",
        "X",
    ]


def test_two_decimals_matches_two_step_decimal_rounding(spark):
    rng = random.Random(1)
    midpoints = [
        sign * (cents + 0.5) / 100
        for cents in range(0, 2_000_000, 997)
        for sign in (1, -1)
    ]
    near_midpoints = [
        midpoint + delta
        for midpoint in midpoints[::5]
        for delta in (-6e-10, -5e-10, -4e-10, 4e-10, 5e-10, 6e-10)
    ]
    numbers = [
        0.0,
        -0.0,
        *midpoints,
        *near_midpoints,
        *(rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9) for _ in range(5000)),
    ]
    expected = [
        Decimal(repr(number))
        .quantize(Decimal("1e-9"), ROUND_HALF_UP)
        .quantize(Decimal("0.01"), ROUND_HALF_UP)
        for number in numbers
    ]
    assert (
        evaluate(
            spark,
            metrics.two_decimals("x"),
            "x double",
            [(number,) for number in numbers],
        )
        == expected
    )


def test_pct_change_is_null_on_invalid_base_or_overflow(spark):
    rows = [
        (1.0, None),
        (1.0, 0.0),
        (1e20, 1.0),
        (math.nan, 1.0),
        (math.inf, 1.0),
        (-1.0, -2.0),
    ]
    assert evaluate(
        spark, metrics.pct_change("a", "b"), "a double, b double", rows
    ) == [None] * 5 + [Decimal(-50)]


def test_quality_score_rounds_half_to_even(spark):
    counts = [
        (passed, total)
        for total in (*range(1, 130), 160, 320, 800)
        for passed in range(total + 1)
    ]
    scores = evaluate(
        spark,
        metrics.quality_score("passed", "total"),
        "passed int, total int",
        [(0, 0), *counts],
    )
    assert scores == [
        0.0,
        *(round(passed / total * 100, 2) for passed, total in counts),
    ]


def test_null_inputs_get_neutral_labels(spark):
    labels = struct(
        metrics.trend_direction("x"),
        metrics.value_status("x", "x"),
        metrics.regime("x"),
        metrics.signal("x"),
    )
    (actual,) = evaluate(spark, labels, "x double", [(None,)])
    assert list(actual.values()) == ["FLAT", "NORMAL", "NORMAL", False]


def test_regime_thresholds_are_inclusive(spark):
    gaps = [(gap,) for gap in (0.5, 0.4999999, 0.3, 0.1, 0.0999999)]
    expected = ["RECESSION SIGNAL", "ELEVATED RISK", "ELEVATED RISK", "WATCH", "NORMAL"]
    assert evaluate(spark, metrics.regime("gap"), "gap double", gaps) == expected


def test_quote_literal_round_trips_through_sql(spark):
    text = "it's a \\ 'test'"
    assert spark.sql(f"SELECT {formulas.quote_literal(text)}").first()[0] == text
