"""Test query edge cases against hand-calculated results on small synthetic tables."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from math import sqrt

import pytest

from bellwether.queries import QUERIES
from bellwether.rules import UNEMPLOYMENT_UNITS
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    fact_row,
    month,
    monthly_fact,
    to_sorted_rows,
    write_input_tables,
)
from tests.odd_data import make_payload

TODAY = DEFAULT_TIMESTAMP.date()
FIRST = "raw/2025/07/01/"
SECOND = "raw/2025/07/02/"
SIGNAL, NORMAL = "RECESSION SIGNAL", "NORMAL"


def timestamp_after(days: int):
    return DEFAULT_TIMESTAMP + timedelta(days)


def make_fact_rows(**series) -> list[tuple]:
    return [
        row
        for series_id, values in series.items()
        for row in monthly_fact(series_id, values)
    ]


def make_metadata_row(series_id, frequency=None, units=None, source=None) -> tuple:
    return (series_id, None, frequency, units, source)


def make_feed_rows(*snapshots: list[tuple]) -> list[tuple]:
    """Build raw feed rows for series A from daily snapshots, each a list of (month index, raw value) pairs."""
    entries = [
        (day, position, *entry)
        for day, snapshot in enumerate(snapshots)
        for position, entry in enumerate(snapshot)
    ]
    return [
        (
            "A",
            timestamp_after(day),
            position,
            month(index).isoformat(),
            raw_value,
            DEFAULT_TIMESTAMP,
        )
        for day, position, index, raw_value in entries
    ]


def make_quality_log_row(
    day_offset: int, total: int, passed: int, hours: int = 0
) -> tuple:
    status = "PASSED" if passed == total else "WARNING"
    return (
        TODAY + timedelta(day_offset),
        DEFAULT_TIMESTAMP + timedelta(day_offset, hours=hours),
        "A",
        total,
        passed,
        0,
        0.0,
        status,
    )


REPORTED_RECORD_COUNTS = [
    ("A_B_1.json", 1),
    ("A_B_1.json", 3),
    ("cut.json", 1),
    ("gone.json", 2),
]
INGEST_RESULTS = [
    {"s3_key": FIRST + name, "records": records}
    for name, records in REPORTED_RECORD_COUNTS
]
LANDING_PAYLOADS = {
    f"{FIRST}A_B_1.json": make_payload(
        "A_B",
        "2025-06-29T06:00:00",
        [("2020-01-01", "1"), ("2020-02-01", "2"), ("", "3")],
    ),
    f"{FIRST}cut.json": "{",
    f"{FIRST}pipeline_summary.json": json.dumps({"series_results": INGEST_RESULTS}),
    f"{SECOND}pipeline_summary.json": "{",
    "stray/C_1.json": make_payload(
        "C", "2025-06-29T06:00:00", [("2020-01-01", "1")], record_count=None
    ),
}
LANDING_TABLES = {
    "landing_files": [
        (key, DEFAULT_TIMESTAMP, body) for key, body in LANDING_PAYLOADS.items()
    ]
}

# The recession indicator gaps are 0, 0, 1, 1, 1 and 0 for RATE, and 0 and 0.25 for MILD.
RATE_TABLES = {
    "fact_observations": make_fact_rows(
        RATE=[4, 4, 7, 4, 4, 4], MILD=[4, 4.5], INDEX=[1]
    ),
    "dim_series": [
        make_metadata_row(name, units=UNEMPLOYMENT_UNITS)
        for name in ("RATE", "RATE", "MILD")
    ],
    "downturn_labels": [
        ("RATE", month(1), month(1)),
        ("RATE", month(1), month(2)),
        ("RATE", month(5), None),
        ("X", month(0), None),
    ],
}
# Sample standard deviation of twelve +1 changes and twelve -1 changes.
ALTERNATING_SERIES_STDDEV = sqrt(24 / 23)

EXAMPLES = {
    "fetch_retry_list": (
        {
            "series_catalog": [(name, name) for name in ("FAILS", "HEALED", "UNASKED")],
            "fetch_responses": [
                (9, timestamp_after(0), "FAILS", 500, None, "{}"),
                (1, timestamp_after(1), "FAILS", 399, None, "{}"),
                (2, timestamp_after(1), "FAILS", 200, None, '{"observations": null}'),
                (3, timestamp_after(0), "HEALED", None, "timed out", None),
                (4, timestamp_after(1), "HEALED", 200, None, "{}"),
                (5, timestamp_after(1), "DROPPED", 404, None, ""),
            ],
        },
        [
            ("FAILS", 3, 2, 1, timestamp_after(1), 200, None),
            ("UNASKED", 0, 0, 0, None, None, None),
        ],
    ),
    "latest_n_per_series": (
        {
            "fact_observations": [
                *make_fact_rows(A=range(101)),
                fact_row("B", month(0), None, None),
                fact_row("B", month(-1), 1),
            ]
        },
        [
            *(("A", month(index), index, 101 - index) for index in range(1, 101)),
            ("B", month(0), None, 1),
        ],
    ),
    "daily_load_totals": (
        LANDING_TABLES | {"fact_observations": make_fact_rows(A_B=[None], A=[1, 2])},
        [(date(2025, 7, 1), 1, 1, 2, 1, 4), (date(2025, 7, 2), 0, 0, 0, 0, 4)],
    ),
    "observations_union_all": (
        {
            "fact_observations": [
                fact_row("A", month(0), 1, "FAILED"),
                fact_row("A", month(1), None),
            ],
            "raw_observations": make_feed_rows([(0, " 1e0 "), (1, ".")]) * 2,
        },
        [
            (origin, "A", month(0), 1, DEFAULT_TIMESTAMP)
            for origin in ("feed", "feed", "stored")
        ],
    ),
    "data_test_accepted_values": (
        {
            "fact_observations": [
                fact_row("A", month(n), 1, flag)
                for n, flag in enumerate(["passed ", "passed ", None, "REVIEW"])
            ],
            "dim_series": [
                make_metadata_row("A", "Montly"),
                make_metadata_row("B", "Daily"),
            ],
        },
        [
            ("dim_series", "frequency", "Montly", 1, None),
            ("fact_observations", "quality_flag", "passed ", 2, "PASSED"),
        ],
    ),
    "landing_file_audit": (
        LANDING_TABLES,
        [
            (
                f"{FIRST}A_B_1.json",
                "payload",
                date(2025, 7, 1),
                "A_B",
                "A",
                False,
                3,
                True,
                2,
            ),
            (f"{FIRST}cut.json", "broken", date(2025, 7, 1), *[None] * 6),
            (f"{FIRST}pipeline_summary.json", "summary", date(2025, 7, 1), *[None] * 6),
            (
                f"{SECOND}pipeline_summary.json",
                "summary",
                date(2025, 7, 2),
                *[None] * 6,
            ),
            ("stray/C_1.json", "payload", None, "C", "C", True, 1, False, None),
        ],
    ),
    "run_summary_reconciliation": (
        LANDING_TABLES,
        [
            (f"{FIRST}A_B_1.json", 3, 3, "ok"),
            (f"{FIRST}cut.json", 1, None, "broken"),
            (f"{FIRST}gone.json", 2, None, "lost"),
            ("stray/C_1.json", None, 1, "unlisted"),
        ],
    ),
    "quality_daily_scorecard": (
        {
            "quality_run_log": [
                make_quality_log_row(0, 9, 9),
                make_quality_log_row(0, 4, 0, hours=1),
                make_quality_log_row(0, 4, 1, hours=1),
                make_quality_log_row(7, 5, 5),
            ]
        },
        [
            (TODAY, 1, 1, 4, 1, 25, 25),
            *((TODAY + timedelta(day), 0, 0, 0, 0, None, 25) for day in range(1, 7)),
            (TODAY + timedelta(7), 1, 0, 5, 5, 100, 100),
        ],
    ),
    "series_coverage": (
        {
            "series_catalog": [("A", "A"), ("B", "B")],
            "dim_series": [
                make_metadata_row(name) for name in ("A", "a", "C", "C", "D", None)
            ],
            "fact_observations": make_fact_rows(A=[None], B=[1, 2], C=[1], D=[1]),
        },
        [
            ("A", True, 1, 1, TODAY, "none"),
            ("B", True, 0, 2, TODAY, "no_metadata"),
            ("C", False, 2, 1, TODAY, "repeated_metadata"),
            ("D", False, 1, 1, TODAY, "untracked"),
            ("a", False, 1, 0, None, "no_data"),
        ],
    ),
    "series_profile": (
        {
            "fact_observations": [
                *make_fact_rows(A=[None, 1, 2, 4, 9], ONE=[3]),
                fact_row("HELD", month(0), 1, "REVIEW", True),
            ]
        },
        [
            ("A", 5, 0, 4, month(1), month(4), 1, 9, 4, 3, sqrt(38 / 3)),
            ("HELD", 1, 1, 0, *[None] * 7),
            ("ONE", 1, 0, 1, month(0), month(0), 3, 3, 3, 3, None),
        ],
    ),
    "series_freshness": (
        {
            "fact_observations": [
                fact_row(name, TODAY - timedelta(age), 1)
                for name, ages in {
                    "AHEAD": [-1],
                    "EDGE": [18, 8, 6],
                    "STALE": [9, 7],
                }.items()
                for age in ages
            ]
        },
        [
            ("AHEAD", TODAY + timedelta(1), -1, None, None),
            ("EDGE", TODAY - timedelta(6), 6, 2, False),
            ("STALE", TODAY - timedelta(7), 7, 2, True),
        ],
    ),
    "frequency_audit": (
        {
            "fact_observations": make_fact_rows(
                A=[1, 1], B=[1, 1], C=[1, 1], D=[1, 1], E=[1, None, 1]
            ),
            "dim_series": [
                make_metadata_row(*entry)
                for entry in zip(
                    "ABCDE", ("Monthly", " ", "monthly ", "Annual", "Monthly")
                )
            ],
        },
        [
            ("A", 31, "Monthly", "Monthly", "ok"),
            ("B", 31, "Monthly", None, "undeclared"),
            ("C", 31, "Monthly", "monthly ", "misspelt"),
            ("D", 31, "Monthly", "Annual", "wrong"),
            ("E", 60, None, "Monthly", "irregular"),
        ],
    ),
    "duplicate_series": (
        {
            "fact_observations": make_fact_rows(
                a=range(12),
                B=[-0.0, *range(1, 12), None],
                C=range(13),
                D=range(11),
                E=range(11),
            )
        },
        [("B", "B", 2, 12), ("a", "B", 2, 12)],
    ),
    "rolling_outliers": (
        {
            "fact_observations": make_fact_rows(
                FAR=[-1, 1] * 6 + [-6],
                NEAR=[-1, 1] * 6 + [5],
                FLAT=[1] * 12 + [9],
                X=[1, 2, 99],
            )
        },
        [("FAR", month(12), -6, "PASSED", 0, sqrt(12 / 11), -6 / sqrt(12 / 11))],
    ),
    "revision_statistics": (
        {
            "raw_observations": make_feed_rows(
                [(0, "1"), (1, "5"), (2, "7")],
                [(0, "99")],
                [(0, "8"), (0, "3"), (1, "3"), (2, "7"), (3, "1")],
            )
        },
        [("A", 3, 1, 1, 0, 4 / 3, 2, month(0))],
    ),
    "realtime_signal_revisions": (
        {
            "raw_observations": make_feed_rows(
                [(0, "4"), (1, "6")], [(1, "4")], [(2, "7")], [(3, ".")]
            )
        },
        [
            ("A", timestamp_after(0), month(1), SIGNAL, NORMAL, True),
            ("A", timestamp_after(1), month(1), NORMAL, NORMAL, False),
            ("A", timestamp_after(2), month(2), NORMAL, SIGNAL, True),
        ],
    ),
    "recession_by_series": (
        {"fact_observations": make_fact_rows(A=[4, None, 5], B=[9, 9.998])},
        [
            ("A", month(0), 4, 4, 4, 0, False, NORMAL),
            ("A", month(2), 5, 4.5, 4, Decimal("0.5"), True, SIGNAL),
            ("B", month(0), 9, 9, 9, 0, False, NORMAL),
            ("B", month(1), 9.998, 9.499, 9, Decimal("0.5"), False, "ELEVATED RISK"),
        ],
    ),
    "regime_episodes": (
        RATE_TABLES,
        [
            ("MILD", month(0), month(0), NORMAL, None, 1, 4, False),
            ("MILD", month(1), month(1), "WATCH", NORMAL, 1, 4.5, True),
            ("RATE", month(0), month(1), NORMAL, None, 2, 4, False),
            ("RATE", month(2), month(4), SIGNAL, NORMAL, 3, 7, False),
            ("RATE", month(5), month(5), NORMAL, SIGNAL, 1, 4, True),
        ],
    ),
    "regime_breadth": (
        RATE_TABLES,
        [
            (month(0), 2, 0, 0, 0, 2, 0),
            (month(1), 2, 0, 0, 1, 1, 0),
            *((month(index), 1, 1, 0, 0, 0, 1) for index in (2, 3, 4)),
            (month(5), 1, 0, 0, 0, 1, 0),
        ],
    ),
    "regime_transitions": (
        RATE_TABLES,
        [
            *((NORMAL, regime, 1, 1 / 3) for regime in (NORMAL, SIGNAL, "WATCH")),
            (SIGNAL, NORMAL, 1, 1 / 3),
            (SIGNAL, SIGNAL, 2, 2 / 3),
        ],
    ),
    "signal_backtest": (
        RATE_TABLES,
        [
            ("RATE", Decimal(threshold), 1, 2, 2, 1, 1 / 3, 1 / 3)
            for threshold in ("0.1", "0.3", "0.5")
        ],
    ),
    "signal_detection_lag": (
        RATE_TABLES,
        [
            ("RATE", month(1), month(2), month(2), 29),
            ("RATE", month(5), None, None, None),
            ("X", month(0), None, None, None),
        ],
    ),
    "dashboard_latest_snapshot": (
        {
            "fact_observations": make_fact_rows(A=[8, *[20] * 11, 10], B=[0, 5, None]),
            "series_catalog": [("A", "Name")],
        },
        [
            ("A", "Name", month(12), 10, 25, -50, "DOWN", "BELOW_AVERAGE", 2 / 13),
            ("B", None, month(1), 5, None, None, "FLAT", "ABOVE_AVERAGE", 1),
        ],
    ),
    "top_movers": (
        {
            "fact_observations": make_fact_rows(
                **dict.fromkeys("ABCDEFGHIJ", [1] * 12 + [2])
            )
            + make_fact_rows(X=[1] * 13, Y=[4] * 12 + [3], Z=[1] * 12 + [3])
        },
        [
            (month(12), "DOWN", 1, "Y", month(12), -25),
            (month(12), "UP", 1, "Z", month(12), 200),
            *(
                (month(12), "UP", rank, name, month(12), 100)
                for rank, name in enumerate("ABCDEFGHI", 2)
            ),
        ],
    ),
    "trend_diffusion_index": (
        {
            "fact_observations": make_fact_rows(
                UP=[1, 2], TINY=[1000, 1000.01], DOWN=[2, 1]
            ),
            "dim_series": [
                make_metadata_row("DOWN", source=source) for source in ("b", "B", None)
            ],
        },
        [
            ("B", month(0), 0, 0, 1, 50),
            ("B", month(1), 0, 1, 0, 0),
            ("UNKNOWN", month(0), 0, 0, 2, 50),
            ("UNKNOWN", month(1), 1, 0, 1, 75),
        ],
    ),
    "period_rollup": (
        {
            "fact_observations": [
                *make_fact_rows(A=[4, None, 7]),
                fact_row("A", date(2020, 1, 31), 1),
            ]
        },
        [
            ("A", "month", month(0), 2, 2.5, 1, 4, 4, 1),
            ("A", "month", month(2), 1, 7, 7, 7, 7, 7),
            *(
                ("A", grain, month(0), 3, 4, 1, 7, 4, 7)
                for grain in ("quarter", "year")
            ),
        ],
    ),
    "seasonal_adjustment": (
        {"fact_observations": make_fact_rows(A=[12, *[0] * 11] * 2, SHORT=[1] * 13)},
        [
            *(
                (
                    "A",
                    month(n),
                    0 if n % 12 else 12,
                    1 if 6 <= n < 18 else None,
                    -1 if n % 12 else 11,
                    1,
                )
                for n in range(24)
            ),
            *(
                ("SHORT", month(n), 1, 1 if n == 6 else None, None, None)
                for n in range(13)
            ),
        ],
    ),
    "rebased_index_drawdown": (
        {
            "fact_observations": [
                fact_row("A", month(-1), 8),
                *make_fact_rows(A=[None, 4, 8], B=[0]),
            ]
        },
        [
            ("A", month(-1), 8, 200, 8, month(-1), 0),
            ("A", month(1), 4, 100, 8, month(-1), -50),
            ("A", month(2), 8, 200, 8, month(2), 0),
            ("B", month(0), 0, None, 0, month(0), None),
        ],
    ),
    "composite_index": (
        {
            "fact_observations": make_fact_rows(
                A=[0, 1] * 12 + [0],
                B=[0, 50] * 12 + [0],
                SHORT=[1, 0] * 12,
                STEADY=range(25),
            )
        },
        [
            (
                "UNKNOWN",
                month(n),
                2,
                (1 if n % 2 else -1) / ALTERNATING_SERIES_STDDEV,
                100 + n % 2 / ALTERNATING_SERIES_STDDEV,
            )
            for n in range(1, 25)
        ],
    ),
    "downturn_comparison": (
        {
            "fact_observations": make_fact_rows(A=[1, 3, 4], LATE=[None, None, 9]),
            "downturn_labels": [
                ("UNRATE", start, None)
                for start in (month(1), date(2020, 2, 20), month(2))
            ],
        },
        [
            ("A", month(1), -1, 1, 1, 0, 0, None),
            ("A", month(1), 0, 3, 1, 2, 0, None),
            ("A", month(1), 1, 4, 1, 3, 0, None),
            ("A", month(2), -2, 1, 3, -2, 0, None),
            ("A", month(2), -1, 3, 3, 0, 1, 0),
            ("A", month(2), 0, 4, 3, 1, 1, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by query name."""

    def run_query(name: str, data_dir: str) -> list[tuple]:
        return to_sorted_rows(QUERIES[name](spark, data_dir))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    data_dirs = {
        name: write_input_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in query_names
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    expected_rows = EXAMPLES[name][1]
    approx_rows = [
        tuple(
            pytest.approx(value) if type(value) in (int, float) else value
            for value in row
        )
        for row in expected_rows
    ]
    assert answers[name].result() == approx_rows
