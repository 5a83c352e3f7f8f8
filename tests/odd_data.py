"""A small dataset of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import date, timedelta

from tests.helpers import utc_timestamp, fact_row, month, monthly_fact

EDGE_CASE_SERIES_IDS = (
    "UNRATE",
    "unrate",
    "A_B",
    "_LEAD",
    ".dot",
    "sp ace",
    "100%",
    "a:b",
    "é\U0001f4c8",
    "～",
    "q'uo\"te",
    "a+b",
)
NUMBER_TEXTS = ("1.5", "1.50", "2", "-0.0", "0", " 3.25\t", "4.", ".5", "1e2")
VALUE_TEXTS = (*NUMBER_TEXTS, ".", "", None, " .", "4.2d", "0x1p3", "1,2")
DATE_TEXTS = (
    "2025-03-01",
    "2025-04-01",
    "2025-05-01",
    "2025-06-01",
    "1999-12-31",
    "2025-02-30",
    "2025-03",
    "",
    None,
)
QUALITY_FLAGS = ("PASSED",) * 12 + ("FAILED", "passed", "PASSED ", None)


def make_payload(series_id, captured: str, entries, **overrides) -> str:
    """Build the JSON body of a landing file. `entries` are (date, value) pairs."""
    fields = {
        "series_id": series_id,
        "series_name": f"Name of {series_id}",
        "captured_date": captured[:10],
        "captured_ts": f"{captured}+00:00",
        "record_count": len(entries),
        "observations": [{"date": day, "value": value} for day, value in entries],
    }
    return json.dumps(fields | overrides, indent=2)


def make_response_body(entries) -> str:
    return json.dumps(
        {
            "limit": 100,
            "observations": [{"date": day, "value": value} for day, value in entries],
        }
    )


def _generate_entries(rng: random.Random) -> list[tuple]:
    return [
        (rng.choice(DATE_TEXTS), rng.choice(VALUE_TEXTS))
        for _ in range(rng.randrange(9))
    ]


def _generate_fact_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for series_id in EDGE_CASE_SERIES_IDS:
        level = 5.0
        for index in range(rng.randrange(12), 77):
            level = round(level + rng.choice((-0.3, -0.1, 0, 0, 0.1, 0.2, 0.4)), 1)
            value = rng.choice((level,) * 30 + (None, 0, -level, level * 10))
            if rng.random() > 0.05:
                flag = rng.choice(QUALITY_FLAGS)
                revised = rng.choice((True, False, None))
                rows.append(
                    fact_row(series_id, month(index, 2019), value, flag, revised)
                )
    # Add a gap-free range for metrics that require years of consecutive months.
    for series_id in EDGE_CASE_SERIES_IDS[:4]:
        rows += monthly_fact(
            series_id, [round(rng.gauss(5, 0.3), 1) for _ in range(36)], first_year=2015
        )
    rows += monthly_fact("STEADY", range(36), first_year=2015)
    days = (date(2023, 2, 20) + timedelta(offset) for offset in range(760))
    rows += [
        fact_row("DAILY", day, rng.randrange(1, 9))
        for day in days
        if rng.random() > 0.6
    ]
    rows += monthly_fact("FLAT", [7] * 40) + monthly_fact(
        "HUGE", [1e-12, 1e12, -1e12, 1e-12] * 4
    )
    rows += monthly_fact("TWIN1", range(14)) + monthly_fact(
        "TWIN2", [-0.0, *range(1, 14)]
    )
    rows += monthly_fact("LONGER", range(15))
    for series_id, level in (("QUARTERLY", 9), ("BALANCE", -1)):
        rows += [
            fact_row(series_id, month(3 * index), level + index % 3)
            for index in range(21)
            if index != 7
        ]
    return rows + [
        fact_row("ONCE", date(1969, 12, 31), 1),
        fact_row("NEVER", month(0), None),
    ]


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for series_id in (*EDGE_CASE_SERIES_IDS, "NEW"):
        captured_ts = utc_timestamp("2025-06-28T23:58:00")
        for _ in range(rng.randrange(1, 25)):
            captured_ts += timedelta(
                seconds=rng.choice(
                    (0.000001, 5, 20, 1800, 1800.000001, 86400, 2_000_000)
                )
            )
            landed_ts = captured_ts + timedelta(
                seconds=rng.choice((-1, 30, 3600, 3600.5, 3_000_000))
            )
            for obs_index, entry in enumerate(_generate_entries(rng)):
                rows += [
                    (series_id, captured_ts, obs_index, *entry, landed_ts)
                ] * rng.choice((1, 1, 1, 3))
    rng.shuffle(rows)
    return rows


def _generate_landing_rows(rng: random.Random) -> list[tuple]:
    files, valid_entries = {}, [("2025-05-01", "9")]
    for day in ("2025-06-30", "2025-07-01", "2025-07-03"):
        folder = f"raw/{day.replace('-', '/')}"
        for series_id in (*EDGE_CASE_SERIES_IDS, "NEW"):
            files[f"{folder}/{series_id}_{day}.json"] = make_payload(
                series_id, f"{day}T06:00:00.000001", _generate_entries(rng)
            )
        files[f"{folder}/UNRATE_{day}.retry.json"] = make_payload(
            "UNRATE", f"{day}T06:00:00.000001", _generate_entries(rng)
        )
        files[f"{folder}/resent/old/A_B.json"] = make_payload(
            "A_B", "2025-05-02T06:00:00", _generate_entries(rng), record_count=None
        )
        reported_keys = (*list(files)[-6:], f"{folder}/lost.json", None)
        series_results = [
            {"s3_key": key, "records": rng.randrange(9)} for key in reported_keys
        ]
        files[f"{folder}/pipeline_summary_{day}.json"] = json.dumps(
            {"series_results": series_results}
        )
    valid_body = make_payload("X", "2025-07-01T06:00:00", valid_entries)
    malformed_bodies = [
        "",
        " ",
        "null",
        "[]",
        f"[{valid_body}]",
        valid_body[:-9],
        valid_body + "}",
        valid_body.replace('"', "'"),
    ] + [
        make_payload(
            **{
                "series_id": "X",
                "captured": "2025-07-01T06:00:00",
                "entries": valid_entries,
            }
            | override
        )
        for override in (
            {"series_id": 7},
            {"series_id": None},
            {"captured_date": "2025-02-30"},
            {"captured_ts": "2025-07-01T06:00:00"},
            {"captured_ts": "today"},
            {"observations": None},
            {"observations": {"date": "2025-05-01"}},
            {"observations": [None]},
            {"observations": ["2025-05-01"]},
        )
    ]
    files |= {
        f"raw/2025/07/01/broken{index}_.json": body
        for index, body in enumerate(malformed_bodies)
    }
    ts_with_offset = "2025-07-01T01:30:00+05:30"
    files["raw/2025/07/01/noname"] = make_payload(
        "ZONE", "2025-07-01T00:00:00", valid_entries, captured_ts=ts_with_offset
    )
    files["raw/2025/07/01/bare_.json"] = make_payload(
        "BARE", "2025-07-01T06:00:00", [("2025-05-01", 4.25), (2024, 7)]
    )
    files["raw/2025/07/02/pipeline_summary_cut.json"] = (
        '{"series_results": [{"s3_key": "raw/x", "records": 1}'
    )
    files |= {
        "raw/tmp/X_1.json": valid_body,
        "raw/2025/02/30/X_1.json": valid_body,
        "elsewhere/../X_1.json": valid_body,
    }
    return [
        (key, utc_timestamp("2025-07-04T00:00:00"), body) for key, body in files.items()
    ]


def _generate_response_rows(rng: random.Random) -> list[tuple]:
    edge_case_bodies = (
        "{}",
        '{"observations": null}',
        '{"observations": [1]}',
        '{"observations": [',
        "<html>",
        "[]",
        "",
        None,
    )
    run_timestamps = [
        utc_timestamp(text)
        for text in (
            "2025-07-04T00:00:00",
            "2025-07-04T23:59:59.999999",
            "2025-07-05T06:00:00.5",
        )
    ]
    rows = []
    for request_id in rng.sample(range(1000), 90):
        body = (
            make_response_body(_generate_entries(rng))
            if rng.random() < 0.6
            else rng.choice(edge_case_bodies)
        )
        status = rng.choice((200, 200, 200, 399, 400, None))
        run_ts = rng.choice(run_timestamps)
        series_id = rng.choice((*EDGE_CASE_SERIES_IDS, "NEW"))
        rows.append(
            (request_id, run_ts, series_id, status, rng.choice((None, "boom")), body)
        )
    return rows


def _generate_quality_log_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for series_id in EDGE_CASE_SERIES_IDS[:4]:
        for offset in (*range(9), 11, 20, 21, 22):
            for _ in range(rng.choice((0, 1, 1, 1, 3))):
                day = date(2025, 5, 1) + timedelta(offset)
                passed = rng.choice((0, 3, 3, 4))
                total = 0 if offset == 20 else 4
                status = "PASSED" if passed == total == 4 else "WARNING"
                run_ts = utc_timestamp(f"{day}T0{rng.randrange(2)}:00:00")
                passed = min(passed, total)
                rows.append(
                    (
                        day,
                        run_ts,
                        series_id,
                        total,
                        passed,
                        total - passed,
                        passed * 25.0,
                        status,
                    )
                )
    return rows


def _generate_metadata_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice((*EDGE_CASE_SERIES_IDS, "DAILY", "FLAT", "UNRATE ", None)),
            rng.choice(("Name", "name", "", None)),
            rng.choice(("Monthly", " MONTHLY ", "Monthly\t", "Quarterly", None)),
            rng.choice(("Percent of Labor Force", "percent of labor force", None)),
            rng.choice(("Office", "UNKNOWN", "～", "\U0001f4c8", None)),
        )
        for _ in range(30)
    ]
    return (
        rows
        + rows[:3]
        + [("ONCE", f"Name {index % 7}", None, None, None) for index in range(150)]
    )


def _generate_label_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for start in rng.choices(range(2, 70, 4), k=30):
        end = month(start + rng.randrange(-1, 9), 2019) if rng.random() > 0.15 else None
        rows.append(
            (rng.choice((*EDGE_CASE_SERIES_IDS[:5], "ABSENT")), month(start, 2019), end)
        )
    return rows


def _generate_review_rows(rng: random.Random) -> list[tuple]:
    keys = [
        (
            rng.choice((*EDGE_CASE_SERIES_IDS, "UNRATE ", None)),
            rng.choice((month(index % 40), None)),
        )
        for index in range(500)
    ]
    decisions = [(*key, rng.choice(QUALITY_FLAGS[10:])) for key in keys] + [
        ("TWIN1", month(index), "") for index in range(14)
    ]
    return [
        (review_id, *row, utc_timestamp(f"2025-07-0{rng.randint(1, 2)}T09:00:00"))
        for review_id, row in enumerate(decisions)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    catalog_series_ids = (*EDGE_CASE_SERIES_IDS[1:], "UNASKED")
    return {
        "series_catalog": [
            (series_id, rng.choice(("Name", 'A "quoted"\nname')))
            for series_id in catalog_series_ids
        ],
        "fetch_responses": _generate_response_rows(rng),
        "landing_files": _generate_landing_rows(rng),
        "raw_observations": _generate_feed_rows(rng),
        "fact_observations": _generate_fact_rows(rng),
        "dim_series": _generate_metadata_rows(rng),
        "quality_run_log": _generate_quality_log_rows(rng),
        "downturn_labels": _generate_label_rows(rng),
        "flag_reviews": _generate_review_rows(rng),
    }


def generate_extreme_value_tables() -> dict[str, list[tuple]]:
    """Extend `generate_edge_case_tables` with type boundary values. Results are unspecified, but no job may fail."""
    rng = random.Random(11)
    tables = generate_edge_case_tables()
    captured_ts = utc_timestamp("2025-07-15T06:00:00")
    for name, extreme in (
        ("NAN", math.nan),
        ("INF", math.inf),
        ("VAST", -1.7e308),
        ("TINY", 5e-324),
        ("", 3.0),
    ):
        with_outliers = [
            extreme if index % 17 == 5 else rng.gauss(5, 1) for index in range(125)
        ]
        scaled = [extreme * rng.random() for _ in range(125)]
        for series_id, values in ((name, with_outliers), (f"ALL/{name}" * 60, scaled)):
            tables["fact_observations"] += monthly_fact(
                series_id, values, first_year=2015
            )
            tables["dim_series"] += [
                (series_id, None, "Monthly", "Percent of Labor Force", "")
            ]
            tables["downturn_labels"] += [
                (series_id, month(20, 2015), month(30, 2015)),
                (series_id, date.max, None),
            ]
            tables["raw_observations"] += [
                (
                    series_id,
                    captured_ts,
                    -(2**31),
                    "2025-05-01",
                    str(extreme),
                    captured_ts,
                )
            ]
            response_body = make_response_body(
                [("2025-05-01", str(extreme)), ("0001-01-01", "1"), ("9999-12-31", "2")]
            )
            tables["fetch_responses"] += [
                (
                    -len(tables["fetch_responses"]),
                    captured_ts,
                    series_id,
                    -1,
                    None,
                    response_body,
                )
            ]
    boundary_dates = (
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1899, 12, 31),
        date(9999, 12, 31),
    )
    tables["fact_observations"] += [
        fact_row("AGES", day, day.year) for day in boundary_dates
    ]
    tables["dim_series"] += [
        ("AGES", None, "Quarterly", "Percent of Labor Force", None)
    ]
    return tables
