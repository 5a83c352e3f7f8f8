"""Tests for the landing area and ingestion. All responses and edge-case object keys are synthetic."""

import json
from datetime import date
from pathlib import Path

from pyspark import TaskContext

from bellwether.jobs.ingest import IngestTotals, ingest
from bellwether.sources.documents import (
    explode_observations,
    parse_files,
    parse_responses,
)
from bellwether.sources.landing import (
    FILE_SCHEMA,
    LandingFolder,
    LandingTable,
    _put_files,
)
from tests.helpers import utc_timestamp, make_df, to_sorted_rows
from tests.odd_data import EDGE_CASE_SERIES_IDS, make_payload, make_response_body

MORNING = utc_timestamp("2025-07-04T06:00:00.25")
EVENING = utc_timestamp("2025-07-04T18:00:00")


def run(spark, landing, run_ts, *responses) -> IngestTotals:
    responses_df = make_df(
        spark,
        [
            (request_id, run_ts, *response)
            for request_id, response in enumerate(responses)
        ],
        "fetch_responses",
    )
    return ingest(
        responses_df, make_df(spark, [("A", 'The "first"')], "series_catalog"), landing
    )


def read_landing_files(landing: LandingFolder) -> dict[str, dict]:
    folder = Path(landing.root.plain_path, "raw/2025/07/04")
    return {path.name: json.loads(path.read_text()) for path in folder.iterdir()}


def test_landing_folder_round_trips_arbitrary_keys_and_bodies(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path / "a b%20+c" / "landing"))
    keys = [
        f"raw/2025/07/01/{name}.json"
        for name in (
            *EDGE_CASE_SERIES_IDS,
            "a%20b",
            "a*[b]{c}?",
            "x.gz",
            "a\\b",
            "a\nb",
            "k=v/x",
        )
    ]
    keys += [
        "../outside",
        "/absolute",
        "raw//twice",
        "raw/2025/07/01/_sub/.hidden",
        "raw/2025/07/01/",
        "x.json.gz",
    ]
    keys += ["raw/" + "._%\U0001f4c8" * 100, "raw/half._COPYING_"]
    files = [(key, f" {key}\r\n") for key in keys] + [
        ("raw/2025/07/01/empty", ""),
        ("_empty", ""),
    ]
    assert landing.put(make_df(spark, files, FILE_SCHEMA)) == len(files)
    assert to_sorted_rows(landing.read()) == sorted(files)
    assert [path.name for path in (tmp_path / "a b%20+c").iterdir()] == ["landing"]


def test_task_retries_do_not_duplicate_files(spark, landing, monkeypatch):
    def put_then_fail_first_attempt(uri, batches):
        yield from _put_files(uri, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(
        "bellwether.sources.landing._put_files", put_then_fail_first_attempt
    )
    files = [(f"raw/2025/07/01/{index:02d}.json", str(index)) for index in range(30)]
    assert landing.put(make_df(spark, files, FILE_SCHEMA)) == len(files)
    assert to_sorted_rows(landing.read()) == files


def test_landing_folder_and_table_return_same_files_per_day(spark, landing):
    keys = [
        "raw/2025/07/01/a",
        "raw/2025/07/01/sub/b",
        "raw/2025/07/02/c",
        "raw/2025/07/03/é",
        "raw/2025/02/30/e",
        "f",
    ]
    files_df = make_df(spark, [(key, "body") for key in keys], FILE_SCHEMA)
    landing.put(files_df)
    days = [date(2025, 7, day) for day in (1, 2, 3)]
    for source in (landing, LandingTable(files_df)):
        assert source.days() == days
        assert [key for key, _ in to_sorted_rows(source.read([days[2], days[0]]))] == [
            keys[0],
            keys[1],
            keys[3],
        ]
        assert source.read([date(2025, 7, 9)]).isEmpty() and source.read([]).isEmpty()


def test_ingest_writes_successful_payloads_and_records_failures(spark, landing):
    responses = [
        ("B", None, "timed out", None),
        ("A", 200, None, make_response_body([("2025-06-01", ".")])),
        ("C", 200, None, "<"),
    ]
    assert run(spark, landing, MORNING, *responses) == IngestTotals(
        payload_files=1, summary_files=1
    )
    success_result = {
        "series_id": "A",
        "status": "success",
        "records": 1,
        "s3_key": "raw/2025/07/04/A_2025-07-04.json",
    }
    assert read_landing_files(landing) == {
        "A_2025-07-04.json": {
            "series_id": "A",
            "series_name": 'The "first"',
            "captured_date": "2025-07-04",
            "captured_ts": "2025-07-04T06:00:00.250000+00:00",
            "record_count": 1,
            "observations": [{"date": "2025-06-01", "value": "."}],
        },
        "pipeline_summary_2025-07-04_060000250000.json": {
            "pipeline_run_date": "2025-07-04",
            "pipeline_run_ts": "2025-07-04T06:00:00.250000+00:00",
            "total_series": 3,
            "successful": 1,
            "failed": 2,
            "series_results": [success_result],
            "failed_series": [
                {"series_id": "B", "error": "timed out"},
                {"series_id": "C", "error": "unreadable response"},
            ],
        },
    }


def test_rerun_overwrites_only_successfully_fetched_payloads(spark, landing):
    run(spark, landing, MORNING, ("A", 200, None, "{}"), ("B", 200, None, "{}"))
    files_before = read_landing_files(landing)
    run(
        spark,
        landing,
        EVENING,
        ("A", 200, None, make_response_body([("2025-06-01", "2")])),
        ("B", 500, "refused", "{}"),
    )
    files_after = read_landing_files(landing)
    assert sorted(
        name for name in files_after if files_after[name] != files_before.get(name)
    ) == [
        "A_2025-07-04.json",
        "pipeline_summary_2025-07-04_180000000000.json",
    ]
    assert set(files_before) < set(files_after)


def test_rejects_json_with_leading_or_trailing_content(spark):
    valid_body = make_payload("A", "2025-07-04T06:00:00", [])
    bodies = [
        valid_body + suffix
        for suffix in (
            "]}",
            "]} junk",
            ",{}",
            ",{}]}",
            '],"items":[{},' + valid_body,
            " x",
            ",",
        )
    ]
    bodies += [f"[{valid_body}]", "", f" {valid_body}\n"]
    parsed_files_df = parse_files(
        make_df(
            spark,
            [(str(index), body) for index, body in enumerate(bodies)],
            FILE_SCHEMA,
        )
    )
    assert [
        kind for _, kind in to_sorted_rows(parsed_files_df.select("object_key", "kind"))
    ] == ["broken"] * 9 + ["payload"]
    responses = [
        (request_id, MORNING, "A", 200, None, body)
        for request_id, body in enumerate(bodies)
    ]
    parsed_responses_df = parse_responses(make_df(spark, responses, "fetch_responses"))
    assert to_sorted_rows(
        parsed_responses_df.filter("succeeded").select("request_id")
    ) == [(9,)]


def test_unquoted_json_numbers_preserve_original_text(spark, landing):
    texts = ["4.20", "1e3", "12345678.90", "-0"]
    observations_json = ", ".join(
        f'{{"date": 2025.10, "note": "\\"value\\": 1,", "value" :\n{text} }}'
        for text in texts
    )
    body = make_payload("A", "2025-07-04T06:00:00", []).replace(
        "[]", f"[{observations_json}]"
    )
    run(spark, landing, MORNING, ("A", 200, None, body))
    assert [
        entry["value"]
        for entry in read_landing_files(landing)["A_2025-07-04.json"]["observations"]
    ] == texts
    observations_df = explode_observations(
        parse_files(make_df(spark, [("key", body)], FILE_SCHEMA))
    )
    assert [row[-2:] for row in observations_df.collect()] == [
        ("2025.10", text) for text in texts
    ]
