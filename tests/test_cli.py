"""End-to-end CLI tests that run commands in the order a deployment would."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from bellwether.cli import main
from bellwether.plain_sql import plain_sql
from bellwether.queries import QUERIES
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def command(spark, tiny_dir, tmp_path, capsys):
    """Return a CLI runner that expands the DATA, LANDING, WAREHOUSE and OUTPUT placeholders into options."""
    options = {
        name: [f"--{name.lower()}", str(tmp_path / name)]
        for name in ("LANDING", "WAREHOUSE", "OUTPUT")
    }
    options["DATA"] = ["--data", tiny_dir]

    def run_command(command_line: str, status: int = 0) -> str:
        assert (
            main(
                [
                    arg
                    for token in shlex.split(command_line)
                    for arg in options.get(token, [token])
                ],
                spark,
            )
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_daily_pipeline_from_ingest_to_dashboard_export(command, tiny_dir, tmp_path):
    command("init DATA WAREHOUSE")
    assert "not_null" in command("build WAREHOUSE --prefix day_")
    ingest_totals = json.loads(command("ingest DATA LANDING"))
    load_totals = json.loads(command("load LANDING WAREHOUSE --run-date 2025-07-04"))
    catch_up_totals = json.loads(command("catch-up LANDING WAREHOUSE"))
    assert (
        load_totals["payload_files"] + catch_up_totals["payload_files"]
        == ingest_totals["payload_files"]
    )
    command("compact quality_run_log WAREHOUSE")
    command("compact fact_observations WAREHOUSE")
    assert "insert" in command("refresh WAREHOUSE --prefix day_")
    assert "PASSED" in command(
        "sql 'SELECT DISTINCT status FROM day_raw.quality_run_log' WAREHOUSE --prefix day_"
    )
    command("export economic_dashboard WAREHOUSE OUTPUT")
    assert_same_rows(
        pq.read_table(tmp_path / "OUTPUT"),
        run_sql(tiny_dir, plain_sql("end_to_end_refresh")),
    )


def test_warehouse_is_initialized_explicitly_and_only_once(command, tmp_path):
    command("load LANDING WAREHOUSE", status=1)
    assert not (tmp_path / "WAREHOUSE").exists()
    assert json.loads(command(f"init --data {tmp_path} WAREHOUSE")) == {"imported": []}
    command("init DATA WAREHOUSE", status=1)
    command("refresh WAREHOUSE", status=1)


def test_strict_build_fails_on_series_without_metadata(command, tmp_path):
    command(f"init --data {tmp_path} WAREHOUSE")
    assert json.loads(command("backfill DATA WAREHOUSE"))["applied"] > 0
    build_options = (
        "--tables recession_indicator --tests yoy_changes:series_id,obs_year:unique"
    )
    report = command(
        f"build WAREHOUSE --prefix strict_ --strict {build_options}", status=1
    )
    assert "fail" in report and "series_id,obs_year" in report
    assert "inserted" in command("merge-catalog DATA WAREHOUSE")


def test_stream_processes_available_data_and_stops(command, tmp_path):
    command(f"init --data {tmp_path} WAREHOUSE")
    command("stream-feed latest DATA WAREHOUSE")
    assert "UNRATE" in command("export latest_values WAREHOUSE")


def test_queries_can_be_listed_and_exported(command, tmp_path):
    assert [line.split()[0] for line in command("list").splitlines()] == list(QUERIES)
    command("query recession_indicator DATA OUTPUT --format csv")
    assert (
        next((tmp_path / "OUTPUT").glob("*.csv"))
        .read_text()
        .startswith("observation_date,unrate,")
    )
