"""Tests for loads, reruns and restarts. All payloads, including the truncated one, are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from bellwether.jobs import load
from bellwether.jobs.cycle import run_cycle
from bellwether.jobs.load import BackfillTotals, LoadTotals
from bellwether.plans.models import DASHBOARD
from bellwether.sources.files import Folder
from bellwether.sources.landing import FILE_SCHEMA, LandingTable, landing_table
from bellwether.sources.stored import (
    BROKEN_FILES,
    FACT,
    FILE_LOAD_STATS,
    QUALITY_LOG,
    import_tables,
)
from bellwether.sources.tables import read_table
from bellwether.sources.warehouse import Transaction, Warehouse
from tests.helpers import (
    utc_timestamp,
    changed_partitions,
    fact_row,
    make_df,
    to_sorted_rows,
)
from tests.odd_data import make_payload, make_response_body

MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
FIRST_DAY = date(2025, 7, 1)
SECOND_DAY = date(2025, 7, 2)
FILES = {
    "raw/2025/07/01/A_B_1.json": make_payload(
        "A_B", "2025-07-01T06:00:00", [("2025-05-01", "1.0"), ("2025-06-01", ".")]
    ),
    "raw/2025/07/01/cut.json": '{"series_id": "A_B", "obs',
    "raw/2025/07/01/pipeline_summary.json": "{}",
    "raw/2025/07/02/A_B_2.json": make_payload(
        "A_B", "2025-07-02T06:00:00", [("2025-05-01", "2"), ("2025-06-01", "3")]
    ),
    "raw/2025/07/02/NONE_2.json": make_payload("NONE", "2025-07-02T06:00:00", []),
    "raw/2025/07/02/empty.json": "",
}
EXPECTED_FACT_ROWS = [
    (date(1990, 1, 1), 9.0, False, "PASSED"),
    (MAY, 2.0, True, "FAILED"),
    (JUNE, 3.0, False, "PASSED"),
]
EXPECTED_QUALITY_LOG_ROWS = [
    (FIRST_DAY, "A", "WARNING", 50.0),
    (SECOND_DAY, "A", "PASSED", 100.0),
    (SECOND_DAY, "NONE", "WARNING", 0.0),
]


@pytest.fixture
def files(spark, warehouse):
    existing_rows = [
        fact_row("A_B", date(1990, 1, 1), 9),
        fact_row("A_B", MAY, 1, "FAILED"),
    ]
    import_tables(warehouse, {FACT: make_df(spark, existing_rows, "fact_observations")})
    return make_df(spark, FILES.items(), FILE_SCHEMA)


def read_fact_rows(warehouse: Warehouse) -> list[tuple]:
    return to_sorted_rows(
        warehouse.read(FACT).select(
            "observation_date", "value", "is_revised", "quality_flag"
        )
    )


def read_quality_log_rows(warehouse: Warehouse) -> list[tuple]:
    return to_sorted_rows(
        warehouse.read(QUALITY_LOG).select(
            "run_date", "series_id", "status", "quality_score"
        )
    )


def test_daily_load_writes_facts_logs_and_totals_without_rewriting_old_partitions(
    warehouse, landing, files
):
    landing.put(files)
    before = warehouse.snapshot()
    assert load.load_day(warehouse, landing, FIRST_DAY) == LoadTotals(1, 1, 1, 1, 2)
    assert load.load_day(warehouse, landing, SECOND_DAY) == LoadTotals(2, 1, 2, 0, 3)
    assert load.load_day(warehouse, landing, date(2025, 7, 3)) == LoadTotals(
        0, 0, 0, 0, 3
    )
    assert (read_fact_rows(warehouse), read_quality_log_rows(warehouse)) == (
        EXPECTED_FACT_ROWS,
        EXPECTED_QUALITY_LOG_ROWS,
    )
    assert to_sorted_rows(warehouse.read(BROKEN_FILES)) == [
        (FIRST_DAY, "raw/2025/07/01/cut.json"),
        (SECOND_DAY, "raw/2025/07/02/empty.json"),
    ]
    assert [
        name[:4]
        for name in changed_partitions(before, warehouse.snapshot(), FACT.patches)
    ] == ["2020"]


def test_load_writes_no_more_fact_rows_than_it_ingests(spark, warehouse, large_dir):
    import_tables(warehouse, {FACT: read_table(spark, large_dir, FACT.name)})
    before = warehouse.snapshot()
    landing = landing_table(spark, large_dir)
    totals = load.load_day(warehouse, landing, landing.days()[0])
    assert changed_partitions(before, warehouse.snapshot(), FACT) == []
    assert 0 < warehouse.read(FACT.patches).count() <= totals.total_inserted
    assert totals.fact_rows == warehouse.read(FACT).count()


def test_catch_up_loads_files_that_arrive_after_the_daily_load(
    warehouse, landing, files
):
    load.load_day(warehouse, landing, FIRST_DAY)
    landing.put(files)
    assert load.catch_up(warehouse, landing) == [LoadTotals(3, 2, 3, 1, 3)]
    assert load.catch_up(warehouse, landing) == []


def test_late_and_replaced_files_are_each_loaded_once(spark, warehouse, landing):
    def land_and_load(series_id: str, *values: str) -> list[LoadTotals]:
        body = make_payload(
            series_id,
            "2025-07-01T06:00:00",
            [("2025-05-01", value) for value in values],
        )
        landing.put(
            make_df(spark, [(f"raw/2025/07/01/{series_id}_1.json", body)], FILE_SCHEMA)
        )
        return load.catch_up(warehouse, landing, record_effects=True)

    assert land_and_load("A", "1", "1") == [LoadTotals(1, 0, 2, 0, 1)]
    assert land_and_load("LATE", ".", "5") == [LoadTotals(1, 0, 1, 1, 2)]
    assert land_and_load("A", "2", "3") == [LoadTotals(1, 0, 2, 0, 2)]
    assert load.catch_up(warehouse, landing) == []
    assert read_fact_rows(warehouse) == [
        (MAY, 5.0, False, "PASSED"),
        (MAY, 3.0, True, "PASSED"),
    ]
    assert [row[1] for row in read_quality_log_rows(warehouse)] == ["A", "A", "LATE"]
    assert [row[4:] for row in to_sorted_rows(warehouse.read(FILE_LOAD_STATS))] == [
        (2, 0, 1, 0),
        (1, 1, 1, 0),
        (2, 0, 0, 2),
    ]


def test_pending_files_are_listed_on_executors_and_partitioned_by_file_count(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr("bellwether.sources.landing.FILES_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    body = make_payload("A", "2025-07-01T06:00:00", [])
    landing.put(
        make_df(
            spark,
            [(f"raw/2025/07/01/A_seen{n}.json", body) for n in range(4)],
            FILE_SCHEMA,
        )
    )
    load.catch_up(warehouse, landing)
    late_files = [(f"raw/2025/07/01/A_{n}.json", body) for n in range(2 * num_tasks)]
    landing.put(make_df(spark, late_files, FILE_SCHEMA))
    pending_df = load.pending_files(warehouse.snapshot(), landing, [FIRST_DAY])
    assert (
        pending_df.inputFiles()[0].endswith(".parquet"),
        pending_df.rdd.getNumPartitions(),
    ) == (True, num_tasks)
    assert to_sorted_rows(pending_df.select("object_key", "body")) == sorted(late_files)


def test_read_versions_matches_spark_binary_file_reader(spark, landing):
    landing.put(make_df(spark, [("raw/2025/07/01/a.json", "{}")], FILE_SCHEMA))
    folder = Path(landing.root.plain_path, "raw/2025/07/01")
    for name in (
        ".draft",
        "_SUCCESS",
        "_work/b.json",
        "_k=v/c.json",
        "d.json._COPYING_",
        "sub/e_.json",
    ):
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(name)
    expected_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(folder))
    )
    files_df = landing.read_versions([FIRST_DAY])
    assert not any(path.endswith(".json") for path in files_df.inputFiles())
    assert to_sorted_rows(files_df.drop("object_key")) == to_sorted_rows(
        expected_df.selectExpr("modificationTime", "length", "string(content)")
    )


def test_rerun_resets_revision_flag_and_appends_to_quality_log(warehouse, files):
    load.catch_up(warehouse, LandingTable(files))
    load.load_day(warehouse, LandingTable(files), SECOND_DAY)
    assert read_fact_rows(warehouse) == [
        (day, value, False, flag) for day, value, _, flag in EXPECTED_FACT_ROWS
    ]
    assert read_quality_log_rows(warehouse) == sorted(
        EXPECTED_QUALITY_LOG_ROWS + EXPECTED_QUALITY_LOG_ROWS[1:]
    )


@pytest.mark.parametrize(
    "step", [(Transaction, "patch"), (Transaction, "append"), (Folder, "publish_text")]
)
def test_interrupted_load_commits_nothing_and_recovers_on_restart(
    spark, warehouse, files, monkeypatch, step
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    landing = LandingTable(files)
    load.catch_up(warehouse, landing, through=FIRST_DAY)
    committed = (read_fact_rows(warehouse), read_quality_log_rows(warehouse))
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(*step, raise_interrupted)
        load.catch_up(warehouse, landing)
    assert (read_fact_rows(warehouse), read_quality_log_rows(warehouse)) == committed

    restarted = Warehouse(spark, warehouse.root.path)
    assert load.catch_up(restarted, landing) == [LoadTotals(2, 1, 2, 0, 3)]
    assert load.catch_up(restarted, landing) == []
    assert (read_fact_rows(restarted), read_quality_log_rows(restarted)) == (
        EXPECTED_FACT_ROWS,
        EXPECTED_QUALITY_LOG_ROWS,
    )


def test_quality_threshold_applies_to_rounded_score(spark):
    counts_df = make_df(
        spark, [(299, 296), (298, 295)], "total_records int, passed_records int"
    )
    scored_df = load.with_quality_scores(counts_df).select("status", "quality_score")
    assert to_sorted_rows(scored_df) == [("PASSED", 99.0), ("WARNING", 98.99)]


def test_backfill_follows_capture_order_and_counts_skipped_rows(spark, warehouse):
    early_ts = utc_timestamp("2025-07-01T06:00:00")
    late_ts = utc_timestamp("2025-07-02T06:00:00")
    feed_rows = [
        ("A", late_ts, 0, "2025-05-01", "2", late_ts),
        ("A", early_ts, 0, "2025-05-01", "1", late_ts),
    ]
    feed_rows += [("A", late_ts, 1, "2025-05-01", "n/a", late_ts)]
    assert load.backfill(
        warehouse, make_df(spark, feed_rows, "raw_observations")
    ) == BackfillTotals(applied=2, skipped=1)
    assert read_fact_rows(warehouse) == [(MAY, 2.0, True, "PASSED")]


def test_rerunning_cycle_produces_same_dashboard(spark, landing, layers):
    response_body = make_response_body([("2025-06-01", "5.2"), ("2025-05-01", "4.0")])
    responses_df = make_df(
        spark,
        [(1, utc_timestamp("2025-07-04T06:00:00"), "UNRATE", 200, None, response_body)],
        "fetch_responses",
    )
    for run_count in (1, 2):
        assert run_cycle(
            responses_df, make_df(spark, [], "series_catalog"), landing, layers
        ) == LoadTotals(1, 0, 2, 0, 2)
        dashboard_df = layers.read(DASHBOARD).select(
            "observation_date", "economic_regime"
        )
        assert to_sorted_rows(dashboard_df) == [
            (MAY, "NORMAL"),
            (JUNE, "RECESSION SIGNAL"),
        ]
        assert len(read_quality_log_rows(layers.warehouse)) == run_count


@pytest.mark.parametrize(("crowded_writes", "shuffles"), [(100, 1), (1, 2)])
def test_load_shuffles_once_unless_a_series_is_skewed(
    warehouse, files, monkeypatch, crowded_writes, shuffles
):
    def capture_plan(transaction, table, rows, shuffled):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        original_patch(transaction, table, rows, shuffled)

    plans, original_patch = [], Transaction.patch
    monkeypatch.setattr(load, "CROWDED_SERIES_WRITES", crowded_writes)
    monkeypatch.setattr(Transaction, "patch", capture_plan)
    for day in (FIRST_DAY, SECOND_DAY):
        load.load_day(warehouse, LandingTable(files), day)
    assert (
        plans[-1].count("Exchange hashpartitioning(series_id"),
        read_fact_rows(warehouse),
    ) == (shuffles, EXPECTED_FACT_ROWS)
