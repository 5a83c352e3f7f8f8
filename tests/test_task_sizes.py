"""Test that larger tables increase the number of tasks rather than the size of each task."""

import re
import time
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import rand

from bellwether import session
from bellwether.jobs.load import backfill
from bellwether.plans import build, refresh
from bellwether.plans.models import yoy_changes
from bellwether.queries import QUERIES
from bellwether.sources.stored import FACT, create_scratch_warehouse
from bellwether.sources.tables import read_table, table_size
from tests.helpers import (
    assert_matches_sql,
    utc_timestamp,
    collect_column,
    fact_row,
    make_df,
    write_input_tables,
)

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def own(spark):
    """Return an isolated session that adds no partitions for idle cores, like a small cluster on a large table."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.minPartitionNum", "1")
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    return session.tuned(isolated_spark)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    days = [date(2025, 1, 1) + timedelta(n) for n in range(40)]
    timestamp = utc_timestamp("2025-07-01T06:00:00")
    return write_input_tables(
        tmp_path_factory.mktemp("sizes"),
        fact_observations=[fact_row("A", day, 1) for day in days],
        raw_observations=[
            ("A", timestamp, n, day.isoformat(), "1", timestamp)
            for n, day in enumerate(days)
        ],
    )


def create_incompressible_df(spark):
    """Return about 38 MB of incompressible random data."""
    return spark.range(0, 600_000, numPartitions=4).select(
        *(rand(n).alias(f"value_{n}") for n in range(8))
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_partitions_are_not_coalesced_into_large_tasks(own):
    assert (
        create_incompressible_df(own).repartition("value_0").rdd.getNumPartitions() >= 4
    )


def test_series_shuffle_partitions_scale_with_fact_table_size(own, folder, monkeypatch):
    monkeypatch.setattr(
        session,
        "STORED_BYTES_PER_PARTITION",
        table_size(own, folder, "fact_observations") // 50,
    )
    for df in (
        QUERIES["period_rollup"](own, folder),
        yoy_changes(read_table(own, folder, "fact_observations")),
    ):
        assert ", 64), " in get_executed_plan(df)


def test_shuffle_partitions_never_decrease_and_respect_user_override(own):
    partition_counts = []
    for partitions in (1, 20, 1):
        session.scale_shuffle_partitions(
            own, partitions * session.STORED_BYTES_PER_PARTITION
        )
        partition_counts.append(own.conf.get(INITIAL_PARTITIONS_KEY, None))
    assert partition_counts == [None, "32", "32"]
    own.conf.set(INITIAL_PARTITIONS_KEY, "10")
    session.scale_shuffle_partitions(own, 1 << 40)
    assert own.conf.get(INITIAL_PARTITIONS_KEY) == "10"


def test_materialized_parquet_is_not_read_in_large_tasks(own):
    assert (
        session.materialize_parquet(
            create_incompressible_df(own), "noise"
        ).rdd.getNumPartitions()
        >= 5
    )


FEED_QUERIES = [
    "capture_changes",
    "revision_statistics",
    "point_in_time_snapshot",
]


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_feed_shuffle_partitions_scale_with_feed_size(own, folder, monkeypatch, name):
    monkeypatch.setattr(
        session,
        "STORED_BYTES_PER_PARTITION",
        table_size(own, folder, "raw_observations") // 50,
    )
    assert ", 64), " in get_executed_plan(QUERIES[name](own, folder))


BUILD_QUERIES = [
    "dashboard_refresh_after_flags",
    "declared_model_tests",
    "economic_dashboard",
    "end_to_end_refresh",
    "model_build_with_tests",
    "dashboard_incremental_refresh",
    "model_storage_overrides",
]


@pytest.mark.parametrize("name", BUILD_QUERIES)
def test_dashboard_shuffle_partitions_scale_with_fact_table_size(
    own, folder, monkeypatch, name
):
    def raise_with_plan(*args):
        raise InterruptedError(get_executed_plan(original_whole_dashboard(*args)))

    original_whole_dashboard = build.whole_dashboard
    monkeypatch.setattr(build, "whole_dashboard", raise_with_plan)
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(session, "AMPLE_PARTITIONS", 32)
    with pytest.raises(
        InterruptedError, match=r"hashpartitioning\(series_id#\d+, 32\)"
    ):
        QUERIES[name](own, folder)


def get_write_plans(spark, data_dir, query_name: str, table: str) -> list[str]:
    """Run a query and return the initial (pre-AQE) physical plans of its writes to a table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    start_ms = int(time.time() * 1000)
    QUERIES[query_name](spark, data_dir)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    java_executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = (java_executions.apply(i) for i in range(java_executions.size()))
    plans = (
        execution.physicalPlanDescription()
        for execution in executions
        if execution.submissionTime() >= start_ms
    )
    write_plans = [
        plan for plan in plans if re.search(rf"Arguments: file:\S+/{table}/", plan)
    ]
    return [
        plan.partition("\n\n")[0].rpartition("== Initial Plan ==")[2]
        for plan in write_plans
    ]


def has_sort_before_write(plan: str) -> bool:
    return re.search(r"WriteFiles.*\n(.*Project.*\n)*.*- Sort ", plan) is not None


def test_dashboard_is_written_without_extra_sort(own, folder):
    (plan,) = get_write_plans(own, folder, "economic_dashboard", "economic_dashboard")
    assert "Window" in plan and not has_sort_before_write(plan)


def find_pre_shuffle_sorts_and_aggregates(df) -> list[str]:
    """Return the sort and aggregate operators that process scan output before any shuffle."""
    stages = (
        part.rpartition("Exchange ")[2]
        for part in get_executed_plan(df).split("FileScan")[:-1]
    )
    return [
        operator
        for stage in stages
        for operator in re.findall(r"- (Sort|\w+Aggregate)\b", stage)
    ]


def test_declared_tests_do_not_sort_or_aggregate_before_shuffle(own, folder):
    assert (
        find_pre_shuffle_sorts_and_aggregates(
            QUERIES["declared_model_tests"](own, folder)
        )
        == []
    )


def test_model_tests_do_not_sort_or_aggregate_before_shuffle(own, folder):
    assert (
        find_pre_shuffle_sorts_and_aggregates(
            QUERIES["model_build_with_tests"](own, folder)
        )
        == []
    )


@pytest.fixture(scope="module")
def revised_folder(tmp_path_factory) -> str:
    timestamps = [
        utc_timestamp("2025-07-01T06:00:00") + timedelta(9 * n) for n in range(20)
    ]
    feed = [
        (
            series_id,
            timestamp,
            index,
            f"2025-0{index % 3 + 1}-01",
            str(timestamp.day * index),
            timestamp,
        )
        for series_id, capture_times in (
            ("LARGE", timestamps),
            ("SMALL", timestamps[::8]),
        )
        for timestamp in capture_times
        for index in range(5)
    ]
    return write_input_tables(tmp_path_factory.mktemp("revised"), raw_observations=feed)


@pytest.mark.parametrize("large_rows", [50, 500])
def test_revision_statistics_do_not_sort_or_aggregate_before_shuffle(
    own, revised_folder, monkeypatch, large_rows
):
    monkeypatch.setattr("bellwether.analytics.revisions.LARGE_SERIES_ROWS", large_rows)
    result = QUERIES["revision_statistics"](own, revised_folder)
    assert (
        find_pre_shuffle_sorts_and_aggregates(result),
        "salt" in get_executed_plan(result),
    ) == ([], large_rows == 50)
    assert_matches_sql(result, revised_folder, "revision_statistics")


@pytest.mark.parametrize("large_rows", [50, 500])
def test_snapshots_do_not_sort_or_aggregate_before_shuffle(
    own, revised_folder, monkeypatch, large_rows
):
    monkeypatch.setattr("bellwether.analytics.revisions.LARGE_SERIES_ROWS", large_rows)
    result = QUERIES["point_in_time_snapshot"](own, revised_folder)
    assert (
        find_pre_shuffle_sorts_and_aggregates(result),
        "salt" in get_executed_plan(result),
    ) == ([], large_rows == 50)
    assert_matches_sql(result, revised_folder, "point_in_time_snapshot")


def test_end_to_end_refresh_writes_dashboard_without_extra_sort(own, folder):
    (plan,) = get_write_plans(own, folder, "end_to_end_refresh", "economic_dashboard")
    assert "Window" in plan and not has_sort_before_write(plan)


def test_incremental_refresh_writes_initial_dashboard_without_extra_sort(own, folder):
    (plan,) = get_write_plans(
        own, folder, "dashboard_incremental_refresh", "economic_dashboard"
    )
    assert "Window" in plan and not has_sort_before_write(plan)


def test_refresh_selects_neighboring_rows_without_pre_shuffle_sort_or_aggregate(
    own, folder
):
    warehouse = create_scratch_warehouse(own, folder, "refresh", FACT)
    timestamp = utc_timestamp("2025-07-02T06:00:00")
    backfill(
        warehouse,
        make_df(
            own, [("A", timestamp, 0, "2025-01-20", "2", timestamp)], "raw_observations"
        ),
    )
    snapshot = warehouse.snapshot()
    neighbors = refresh._get_neighboring_rows(
        snapshot.read_base(FACT), refresh.find_changed_keys(snapshot, 0), 3
    )
    assert find_pre_shuffle_sorts_and_aggregates(neighbors) == []
    assert collect_column(neighbors, "observation_date") == [
        date(2025, 1, day) for day in range(17, 24)
    ]


def test_materialized_yoy_changes_are_written_without_extra_sort(own, folder):
    plans = get_write_plans(own, folder, "model_storage_overrides", "yoy_changes")
    assert [("Window" in plan, has_sort_before_write(plan)) for plan in plans] == [
        (True, False)
    ] * 2
