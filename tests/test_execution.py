"""Tests for the physical plan and session properties that the jobs rely on at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bellwether import session
from bellwether.jobs.load import parse_observations
from bellwether.operators.upsert import upsert_in_order
from bellwether.plans.models import economic_dashboard
from bellwether.queries import QUERIES
from bellwether.sources.landing import landing_table
from bellwether.sources.tables import read_table, read_tables
from tests.helpers import setting

SINGLE_SHUFFLE_QUERIES = """
    yoy_changes recession_indicator recession_by_series latest_n_per_series rolling_outliers calendar_yoy_changes
    monthly_panel_fill seasonal_adjustment rebased_index_drawdown turning_points series_profile series_coverage
    point_in_time_snapshot exponential_smoothing structural_breaks autoregressive_forecast
""".split()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
    ):
        yield explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (.*)", plan)


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_per_series_query_shuffles_once(spark, tiny_dir, plan_of, name):
    (shuffle,) = find_shuffles(plan_of(QUERIES[name](spark, tiny_dir)))
    assert shuffle.startswith("hashpartitioning(series_id")


def test_recession_indicator_pushes_down_filters_and_prunes_columns(
    spark, tiny_dir, plan_of
):
    plan = plan_of(QUERIES["recession_indicator"](spark, tiny_dir))
    assert (
        "EqualTo(series_id,UNRATE)" in plan and "EqualTo(quality_flag,PASSED)" in plan
    )
    assert (
        "ReadSchema: struct<series_id:string,observation_date:date,value:double,quality_flag:string>"
        in plan
    )


def test_dashboard_shuffles_observations_and_metadata_once_each(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        economic_dashboard(
            *read_tables(spark, tiny_dir, "fact_observations", "dim_series")
        )
    )
    assert (
        len(find_shuffles(plan)),
        plan.count("Window ["),
        plan.count("BroadcastHashJoin"),
    ) == (2, 1, 1)


def test_asof_join_does_not_shuffle_observations(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["regime_asof_join"](spark, tiny_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning(day" not in plan
        and "NestedLoop" not in plan
    )


def test_load_parses_once_limits_duplicate_keys_early_and_shuffles_target_once(
    spark, tiny_dir, plan_of
):
    landing = landing_table(spark, tiny_dir)
    updates_df = parse_observations(landing.read(landing.days()[:1])).filter(
        "is_usable"
    )
    fact_df = read_table(spark, tiny_dir, "fact_observations").withColumn(
        "source_key", lit("")
    )
    plan = plan_of(upsert_in_order(fact_df, updates_df, ("source_key", "obs_index")))
    assert plan.count("from_json(") == 1
    assert re.search(r"WindowGroupLimit .*, 2, Partial", plan)
    assert "StringStartsWith(object_key,raw/2025/06/30/)" in plan
    assert len(find_shuffles(plan)) == 2


def test_capture_changes_uses_one_scan_and_no_join(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["capture_changes"](spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)


def test_broadcast_if_small_respects_max_rows(spark, plan_of):
    large_df = spark.range(1000)
    small_df = spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(session.broadcast_if_small(small_df, max_rows=10), "id")
    )
    assert "SortMergeJoin" in plan_of(
        large_df.join(session.broadcast_if_small(small_df, max_rows=9), "id")
    )


def test_checkpoints_are_written_to_shared_folder(spark):
    folder = Path(spark.conf.get(session.SHARED_FOLDER_SETTING))
    existing_checkpoints = set(folder.glob("*/rdd-*"))
    assert session.checkpoint(spark.range(5)).count() == 5
    assert len(set(folder.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert session.run_folder(spark, "work").startswith(f"{folder}/work_")


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.shared_folder(cluster_session)


def test_session_tuning_preserves_user_config(spark):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.files.openCostInBytes", "1m")
    assert (
        session.tuned(user_session).conf.get("spark.sql.files.openCostInBytes") == "1m"
    )
    assert user_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
