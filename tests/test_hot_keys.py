"""Tests that the skew-handling operators match their naive equivalents and distribute hot keys across tasks."""

import random
from datetime import date, timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id, xxhash64

from bellwether.analytics.revisions import version_history
from bellwether.operators import hot_keys
from bellwether.operators.components import connected_components
from bellwether.plans import models
from bellwether.sources.tables import read_table
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    fact_row,
    make_df,
    to_sorted_rows,
    setting,
)

EVENT_SCHEMA = "key string, time timestamp, value double"


def generate_bursty_events() -> list[tuple]:
    rng, rows = random.Random(3), []
    for key, count in (("hot", 600), ("warm", 40), ("single", 1)):
        event_ts, value = DEFAULT_TIMESTAMP, 0.0
        for _ in range(count):
            event_ts += timedelta(seconds=rng.choice((0.001, 1, 5, 20, 200)))
            value = rng.choice((value, value, value, 1.0, 2.0, None))
            rows.append((key, event_ts, value))
    return rows


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. The hash stops Spark from pruning upstream computation."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("size"), F.max(xxhash64(*df.columns))
    )
    sizes = [row["size"] for row in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("operator", [hot_keys.value_runs, hot_keys.sliced_value_runs])
def test_value_runs_match_python_reference(spark, operator):
    events, expected = generate_bursty_events(), []
    for key, key_events in groupby(events, key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, key=lambda event: event[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n, run[0][2], run[0][1], end, len(run))
            for n, (run, end) in enumerate(zip(runs, end_times), 1)
        ]
    schema = "key string, run long, value double, start timestamp, end timestamp, length long"
    assert_same_rows(
        operator(make_df(spark, events, EVENT_SCHEMA), ["key"], "time", "value"),
        arrow_table(expected, schema),
    )


def test_version_history_with_hot_keys_matches_reference_sql(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "raw_observations")
    assert (
        0
        < len(hot_keys.find_hot_keys(feed_df, "series_id", 80))
        < feed_df.select("series_id").distinct().count()
    )
    assert_matches_sql(
        version_history(feed_df, hot_rows=80), odd_dir, "revision_history"
    )


def test_with_previous_matches_window_lag(spark):
    events_df = make_df(spark, generate_bursty_events(), EVENT_SCHEMA)
    expected_df = events_df.withColumn(
        "before", lag("time").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        hot_keys.with_previous(events_df, ["key"], "time", col("time"), "before"),
        expected_df,
    )


def test_group_totals_match_window_aggregates_without_skew(spark):
    events_df = make_df(spark, generate_bursty_events(), EVENT_SCHEMA)
    window = Window.partitionBy("key")
    expected_df = events_df.withColumns(
        {"total": F.sum("value").over(window), "last": F.max("time").over(window)}
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        salted_df = hot_keys.with_group_totals(
            events_df, ["key"], "time", total=(F.sum, "value"), last=(F.max, "time")
        )
        assert_same_rows(salted_df, expected_df)
        assert max_partition_fraction(salted_df) < 0.25


def test_skew_safe_join_on_duplicate_keys_matches_left_join_without_skew(spark):
    left_df = make_df(
        spark,
        product(("copies", "variants", "plain", "absent"), (1, 2)),
        "id string, n int",
    )
    hot_key_rows = [("copies", None)] * 2500 + [
        ("variants", f"v{n % 900}") for n in range(1000)
    ]
    other_rows = (
        [("plain", "a"), ("plain", "b")]
        + [(None, "no id")] * 200
        + [("no rows", "x")] * 200
    )
    lookup_df = make_df(spark, hot_key_rows + other_rows, "id string, name string")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = hot_keys.skew_safe_left_join(left_df, lookup_df, "id")
        assert_same_rows(joined_df, left_df.join(lookup_df, "id", "left"))
        assert max_partition_fraction(joined_df) < 0.25


def test_splitting_long_series_reduces_skew_without_changing_dashboard(spark):
    rng = random.Random(2)
    start_date = date(1700, 1, 1)
    # UNRATE has many rows per decade. For SPARSE, a 12-row lookback spans several decades, some of them empty.
    row_counts = {"UNRATE": 1500, "SPARSE": 70, "SHORT": 20}
    rows = [
        fact_row(series_id, start_date + timedelta(offset), round(rng.uniform(3, 9), 1))
        for series_id, row_count in row_counts.items()
        for offset in rng.sample(range(118_000), row_count)
    ]
    staging_df = models.staging_observations(make_df(spark, rows, "fact_observations"))
    changes_df = models.CHANGES.over(staging_df)
    dim_df = make_df(
        spark,
        [
            (series_id, "Name", None, None, None)
            for series_id in (*row_counts, "SPARSE")
        ],
        "dim_series",
    )
    inputs = (staging_df, changes_df, models.RECESSION.over(changes_df), dim_df)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        unsplit_df = models.whole_dashboard(*inputs)
        split_df = models.whole_dashboard(*inputs, long_rows=50)
        assert to_sorted_rows(split_df) == to_sorted_rows(unsplit_df)
        assert (
            max_partition_fraction(split_df)
            < 0.3
            < 0.9
            < max_partition_fraction(unsplit_df)
        )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = list(range(120))
    random.Random(5).shuffle(nodes)
    edges = [
        *zip(nodes, nodes[1:]),
        *[(500, leaf) for leaf in range(200, 260)],
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    expected = (
        [(node, 0) for node in range(1, 120)]
        + [(node, 200) for node in (*range(201, 260), 500)]
        + [(902, 901)]
    )
    assert (
        to_sorted_rows(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )
