"""Test that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, when

from bellwether.analytics import sketches
from bellwether.sources.tables import read_table
from tests.helpers import to_sorted_pandas, run_reference_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_changes_within_rank_tolerance(spark, data_dir):
    rows = run_reference_sql(data_dir, "passed_rows", "series_id", "observation_date")
    previous = rows.groupby("series_id").value.shift().replace(0, np.nan)
    changes = ((rows.value - previous) / previous * 100).dropna()
    changes_by_year = {
        year: np.sort(group)
        for year, group in changes.groupby(
            rows.observation_date.map(lambda day: day.year)
        )
    }

    actual = to_sorted_pandas(
        sketches.change_quantiles(read_table(spark, data_dir, "fact_observations")),
        "quantile",
    )
    assert len(actual) == 5 * len(changes_by_year)
    assert actual.groupby("obs_year").change_pct.is_monotonic_increasing.all()
    for year, quantile, count, change in actual.itertuples(index=False):
        min_rank = np.searchsorted(changes_by_year[year], change) + 1
        max_rank = np.searchsorted(changes_by_year[year], change, "right")
        tolerance = count / sketches.QUANTILE_ACCURACY + 1
        assert count == len(changes_by_year[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= float(quantile) * count <= max_rank + tolerance


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    feed = pd.read_parquet(f"{data_dir}/raw_observations.parquet")
    feed_by_period = {
        str(month): group
        for month, group in feed.groupby(
            feed.landed_ts.dt.tz_localize(None).dt.to_period("M")
        )
    }
    feed_by_period["all"] = feed
    actual = sketches.distinct_counts(
        read_table(spark, data_dir, "raw_observations")
    ).collect()
    assert sorted(row.period for row in actual) == sorted(feed_by_period)
    for period, num_rows, num_series, num_observations in actual:
        group = feed_by_period[period]
        assert num_rows == len(group)
        assert num_series == pytest.approx(group.series_id.nunique(), rel=0.03)
        assert num_observations == pytest.approx(
            len(group[["series_id", "date_text"]].dropna().drop_duplicates()), rel=0.03
        )


@pytest.mark.parametrize("position", ["id", "999999 - id", "pmod(id * 7919, 1000000)"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, position):
    row_index = expr(position)
    series_id = (
        when(row_index < 300_000, "third")
        .when(row_index < 305_000, "just heavy")
        .when(row_index < 307_499, "just light")
        .otherwise(row_index.cast("string"))
    )
    feed = spark.range(1_000_000, numPartitions=6).select(series_id.alias("series_id"))
    actual = sketches.heavy_series(feed).collect()
    assert {row.total_rows for row in actual} == {1_000_000}
    assert {row.series_id: row.approx_rows for row in actual} == pytest.approx(
        {"third": 300_000, "just heavy": 5_000}, abs=1_000
    )
