"""Indices for comparing series: rebased values, drawdowns and per-source composites."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, when

from bellwether.functions.dates import month_start
from bellwether.operators.metadata import with_source
from bellwether.operators.series import (
    monthly_changes,
    passed_rows,
    cumulative_window,
    series_window,
    with_change_moments,
)

BASE_DATE = date(2020, 1, 1)


def rebased_drawdown(fact_df: DataFrame, base_date: date = BASE_DATE) -> DataFrame:
    """Rebase each series to 100 at its first row on or after `base_date` and add the drawdown from its running peak."""
    obs_date = col("observation_date")
    value = col("value")
    base = col("base")
    peak = col("peak_value")
    return (
        passed_rows(fact_df)
        .withColumn(
            "base",
            min_by(value, when(obs_date >= base_date, obs_date)).over(series_window()),
        )
        .withColumn("index_value", when(base > 0, value / base * 100))
        .withColumn("peak_value", F.max(value).over(cumulative_window()))
        .withColumn(
            "peak_date", F.max(when(value == peak, obs_date)).over(cumulative_window())
        )
        .withColumn("drawdown_pct", when(peak > 0, (value - peak) / peak * 100))
        .drop("base")
    )


def composite_index(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Build a monthly index per source: 100 plus the cumulative sum of its series' mean standardized change."""
    # The average is partially aggregated map-side, so each source's window task only receives monthly rows.
    running_window = Window.partitionBy("source").orderBy("month_start")
    return (
        with_source(with_change_moments(monthly_changes(passed_rows(fact_df))), dim_df)
        .groupBy("source", month_start(col("month")).alias("month_start"))
        .agg(
            count("*").alias("n_series"),
            avg(col("change") / col("deviation")).alias("mean_change"),
        )
        .withColumn("index_level", 100 + F.sum("mean_change").over(running_window))
    )
