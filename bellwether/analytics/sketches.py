"""Approximate aggregates based on mergeable sketches, which use fixed memory and avoid shuffling rows.

Large sketches are merged in two stages, so that no single task receives a sketch from every map task.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    substring,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
)

from bellwether.functions.dates import utc_day
from bellwether.operators.series import ordered_series_window, passed_rows

QUANTILES = ("0.05", "0.25", "0.50", "0.75", "0.95")

# Rank error of at most 1/2000; distinct counts with a standard error of 0.8%.
QUANTILE_ACCURACY = 2000
HLL_PRECISION_BITS = 14

MERGE_GROUPS = 256


def change_quantiles(
    fact: DataFrame, quantiles: Sequence[str] = QUANTILES
) -> DataFrame:
    """Estimate yearly quantiles of the row-to-row percentage changes across all series."""
    previous = lag("value").over(ordered_series_window())
    levels = array(
        *[lit(Decimal(quantile)).cast("decimal(3,2)") for quantile in quantiles]
    )
    return (
        passed_rows(fact)
        .select(
            year("observation_date").alias("obs_year"),
            (try_divide(col("value") - previous, previous) * 100).alias("change"),
        )
        .filter(col("change").isNotNull())
        .groupBy("obs_year")
        .agg(
            count("*").alias("n_changes"),
            percentile_approx(
                "change", [float(quantile) for quantile in quantiles], QUANTILE_ACCURACY
            ).alias("cuts"),
        )
        .select(
            "obs_year",
            "n_changes",
            explode(map_from_arrays(levels, "cuts")).alias("quantile", "change_pct"),
        )
        .select("obs_year", "quantile", "n_changes", "change_pct")
    )


def distinct_counts(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and (series, date) pairs per landing month and for period `all`."""
    hashed_keys = {
        "approx_series": xxhash64("series_id"),
        "approx_observations": when(
            col("date_text").isNotNull(), xxhash64("series_id", "date_text")
        ),
    }
    month = trunc(utc_day("landed_ts"), "month").alias("month")
    partial_sketches = feed.groupBy(
        month, (spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(key, HLL_PRECISION_BITS).alias(name)
            for name, key in hashed_keys.items()
        ],
    )
    final_aggs = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashed_keys],
    ]
    monthly_df = partial_sketches.groupBy(
        substring(col("month").cast("string"), 1, 7).alias("period")
    ).agg(*final_aggs)
    return monthly_df.unionByName(
        partial_sketches.agg(*final_aggs).withColumn("period", lit("all"))
    )


def heavy_series(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: every series with at least `min_share` of the feed's rows, and none with under half of that."""
    # The sketch's error is under 4 / `max_tracked` of the rows, well within the 25% margin on `min_share` below.
    max_tracked = round(40 / min_share)
    top_k = round(2 / min_share)
    # Group by a constant so that empty tasks skip the merge; Spark can't combine zero sketches.
    merged_sketch = (
        feed.groupBy((spark_partition_id() % MERGE_GROUPS).alias("group"))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(series_id, {max_tracked})").alias("sketch"),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    top_series = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (series_id, approx_rows)",
        "total_rows",
    )
    return top_series.filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
