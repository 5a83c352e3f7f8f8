"""Dashboard extracts built on the `yoy_changes` model: latest observations, top movers and a diffusion index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lead, max_by, try_divide

from bellwether.functions import metrics
from bellwether.functions.dates import month_start
from bellwether.operators.metadata import with_source
from bellwether.operators.series import (
    ordered_series_window,
    last_row_per_month,
    series_window,
)
from bellwether.operators.upsert import first_per_key
from bellwether.plans.models import yoy_changes
from bellwether.rules import DEFAULT_RULES, Rules


def latest_observations(
    fact_df: DataFrame, catalog_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest observation per series, with the fraction of its history at or below that value."""
    latest_value = max_by("current_value", "observation_date").over(series_window())
    at_or_below_latest = (col("current_value") <= col("latest_value")).cast("double")
    return (
        yoy_changes(fact_df, rules)
        .withColumns(
            {
                "latest_value": latest_value,
                "next_date": lead("observation_date").over(ordered_series_window()),
            }
        )
        .withColumn("history_share", avg(at_or_below_latest).over(series_window()))
        .filter(col("next_date").isNull())
        .join(catalog_df, "series_id", "left")
        .select(
            "series_id",
            "series_name",
            "observation_date",
            "current_value",
            "yoy_change_pct",
            "mom_change_pct",
            metrics.trend_direction("mom_change_pct").alias("trend_direction"),
            metrics.value_status("current_value", "rolling_12mo_avg", rules).alias(
                "value_status"
            ),
            "history_share",
        )
    )


def top_movers(
    fact_df: DataFrame, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the largest year-over-year increases and decreases per month, using each series' last row in the month."""
    group_cols = {
        "month_start": month_start(col("month")),
        "direction": metrics.trend_direction("yoy_change_pct"),
    }
    candidates_df = (
        last_row_per_month(yoy_changes(fact_df, rules))
        .filter(col("yoy_change_pct") != 0)
        .withColumns(group_cols)
    )
    ranked_df = first_per_key(
        candidates_df,
        list(group_cols),
        [F.abs("yoy_change_pct").desc(), "series_id"],
        top_n,
    )
    return ranked_df.select(
        *group_cols, "place", "series_id", "observation_date", "yoy_change_pct"
    )


def diffusion_index(
    fact_df: DataFrame, dim_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the percentage of rising series per source and month, giving flat series half weight."""
    # Fall back to the unrounded change so a percentage that overflows still gets a trend direction.
    unrounded_change = try_divide(
        col("current_value") - col("value_1mo_ago"), "value_1mo_ago"
    )
    trends_df = (
        last_row_per_month(yoy_changes(fact_df, rules))
        .withColumn("change", coalesce("mom_change_pct", unrounded_change))
        .select("series_id", "month", metrics.trend_direction("change").alias("trend"))
    )
    trend_counts = [
        count_if(col("trend") == trend).alias(f"n_{trend.lower()}")
        for trend in ("UP", "DOWN", "FLAT")
    ]
    n_up = col("n_up")
    n_down = col("n_down")
    n_flat = col("n_flat")
    return (
        with_source(trends_df, dim_df)
        .groupBy("source", month_start(col("month")).alias("month_start"))
        .agg(*trend_counts)
        .withColumn(
            "diffusion_index", 100 * (n_up + n_flat / 2) / (n_up + n_down + n_flat)
        )
    )
