"""Reports on the quality log. Both first reduce it to one row per series and day to avoid double-counting reruns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lead,
    sequence,
    try_divide,
    when,
)

from bellwether.operators.series import ordered_series_window, cumulative_window
from bellwether.operators.upsert import first_per_key
from bellwether.rules import WARNING


def daily_scorecard(log_df: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute daily load quality metrics from each series' latest run of the day, including days with no runs."""
    order_by = [
        desc("run_ts"),
        desc("passed_records"),
        desc("total_records"),
        asc("status"),
    ]
    agg_exprs = {
        "series_loaded": count("*"),
        "series_warned": count_if(col("status") == WARNING),
        "total_records": F.sum("total_records"),
        "passed_records": F.sum("passed_records"),
    }
    daily = first_per_key(log_df, ["run_date", "series_id"], order_by).groupBy(
        "run_date"
    )
    daily = daily.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])

    # The unpartitioned window only sees one row per day. Each row is exploded to fill the date gap after it.
    date_window = Window.orderBy("run_date")
    fill_end_date = coalesce(
        date_sub(lead("run_date").over(date_window), 1), "run_date"
    )
    has_run = col("day") == col("run_date")
    zero_filled_cols = [
        when(has_run, col(name)).otherwise(0).alias(name) for name in agg_exprs
    ]
    filled_df = (
        daily.withColumn("until", fill_end_date)
        .withColumn("day", explode(sequence("run_date", "until")))
        .select(col("day").alias("run_date"), *zero_filled_cols)
    )
    trailing_window = date_window.rowsBetween(1 - trailing_days, 0)

    def compute_pass_pct(passed: Column, total: Column) -> Column:
        return try_divide(passed, total) * 100

    return filled_df.withColumns(
        {
            "pass_pct": compute_pass_pct(col("passed_records"), col("total_records")),
            "pass_pct_7d": compute_pass_pct(
                F.sum("passed_records").over(trailing_window),
                F.sum("total_records").over(trailing_window),
            ),
        }
    )


def warning_streaks(log_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive logged days on which every load of a series had a warning."""
    daily_df = log_df.groupBy("series_id", "run_date").agg(
        bool_and(col("status") == WARNING).alias("is_bad"),
        F.min("quality_score").alias("score"),
    )
    streak_cols = {
        "good_days_before": count_if(~col("is_bad")).over(
            cumulative_window("run_date")
        ),
        "is_last": lead("run_date").over(ordered_series_window("run_date")).isNull(),
    }
    return (
        daily_df.withColumns(streak_cols)
        .filter("is_bad")
        .groupBy("series_id", "good_days_before")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            count("*").cast("int").alias("bad_days"),
            F.min("score").alias("worst_score"),
            bool_or("is_last").alias("is_open"),
        )
        .filter(col("bad_days") >= min_days)
        .drop("good_days_before")
    )
