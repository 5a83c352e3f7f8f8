"""Window operators over stored series.

These partition by series, which is safe at any table size because the fact table's key limits a series to one
row per calendar day: a century of daily data is 36,525 rows, and the full date range accepted by the load is
3.7 million. The table grows by adding series. The capture feed has no such bound; see the `hot_keys` module.
"""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, stddev_samp, when

from bellwether.functions import metrics
from bellwether.functions.dates import month_number
from bellwether.rules import DEFAULT_RULES, Rules

MIN_MONTHLY_CHANGES = 24


def series_window() -> WindowSpec:
    return Window.partitionBy("series_id")


def ordered_series_window(order: str = "observation_date") -> WindowSpec:
    return series_window().orderBy(order)


def cumulative_window(order: str = "observation_date") -> WindowSpec:
    return ordered_series_window(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a window of `num_rows` rows ending at the current row, or fewer at the start of a series."""
    return ordered_series_window().rowsBetween(1 - num_rows, Window.currentRow)


def passed_rows(fact: DataFrame) -> DataFrame:
    """Return `series_id`, `observation_date` and `value` for rows that have a value and passed quality checks."""
    return fact.filter(metrics.is_passed()).select(
        "series_id", "observation_date", "value"
    )


def with_recession_gap(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the recession `gap`: the short moving average (`short_mean`) minus the trailing-year low (`year_low`)."""
    rolling_stats = {
        "short_mean": avg("value").over(trailing_window(rules.short_rows)),
        "year_low": F.min("value").over(trailing_window(rules.year_rows)),
    }
    return df.withColumns(rolling_stats).withColumn(
        "gap", col("short_mean") - col("year_low")
    )


def last_row_per_month(df: DataFrame) -> DataFrame:
    """Return the last row per series and calendar month, with the month number as `month`.

    Shares its shuffle and sort with the upstream and downstream windows.
    """
    return (
        df.withColumn("month", month_number("observation_date"))
        .withColumn("next_month", lead("month").over(ordered_series_window()))
        .filter(~col("month").eqNullSafe(col("next_month")))
        .drop("next_month")
    )


def monthly_changes(df: DataFrame) -> DataFrame:
    """Return `series_id`, `month` and `change`, the month's last value minus that of the previous calendar month."""
    is_consecutive = lag("month").over(ordered_series_window()) == col("month") - 1
    change = when(
        is_consecutive, col("value") - lag("value").over(ordered_series_window())
    )
    changes = last_row_per_month(df).select(
        "series_id", "month", change.alias("change")
    )
    return changes.filter(col("change").isNotNull())


def with_change_moments(
    changes: DataFrame, min_changes: int = MIN_MONTHLY_CHANGES
) -> DataFrame:
    """Add the `mean` and sample standard `deviation` of each series' changes.

    Keeps only series with at least `min_changes` changes that are not all equal. Series with a NaN or infinite
    change are also dropped, since it would propagate to every cross-series statistic.
    """
    window = series_window()
    stddev = col("deviation")
    has_variance = F.min("change").over(window) < F.max("change").over(window)
    moments = {
        "mean": avg("change").over(window),
        "deviation": stddev_samp("change").over(window),
        "kept": has_variance & (count("*").over(window) >= min_changes),
    }
    return (
        changes.withColumns(moments)
        .filter(col("kept") & (stddev > 0) & (stddev < math.inf))
        .drop("kept")
    )
