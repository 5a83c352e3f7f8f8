"""Calendar-based transforms: year-over-year changes, period aggregates, monthly panels and seasonal adjustment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from bellwether.functions import metrics
from bellwether.functions.dates import month_start
from bellwether.operators.series import (
    ordered_series_window,
    last_row_per_month,
    passed_rows,
    series_window,
)
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.schemas import FACT_KEY

GRAINS = ("month", "quarter", "year")

# Padding every month to 31 days puts the same date in the previous year at this constant offset.
_PADDED_YEAR_DAYS = 12 * 31


def calendar_changes(
    fact_df: DataFrame, tolerance_days: int = 7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the change from the latest row on, or up to `tolerance_days` before, the same date a year earlier.

    `row_lag_agrees` indicates whether the models' row-based lag selects the same base row.
    """
    obs_date = col("observation_date")
    day_window = ordered_series_window("padded_day")
    # Widen the range: padding less than doubles a span of days, apart from the extra days at the end of February.
    prior_year_window = day_window.rangeBetween(
        -_PADDED_YEAR_DAYS - 2 * tolerance_days - 4, -_PADDED_YEAR_DAYS
    )
    prior_year_cols = {
        "near_date": last(obs_date).over(prior_year_window),
        "near_value": last("value").over(prior_year_window),
        "row_lag_date": lag(obs_date, rules.year_rows).over(day_window),
    }
    is_within_tolerance = (
        datediff(add_months(obs_date, -12), "near_date") <= tolerance_days
    )
    return (
        passed_rows(fact_df)
        .withColumn(
            "padded_day",
            year(obs_date) * _PADDED_YEAR_DAYS
            + F.month(obs_date) * 31
            + dayofmonth(obs_date),
        )
        .withColumns(prior_year_cols)
        .withColumns(
            {
                f"base_{name}": when(is_within_tolerance, col(f"near_{name}"))
                for name in ("date", "value")
            }
        )
        .select(
            *FACT_KEY,
            "value",
            "base_date",
            "base_value",
            metrics.pct_change("value", "base_value").alias("yoy_change_pct"),
            coalesce(col("base_date") == col("row_lag_date"), lit(False)).alias(
                "row_lag_agrees"
            ),
        )
    )


def period_aggregates(fact_df: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max, open and close of every series per month, quarter and year."""
    # Quarters and years roll up exactly from monthly aggregates. Repartition by series so both steps share one shuffle.
    monthly_df = (
        passed_rows(fact_df)
        .repartition("series_id")
        .groupBy("series_id", trunc("observation_date", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            F.sum("value").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            min_by("value", "observation_date").alias("open"),
            max_by("value", "observation_date").alias("close"),
        )
    )
    periods = [
        struct(lit(grain).alias("grain"), trunc("month", grain).alias("period_start"))
        for grain in GRAINS
    ]
    return (
        monthly_df.select("*", inline(array(*periods)))
        .groupBy("series_id", "grain", "period_start")
        .agg(
            F.sum("rows").alias("n_observations"),
            (F.sum("total") / F.sum("rows")).alias("mean_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            min_by("open", "month").alias("open_value"),
            max_by("close", "month").alias("close_value"),
        )
    )


def monthly_panel(fact_df: DataFrame) -> DataFrame:
    """Resample every series to monthly frequency, with forward-filled and linearly interpolated values for gaps."""
    value = col("value")
    months_since = col("months_since")
    lead_cols = {
        "span": coalesce(
            lead("month").over(ordered_series_window()) - col("month"), lit(1)
        ),
        "next_value": lead("value").over(ordered_series_window()),
    }
    interpolated = value + (col("next_value") - value) * months_since / col("span")
    return (
        last_row_per_month(passed_rows(fact_df))
        .withColumns(lead_cols)
        .withColumn("months_since", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "series_id",
            month_start(col("month") + months_since).alias("month_start"),
            when(months_since == 0, value).alias("observed_value"),
            value.alias("carried_value"),
            when(months_since == 0, value)
            .otherwise(interpolated)
            .alias("interpolated_value"),
            months_since,
        )
    )


def pivot_year_by_month(fact_df: DataFrame) -> DataFrame:
    """Pivot to one row per series and year, with each month's last value in columns `m01` to `m12`."""
    obs_date = col("observation_date")
    month_cols = {
        f"m{month:02d}": max_by("value", when(F.month(obs_date) == month, obs_date))
        for month in range(1, 13)
    }
    return (
        passed_rows(fact_df)
        .groupBy("series_id", year(obs_date).alias("obs_year"))
        .agg(*[expr.alias(name) for name, expr in month_cols.items()])
        .withColumn(
            "months_present",
            sum(col(name).isNotNull().cast("int") for name in month_cols),
        )
    )


def seasonal_adjustment(fact_df: DataFrame) -> DataFrame:
    """Apply classical additive decomposition: a centered 2x12 moving average and a fixed effect per calendar month."""
    month_window = ordered_series_window("month")
    outer_window = month_window.rangeBetween(-6, 6)
    inner_window = month_window.rangeBetween(-5, 5)
    trend = when(
        count("*").over(outer_window) == 13,
        (F.sum("value").over(outer_window) + F.sum("value").over(inner_window)) / 24,
    )
    season_window = Window.partitionBy("series_id", col("month") % 12)
    season_cols = {
        "effect": avg(col("value") - col("trend")).over(season_window),
        "is_first_of_season": col("month") == F.min("month").over(season_window),
    }
    deduped_effect = when(col("is_first_of_season"), col("effect"))
    centered_effect = when(
        count(deduped_effect).over(series_window()) == 12,
        col("effect") - avg(deduped_effect).over(series_window()),
    )
    return (
        last_row_per_month(passed_rows(fact_df))
        .withColumn("trend", trend)
        .withColumns(season_cols)
        .withColumns(
            {"month_start": month_start(col("month")), "seasonal": centered_effect}
        )
        .select("series_id", "month_start", "value", "trend", "seasonal")
        .withColumn("adjusted", col("value") - col("seasonal"))
    )
