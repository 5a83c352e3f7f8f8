"""Infer each series' frequency from its observation dates, since the manually maintained metadata may be wrong."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lag, lit, when

from bellwether.functions.parsing import normalize_keyword
from bellwether.operators.series import ordered_series_window, passed_rows
from bellwether.rules import FREQUENCIES

# Inclusive (min, max) bounds on the median interval, in days, for each of the `FREQUENCIES`.
_FREQUENCY_DAY_RANGES = dict(
    zip(FREQUENCIES, ((1, 4), (5, 10), (28, 31), (89, 92), (365, 366)))
)


def _median_intervals(df: DataFrame) -> DataFrame:
    interval_days = datediff(
        "observation_date", lag("observation_date").over(ordered_series_window())
    )
    median_interval = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY step)").cast(
        "int"
    )
    return (
        df.withColumn("step", interval_days)
        .groupBy("series_id")
        .agg(
            F.max("observation_date").alias("last_date"),
            median_interval.alias("usual_step_days"),
        )
    )


def compute_series_spacing(fact: DataFrame) -> DataFrame:
    """Return each series' `last_date` and lower median interval (`usual_step_days`) over rows that passed quality."""
    return _median_intervals(passed_rows(fact))


def frequency_from_spacing() -> Column:
    """Return the frequency whose range contains `usual_step_days`, or null for an irregular series."""
    return coalesce(
        *[
            when(col("usual_step_days").between(*days), name)
            for name, days in _FREQUENCY_DAY_RANGES.items()
        ]
    )


def infer_frequencies(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Infer a `frequency` for every stored series from its median interval.

    Picks the lowest frequency whose minimum interval is met, which tolerates skipped periods. All dates are used,
    regardless of quality flag. Only single-row series fall back to the metadata, and then default to monthly.
    """
    interval = col("usual_step_days")
    candidates = [
        when(interval >= min_days, name)
        for name, (min_days, _) in reversed(_FREQUENCY_DAY_RANGES.items())
    ]
    declared = dim.groupBy("series_id").agg(
        F.min(normalize_keyword(col("frequency"), FREQUENCIES)).alias("listed")
    )
    frequency = coalesce(*candidates, "listed", lit("Monthly")).alias("frequency")
    return (
        _median_intervals(fact)
        .join(declared, "series_id", "left")
        .select("series_id", frequency)
    )
