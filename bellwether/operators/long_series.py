"""Trailing windows over series that are too long for one task, using overlapping decade partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    desc,
    explode,
    floor,
    struct,
    year,
)

from bellwether.operators.series import ordered_series_window
from bellwether.operators.upsert import first_per_key

LONG_SERIES_ROWS = 50_000


def _decade() -> Column:
    return floor(year("observation_date") / 10)


def apply_by_decade(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], lookback: int
) -> DataFrame:
    """Apply `transform` to `df`, partitioned by series and decade.

    `transform` must operate per `series_id`, preserve that column and the date, and look back at most `lookback`
    rows. The overlap is selected by row position rather than by date, so the result is exact across any gap.
    """
    decade_df = df.withColumn("decade", _decade())
    trailing_rows = first_per_key(
        decade_df, ["series_id", "decade"], [desc("observation_date")], lookback
    ).drop("place")
    target_decades = collect_set("decade").over(
        ordered_series_window().rowsBetween(1, lookback)
    )
    overlap = (
        trailing_rows.withColumn(
            "reached", array_except(target_decades, array("decade"))
        )
        .withColumn("decade", explode("reached"))
        .drop("reached")
    )
    rekeyed = (
        decade_df.unionByName(overlap)
        .withColumn("series_id", struct("series_id", "decade"))
        .drop("decade")
    )
    transformed = transform(rekeyed).filter(col("series_id.decade") == _decade())
    return transformed.withColumn("series_id", col("series_id.series_id"))
