"""Lookups against the manually maintained series metadata and downturn labels, which may have duplicate keys.

Both tables grow with the number of series, so there are no broadcast hints here: Spark broadcasts them only
while their measured size allows it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, expr, lit, when

from bellwether.functions.parsing import matches_keyword
from bellwether.operators.series import ordered_series_window
from bellwether.rules import UNEMPLOYMENT_UNITS, UNKNOWN_SOURCE

_OPEN_END_DATE = "DATE '9999-12-31'"


def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Keep rows whose `series_id` appears in `series`. Duplicates in `series` have no effect."""
    return df.join(series.select("series_id").distinct(), "series_id", "left_semi")


def unemployment_series(dim: DataFrame) -> DataFrame:
    return dim.filter(col("units") == UNEMPLOYMENT_UNITS).select("series_id")


def series_with_frequency(dim: DataFrame, *frequencies: str) -> DataFrame:
    """Return the series whose declared frequency is in `frequencies`, ignoring ASCII case and surrounding spaces."""
    return dim.filter(matches_keyword(col("frequency"), *frequencies)).select(
        "series_id"
    )


def with_source(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Add a single `source` per series: its minimum value in `dim`, or UNKNOWN if there is none."""
    sources = dim.groupBy("series_id").agg(F.min("source").alias("source"))
    return df.join(sources, "series_id", "left").fillna(UNKNOWN_SOURCE, "source")


def deduplicate_downturns(labels: DataFrame) -> DataFrame:
    """Return one row per series and `start_date`, with the latest `end_date`, or null if any label is open-ended."""
    all_closed = bool_and(col("end_date").isNotNull())
    return labels.groupBy("series_id", "start_date").agg(
        when(all_closed, F.max("end_date")).alias("end_date")
    )


def with_downturn_flag(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `in_downturn`: whether the row's date falls within any label for its series, bounds inclusive.

    Unions the label start dates with the rows and takes a running maximum of the end dates, which
    avoids joining every row to every label.
    """
    label_starts = deduplicate_downturns(labels).select(
        "series_id",
        col("start_date").alias("observation_date"),
        coalesce("end_date", expr(_OPEN_END_DATE)).alias("label_end"),
    )
    in_downturn = F.max("label_end").over(ordered_series_window()) >= col(
        "observation_date"
    )
    return (
        df.unionByName(label_starts, allowMissingColumns=True)
        .withColumn("in_downturn", coalesce(in_downturn, lit(False)))
        .filter(col("label_end").isNull())
        .drop("label_end")
    )
