"""Parse raw feed text into typed observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, when

from bellwether.functions import parsing
from bellwether.schemas import CAPTURE_KEY


def validate_observations(raw_df: DataFrame) -> DataFrame:
    """Add `observation_date` and `value` (null if unparseable), `is_usable`, and a `status` reason code."""
    observation_date = col("observation_date")
    value = col("value")
    value_text = col("value_text")
    parsed_cols = {
        "observation_date": parsing.parse_date(col("date_text")),
        "value": parsing.parse_number(value_text),
    }
    status = (
        when(parsing.is_missing(value_text), "missing")
        .when(value.isNull(), "not_numeric")
        .when(observation_date.isNull(), "bad_date")
        .otherwise("ok")
    )
    validation_cols = {
        "is_usable": observation_date.isNotNull() & value.isNotNull(),
        "status": status,
    }
    return raw_df.withColumns(parsed_cols).withColumns(validation_cols)


def filter_usable(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid date and a numeric value, and cast both. Each pattern is matched once per row."""
    date_text = col("date_text")
    value_text = col("value_text")
    return (
        raw_df.filter(
            parsing.looks_like_date(date_text) & parsing.is_number(value_text)
        )
        .withColumns(
            {
                "observation_date": date_text.try_cast("date"),
                "value": parsing.cast_number(value_text),
            }
        )
        .filter(col("observation_date").isNotNull())
        .drop("date_text", "value_text")
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the last listed value per capture and date from `filter_usable` output, pre-aggregating map-side."""
    return observations.groupBy(*CAPTURE_KEY, "observation_date").agg(
        max_by("value", "obs_index").alias("value")
    )


def extract_readings(feed: DataFrame) -> DataFrame:
    """Return one parsed value per capture and observation date in the feed."""
    # Downstream joins would push these null filters into only some branches, preventing scan reuse.
    return deduplicate_observations(
        filter_usable(feed.filter(isnotnull("series_id") & isnotnull("captured_ts")))
    )
