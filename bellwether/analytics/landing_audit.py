"""Landing area consistency checks: file names against contents, and run summaries against data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, datediff, when

from bellwether.functions import keys
from bellwether.sources.documents import (
    BROKEN,
    PAYLOAD,
    parse_files,
    parse_summary_entries,
)


def file_audit(files_df: DataFrame) -> DataFrame:
    """Classify each file and check each payload's name, folder date and declared count against its contents."""
    is_payload = col("kind") == PAYLOAD
    name_series_id = when(is_payload, keys.name_series_id(col("object_key")))
    observation_count = array_size("observations")
    return parse_files(files_df).select(
        "object_key",
        "kind",
        "folder_date",
        "series_id",
        name_series_id.alias("name_series_id"),
        (name_series_id == col("series_id")).alias("name_matches"),
        observation_count.alias("listed_records"),
        when(is_payload, col("record_count").eqNullSafe(observation_count)).alias(
            "count_matches"
        ),
        datediff("folder_date", "captured_date").alias("days_late"),
    )


def summary_reconciliation(files_df: DataFrame) -> DataFrame:
    """Reconcile run summaries with data files, flagging missing, malformed or unlisted files and count mismatches."""
    expected_df = (
        parse_summary_entries(files_df)
        .groupBy("object_key")
        .agg(F.max("records").alias("claimed_records"), count("*").alias("claims"))
    )
    data_files_df = parse_files(files_df.filter(~keys.is_summary(col("object_key"))))
    actual_df = data_files_df.select(
        "object_key", "kind", array_size("observations").alias("listed_records")
    )
    outcome = (
        when(col("kind").isNull(), "lost")
        .when(col("kind") == BROKEN, "broken")
        .when(col("claims").isNull(), "unlisted")
        .when(col("claimed_records") == col("listed_records"), "ok")
        .otherwise("count_differs")
    )
    joined_df = expected_df.join(actual_df, "object_key", "full")
    return joined_df.select(
        "object_key", "claimed_records", "listed_records", outcome.alias("outcome")
    )
