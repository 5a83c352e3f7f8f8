"""Jobs that write a new dataset. Each requires a path that doesn't exist yet and returns the written data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    from_json,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from bellwether.jobs.ingest import PAYLOAD_COLUMNS, build_payloads
from bellwether.operators.observations import filter_usable, validate_observations
from bellwether.schemas import CAPTURE_KEY, FACT_KEY
from bellwether.session import checkpoint, repartition_for_write
from bellwether.sources.documents import explode_observations, parse_loadable_files

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write `df` as Parquet partitioned by `partition_cols`, and read it back."""
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def compact_landing(files: DataFrame, path: str) -> DataFrame:
    """Flatten the payloads in day folders into one table partitioned by day, with one row per raw observation."""
    payloads = parse_loadable_files(files).filter(array_size("observations") > 0)
    # Repartition by day before exploding, so each payload header is shuffled once instead of once per observation.
    observations = explode_observations(
        repartition_for_write(payloads, "folder_date", ["object_key"])
    ).select(
        "object_key",
        "obs_index",
        "folder_date",
        "series_id",
        "series_name",
        "captured_date",
        "captured_ts",
        "date_text",
        "value_text",
    )
    return write_table(observations, path, "folder_date")


def split_feed(feed: DataFrame, path: str) -> DataFrame:
    """Validate the feed and split it in one pass into `<path>/table=clean` and `<path>/table=quarantine`.

    Quarantined rows keep their original text, with the rejection reason in `status`.
    """
    is_rejected = ~col("is_usable")
    columns = {
        name: when(is_rejected, col(name)) for name in ("date_text", "value_text")
    }
    columns["table"] = when(is_rejected, "quarantine").otherwise("clean")
    return write_table(
        validate_observations(feed).withColumns(columns).drop("is_usable"),
        path,
        "table",
    )


def build_capture_payloads(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one payload per capture. Map-side deduplication keeps each list the length of its original response."""
    entry = struct(col("date_text").alias("date"), col("value_text").alias("value"))
    sorted_entries = sort_array(collect_set(struct("obs_index", entry.alias("entry"))))[
        "entry"
    ]
    return build_payloads(
        feed.groupBy(*CAPTURE_KEY).agg(sorted_entries.alias("observations")), catalog
    )


def export_payloads(feed: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Write every capture as one line of JSON, partitioned by capture date."""
    payloads = build_capture_payloads(feed, catalog)
    lines = payloads.select(col("captured_date").alias("day"), "payload_json")
    # There are many days, so one file per day is enough; adaptive query execution splits oversized partitions.
    lines.hint("rebalance", "day").write.partitionBy("day").text(path)
    written_df = feed.sparkSession.read.text(path, recursiveFileLookup=True)
    document = from_json("value", payloads.select(*PAYLOAD_COLUMNS).schema)
    return written_df.select(
        inline_outer(array(document)), col("value").alias("payload_json")
    )


def union_observations(fact: DataFrame, feed: DataFrame) -> DataFrame:
    """Union stored and not yet loaded observations without deduplicating. `origin` identifies each row's source."""
    columns = (*FACT_KEY, "value", "captured_ts")
    stored_df = fact.filter(col("value").isNotNull()).select(
        lit("stored").alias("origin"), *columns
    )
    return stored_df.unionByName(
        filter_usable(feed).select(lit("feed").alias("origin"), *columns)
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV with a header. It is checkpointed first, so the returned DataFrame isn't recomputed."""
    df = checkpoint(df)
    df.write.csv(path, **CSV_OPTIONS)
    return df
