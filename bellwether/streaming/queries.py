"""Entry points that stream all available data from a data directory and return the output table.

Each call creates a new warehouse in the shared folder. To run a stream continuously or resume it, call
`start` or `catch_up` on the same jobs with your own warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from bellwether.sources.stored import (
    FACT,
    create_scratch_environment,
    create_scratch_warehouse,
)
from bellwether.sources.tables import read_table, stream_table
from bellwether.streaming import boards, monitors
from bellwether.streaming.landing import landing_load
from bellwether.streaming.runner import StreamJob


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_observations")


def _run_stream_job(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    return job.catch_up(create_scratch_warehouse(spark, data_dir, job.name))


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into the fact table, keeping each observation's latest capture, and return the table."""
    landing, warehouse = create_scratch_environment(spark, data_dir, FACT)
    return landing_load(landing).catch_up(warehouse).drop("source_key")


def stream_dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed into a typed table of usable observations."""
    return _run_stream_job(
        spark, data_dir, boards.clean_feed(_read_feed_stream(spark, data_dir))
    )


def stream_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest reading and its percent change."""
    return _run_stream_job(
        spark, data_dir, boards.latest_values(_read_feed_stream(spark, data_dir))
    ).drop("recent")


def stream_recession_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' current economic regime, based on its stored history and incoming captures."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stream_signals")
    boards.seed_signals(warehouse, read_table(spark, data_dir, "fact_observations"))
    return (
        boards.recession_signals(_read_feed_stream(spark, data_dir))
        .catch_up(warehouse)
        .drop("recent")
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming values that differ from the stored values by more than one percent."""
    fact_df = read_table(spark, data_dir, "fact_observations")
    return _run_stream_job(
        spark,
        data_dir,
        boards.revision_alerts(_read_feed_stream(spark, data_dir), fact_df),
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's quality score per series and capture day."""
    return _run_stream_job(
        spark, data_dir, monitors.quality_windows(_read_feed_stream(spark, data_dir))
    )


def stream_capture_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capture sessions per series, which help detect retry storms and over-polling."""
    return _run_stream_job(
        spark, data_dir, monitors.capture_sessions(_read_feed_stream(spark, data_dir))
    )


def stream_delivery_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery volume and lag per source over a seven-day sliding window."""
    dim_df = read_table(spark, data_dir, "dim_series")
    return _run_stream_job(
        spark,
        data_dir,
        monitors.delivery_lag(_read_feed_stream(spark, data_dir), dim_df),
    )
