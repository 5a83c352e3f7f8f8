"""Streaming jobs that monitor the feed's data quality, capture sessions and delivery lag."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    unix_micros,
)

from bellwether.functions.dates import (
    MICROS_PER_SECOND,
    time_bucket,
    utc_day,
    utc_midnight,
)
from bellwether.jobs.load import with_quality_scores
from bellwether.operators.metadata import with_source
from bellwether.operators.observations import validate_observations
from bellwether.operators.series import ordered_series_window, cumulative_window
from bellwether.schemas import CAPTURE_KEY
from bellwether.session import cached, run_concurrently
from bellwether.sources.stored import by_utc_month
from bellwether.sources.warehouse import Table, Transaction
from bellwether.streaming.runner import StreamJob

QUALITY = Table(
    "feed_quality",
    "series_id string, captured_date date, total_records bigint, passed_records bigint, failed_records bigint, "
    "quality_score double, status string",
    ("series_id", "captured_date"),
    "trunc(captured_date, 'month')",
    bucketed=False,
)
SEEN_CAPTURES = Table(
    "seen_captures",
    "series_id string, captured_ts timestamp",
    CAPTURE_KEY,
    by_utc_month("captured_ts"),
    bucketed=False,
)
SESSIONS = Table(
    "capture_sessions",
    "series_id string, session_start timestamp, session_end timestamp, n_captures bigint, n_rows bigint",
    ("series_id", "session_end"),
    by_utc_month("session_end"),
    bucketed=False,
)
DELIVERY_LAG = Table(
    "delivery_lag",
    "source string, window_start timestamp, n_rows bigint, late_rows bigint, max_lag_seconds double",
    ("source", "window_start"),
    bucketed=False,
)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def quality_windows(feed: DataFrame) -> StreamJob:
    """Build a job that accumulates record counts per series and capture day across batches.

    It uses the same quality score and pass threshold as the daily load.
    """

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("total_records", "passed_records"))
        return counts_df.groupBy(*QUALITY.key).agg(*sums)

    def merge_counts(stored_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return with_quality_scores(
            sum_counts(stored_df.select(counts_df.columns).union(counts_df))
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(sum_counts(batch_df)) as counts_df:
            transaction.merge(QUALITY, counts_df, merge_counts)

    stream_df = validate_observations(feed).select(
        "series_id",
        utc_day("captured_ts").alias("captured_date"),
        lit(1).alias("total_records"),
        col("is_usable").cast("int").alias("passed_records"),
    )
    return StreamJob(QUALITY, stream_df, process_batch)


def _aggregate_intervals(intervals_df: DataFrame, group_col: Column | str) -> DataFrame:
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_captures").alias("n_captures"),
        F.sum("n_rows").alias("n_rows"),
    ]
    return (
        intervals_df.groupBy("series_id", group_col)
        .agg(*aggregations)
        .select(SESSIONS.columns)
    )


def merge_sessions(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each series' intervals that are at most `gap` apart.

    Intervals that start in the same time bucket of length `gap` always belong to one session. They are
    pre-aggregated, so only one row per bucket is sorted regardless of how often a series was polled.
    """
    buckets_df = _aggregate_intervals(
        intervals_df, time_bucket("session_start", _to_micros(gap))
    )
    preceding_window = ordered_series_window("session_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    idle_micros = unix_micros("session_start") - unix_micros(
        F.max("session_end").over(preceding_window)
    )
    sessionized_df = buckets_df.withColumn(
        "session",
        count_if(idle_micros > _to_micros(gap)).over(
            cumulative_window("session_start")
        ),
    )
    return _aggregate_intervals(sessionized_df, "session")


def capture_sessions(
    feed: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Build a job that sessionizes each series' captures. A late capture may merge two stored sessions.

    A capture's rows may span several batches, so `SEEN_CAPTURES` ensures that it is counted only once.
    Sessions that ended more than `gap` before a batch's earliest capture cannot change and are not read.
    """
    is_new = col("is_seen").isNull()

    def update_sessions(sessions_df: DataFrame, captures_df: DataFrame) -> DataFrame:
        intervals_df = captures_df.select(
            "series_id",
            col("captured_ts").alias("session_start"),
            col("captured_ts").alias("session_end"),
            is_new.cast("long").alias("n_captures"),
            "n_rows",
        )
        return merge_sessions(sessions_df.unionByName(intervals_df), gap)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(
            batch_df.groupBy(*CAPTURE_KEY).agg(count("*").alias("n_rows"))
        ) as captures_df:
            seen_df = transaction.base.read_near(SEEN_CAPTURES, captures_df)
            flagged_df = captures_df.join(
                seen_df.withColumn("is_seen", lit(True)), list(CAPTURE_KEY), "left"
            )
            lower_bounds_df = captures_df.select(
                (col("captured_ts") - lit(gap)).alias("session_end")
            )
            partitions = transaction.base.partitions_from(SESSIONS, lower_bounds_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: transaction.rewrite(
                    SESSIONS,
                    partitions,
                    partial(update_sessions, captures_df=flagged_df),
                    shuffled=True,
                ),
                lambda: transaction.append(SEEN_CAPTURES, flagged_df.filter(is_new)),
            )

    return StreamJob(SESSIONS, feed.select(*CAPTURE_KEY), process_batch)


def delivery_lag(
    feed: DataFrame,
    dim_df: DataFrame,
    window_days: int = 7,
    late_after: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Build a job that tracks row count, late rows and maximum lag per source over sliding windows.

    A new window starts at every UTC midnight.
    """

    def aggregate_lag(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.max("max_lag_seconds").alias("max_lag_seconds"),
        )

    def merge_lag_stats(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by series and day before the metadata join, then by source and day before exploding windows.
        daily_df = aggregate_lag(
            with_source(aggregate_lag(batch_df, "series_id", "day"), dim_df),
            "source",
            "day",
        )
        start_dates = explode(sequence(date_sub("day", window_days - 1), "day"))
        windows_df = daily_df.withColumn("first_day", start_dates).withColumn(
            "window_start", utc_midnight("first_day")
        )
        return aggregate_lag(
            stored_df.unionByName(windows_df.select(stored_df.columns)),
            *DELIVERY_LAG.key
        )

    lag_micros = unix_micros("landed_ts") - unix_micros("captured_ts")
    stream_df = feed.select(
        "series_id",
        utc_day("landed_ts").alias("day"),
        lit(1).alias("n_rows"),
        (lag_micros > _to_micros(late_after)).cast("int").alias("late_rows"),
        (lag_micros / MICROS_PER_SECOND).alias("max_lag_seconds"),
    )
    return StreamJob(
        DELIVERY_LAG,
        stream_df,
        lambda transaction, df: transaction.merge(DELIVERY_LAG, df, merge_lag_stats),
    )
