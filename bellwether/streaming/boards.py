"""Streaming jobs over feed values: deduplicated observations, latest values, recession signals and revision alerts.

Each micro-batch is reduced before it is combined with the stored rows, so a high-volume series needs no more
state than any other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from bellwether.functions import metrics
from bellwether.operators.observations import filter_usable
from bellwether.operators.series import passed_rows
from bellwether.operators.upsert import first_per_key
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.schemas import CAPTURE_KEY, FACT_KEY
from bellwether.session import cached, checkpoint
from bellwether.sources.stored import BY_DECADE, by_utc_day
from bellwether.sources.warehouse import Table, Transaction, Warehouse
from bellwether.streaming.runner import StreamJob

CLEAN_FEED = Table(
    "clean_feed",
    "series_id string, captured_ts timestamp, obs_index int, observation_date date, value double, landed_ts timestamp",
    (*CAPTURE_KEY, "obs_index"),
    by_utc_day("captured_ts"),
    bucketed=False,
)
ALERTS = Table(
    "revision_alerts",
    "series_id string, observation_date date, new_value double, stored_value double, first_captured_ts timestamp",
    (*FACT_KEY, "new_value"),
    BY_DECADE,
)

# Each summary table stores its metrics alongside the recent readings they are derived from, oldest first.
_RECENT_FIELD = "recent array<struct<observation_date: date, captured_ts: timestamp, obs_index: int, value: double>>"
LATEST_VALUES = Table(
    "latest_values",
    "series_id string, observation_date date, value double, captured_ts timestamp, previous_date date, "
    f"previous_value double, mom_change_pct decimal(18,2), {_RECENT_FIELD}",
    ("series_id",),
)
SIGNALS = Table(
    "recession_signals",
    f"series_id string, observation_date date, sahm_rule_value decimal(18,2), economic_regime string, {_RECENT_FIELD}",
    ("series_id",),
)


def clean_feed(feed: DataFrame) -> StreamJob:
    """Build a job that appends each usable observation once, dropping duplicates however late they arrive.

    The output table serves as the deduplication state; each batch reads only the partitions for its capture days.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        key = list(CLEAN_FEED.key)
        stored_df = transaction.base.read_near(CLEAN_FEED, batch_df)
        transaction.append(
            CLEAN_FEED,
            batch_df.dropDuplicates(key).join(stored_df, key, "left_anti"),
            shuffled=True,
        )

    return StreamJob(CLEAN_FEED, filter_usable(feed), process_batch)


def _collect_recent_readings(readings_df: DataFrame, num_dates: int) -> DataFrame:
    """Collect the latest reading for each of a series' last `num_dates` dates. Older dates are never needed again."""
    latest_reading = F.max(struct("captured_ts", "obs_index", "value")).alias("current")
    per_date_df = readings_df.groupBy(*FACT_KEY).agg(latest_reading)
    recent_df = first_per_key(
        per_date_df, ["series_id"], [desc("observation_date")], num_dates
    )
    return recent_df.groupBy("series_id").agg(
        sort_array(collect_list(struct("observation_date", "current.*"))).alias(
            "recent"
        )
    )


def _build_board_job(
    table: Table,
    feed: DataFrame,
    num_dates: int,
    add_metrics: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    def merge_readings(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        state_df = stored_df.select("series_id", inline("recent"))
        return add_metrics(
            _collect_recent_readings(
                state_df.unionByName(batch_df.select(state_df.columns)), num_dates
            )
        )

    return StreamJob(
        table,
        filter_usable(feed),
        lambda transaction, df: transaction.merge(table, df, merge_readings),
    )


def _nth_latest_reading(n: int) -> Column:
    return try_element_at("recent", lit(-n))


def latest_values(feed: DataFrame) -> StreamJob:
    """Build a job that tracks each series' latest reading and percent change, updating them as revisions arrive."""
    latest = _nth_latest_reading(1)
    previous = _nth_latest_reading(2)
    columns = {
        name: latest[name] for name in ("observation_date", "value", "captured_ts")
    }
    columns |= {
        "previous_date": previous["observation_date"],
        "previous_value": previous["value"],
    }
    change = metrics.pct_change("value", "previous_value")
    return _build_board_job(
        LATEST_VALUES,
        feed,
        2,
        lambda df: df.withColumns(columns).withColumn("mom_change_pct", change),
    )


def _compute_signals(recent_df: DataFrame, rules: Rules) -> DataFrame:
    signal_columns = {
        "observation_date": _nth_latest_reading(1)["observation_date"],
        "sahm_rule_value": metrics.two_decimals("gap"),
        "economic_regime": metrics.regime("gap", rules),
    }
    return recent_df.withColumn(
        "gap", metrics.gap_from_array("recent.value", rules)
    ).withColumns(signal_columns)


def seed_signals(
    warehouse: Warehouse, fact_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Initialize the signals table from the fact table's history, unless it already exists."""
    if not warehouse.snapshot().has(SIGNALS):
        # A null capture timestamp makes a seeded value rank below any reading from the feed.
        null_columns = {
            "captured_ts": lit(None).cast("timestamp"),
            "obs_index": lit(None).cast("int"),
        }
        recent_df = first_per_key(
            passed_rows(fact_df),
            ["series_id"],
            [desc("observation_date")],
            rules.year_rows,
        )
        warehouse.replace(
            SIGNALS,
            _compute_signals(
                _collect_recent_readings(
                    recent_df.withColumns(null_columns), rules.year_rows
                ),
                rules,
            ),
        )


def recession_signals(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> StreamJob:
    """Build a job that tracks each series' Sahm rule gap and regime. Call `seed_signals` first to include history."""
    return _build_board_job(
        SIGNALS, feed, rules.year_rows, lambda df: _compute_signals(df, rules)
    )


def revision_alerts(
    feed: DataFrame, fact_df: DataFrame, tolerance: float = 0.01
) -> StreamJob:
    """Build a job that alerts when a later capture revises a stored value by more than the relative `tolerance`.

    It emits one alert per observation and new value. Each batch is first reduced to its distinct values,
    then joined only with the stored rows in its date range.
    """
    stored_df = fact_df.select(
        *FACT_KEY,
        col("value").alias("stored_value"),
        col("captured_ts").alias("stored_ts"),
    )
    exceeds_tolerance = F.abs(
        col("new_value") - col("stored_value")
    ) > tolerance * F.abs("stored_value")

    def deduplicate_alerts(df: DataFrame) -> DataFrame:
        return df.groupBy(*ALERTS.key, "stored_value").agg(
            F.min("first_captured_ts").alias("first_captured_ts")
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        first_ts = col("first_captured_ts")
        stored_ts = col("stored_ts")
        obs_date = col("observation_date")
        ts_bounds = (
            F.min("captured_ts").alias("first_captured_ts"),
            F.max("captured_ts").alias("last_captured_ts"),
        )
        with cached(batch_df.groupBy(*ALERTS.key).agg(*ts_bounds)) as values_df:
            in_range_df = stored_df.filter(
                obs_date.between(
                    *values_df.select(F.min(obs_date), F.max(obs_date)).first()
                )
            )
            is_later = col("last_captured_ts") > stored_ts
            revised_df = checkpoint(
                values_df.join(in_range_df, list(FACT_KEY)).filter(
                    exceeds_tolerance & is_later
                )
            )
        # Rescan the batch only for values that were also captured at or before the stored timestamp.
        recheck_df = revised_df.filter(first_ts <= stored_ts).drop("first_captured_ts")
        captures_df = batch_df.withColumnRenamed(
            "captured_ts", "first_captured_ts"
        ).join(recheck_df, list(ALERTS.key))
        alerts_df = (
            revised_df if recheck_df.isEmpty() else revised_df.unionByName(captures_df)
        ).filter(first_ts > stored_ts)
        partitions = transaction.base.partitions_near(ALERTS, revised_df)
        transaction.rewrite(
            ALERTS,
            partitions,
            lambda df: deduplicate_alerts(df.union(alerts_df.select(df.columns))),
        )

    return StreamJob(
        ALERTS,
        filter_usable(feed).select(
            *FACT_KEY, col("value").alias("new_value"), "captured_ts"
        ),
        process_batch,
    )
