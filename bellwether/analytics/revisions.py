"""Revision analytics: how values change between captures, which the overwriting upsert does not retain.

The feed can be heavily skewed towards one series, so nothing here sorts a whole large series, or all captures of
one of its dates, in a single task. A single capture is bounded: it has at most one reading per calendar day.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    median,
    pmod,
    reverse,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bellwether.functions import metrics
from bellwether.functions.dates import utc_day
from bellwether.operators.hot_keys import (
    HOT_KEY_MIN_ROWS,
    SALT_BUCKETS,
    find_hot_keys,
    sliced_value_runs,
    value_runs,
    with_group_totals,
    with_previous,
)
from bellwether.operators.observations import (
    deduplicate_observations,
    extract_readings,
    filter_usable,
    validate_observations,
)
from bellwether.operators.series import series_window, with_recession_gap
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.schemas import CAPTURE_KEY, FACT_KEY
from bellwether.session import checkpoint

BACKTEST_CUT_OFFS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (8, 10, 12))

# Series with more feed rows than this are salted by capture. The threshold never affects results.
LARGE_SERIES_ROWS = 200_000


def _capture_order_struct() -> Column:
    """Return a struct that sorts in capture order and includes the value."""
    return struct("captured_ts", "obs_index", "value")


def version_history(feed: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Return each observation's versions and validity intervals. Reverting to an old value starts a new version.

    Regular series need a single shuffle. Only those with more than `hot_rows` rows are split into time slices.
    """
    hot_series_ids = find_hot_keys(feed, "series_id", hot_rows)
    is_hot = col("series_id").isin(hot_series_ids)
    regular_df = deduplicate_observations(
        filter_usable(feed.filter(~is_hot)).repartition(*FACT_KEY)
    )
    runs = value_runs(regular_df, FACT_KEY, "captured_ts", "value")
    if hot_series_ids:
        runs = runs.unionByName(
            sliced_value_runs(
                extract_readings(feed.filter(is_hot)), FACT_KEY, "captured_ts", "value"
            )
        )
    return runs.select(
        *FACT_KEY,
        col("run").cast("int").alias("version"),
        "value",
        col("start").alias("valid_from"),
        col("end").alias("valid_to"),
        col("length").alias("n_captures"),
    )


def transient_values(history: DataFrame) -> DataFrame:
    """Find versions in a `version_history` that lasted one capture before reverting to the previous value.

    These are delivery glitches rather than revisions. Each version is replicated to its two adjacent version
    numbers, so an observation with very many versions does not end up in a single task.
    """
    step = col("step")

    def value_at_offset(offset: int, name: str) -> Column:
        return F.max(when(step == offset, col(name)))

    was_revised = (col("version") > 1) | col("valid_to").isNotNull()
    return (
        history.filter(was_revised)
        .withColumn("step", explode(lit([-1, 0, 1])))
        .filter((step != 0) | (col("n_captures") == 1))
        .groupBy(*FACT_KEY, (col("version") - step).alias("middle"))
        .agg(
            value_at_offset(0, "valid_from").alias("captured_ts"),
            value_at_offset(0, "value").alias("transient_value"),
            value_at_offset(-1, "value").alias("earlier_value"),
            value_at_offset(1, "value").alias("settled_value"),
            value_at_offset(1, "valid_from").alias("corrected_ts"),
        )
        .filter(
            col("captured_ts").isNotNull()
            & (col("earlier_value") == col("settled_value"))
        )
        .drop("middle", "earlier_value")
    )


def release_lags(feed: DataFrame) -> DataFrame:
    """Summarize, per series, the days between a new observation's date and its first capture.

    Two kinds of dates do not count as releases: those in the series' first usable capture, which were
    published earlier, and those that arrive after a later date, which are backfilled gaps.
    """
    first_seen = col("first_seen")
    lag = col("lag_days")
    date_desc_window = series_window().orderBy(desc("observation_date"))
    is_new = first_seen > F.min(first_seen).over(series_window())
    is_in_order = first_seen == F.min(first_seen).over(date_desc_window)
    return (
        filter_usable(feed)
        .groupBy(*FACT_KEY)
        .agg(F.min("captured_ts").alias("first_seen"))
        .withColumn(
            "lag_days",
            when(
                is_new & is_in_order, datediff(utc_day(first_seen), "observation_date")
            ),
        )
        .filter(lag.isNotNull())
        .groupBy("series_id")
        .agg(
            count("*").alias("n_releases"),
            F.min(lag).alias("min_lag_days"),
            median(lag).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
            F.max(first_seen).alias("last_release_ts"),
        )
    )


def _min_max_per_observation(
    feed: DataFrame, **agg_specs: tuple[Callable[[Column | str], Column], Column]
) -> DataFrame:
    """Aggregate each observation's usable rows. Aggregates are given as `name=(F.min | F.max, column)`.

    Spark uses sort-based aggregation for structs, so the rows are repartitioned first: shuffle partitions stay small
    as the feed grows, whereas a scan task's row count depends on file compression and row group size.
    """
    hot_series_ids = find_hot_keys(feed, "series_id", LARGE_SERIES_ROWS)
    aggs = [
        agg_func(column).alias(name) for name, (agg_func, column) in agg_specs.items()
    ]
    if not hot_series_ids:
        return (
            filter_usable(feed).repartition("series_id").groupBy(*FACT_KEY).agg(*aggs)
        )
    salt = when(
        col("series_id").isin(hot_series_ids),
        pmod(xxhash64("captured_ts"), lit(SALT_BUCKETS)),
    )
    salted_groups = (
        filter_usable(feed)
        .withColumn("salt", salt)
        .repartition("series_id", "salt")
        .groupBy(*FACT_KEY, "salt")
    )
    final_aggs = [
        agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()
    ]
    return salted_groups.agg(*aggs).groupBy(*FACT_KEY).agg(*final_aggs)


def values_as_of(
    feed: DataFrame, cut_offs: Sequence[datetime] = BACKTEST_CUT_OFFS
) -> DataFrame:
    """Return each observation's latest captured value among the rows that landed before each cut-off."""
    latest_specs = {
        f"newest_{index}": (
            F.max,
            when(col("landed_ts") < cut_off, _capture_order_struct()),
        )
        for index, cut_off in enumerate(cut_offs)
    }
    as_of_structs = [
        struct(lit(cut_off).alias("as_of_ts"), col(name).alias("newest"))
        for cut_off, name in zip(cut_offs, latest_specs)
    ]
    return (
        _min_max_per_observation(
            feed.filter(col("landed_ts") < max(cut_offs)), **latest_specs
        )
        .withColumn("known", array(*as_of_structs))
        .select(*FACT_KEY, inline("known"))
        .filter(col("newest").isNotNull())
        .select("as_of_ts", *FACT_KEY, "newest.value", "newest.captured_ts")
    )


def revision_statistics(feed: DataFrame) -> DataFrame:
    """Summarize, per series, the revisions between each date's first and latest readings."""
    first_reading_order = struct(
        "captured_ts", bitwise_not("obs_index").alias("from_end"), "value"
    )
    revision = col("revision")
    abs_revision = F.abs("revision")
    return (
        _min_max_per_observation(
            feed,
            first=(F.min, first_reading_order),
            last=(F.max, _capture_order_struct()),
        )
        .filter(col("first.captured_ts") < col("last.captured_ts"))
        .withColumn("revision", col("last.value") - col("first.value"))
        .groupBy("series_id")
        .agg(
            count("*").alias("dates_compared"),
            count_if(revision > 0).alias("revised_up"),
            count_if(revision < 0).alias("revised_down"),
            avg(revision).alias("mean_revision"),
            avg(abs_revision).alias("mean_abs_revision"),
            F.max(abs_revision).alias("max_abs_revision"),
            F.min(when(abs_revision > 0, struct(-abs_revision, "observation_date")))[
                "observation_date"
            ].alias("most_revised_date"),
        )
    )


def capture_changes(feed: DataFrame) -> DataFrame:
    """Diff each capture against its series' previous one, counting added, changed, unchanged and dropped dates."""
    day = col("observation_date")
    # Unusable rows get a null date, so a capture with no usable rows still appears in the output.
    captures = (
        deduplicate_observations(
            validate_observations(feed).withColumn(
                "observation_date", when(col("is_usable"), day)
            )
        )
        .groupBy(*CAPTURE_KEY)
        .agg(
            map_from_entries(
                collect_list(when(day.isNotNull(), struct(day, "value")))
            ).alias("content")
        )
    )
    previous_capture = struct(
        col("captured_ts").alias("previous_ts"), col("content").alias("previous")
    )

    def size_or_zero(collection: Column) -> Column:
        return when(collection.isNotNull(), size(collection)).otherwise(0).cast("long")

    # One entry per date in either capture: whether the values are equal, or null if only one has the date.
    comparisons = map_values(
        map_zip_with(
            "content", "previous", lambda _, current, previous: current == previous
        )
    )
    equal_flags = col("equal")
    common_count = col("changed") + col("unchanged")
    return (
        with_previous(
            captures, ["series_id"], "captured_ts", previous_capture, "earlier"
        )
        .select(*captures.columns, "earlier.*")
        .withColumn("equal", comparisons)
        .withColumn(
            "changed",
            size_or_zero(equal_flags) - size_or_zero(array_remove(equal_flags, False)),
        )
        .withColumn(
            "unchanged",
            size_or_zero(equal_flags) - size_or_zero(array_remove(equal_flags, True)),
        )
        .withColumns(
            {
                "added": size_or_zero(col("content")) - common_count,
                "dropped": size_or_zero(col("previous")) - common_count,
            }
        )
        .select(*CAPTURE_KEY, "previous_ts", "added", "changed", "unchanged", "dropped")
    )


def realtime_regimes(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the real-time regime of each capture's latest date with that date's regime after all revisions."""
    readings = extract_readings(feed)
    regime = metrics.regime("gap", rules)
    newest_first = sort_array(
        collect_list(struct("observation_date", "value")), asc=False
    )
    realtime_df = (
        readings.groupBy(*CAPTURE_KEY)
        .agg(
            F.max("observation_date").alias("observation_date"),
            reverse(F.slice(newest_first, 1, rules.year_rows))["value"].alias("recent"),
        )
        .withColumn("gap", metrics.gap_from_array("recent", rules))
        .select(*CAPTURE_KEY, "observation_date", regime.alias("realtime_regime"))
    )
    latest_values = readings.groupBy(*FACT_KEY).agg(
        max_by("value", "captured_ts").alias("value")
    )
    revised_df = with_recession_gap(latest_values, rules).select(
        *FACT_KEY, regime.alias("final_regime")
    )
    # All captures of a polled series may share their latest date, so attach its regime via a salted aggregate to avoid skew.
    combined_df = checkpoint(
        realtime_df.unionByName(revised_df, allowMissingColumns=True)
    )
    enriched_df = with_group_totals(
        combined_df, FACT_KEY, "captured_ts", revised_regime=(F.max, "final_regime")
    )
    return enriched_df.filter(isnotnull("captured_ts")).select(
        *realtime_df.columns,
        "revised_regime",
        (col("realtime_regime") != col("revised_regime")).alias("regime_changed"),
    )
