"""Skew-safe windows, group aggregates and joins.

A regular window or join sends all rows for a key to one task. These operators split each key into slices,
process the slices in parallel, and pass only one or two rows per slice to the stage that sees the whole key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from bellwether.functions.dates import MICROS_PER_MINUTE, time_bucket
from bellwether.session import checkpoint, repartition_across_cores

SALT_BUCKETS = 1024

# Roughly the number of narrow rows that fit in one shuffle partition.
HOT_KEY_MIN_ROWS = 2_000_000
MAX_HOT_KEYS = 10_000


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """Return the values of `key` with more than `min_rows` rows, using a single scan of that column.

    The result is capped at the `MAX_HOT_KEYS` most frequent, so any key cut off has under 1/10,000 of the rows.
    """
    hot_key_counts = (
        rows.filter(isnotnull(key)).groupBy(key).count().filter(col("count") > min_rows)
    )
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


def skew_safe_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    max_fanout: int = 100,
    keep_order: bool = False,
) -> DataFrame:
    """Left join to a `lookup` whose duplicate join keys may cause unbounded fan-out.

    Adaptive query execution cannot split the right side of a left join or predict a join's output size.
    Keys with more than `max_fanout` lookup rows are therefore salted, and only the `rows` for those keys
    are replicated to each salt in use. Falls back to a regular join if there are no hot keys.

    Set `keep_order` if `rows` is sorted and partitioned by `key`: a hash join then avoids another sort.
    """
    hot_keys = find_hot_keys(lookup, key, max_fanout)
    if not hot_keys:
        return rows.join(
            lookup.hint("shuffle_hash") if keep_order else lookup, key, "left"
        )
    is_hot = isnotnull(key) & col(key).isin(hot_keys)
    row_count = col("count")
    split_index = col("hand")
    # Duplicate rows would hash to the same salt, so count them and distribute the count across salts.
    salted_lookup = (
        lookup.filter(is_hot)
        .groupBy(lookup.columns)
        .count()
        .withColumn(
            "hand",
            explode(
                sequence(lit(0), least(row_count, lit(SALT_BUCKETS)).cast("int") - 1)
            ),
        )
        .withColumn(
            "salt", pmod(xxhash64(*lookup.columns, split_index), lit(SALT_BUCKETS))
        )
        .withColumn("share", ceil((row_count - split_index) / SALT_BUCKETS))
    )
    replicated = rows.filter(is_hot).join(
        salted_lookup.select(key, "salt").distinct(), key
    )
    matched = repartition_across_cores(replicated, key, "salt").join(
        salted_lookup, [key, "salt"]
    )
    hot_joined = matched.withColumn(
        "copy", explode(sequence(lit(1).cast("long"), "share"))
    )
    non_hot_joined = rows.filter(~is_hot).join(lookup.filter(~is_hot), key, "left")
    return non_hot_joined.unionByName(hot_joined.select(non_hot_joined.columns))


def _with_time_slice(rows: DataFrame, time: str) -> DataFrame:
    # With one row per key and timestamp, both rows per minute and minutes per key are bounded.
    return rows.withColumn("slice", time_bucket(time, MICROS_PER_MINUTE))


def with_previous(
    rows: DataFrame, key: Sequence[str], time: str, value_expr: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the lag of `value_expr` per key ordered by `time`. It is null for a key's first row.

    Rows must be unique by key and time. Only the first and last row of each slice enter the cross-slice window.
    """
    window = Window.partitionBy(*key, "slice").orderBy(time)
    is_first = lag(time).over(window).isNull()
    is_last = lead(time).over(window).isNull()
    slice_cols = {
        output_col: lag(value_expr).over(window),
        "opens": is_first,
        "slice": when(~is_first & ~is_last, col("slice")),
    }
    previous = when(col("opens"), lag(value_expr).over(window)).otherwise(
        col(output_col)
    )
    return (
        _with_time_slice(rows, time)
        .withColumns(slice_cols)
        .select(*rows.columns, previous.alias(output_col))
    )


def _is_run_start(value: str, window: WindowSpec) -> Column:
    return (row_number().over(window) == 1) | ~col(value).eqNullSafe(
        lag(value).over(window)
    )


def value_runs(rows: DataFrame, key: Sequence[str], time: str, value: str) -> DataFrame:
    """Collapse each key's consecutive equal values into runs. Rows must be unique by key and time.

    Returns the key, `run` (1-based), `value`, `start`, `end` (the next run's start, null for the last
    run) and `length`. Each key is processed by one task; use `sliced_value_runs` for hot keys.
    """
    window = Window.partitionBy(*key).orderBy(time)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = col("position")
    helper_cols = {
        "opens": _is_run_start(value, window),
        "position": row_number().over(window),
        "size": count("*").over(unbounded_window),
    }
    return (
        rows.withColumns(helper_cols)
        .filter("opens")
        .select(
            *key,
            row_number().over(window).cast("long").alias("run"),
            value,
            col(time).alias("start"),
            lead(time).over(window).alias("end"),
            (coalesce(lead(position).over(window), col("size") + 1) - position).alias(
                "length"
            ),
        )
    )


def sliced_value_runs(
    rows: DataFrame, key: Sequence[str], time: str, value: str
) -> DataFrame:
    """Compute `value_runs` for keys of any size, at the cost of a checkpoint and two extra shuffles."""
    partial_runs = checkpoint(
        value_runs(_with_time_slice(rows, time), [*key, "slice"], time, value)
    ).withColumnRenamed("run", "place")
    is_first = col("place") == 1
    is_last = col("end").isNull()

    # Only the first and last run of a slice can cross a slice boundary.
    key_window = Window.partitionBy(*key).orderBy("start")
    run_increment = when(
        is_first, _is_run_start(value, key_window).cast("int")
    ).otherwise(col("place") - 1)
    cross_slice_cols = {
        "run": F.sum("opened").over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "next_start": coalesce("end", lead("start").over(key_window)),
    }
    boundary_runs = (
        partial_runs.filter(is_first | is_last)
        .withColumn("opened", run_increment)
        .withColumns(cross_slice_cols)
    )
    merged_runs = boundary_runs.groupBy(*key, "run").agg(
        min_by(value, "start").alias(value),
        F.min("start").alias("start"),
        max_by("next_start", "start").alias("end"),
        F.sum("length").alias("length"),
    )
    slice_starts = boundary_runs.filter(is_first & ~is_last).select(
        *key, "slice", "run"
    )
    interior_runs = partial_runs.filter(~is_first & ~is_last).join(
        slice_starts, [*key, "slice"]
    )
    interior_runs = interior_runs.withColumn("run", col("run") + col("place") - 1)
    return merged_runs.unionByName(interior_runs.select(merged_runs.columns))


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    salt_by: str,
    **agg_specs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, specified as `name=(F.sum | F.min | F.max, column)`.

    Groups are salted on `salt_by`, and each group's aggregates are replicated to the salts it uses, so neither
    the aggregation nor the join back is skewed. Keys must not be null.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    aggregates = [
        agg_func(column).alias(name) for name, (agg_func, column) in agg_specs.items()
    ]
    group_totals = salted.groupBy(*key).agg(
        *aggregates, collect_set("salt").alias("salt")
    )
    return salted.join(
        group_totals.withColumn("salt", explode("salt")), [*key, "salt"]
    ).drop("salt")
