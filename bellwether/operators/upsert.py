"""Keyed upserts. Each task shuffles at most two writes per key, however often the key is written."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, max_by, when

from bellwether.rules import PASSED
from bellwether.schemas import FACT_KEY

# Sentinel `patch` number for writes that have not been committed yet.
_NOT_STORED = -1


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key, numbered in `place`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def current_rows(fact: DataFrame) -> DataFrame:
    """Return the current row per key if `fact` is a history with `patch` and `is_deleted`, else `fact` unchanged."""
    if "patch" not in fact.columns:
        return fact
    latest = first_per_key(fact, FACT_KEY, [desc("patch")])
    return latest.filter(~col("is_deleted")).drop("place", "patch", "is_deleted")


def _upsert(
    fact: DataFrame,
    writes: DataFrame,
    order: Sequence[str],
    version_cols: Sequence[str],
    as_patch: bool,
    crowded: bool,
) -> DataFrame:
    """Keep the latest row per key by `version_cols`. Ties go to the last write in `order`, then the stored row.

    Columns of `fact` that are missing from `writes`, such as the quality flag, keep their stored values.
    Stored rows are shuffled once, by series, which matches the table's layout on disk.
    """
    columns = fact.drop("patch", "is_deleted").columns
    patch = col("patch")
    write_cols = [name for name in columns if name in writes.columns]
    defaults = {"is_revised": lit(False), "quality_flag": lit(PASSED)}
    if "patch" in fact.columns:
        # Reset deleted rows to the defaults, so that a reinserted key behaves like a new one.
        reset_cols = {
            name: when(col("is_deleted"), defaults.get(name))
            for name in columns
            if name not in FACT_KEY
        }
        stored = fact.withColumns(
            {name: value.otherwise(col(name)) for name, value in reset_cols.items()}
        )
    else:
        stored = fact.withColumns({"patch": lit(0), "is_deleted": lit(False)})
    if as_patch and not version_cols:
        # Stored rows cannot appear in the output, so prune the columns that will be overwritten.
        stored = stored.drop(
            *(
                name
                for name in (*write_cols, "is_revised")
                if name not in (*FACT_KEY, "value")
            )
        )
    if crowded:
        writes = first_per_key(writes, FACT_KEY, [desc(name) for name in order], 2)
    metadata_cols = defaults | {"patch": lit(_NOT_STORED), "is_deleted": lit(False)}
    writes = writes.select(*dict.fromkeys([*write_cols, *order])).withColumns(
        metadata_cols
    )
    versions = stored.unionByName(writes, allowMissingColumns=True).repartition(
        "series_id"
    )

    # Projecting `is_write` as a column lets all window functions share one sort.
    versions = versions.withColumn("is_write", patch == _NOT_STORED)
    is_write = col("is_write")
    tiebreakers = [name for name in order if name not in version_cols]
    window = Window.partitionBy(*FACT_KEY).orderBy(
        *map(desc, [*version_cols, is_write, patch, *tiebreakers])
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_revision = is_write & (lead("value").over(window) != col("value"))
    preserved_cols = {
        name: max_by(name, patch).over(unbounded_window)
        for name in columns
        if name not in write_cols
    }
    should_emit = (
        F.min(patch).over(unbounded_window) == _NOT_STORED
        if as_patch
        else ~col("is_deleted")
    )
    flag_cols = {
        "is_revised": when(is_revision, True).otherwise(col("is_revised")),
        "wins": lag(patch).over(window).isNull() & should_emit,
    }
    return (
        versions.withColumns(preserved_cols | flag_cols).filter("wins").select(columns)
    )


def upsert_in_order(
    fact: DataFrame,
    writes: DataFrame,
    order: Sequence[str],
    as_patch: bool = False,
    crowded: bool = True,
) -> DataFrame:
    """Return the fact table as if `writes` had been upserted one at a time in `order`.

    The last write sets a key's value and capture metadata. `is_revised` indicates whether it changed the
    immediately preceding value, so reloading the same value resets the flag. New keys are PASSED; existing
    keys keep their quality flag.

    `fact` may be a history with `patch` and `is_deleted`. With `as_patch`, only the written keys are returned.
    If `writes` is known not to be skewed by series, pass `crowded=False` to skip the shuffle that prunes duplicates.
    """
    return _upsert(fact, writes, order, (), as_patch, crowded)


def upsert_newest(
    fact: DataFrame, writes: DataFrame, as_patch: bool = False, crowded: bool = True
) -> DataFrame:
    """Like `upsert_in_order`, but keep the latest capture in any arrival order. Ties go to the largest `source_key`."""
    version_cols = ("captured_ts", "source_key")
    return _upsert(
        current_rows(fact),
        writes,
        (*version_cols, "obs_index"),
        version_cols,
        as_patch,
        crowded,
    )
