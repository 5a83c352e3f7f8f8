"""Daily load of landed files into the fact table, the quality log and the broken files table.

All three are updated in one atomic commit, together with the record of loaded files. A load that fails
before that commit changes nothing. Only the incoming keys are written, as a patch.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    grouping,
    isnotnull,
    lag,
    lit,
    make_date,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
    year,
)

from bellwether.functions import keys, metrics
from bellwether.functions.dates import utc_day
from bellwether.operators.observations import validate_observations
from bellwether.operators.upsert import current_rows, upsert_in_order
from bellwether.schemas import FACT_KEY
from bellwether.session import cached, run_concurrently
from bellwether.sources.documents import (
    BROKEN,
    PAYLOAD,
    explode_observations,
    parse_loadable_files,
)
from bellwether.sources.landing import Landing
from bellwether.sources.stored import (
    BROKEN_FILES,
    FACT,
    FILE_LOAD_STATS,
    LOADED_FILES,
    QUALITY_LOG,
    with_patch_metadata,
)
from bellwether.sources.warehouse import Snapshot, Transaction, Warehouse

# Merges incoming writes into the stored history and returns the updated rows. Takes the options of `upsert_in_order`.
Upsert = Callable[..., DataFrame]

# Skew threshold: above this many writes to a series, duplicates are pruned before the shuffle. Results are unaffected.
CROWDED_SERIES_WRITES = 200_000

# Files are applied in key order (oldest day first), and their observations in array order.
_UPSERT_IN_FILE_ORDER: Upsert = partial(
    upsert_in_order, order=("source_key", "obs_index")
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadTotals:
    """File and row counts for a load. `total_inserted` counts all applied observations, both inserts and updates."""

    payload_files: int
    broken_files: int
    total_inserted: int
    total_skipped: int
    fact_rows: int


@dataclass(frozen=True)
class BackfillTotals:
    """Counts of the feed rows that a backfill applied, and of those it skipped for an invalid date or value."""

    applied: int
    skipped: int


def parse_observations(files: DataFrame) -> DataFrame:
    """Parse non-summary files in day folders into one validated row per observation, and at least one per file."""
    return validate_observations(
        explode_observations(parse_loadable_files(files))
    ).select(
        col("object_key").alias("source_key"),
        col("folder_date").alias("run_date"),
        *files.drop("object_key", "body").columns,
        "kind",
        "series_id",
        "captured_date",
        "captured_ts",
        "obs_index",
        "observation_date",
        "value",
        "is_usable",
    )


def with_quality_scores(counts: DataFrame) -> DataFrame:
    """Add `failed_records`, `quality_score` and `status`, derived from `total_records` and `passed_records`."""
    score_columns = {
        "failed_records": col("total_records") - col("passed_records"),
        "quality_score": metrics.quality_score("passed_records", "total_records"),
    }
    return counts.withColumns(score_columns).withColumn(
        "status", metrics.quality_status("quality_score")
    )


def _aggregate_record_counts(rows: DataFrame, *key: str) -> DataFrame:
    """Aggregate validated observations by `key` into total and usable counts and the date range of usable rows."""
    usable_date = when(col("is_usable"), col("observation_date"))
    return rows.groupBy(*key).agg(
        count("obs_index").alias("total_records"),
        count_if("is_usable").alias("passed_records"),
        F.min(usable_date).alias("first_date"),
        F.max(usable_date).alias("last_date"),
    )


def _to_log_rows(per_file: DataFrame) -> DataFrame:
    count_columns = {
        name: col(name).cast("int") for name in ("total_records", "passed_records")
    }
    metadata_columns = {
        "run_ts": current_timestamp(),
        "series_id": keys.name_series_id(col("source_key")),
    }
    payloads = per_file.filter(col("kind") == PAYLOAD).withColumns(count_columns)
    return (
        with_quality_scores(payloads)
        .withColumns(metadata_columns)
        .select(QUALITY_LOG.columns)
    )


def build_quality_log_rows(observations: DataFrame) -> DataFrame:
    """Build one quality log row per payload, taking the series id from its file name."""
    return _to_log_rows(
        _aggregate_record_counts(observations, "run_date", "source_key", "kind")
    )


def broken_files(df: DataFrame) -> DataFrame:
    return df.filter(col("kind") == BROKEN).select(
        "run_date", col("source_key").alias("object_key")
    )


def _is_first_row_of_file() -> Column:
    """Return a predicate that matches one row per file in the `parse_observations` output."""
    return coalesce("obs_index", lit(0)) == 0


def _load_count_aggregates() -> dict[str, Column]:
    """Return aggregates over the `parse_observations` output for the file and observation counts of `LoadTotals`."""
    return {
        "payload_files": count_if((col("kind") == PAYLOAD) & _is_first_row_of_file()),
        "broken_files": count_if(col("kind") == BROKEN),
        "total_inserted": count_if("is_usable"),
        "total_skipped": count("obs_index") - count_if("is_usable"),
    }


def _get_counts_and_affected_history(
    snapshot: Snapshot, record_counts: DataFrame, **extra_aggregates: Column
) -> tuple[dict[str, int], DataFrame, bool]:
    """Return a batch's counts, the stored history it may affect, and whether any series exceeds the skew threshold.

    `record_counts` comes from `_aggregate_record_counts`. Reading the history only requires a scan of the fact
    table and its patches, regardless of batch size.
    """
    passed_count = F.sum("passed_records")
    aggregates = extra_aggregates | {
        "total_inserted": passed_count,
        "total_skipped": F.sum("total_records") - passed_count,
    }
    per_series = record_counts.groupBy("series_id").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    overall = per_series.agg(F.max("total_inserted"), *map(F.sum, aggregates))
    years = record_counts.select(
        "series_id",
        explode(sequence(year("first_date"), year("last_date"))).alias("year"),
    )
    year_starts = years.withColumn(
        "observation_date", make_date("year", lit(1), lit(1))
    )
    affected_partitions = year_starts.select(snapshot.partition_of(FACT)).distinct()
    (max_series_writes, *sums), partitions = run_concurrently(
        snapshot.spark, overall.first, affected_partitions.collect
    )

    date_bounds = record_counts.select(
        "series_id", explode(array("first_date", "last_date")).alias("observation_date")
    )
    history = with_patch_metadata(
        snapshot.read_history(FACT, date_bounds, [name for (name,) in partitions])
    )
    return (
        {name: total or 0 for name, total in zip(aggregates, sums)},
        history,
        (max_series_writes or 0) > CROWDED_SERIES_WRITES,
    )


def file_effects(observations: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the loaded, skipped, new and revised observations of each payload."""
    value = col("value")
    previous_value = col("before")
    is_usable = col("is_usable")
    # Deduplicate within each file first, so the per-key window sees one row per file.
    file_window = Window.partitionBy(
        "source_key", "observation_date", "is_usable"
    ).orderBy("obs_index")
    per_file = (
        observations.filter(col("kind") == PAYLOAD)
        .withColumn("before", lag(value).over(file_window))
        .groupBy("source_key", "captured_ts", *FACT_KEY, "is_usable")
        .agg(
            count("obs_index").alias("records"),
            count_if(value != previous_value).alias("revisions"),
            min_by(value, "obs_index").alias("first_value"),
            max_by(value, "obs_index").alias("value"),
        )
    )
    key_window = Window.partitionBy(*FACT_KEY, "is_usable").orderBy(
        asc_nulls_first("source_key")
    )
    revisions = col("revisions") + when(
        col("first_value") != previous_value, 1
    ).otherwise(0)
    return (
        per_file.unionByName(
            existing.select(*FACT_KEY, value, lit(True).alias("is_usable")),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "before": lag(value).over(key_window),
                "is_first": row_number().over(key_window) == 1,
            }
        )
        .filter(isnotnull("source_key"))
        .groupBy(col("source_key").alias("object_key"), "series_id", "captured_ts")
        .agg(
            F.sum(when(is_usable, col("records")).otherwise(0)).alias("loaded_records"),
            F.sum(when(is_usable, 0).otherwise(col("records"))).alias(
                "skipped_records"
            ),
            count_if(is_usable & col("is_first")).alias("new_records"),
            F.sum(when(is_usable, revisions).otherwise(0)).alias("revised_records"),
        )
    )


def stage_files(
    transaction: Transaction,
    files: DataFrame,
    upsert: Upsert = _UPSERT_IN_FILE_ORDER,
    record_effects: bool = False,
) -> dict[str, int]:
    """Stage the load of versioned `files` without committing, and return the counts. Each file is parsed once."""
    file_columns = (
        "source_key",
        "run_date",
        "landed_ts",
        "file_size",
        "kind",
        "series_id",
    )
    kind = col("kind")
    with (
        cached(parse_observations(files)) as observations,
        cached(_aggregate_record_counts(observations, *file_columns)) as per_file,
    ):
        file_counts = {
            "payload_files": count_if(kind == PAYLOAD),
            "broken_files": count_if(kind == BROKEN),
        }
        counts, history, is_skewed = _get_counts_and_affected_history(
            transaction.base, per_file, **file_counts
        )
        changed = upsert(
            history, observations.filter("is_usable"), as_patch=True, crowded=is_skewed
        )
        write_steps = [
            lambda: transaction.patch(FACT, changed, shuffled=True),
            lambda: transaction.append(QUALITY_LOG, _to_log_rows(per_file)),
            lambda: transaction.append(
                LOADED_FILES, per_file.withColumnRenamed("source_key", "object_key")
            ),
        ]
        if counts["broken_files"]:
            _log.warning(
                "%d broken files are not loaded; see the table %s",
                counts["broken_files"],
                BROKEN_FILES.name,
            )
            write_steps.append(
                lambda: transaction.append(BROKEN_FILES, broken_files(per_file))
            )
        if record_effects:
            commit_version = lit(transaction.base.version + 1).cast("long")
            file_stats = file_effects(observations, current_rows(history)).withColumn(
                "commit", commit_version
            )
            write_steps.append(lambda: transaction.append(FILE_LOAD_STATS, file_stats))
        run_concurrently(files.sparkSession, *write_steps)
    return counts


def _count_fact_rows(snapshot: Snapshot) -> int:
    """Count the fact table's rows without joining its patches to it."""
    inserted = snapshot.read_base(FACT.patches).filter(col("was_stored").isNull())
    return snapshot.read_base(FACT).select().union(inserted.select()).count()


def _load(
    transaction: Transaction, files: DataFrame, record_effects: bool = False
) -> LoadTotals:
    counts = stage_files(transaction, files, record_effects=record_effects)
    totals = LoadTotals(**counts, fact_rows=_count_fact_rows(transaction.staged))
    transaction.commit()
    _log.info("loaded: %s", totals)
    return totals


def load_days(
    warehouse: Warehouse, landing: Landing, days: Sequence[date]
) -> LoadTotals:
    """Load several days in one pass, with the same result as loading them sequentially."""
    return _load(warehouse.begin(), landing.read_versions(days))


def load_day(warehouse: Warehouse, landing: Landing, run_date: date) -> LoadTotals:
    """Load one day's whole folder. A rerun adds no duplicate facts, recomputes revision flags and appends log rows."""
    return load_days(warehouse, landing, [run_date])


def pending_files(
    snapshot: Snapshot, landing: Landing, days: Sequence[date]
) -> DataFrame | None:
    """Return the files for `days` that are new or were replaced since their last load, or None if there are none."""
    date_prefixes = tuple(day.isoformat() for day in days)
    loaded_files = snapshot.read(
        LOADED_FILES,
        [
            name
            for name in snapshot.partitions(LOADED_FILES)
            if name.startswith(date_prefixes)
        ],
    )
    return landing.read_unseen(days, loaded_files)


def catch_up(
    warehouse: Warehouse,
    landing: Landing,
    since: date = date.min,
    through: date = date.max,
    days_per_commit: int = 31,
    record_effects: bool = False,
) -> list[LoadTotals]:
    """Load each new, late or replaced file in the date range exactly once. Safe to interrupt and restart at any time.

    With `record_effects`, the `file_effects` statistics are also stored, at the cost of three more shuffles per batch.
    """
    days = [day for day in landing.days() if since <= day <= through]
    totals = []
    for start in range(0, len(days), days_per_commit):
        transaction = warehouse.begin()
        if (
            files := pending_files(
                transaction.base, landing, days[start : start + days_per_commit]
            )
        ) is not None:
            totals.append(_load(transaction, files, record_effects))
    return totals


def backfill(warehouse: Warehouse, feed: DataFrame) -> BackfillTotals:
    """Replay the capture feed into the fact table in capture order, in one commit."""
    transaction = warehouse.begin()
    metadata_columns = {
        "captured_date": utc_day("captured_ts"),
        "source_key": lit(None).cast("string"),
    }
    with (
        cached(
            validate_observations(feed).select(
                *FACT_KEY, "value", "captured_ts", "obs_index", "is_usable"
            )
        ) as validated,
        # Every feed row counts as an observation, even if its index is null.
        cached(
            _aggregate_record_counts(validated.fillna(0, "obs_index"), "series_id")
        ) as per_series,
    ):
        counts, history, is_skewed = _get_counts_and_affected_history(
            transaction.base, per_series
        )
        updates = validated.filter("is_usable").withColumns(metadata_columns)
        changed = upsert_in_order(
            history,
            updates,
            ("captured_ts", "obs_index"),
            as_patch=True,
            crowded=is_skewed,
        )
        transaction.patch(FACT, changed, shuffled=True)
    transaction.commit()
    totals = BackfillTotals(
        applied=counts["total_inserted"], skipped=counts["total_skipped"]
    )
    _log.info("backfilled: %s", totals)
    return totals


def daily_totals(files: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the `LoadTotals` of each day folder as if loaded into `fact` in date order. Writes nothing."""
    aggregates = _load_count_aggregates()
    day = col("day")
    folder_dates = files.select(keys.folder_date(col("object_key")).alias("run_date"))
    combined = (
        parse_observations(files)
        .withColumns({name: when(col("is_usable"), col(name)) for name in FACT_KEY})
        .unionByName(fact.select(*FACT_KEY), allowMissingColumns=True)
        .unionByName(folder_dates, allowMissingColumns=True)
        .withColumn("day", col("run_date"))
    )
    # Compute the daily counts and each key's first-seen day in one pass. Existing keys get a null day.
    days_and_keys = combined.groupingSets(
        [["run_date"], FACT_KEY], "run_date", *FACT_KEY
    ).agg(
        when(bool_and(day.isNotNull()), F.min(day)).alias("first_day"),
        *[
            when(grouping("run_date") == 0, expr).alias(name)
            for name, expr in aggregates.items()
        ],
    )
    per_day = days_and_keys.groupBy(col("first_day").alias("run_date")).agg(
        *[F.sum(name).alias(name) for name in aggregates],
        count("series_id").alias("new_rows"),
    )
    # This unpartitioned window only holds one row for the existing keys, followed by one row per calendar day.
    fact_rows = F.sum("new_rows").over(Window.orderBy(asc_nulls_first("run_date")))
    return per_day.select("run_date", *aggregates, fact_rows.alias("fact_rows")).filter(
        col("run_date").isNotNull()
    )
