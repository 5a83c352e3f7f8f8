"""Entry points that run the batch jobs over the tables of a data folder.

The data folder is never modified. Each call works on its own copies, in a new subfolder of the shared folder.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from bellwether.jobs import exports, ingest, load
from bellwether.jobs.cycle import run_cycle
from bellwether.jobs.dimension import merge_catalog
from bellwether.jobs.flags import flag_decimal_errors
from bellwether.jobs.replay import replay_arrivals
from bellwether.plans.build import create_scratch_layers
from bellwether.plans.models import DASHBOARD
from bellwether.schemas import CAPTURE_KEY
from bellwether.session import checkpoint, run_folder
from bellwether.sources.documents import PAYLOAD, parse_loadable_files, parse_responses
from bellwether.sources.landing import LandingFolder, landing_table, restore_landing
from bellwether.sources.stored import (
    DIM,
    FACT,
    FILE_LOAD_STATS,
    QUALITY_LOG,
    read_stored_fact,
    create_scratch_environment,
    create_scratch_warehouse,
)
from bellwether.sources.tables import read_table, read_tables
from bellwether.sources.warehouse import Warehouse

# Times of the intermediate loads that run while files are still arriving.
EARLY_LOADS = (
    datetime(2025, 7, 2, 7, tzinfo=UTC),
    datetime(2025, 7, 5, 12, tzinfo=UTC),
)


def ingest_land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the provider's responses, and return the resulting payloads in the landing area."""
    landing = LandingFolder(spark, run_folder(spark, "landing"))
    ingest.ingest(
        *read_tables(spark, data_dir, "fetch_responses", "series_catalog"), landing
    )
    payloads = parse_loadable_files(landing.read()).filter(col("kind") == PAYLOAD)
    return payloads.select("object_key", *ingest.PAYLOAD_COLUMNS)


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ingestion run's summary into its day's folder, and return the summaries."""
    parsed_responses = parse_responses(read_table(spark, data_dir, "fetch_responses"))
    summaries = checkpoint(ingest.build_run_summaries(parsed_responses))
    LandingFolder(spark, run_folder(spark, "landing")).put(
        ingest.build_summary_files(summaries)
    )
    return summaries


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked series whose last request failed or that were never requested."""
    return ingest.find_series_to_retry(
        *read_tables(spark, data_dir, "fetch_responses", "series_catalog")
    )


def latest_n_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion request window: each series' latest 100 observations since 2020."""
    return ingest.request_window(read_table(spark, data_dir, "fact_observations"))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load once for each landed day, from JSON files, and return the fact table."""
    landing, warehouse = create_scratch_environment(spark, data_dir, FACT)
    for day in landing.days():
        load.load_day(warehouse, landing, day)
    return read_stored_fact(warehouse)


def daily_load_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every landed payload, append the scores to the quality log, and return the log."""
    landing, warehouse = create_scratch_environment(spark, data_dir, QUALITY_LOG)
    transaction = warehouse.begin()
    transaction.append(
        QUALITY_LOG,
        load.build_quality_log_rows(
            load.parse_observations(landing.read(landing.days()))
        ),
    )
    transaction.commit()
    return warehouse.read(QUALITY_LOG)


def daily_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day totals: files read, observations loaded and skipped, and rows stored."""
    return load.daily_totals(
        *read_tables(spark, data_dir, "landing_files", "fact_observations")
    )


def daily_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed days, reload the latest day to simulate a rerun, and return the fact table."""
    landing = landing_table(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, "load", FACT)
    days = landing.days()
    if days:
        load.load_days(warehouse, landing, days)
        load.load_day(warehouse, landing, days[-1])
    return read_stored_fact(warehouse)


def daily_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during a daily load, resume from the committed state, and return the fact table.

    The crash is the worst case: the day's rows are written, but not yet committed. A second restart
    must then be a no-op.
    """
    landing = landing_table(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, "load", FACT)
    days = landing.days()
    midpoint = len(days) // 2
    load.load_days(warehouse, landing, days[:midpoint])
    load.stage_files(
        warehouse.begin(), landing.read_versions(days[midpoint : midpoint + 1])
    )

    for _ in range(2):
        load.catch_up(Warehouse(spark, warehouse.root.path), landing)
    return read_stored_fact(warehouse)


def load_new_and_replaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads as files arrive and are replaced, and return the per-file load statistics."""
    landing = LandingFolder(spark, run_folder(spark, "landing"))
    warehouse = create_scratch_warehouse(spark, data_dir, "load", FACT)
    source_tables = read_tables(
        spark, data_dir, "landing_files", "fetch_responses", "series_catalog"
    )
    versions = replay_arrivals(*source_tables, landing, warehouse, EARLY_LOADS)
    load_run = (
        size(F.filter(lit(versions), lambda version: version < col("commit"))) + 1
    )
    return (
        warehouse.read(FILE_LOAD_STATS)
        .select(load_run.alias("load_run"), "*")
        .drop("commit")
    )


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table from the whole capture feed, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, "backfill", FACT)
    load.backfill(warehouse, read_table(spark, data_dir, "raw_observations"))
    return read_stored_fact(warehouse)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses, load them, rebuild the models, and return the published dashboard."""
    layers = create_scratch_layers(spark, data_dir, FACT, DIM)
    landing = LandingFolder(spark, run_folder(spark, "landing"))
    run_cycle(
        *read_tables(spark, data_dir, "fetch_responses", "series_catalog"),
        landing,
        layers
    )
    return layers.read(DASHBOARD)


def dim_series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored dimension by id and merge in the catalogue's names."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dimension", DIM)
    return merge_catalog(warehouse, read_table(spark, data_dir, "series_catalog"))


def flag_decimal_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored values with a misplaced decimal point so that the models skip them, and return those rows."""
    return flag_decimal_errors(create_scratch_warehouse(spark, data_dir, "flags", FACT))


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing area's JSON files into one flat table partitioned by day."""
    landing = restore_landing(spark, data_dir)
    return exports.compact_landing(
        landing.read(landing.days()), run_folder(spark, "delivered")
    )


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into a clean and a quarantine table, and return each row's validation status."""
    validated = exports.split_feed(
        read_table(spark, data_dir, "raw_observations"), run_folder(spark, "checked")
    )
    return validated.select(
        *CAPTURE_KEY, "obs_index", "observation_date", "value", "status"
    )


def payload_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat feed as nested JSON payloads, one per capture."""
    feed, catalog = read_tables(spark, data_dir, "raw_observations", "series_catalog")
    return exports.export_payloads(feed, catalog, run_folder(spark, "payloads"))


def observations_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and not yet loaded observations into one table, labelling each row with its source."""
    combined = exports.union_observations(
        *read_tables(spark, data_dir, "fact_observations", "raw_observations")
    )
    return exports.write_table(combined, run_folder(spark, "observations"))
