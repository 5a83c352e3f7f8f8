"""Warehouse table definitions and helpers to bootstrap a warehouse from existing data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from bellwether.functions.metrics import is_passed
from bellwether.schemas import FACT_KEY, INPUT_SCHEMAS
from bellwether.session import run_concurrently, run_folder
from bellwether.sources.landing import FILE_VERSION, LandingFolder, restore_landing
from bellwether.sources.tables import empty_frame, read_table, table_size
from bellwether.sources.warehouse import Table, Warehouse, compute_bucket_count

# Incoming data mostly covers recent years. Few series predate 2000, so earlier years share the first partition.
BY_DECADE = "greatest(year(observation_date) div 10 * 10, 2000)"

# `source_key` is the landed file that last wrote the row, or null for rows from other sources. Each patch records
# whether its key already existed and the previous value visible to the models.
FACT = Table(
    "fact_observations",
    f"{INPUT_SCHEMAS['fact_observations']}, source_key string",
    FACT_KEY,
    BY_DECADE,
    patch_notes=("was_stored boolean", "passed_before double"),
)
DIM = Table("dim_series", INPUT_SCHEMAS["dim_series"], ("series_id",), bucketed=False)
QUALITY_LOG = Table(
    "quality_run_log",
    INPUT_SCHEMAS["quality_run_log"],
    ("run_date", "series_id"),
    "year(run_date)",
    bucketed=False,
)
BROKEN_FILES = Table(
    "broken_files", "run_date date, object_key string", ("object_key",), bucketed=False
)
# Every file version processed by a load, including broken files.
LOADED_FILES = Table(
    "loaded_files",
    "run_date date, object_key string, landed_ts timestamp, file_size long",
    FILE_VERSION,
    "run_date",
    bucketed=False,
)
FILE_LOAD_STATS = Table(
    "file_effects",
    "commit long, object_key string, series_id string, captured_ts timestamp, loaded_records long, "
    "skipped_records long, new_records long, revised_records long",
    ("object_key", "commit"),
    bucketed=False,
)


def by_utc_day(timestamp_column: str) -> str:
    """Return a SQL partition expression for the UTC day of a timestamp column."""
    return f"date_from_unix_date(int(unix_seconds({timestamp_column}) div 86400))"


def by_utc_month(timestamp_column: str) -> str:
    return f"trunc({by_utc_day(timestamp_column)}, 'month')"


def with_patch_metadata(fact: DataFrame) -> DataFrame:
    """Add the metadata columns that a patch needs in order to replace these stored fact rows."""
    return fact.withColumns(
        {"was_stored": lit(True), "passed_before": when(is_passed(), col("value"))}
    )


def import_tables(warehouse: Warehouse, sources: dict[Table, DataFrame]) -> None:
    """Copy existing data into the warehouse in one commit. Columns missing from a source are filled with null."""
    transaction = warehouse.begin()

    def copy_table(table: Table, df: DataFrame) -> None:
        empty_df = empty_frame(warehouse.spark, table.schema)
        transaction.replace(table, empty_df.unionByName(df, allowMissingColumns=True))

    run_concurrently(
        warehouse.spark,
        *[partial(copy_table, table, df) for table, df in sources.items()],
    )
    transaction.commit()


def create_warehouse(
    spark: SparkSession, root: str, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse at `root`, sized for the fact table in `data_dir`, and import `tables` from there."""
    warehouse = Warehouse(
        spark, root, compute_bucket_count(table_size(spark, data_dir, FACT.name))
    )
    if warehouse.exists():
        raise FileExistsError(f"there is a warehouse at {root} already")
    if tables:
        import_tables(
            warehouse,
            {table: read_table(spark, data_dir, table.name) for table in tables},
        )
    return warehouse


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, name: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared folder, for runs that must not modify `data_dir`."""
    return create_warehouse(spark, run_folder(spark, name), data_dir, *tables)


def create_scratch_environment(
    spark: SparkSession, data_dir: str, *tables: Table
) -> tuple[LandingFolder, Warehouse]:
    """Create scratch copies of the landed files and the given `tables` from `data_dir`."""
    landing, warehouse = run_concurrently(
        spark,
        lambda: restore_landing(spark, data_dir),
        lambda: create_scratch_warehouse(spark, data_dir, "load", *tables),
    )
    return landing, warehouse


def read_stored_fact(warehouse: Warehouse) -> DataFrame:
    """Read the current fact table without its `source_key` lineage column."""
    return warehouse.read(FACT).drop("source_key")
