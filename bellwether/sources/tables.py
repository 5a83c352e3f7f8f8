"""Read the input tables: `<data_dir>/<name>.parquet`, each a Parquet file or a folder of them."""

from pyspark.sql import DataFrame, SparkSession

from bellwether.schemas import INPUT_SCHEMAS
from bellwether.session import tuned, scale_shuffle_partitions
from bellwether.sources.files import Folder

# By default a file stream ignores files over a week older than the newest seen. Late files must still be processed.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_size(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the table's size on disk in bytes, or 0 if it does not exist."""
    return Folder(spark, str(data_dir)).size(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    scale_shuffle_partitions(spark, table_size(spark, data_dir, name))
    return (
        tuned(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read the table as a file stream, including files that arrive later."""
    reader = (
        tuned(spark).readStream.schema(INPUT_SCHEMAS[name]).options(**KEEP_OLD_FILES)
    )
    # A file stream requires a directory unless the path is a glob, so use a glob with a single alternative.
    pattern = table_path(data_dir, "{" + name + "}")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins and unions with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) WHERE false"
    )
