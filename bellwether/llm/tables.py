"""Read a corpus table from `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from bellwether.session import tuned
from bellwether.sources.tables import table_path, table_size

_BYTES_PER_TASK = 1 << 20
_MAX_REPARTITION_BYTES = 64 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table. Small tables with few files are repartitioned across cores, since row groups can't be split."""
    df = tuned(spark).read.parquet(table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if (
        num_files >= num_cores
        or (size_bytes := table_size(spark, data_dir, name)) > _MAX_REPARTITION_BYTES
    ):
        return df
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > num_files else df
