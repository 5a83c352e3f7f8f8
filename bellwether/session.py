"""SparkSession setup, the shared folder for checkpoints and intermediate tables, and execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Tens of megabytes, given the narrow rows that are broadcast here.
MAX_BROADCAST_ROWS = 500_000

WRITERS_PER_FOLDER = 8
OPEN_FILES_PER_TASK = 12

# A few hundred thousand observations in Parquet.
STORED_BYTES_PER_PARTITION = 2 << 20
# Beyond this many partitions, tracking shuffle blocks costs more than letting tasks spill.
AMPLE_PARTITIONS = 16_384

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_WIDENED_TO = "bellwether.shuffle.widenedTo"
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Loads and streams run the same plans repeatedly, so generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs, and a per-session class loader doubles compilation time.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid recording a call site in the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings affect partitioning only, never results.
TUNING = {
    # Landed files are a few kilobytes, and observations compress to a few bytes each but are costly to parse.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep partitions small: in a sort or aggregation, an observation takes 20 to 50 times its compressed size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("bellwether").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return tuned(builder.getOrCreate())


@cache
def tuned(spark: SparkSession) -> SparkSession:
    """Apply `TUNING` once per session, without overriding user-provided settings."""
    # A stream of small files would otherwise launch one file-listing task per file.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * spark.sparkContext.defaultParallelism
    }
    for setting, value in (TUNING | listing_settings).items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count sufficient for all cores and for the largest table that shuffles were scaled for."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_INITIAL_PARTITIONS, None) or 0),
    )


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the initial shuffle partition count to a table of `stored_bytes`, unless the user has set it.

    Adaptive execution coalesces small partitions, but cannot split those of a window or an aggregation. The count
    only increases, and stays a multiple of the shuffle partitions so that each task still writes to a single bucket.
    """
    current = spark.conf.get(_INITIAL_PARTITIONS, None)
    if current not in (None, spark.conf.get(_WIDENED_TO, None)):
        return
    needed = max(
        min(stored_bytes / STORED_BYTES_PER_PARTITION, AMPLE_PARTITIONS),
        int(current or 0),
    )
    partitions = configured = shuffle_partitions(spark)
    while partitions < needed:
        partitions *= 2
    if current or partitions > configured:
        for setting in (_INITIAL_PARTITIONS, _WIDENED_TO):
            spark.conf.set(setting, partitions)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions can fall back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="bellwether-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{name}_{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_parquet(frame: DataFrame, name: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet so later reads can prune columns and combine small files into one task."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint `frame` and hint a broadcast join if it has at most `max_rows` rows, otherwise a sort-merge join."""
    frame = checkpoint(frame)
    return broadcast(frame) if frame.count() <= max_rows else frame.hint("merge")


def repartition_across_cores(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition by `key` across all cores, for work that is expensive even on small inputs.

    The partition count is explicit because adaptive execution would otherwise coalesce small partitions.
    """
    spark = frame.sparkSession
    return frame.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)), *key
    )


def repartition_for_write(
    frame: DataFrame, folder: str, hash_columns: Sequence[str]
) -> DataFrame:
    """Shuffle so each `folder` partition gets few files, while avoiding single-task writes and oversized files.

    Each partition's rows are hashed to a few writers by `hash_columns`. Adaptive execution then coalesces
    small shuffle partitions and splits large ones.
    """
    writer_id = pmod(xxhash64(*hash_columns), lit(WRITERS_PER_FOLDER))
    return (
        frame.withColumn("writer", writer_id)
        .hint("rebalance", folder, "writer")
        .drop("writer")
    )


def sort_for_write(frame: DataFrame, folder: str, key: Sequence[str]) -> DataFrame:
    """Sort rows so that the files in each `folder` partition are ordered by `key`.

    Unless the user has disabled concurrent writers, each task keeps a file open in several output partitions. Rows
    that a window has already sorted by key then stream to their files instead of being buffered for a sort by `folder`.
    """
    conf = frame.sparkSession.conf
    if conf.get(_OPEN_WRITERS, None) is None:
        conf.set(_OPEN_WRITERS, OPEN_FILES_PER_TASK)
    return frame.sortWithinPartitions(
        *(key if int(conf.get(_OPEN_WRITERS)) else (folder, *key))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so small jobs can use idle cores. Block until all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
