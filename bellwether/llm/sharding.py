"""Split a corpus, in id order, into contiguous shards of roughly equal byte size.

Rows are range-partitioned by id, with one range per shuffle partition. A row's global offset is the total of the
preceding partitions plus a running sum within its own, so the single-task global window sees only one row per
partition, and the text is shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from bellwether.llm.columns import text_or_empty
from bellwether.llm.frames import (
    prefix_input_columns,
    materialize,
    restore_input_columns,
)
from bellwether.session import shuffle_partitions

_MIN_ID = -(2**63)
_SORT_COLUMNS = ("id", "tie", "size")


def _search_bounds(bounds: list[int], inclusive: bool) -> Column:
    """Count the sorted `bounds` less than `id` (or equal to it, if `inclusive`) using binary search."""
    bounds_array = expr(
        f"cast(array({', '.join(f'{bound}L' for bound in bounds)}) AS array<bigint>)"
    )

    def advance(index: Column, stride: Column) -> Column:
        bound = get(bounds_array, index + stride - 1)
        return when(
            bound <= col("id") if inclusive else bound < col("id"), index + stride
        ).otherwise(index)

    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(lit(strides), lit(0), advance)


def _with_range_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add `part`, a deterministic range partition id. A skewed id spanning several partitions is salted by `tie`."""
    percentiles = ", ".join(
        f"{i / num_partitions}D" for i in range(1, num_partitions + 1)
    )
    (quantiles,) = df.selectExpr(
        f"percentile_approx(id, array({percentiles}), {20 * num_partitions})"
    ).first()
    bounds = (quantiles or [])[:-1]
    first_part = _search_bounds(bounds, inclusive=False)
    last_part = _search_bounds(bounds, inclusive=True)
    salt = shiftright(
        (shiftright("tie", 32) + 2**31) * (last_part - first_part + 1), 32
    )
    return df.withColumn("part", (first_part + salt).cast("int"))


def _with_shard_positions(
    df: DataFrame, totals: DataFrame, num_partitions: int, num_shards: int
) -> DataFrame:
    """Add each row's global `position` and the `shard` that contains its middle byte."""
    running_window = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = (
        col("bytes_before") + F.sum("size").over(running_window) - col("size") / 2
    )
    position_cols = {
        "position": col("rows_before") + count("*").over(running_window) - 1,
        "shard": floor(midpoint * num_shards / col("all_bytes")).cast("int"),
    }
    return (
        df.repartitionById(num_partitions, "part")
        .join(broadcast(totals), "part", "left")
        .withColumns(position_cols)
    )


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one), a zero-based `shard`, and `slot`, the zero-based row number in the shard.

    Shards and slots are assigned in id order, nulls first. Ties are broken by text hash, and duplicate rows get
    adjacent slots. Null text is treated as empty. A shard's size differs from the mean by at most the size of the
    largest row, so shards may be empty if rows are few or very large. The result doesn't depend on the input
    partitioning.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")
    num_partitions = shuffle_partitions(docs.sparkSession)
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MIN_ID))
    size = octet_length(text_or_empty()).cast("long") + 1
    df = _with_range_partition(
        prefix_input_columns(docs, id=doc_id, tie=xxhash64("text"), size=size),
        num_partitions,
    )

    sizes = materialize(df.select("part", *_SORT_COLUMNS), "row_sizes")
    running_window = Window.orderBy("part")
    totals = sizes.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    totals = totals.select(
        "part",
        (F.sum("bytes").over(running_window) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - col("rows")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    # Both broadcast tables are small: one row per partition and one row per shard.
    shard_starts = (
        _with_shard_positions(sizes, totals, num_partitions, num_shards)
        .groupBy("shard")
        .agg(F.min("position").alias("first_position"))
    )
    sharded = _with_shard_positions(df, totals, num_partitions, num_shards).join(
        broadcast(shard_starts), "shard", "left"
    )
    return restore_input_columns(
        sharded, "size", "shard", slot=col("position") - col("first_position")
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> DataFrame:
    """Write the output of `assign_shards` to the new directory `path` and read it back.

    Each shard is a `shard=n` directory of Parquet files. Reading them in filename order yields rows in slot order.
    """
    sharded = assign_shards(docs, num_shards)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
