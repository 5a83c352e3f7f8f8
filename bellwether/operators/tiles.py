"""Compare vectors that share a cell, in tiles of bounded size.

Large cells are split into tiles that run in parallel. Dot products are computed within a task, as one
matrix multiplication per tile; candidate pairs are never materialized as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bellwether.operators.hot_keys import with_group_totals
from bellwether.operators.matrices import as_matrix
from bellwether.session import repartition_across_cores

TILE_ROWS = 2048


@dataclass(frozen=True)
class TileMatches:
    """A tile's rows sorted by `series_id`, and the row indices of the pairs that meet the threshold."""

    cell: int
    rows: pa.Table
    probe: np.ndarray
    member: np.ndarray
    similarity: np.ndarray


def _assign_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Hash probes and members into chunks, and replicate each row to every chunk on the opposite side."""
    with_counts = with_group_totals(
        assignments,
        ["cell"],
        "series_id",
        probes=(F.sum, lit(1)),
        members=(F.sum, col("is_member").cast("int")),
    )
    is_probe = col("is_probe")
    probe_chunks = ceil(col("probes") / tile_rows)
    member_chunks = ceil(col("members") / tile_rows)
    num_chunks = when(is_probe, probe_chunks).otherwise(member_chunks)
    num_opposite_chunks = when(is_probe, member_chunks).otherwise(probe_chunks)
    chunk = pmod(xxhash64("series_id", "cell"), num_chunks)
    return (
        with_counts.filter((col("probes") > 1) & (col("members") > 0))
        .withColumn("is_probe", explode(array(lit(True), lit(False))))
        .filter(is_probe | col("is_member"))
        .withColumn(
            "partner", explode(sequence(lit(0).cast("long"), num_opposite_chunks - 1))
        )
        .select(
            "series_id",
            "cell",
            is_probe,
            when(is_probe, chunk).otherwise(col("partner")).alias("probe_chunk"),
            when(is_probe, col("partner")).otherwise(chunk).alias("member_chunk"),
        )
    )


def match_in_cells(
    vectors: DataFrame,
    assignments: DataFrame,
    threshold: float,
    build_output: Callable[[TileMatches], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each cell's (probe, member) pairs with a dot product >= `threshold`, calling `build_output` per tile.

    `vectors` has `series_id`, `vector` and any columns `build_output` needs. `assignments` has `series_id`, `cell`
    and `is_member`. Every assigned series is a probe, so a pair of members appears in both orders.
    """

    def match_tile(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by("series_id")
        is_probe = rows["is_probe"].to_numpy(zero_copy_only=False)
        probes = np.flatnonzero(is_probe)
        members = np.flatnonzero(~is_probe)
        matrix = as_matrix(rows["vector"])
        scores = matrix[probes] @ matrix[members].T
        left, right = np.nonzero(scores >= threshold)
        ids = pc.rank(rows["series_id"], tiebreaker="dense").to_numpy()
        is_distinct = ids[probes[left]] != ids[members[right]]
        left = left[is_distinct]
        right = right[is_distinct]
        return build_output(
            TileMatches(
                rows["cell"][0].as_py(),
                rows,
                probes[left],
                members[right],
                scores[left, right],
            )
        )

    tile_key = ("cell", "probe_chunk", "member_chunk")
    tiled_vectors = _assign_tiles(assignments, tile_rows).join(vectors, "series_id")
    return (
        repartition_across_cores(tiled_vectors, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(match_tile, schema)
    )
