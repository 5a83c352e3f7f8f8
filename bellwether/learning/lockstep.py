"""Group highly correlated series using an exact similarity join and connected components.

Vectors are projected onto their mean direction and grouped into blocks. Two vectors that share an edge are close
in every projection, so block pairs further apart than the maximum edge distance are pruned. Each remaining pair is
compared once, as a matrix product within a task. This never takes more arithmetic than an all-pairs comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    xxhash64,
    zip_with,
)

from bellwether.learning.similarity import CORRELATION_THRESHOLD
from bellwether.operators.components import connected_components
from bellwether.operators.hot_keys import with_group_totals
from bellwether.operators.matrices import as_matrix, slice_batches
from bellwether.session import checkpoint, repartition_across_cores

# A block is about 2 MB, and the matrix product of two blocks takes 130 MB.
BLOCK_ROWS = 4096

_SLABS_PER_LINK = 4


def _connected_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest index in its connected component, given edges from `src` to `dst`."""
    labels = np.arange(n_vertices)
    while not np.array_equal(labels[src], labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _pack_blocks(
    deduped_df: DataFrame, max_distance: float, block_rows: int
) -> DataFrame:
    """Return one row per `block` of `members` from the same bucket (`slab`), with `low` and `high` projection bounds."""
    sums = (
        deduped_df.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    direction = np.array([total for _, total in sorted(sums)])
    # Any direction with norm at most 1 gives the same result; the choice only affects how much is pruned.
    unit_vector = lit((direction / (np.linalg.norm(direction) or 1)).tolist()).cast(
        "array<double>"
    )
    projection = aggregate(
        zip_with("vector", unit_vector, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    bucketed_df = deduped_df.withColumn("place", projection).withColumn(
        "slab", floor(col("place") * _SLABS_PER_LINK / max_distance)
    )
    salt = pmod(xxhash64("series_id"), ceil(col("slab_rows") / block_rows)).alias(
        "chunk"
    )
    return (
        with_group_totals(bucketed_df, ["slab"], "series_id", slab_rows=(F.sum, lit(1)))
        .groupBy("slab", struct("slab", salt).alias("block"))
        .agg(
            F.min("place").alias("low"),
            F.max("place").alias("high"),
            collect_list(struct("series_id", "copies", "vector")).alias("members"),
        )
    )


def block_pairs(deduped_df: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return candidate block pairs (`members`, `others`) that may contain an edge. `others` is null for self-pairs."""
    max_distance = math.sqrt(2 - 2 * threshold) + 1e-6
    blocks_df = checkpoint(_pack_blocks(deduped_df, max_distance, block_rows))
    left_df = blocks_df.select(
        "block",
        "high",
        explode(sequence("slab", col("slab") + _SLABS_PER_LINK)).alias("slab"),
    )
    right_df = blocks_df.select(
        "slab", col("block").alias("partner"), "low", col("members").alias("others")
    )
    is_candidate = (col("block") < col("partner")) & (
        col("low") - col("high") <= max_distance
    )
    pair_keys_df = (
        left_df.join(right_df, "slab").filter(is_candidate).select("block", "partner")
    )
    pairs_df = pair_keys_df.join(blocks_df.select("block", "members"), "block")
    pairs_df = pairs_df.join(right_df.select("partner", "others"), "partner")
    return pairs_df.unionByName(
        blocks_df.select("block", "members"), allowMissingColumns=True
    )


def _summarise_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield every connected series' degree and local component root instead of the full edge list."""
    for pair in slice_batches(batches, 1):
        left_block = pair["members"].flatten()
        right_block = pair["others"].flatten()
        vertices = pa.concat_arrays([left_block, right_block.cast(left_block.type)])
        matrix, n_left = as_matrix(vertices.field("vector")), len(left_block)
        if len(right_block):
            src, dst = np.nonzero(matrix[:n_left] @ matrix[n_left:].T >= threshold)
            dst += n_left
        else:
            neighbours = [
                np.flatnonzero(matrix[:row] @ matrix[row] >= threshold)
                for row in range(n_left)
            ]
            src = np.concatenate(neighbours)
            dst = np.repeat(np.arange(n_left), list(map(len, neighbours)))
        copy_counts = vertices.field("copies").to_numpy()
        ids = vertices.field("series_id")
        degrees = np.bincount(src, copy_counts[dst], len(vertices)) + np.bincount(
            dst, copy_counts[src], len(vertices)
        )
        connected_indices = np.flatnonzero(degrees)
        root_ids = ids.take(
            _connected_components(len(vertices), src, dst)[connected_indices]
        )
        edge_counts = degrees[connected_indices].astype(np.int64)
        yield pa.record_batch(
            {
                "series_id": ids.take(connected_indices),
                "reaches": root_ids,
                "links": edge_counts,
            }
        )


def _degrees_and_roots(
    deduped_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each connected vector's degree (`links`, counting duplicates) and component `root` (null for the root itself)."""
    pairs_df = repartition_across_cores(
        block_pairs(deduped_df, threshold, block_rows), "block", "partner"
    )
    schema = "series_id string, reaches string, links long"
    forest_df = checkpoint(
        pairs_df.mapInArrow(
            lambda batches: _summarise_links(batches, threshold), schema
        )
    )
    roots_df = connected_components(forest_df.select("series_id", "reaches")).toDF(
        "series_id", "root"
    )
    return (
        forest_df.groupBy("series_id")
        .agg(F.sum("links").alias("links"))
        .join(roots_df, "series_id", "left")
    )


def correlated_groups(
    vectors_df: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the exact connected components of the graph whose edges are correlations of at least `threshold`.

    Identical vectors are deduplicated, and each block pair emits a spanning forest instead of all its edges. The
    row count therefore stays far below the edge count, even if most series form one component. In the worst case,
    as with any exact high-dimensional search, nothing is pruned: n series then take n * (n - 1) / 2 dot products,
    and each vector is shuffled about n / `block_rows` times.
    """
    hashed_df = vectors_df.withColumn("digest", sha2(col("vector").cast("string"), 256))
    series_df = checkpoint(
        with_group_totals(
            hashed_df,
            ["digest"],
            "series_id",
            original=(F.min, "series_id"),
            copies=(F.sum, lit(1)),
        )
    )
    deduped_df = series_df.filter(col("series_id") == col("original")).select(
        "series_id", "vector", "copies"
    )
    connected_df = _degrees_and_roots(deduped_df, threshold, block_rows)

    # Only canonical rows have a degree and root. Propagate both to their duplicates with a group aggregate.
    groups_df = with_group_totals(
        series_df.select("series_id", "original", "copies").join(
            connected_df, "series_id", "left"
        ),
        ["original"],
        "series_id",
        group_id=(F.min, coalesce("root", "original")),
        other_links=(F.max, coalesce("links", lit(0))),
    )
    return with_group_totals(
        checkpoint(groups_df), ["group_id"], "series_id", group_size=(F.sum, lit(1))
    ).select(
        "series_id",
        "group_id",
        "group_size",
        (col("other_links") + col("copies") - 1).alias("n_links"),
    )
