"""Series similarity: correlated pairs and k-means clusters.

Each series is represented by its monthly changes over a common date range, centred and scaled to unit length,
so that the dot product of two vectors is their Pearson correlation.
"""

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    explode,
    last_day,
    lit,
    sort_array,
    struct,
    zip_with,
)

from bellwether.functions.dates import month_number_of
from bellwether.learning.convergence import warn_not_converged
from bellwether.operators.matrices import as_lists, as_matrix
from bellwether.operators.series import (
    monthly_changes,
    passed_rows,
    with_change_moments,
)
from bellwether.operators.tiles import TILE_ROWS, TileMatches, match_in_cells
from bellwether.session import broadcast_if_small, checkpoint
from bellwether.sources.tables import empty_frame

FIRST_MONTH = date(2020, 1, 1)
LAST_MONTH = date(2024, 12, 1)
CORRELATION_THRESHOLD = 0.9

_SEED = 20200101
_BUCKET_ROWS = 128
_CLUSTERING_ROWS_PER_TASK = 20_000
_MIN_CLUSTERING_TASKS = 4
_MAX_PASSES = 500


def change_vectors(
    fact: DataFrame, first_month: date = FIRST_MONTH, last_month: date = LAST_MONTH
) -> DataFrame:
    """Return `series_id` and `vector` for series whose monthly changes in the range are complete and not constant."""
    n_months = month_number_of(last_month) - month_number_of(first_month) + 1
    in_range = col("observation_date").between(
        add_months(lit(first_month), -1), last_day(lit(last_month))
    )
    normalized = (col("change") - col("mean")) / (
        col("deviation") * math.sqrt(n_months - 1)
    )
    return (
        with_change_moments(
            monthly_changes(passed_rows(fact).filter(in_range)), n_months
        )
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(struct("month", normalized.alias("entry"))))[
                "entry"
            ].alias("vector")
        )
    )


def correlated_pairs(
    vectors: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    miss_rate: float = 0.001,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find pairs with exact correlation >= `threshold`, missing each with probability at most `miss_rate`.

    Uses random-hyperplane LSH (Charikar, 2002): only series that share a bucket in some band are compared.
    The bits per band grow with the number of series, which keeps the cost well below quadratic.
    """
    vectors = checkpoint(vectors)
    n_bits = max(6, math.ceil(math.log2(vectors.count() / _BUCKET_ROWS + 1)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    n_bands = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    )

    def add_lsh_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            hyperplanes = np.random.default_rng(_SEED).normal(
                size=(matrix.shape[1], n_bands * n_bits)
            )
            signs = (matrix @ hyperplanes > 0).reshape(len(matrix), n_bands, n_bits)
            cells = (np.arange(n_bands) << n_bits) + signs @ (1 << np.arange(n_bits))
            yield batch.append_column(
                "cells", as_lists(cells.ravel(), np.full(len(matrix), n_bands))
            )

    def emit_pairs(matches: TileMatches) -> pa.Table:
        # Emit a pair only from the first band in which it collides, so no deduplication is needed later.
        cells = as_matrix(matches.rows["cells"])
        ids = matches.rows["series_id"]
        pair_idx = np.flatnonzero(matches.probe < matches.member)
        for band in range(matches.cell >> n_bits):
            pair_idx = pair_idx[
                cells[matches.probe[pair_idx], band]
                != cells[matches.member[pair_idx], band]
            ]
        return pa.table(
            {
                "series_a": ids.take(matches.probe[pair_idx]),
                "series_b": ids.take(matches.member[pair_idx]),
                "correlation": np.minimum(matches.similarity[pair_idx], 1.0),
            }
        )

    hashed = checkpoint(
        vectors.mapInArrow(
            add_lsh_cells, "series_id string, vector array<double>, cells array<long>"
        )
    )
    assignments = hashed.select(
        "series_id", explode("cells").alias("cell"), lit(True).alias("is_member")
    )
    schema = "series_a string, series_b string, correlation double"
    return match_in_cells(hashed, assignments, threshold, emit_pairs, schema, tile_rows)


def cluster_series(vectors: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Cluster series with k-means and return each one's cluster and squared distance to its centroid."""
    vectors = checkpoint(vectors)
    n_series = vectors.count()
    if n_series == 0:
        return empty_frame(
            vectors.sparkSession, "series_id string, cluster int, distance double"
        )
    # Partitioning and order depend only on the data, so the seeded initialisation and the clusters are reproducible.
    points = (
        vectors.repartition(
            max(math.ceil(n_series / _CLUSTERING_ROWS_PER_TASK), _MIN_CLUSTERING_TASKS),
            "series_id",
        )
        .sortWithinPartitions("series_id")
        .withColumn("features", array_to_vector(col("vector")))
    )
    # The default block solver fails when there are fewer distinct vectors than clusters.
    model = KMeans(
        k=n_clusters,
        seed=_SEED,
        maxIter=_MAX_PASSES,
        solver="row",
        predictionCol="cluster",
    ).fit(points)
    if model.summary.numIter >= _MAX_PASSES:
        warn_not_converged("k-means", _MAX_PASSES)
    assigned = model.transform(points)
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("vector", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    with_centroids = assigned.join(broadcast_if_small(centroids), "cluster")
    return with_centroids.select("series_id", "cluster", distance.alias("distance"))
