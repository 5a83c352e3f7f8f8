"""Common factor extraction: the principal components over time that explain the most variance across all series."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode

from bellwether.functions.dates import month_start
from bellwether.learning.convergence import warn_not_converged
from bellwether.operators.matrices import as_lists, as_matrix, slice_batches
from bellwether.operators.series import (
    monthly_changes,
    passed_rows,
    with_change_moments,
)
from bellwether.session import checkpoint

# Maximum number of elements per matrix in a task or on the driver. This also caps the broadcast size.
MATRIX_CELLS = 4_000_000
_MAX_PASSES = 100


@dataclass(frozen=True)
class Factors:
    """Fitted factors. `directions` has one row per period and one unit-norm column per factor, by descending eigenvalue."""

    periods: np.ndarray
    n_series: np.ndarray
    directions: np.ndarray
    strengths: np.ndarray


def _gram_product(
    series_df: DataFrame, periods: np.ndarray, basis: np.ndarray | None, cells: int
) -> np.ndarray:
    """Compute X'X @ `basis` (X'X if `basis` is None) from per-partition partial sums. X has one row per series."""
    n_periods = len(periods)
    broadcast_basis = series_df.sparkSession.sparkContext.broadcast(basis)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slice_batches(batches, max(cells // n_periods, 1)):
            dense = np.zeros((batch.num_rows, n_periods))
            row_indices = np.repeat(
                np.arange(batch.num_rows), pc.list_value_length(batch["periods"])
            )
            dense[row_indices, np.searchsorted(periods, batch["periods"].flatten())] = (
                batch["scores"].flatten()
            )
            batch_product = dense.T @ (
                dense
                if broadcast_basis.value is None
                else dense @ broadcast_basis.value
            )
            total = batch_product if total is None else total + batch_product
        if total is not None:
            rows = as_lists(total.ravel(), np.full(n_periods, total.shape[1]))
            yield pa.record_batch({"row": np.arange(n_periods), "share": rows})

    partials_df = series_df.mapInArrow(
        aggregate_partition, "row long, share array<double>"
    )
    totals_df = partials_df.groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector(col("share")))).alias("total")
    )
    product = as_matrix(totals_df.toArrow().sort_by("row")["total"])
    broadcast_basis.destroy()
    return product


def leading_factors(
    scores_df: DataFrame, count: int, cells: int = MATRIX_CELLS
) -> Factors:
    """Return the top `count` principal components of (`series_id`, `period`, `score`) rows, treating missing scores as 0.

    Only matrices with one row per calendar period are collected to the driver. A single pass is enough if the
    Gram matrix has at most `cells` elements; otherwise, subspace iteration runs until convergence.
    """
    list_aggs = [
        collect_list("period").alias("periods"),
        collect_list("score").alias("scores"),
    ]
    series_df = checkpoint(
        scores_df.groupBy("series_id").agg(*list_aggs).drop("series_id")
    )
    period_counts = (
        series_df.select(explode("periods").alias("period"))
        .groupBy("period")
        .count()
        .toArrow()
        .sort_by("period")
    )
    periods = period_counts["period"].to_numpy()
    n_periods = period_counts.num_rows
    if n_periods == 0:
        eigenvalues = np.zeros(0)
        eigenvectors = np.zeros((0, 0))
    elif n_periods * n_periods <= cells:
        eigenvalues, eigenvectors = np.linalg.eigh(
            _gram_product(series_df, periods, None, cells)
        )
    else:
        product = np.random.default_rng(0).normal(
            size=(n_periods, min(n_periods, max(cells // n_periods, 2 * count)))
        )
        for _ in range(_MAX_PASSES):
            basis = np.linalg.qr(product).Q
            product = _gram_product(series_df, periods, basis, cells)
            eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
            eigenvectors = basis @ rotation
            residual_norms = np.linalg.norm(
                product @ rotation - eigenvectors * eigenvalues, axis=0
            )
            if residual_norms[-count:].max() <= 1e-5 * eigenvalues[-1]:
                break
        else:
            warn_not_converged("the search for the leading factors", _MAX_PASSES)
    eigenvalues = eigenvalues[::-1][:count]
    eigenvectors = eigenvectors[:, ::-1][:, :count]
    for eigenvector in eigenvectors.T:
        eigenvector *= np.sign(eigenvector[np.abs(eigenvector).argmax()])
    return Factors(
        periods, period_counts["count"].to_numpy(), eigenvectors, eigenvalues
    )


def common_factor(fact_df: DataFrame) -> DataFrame:
    """Compute the monthly activity index: the first principal component of all series' standardised changes."""
    z_score = (col("change") - col("mean")) / col("deviation")
    changes_df = with_change_moments(monthly_changes(passed_rows(fact_df)))
    factors = leading_factors(
        changes_df.select(
            "series_id", col("month").alias("period"), z_score.alias("score")
        ),
        1,
    )
    factor_table = pa.table(
        {
            "month": factors.periods,
            "n_series": factors.n_series,
            "factor": factors.directions.ravel(),
        }
    )
    return fact_df.sparkSession.createDataFrame(factor_table).select(
        month_start(col("month")).alias("month_start"), "n_series", "factor"
    )
