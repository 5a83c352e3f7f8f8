"""Test similarity searches against brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pytest

from bellwether.learning import lockstep, similarity
from bellwether.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_fact_df,
    make_df,
    month,
    to_sorted_pandas,
    to_sorted_rows,
    run_reference_sql,
)

VECTOR_SCHEMA = "series_id string, vector array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def generate_synthetic_vectors() -> pd.DataFrame:
    """Generate a dense cluster, exact duplicates, a chain of correlated vectors, negated vectors and noise."""
    rng = np.random.default_rng(9)
    centroid, basis_x, basis_y = normalize_rows(rng.normal(size=(3, 60)))
    cluster = centroid + rng.normal(0, 0.04, (90, 60))
    chain = [
        np.cos(angle) * basis_x + np.sin(angle) * basis_y
        for angle in np.arange(12) * 0.36
    ]
    noise = rng.normal(size=(100, 60))
    matrix = normalize_rows(
        np.vstack(
            [cluster, [cluster[0]] * 25, [noise[0]] * 4, chain, -cluster[:3], noise]
        )
    )
    return pd.DataFrame(
        matrix, index=[f"S{i:03d}" for i in rng.permutation(len(matrix))]
    ).sort_index()


def load_series_vectors(data_dir: str) -> pd.DataFrame:
    changes = run_reference_sql(data_dir, "month_changes", "series_id")
    panel = changes.pivot(index="series_id", columns="month_start", values="change")
    panel = panel[[month(index) for index in range(60)]].dropna()
    panel = panel[panel.nunique(axis=1) > 1]
    return pd.DataFrame(normalize_rows(panel.to_numpy()), index=panel.index)


@pytest.fixture(scope="module", params=["planted", "small_dir", "large_dir"])
def case(request, spark):
    """Return a vector DataFrame, its pandas reference and a tile size (small enough to split the synthetic cells)."""
    if request.param == "planted":
        reference = generate_synthetic_vectors()
        return (
            make_df(
                spark,
                zip(reference.index, reference.to_numpy().tolist()),
                VECTOR_SCHEMA,
            ),
            reference,
            16,
        )
    data_dir = request.getfixturevalue(request.param)
    return (
        similarity.change_vectors(read_table(spark, data_dir, "fact_observations")),
        load_series_vectors(data_dir),
        2048,
    )


def test_correlated_groups_match_transitive_closure(case):
    vectors, reference, tile_rows = case
    adjacency = np.corrcoef(reference) >= 0.9
    reachable = adjacency
    for _ in range(10):
        reachable = reachable.astype(float) @ reachable > 0
    expected = zip(
        reference.index,
        reference.index[reachable.argmax(axis=1)],
        reachable.sum(axis=1),
        adjacency.sum(axis=1) - 1,
    )
    assert to_sorted_rows(
        lockstep.correlated_groups(vectors, block_rows=tile_rows)
    ) == list(expected)


def test_exact_search_uses_fewer_dot_products_than_brute_force(case):
    vectors, reference, tile_rows = case
    pairs = lockstep.block_pairs(
        vectors.selectExpr("*", "1L AS copies"), 0.9, tile_rows
    )
    (num_products,) = pairs.selectExpr(
        "sum(size(members) * coalesce(size(others), (size(members) - 1) / 2))"
    ).first()
    assert num_products < len(reference) * (len(reference) - 1) / 2


def test_correlated_pairs_have_high_recall_without_duplicates_or_false_positives(case):
    vectors, reference, tile_rows = case
    correlations = np.corrcoef(reference)
    pairs = zip(*np.nonzero(np.triu(correlations >= 0.9, 1)))
    expected = {
        (reference.index[a], reference.index[b]): correlations[a, b] for a, b in pairs
    }
    actual = to_sorted_rows(similarity.correlated_pairs(vectors, tile_rows=tile_rows))
    assert len({row[:2] for row in actual}) == len(actual) >= 0.99 * len(expected) > 0
    assert [correlation for *_, correlation in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


def test_clusters_are_converged_compact_and_deterministic(case):
    vectors, reference, _ = case
    clusters = similarity.cluster_series(vectors)
    actual = to_sorted_pandas(clusters, "series_id")
    matrix = reference.to_numpy()
    assert list(actual.series_id) == list(reference.index) and set(
        actual.cluster
    ) == set(range(8))
    centroids = reference.groupby(actual.cluster.to_numpy()).mean().to_numpy()
    distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(matrix)), actual.cluster], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster) >= 0.98
    assert actual.distance.sum() <= 0.9 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    assert_same_rows(similarity.cluster_series(vectors.repartition(3)), clusters)


def test_change_vectors_exclude_series_with_missing_or_constant_changes(spark):
    fact = make_fact_df(
        spark,
        FULL=[1, 2, 4, 3],
        GAP=[1, None, 4, 3],
        STEADY=[1, 2, 3, 4],
        LATE=[None, 2, 4, 3],
    )
    ((series_id, vector),) = to_sorted_rows(
        similarity.change_vectors(fact, month(1), month(3))
    )
    assert (series_id, vector) == (
        "FULL",
        pytest.approx(normalize_rows(np.array([[1.0, 2.0, -1.0]]))[0]),
    )


@pytest.mark.parametrize("shapes", [1, 3])
def test_fewer_than_k_distinct_vectors_get_separate_clusters_using_multiple_partitions(
    spark, shapes, monkeypatch
):
    def fit_with_partition_check(k_means, points):
        assert points.rdd.getNumPartitions() > 1
        return original_fit(k_means, points)

    original_fit = similarity.KMeans.fit
    monkeypatch.setattr(similarity.KMeans, "fit", fit_with_partition_check)
    rows = [(f"S{i}", np.eye(3)[i % shapes].tolist()) for i in range(12)]
    actual = to_sorted_pandas(
        similarity.cluster_series(make_df(spark, rows, VECTOR_SCHEMA)), "series_id"
    )
    assert (len(actual), actual.cluster.nunique(), actual.distance.max()) == (
        12,
        shapes,
        0,
    )
