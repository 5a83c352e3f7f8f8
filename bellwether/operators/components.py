"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the path length, and the edge list never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from bellwether.operators.hot_keys import with_group_totals
from bellwether.session import materialize_parquet


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Direct each edge from the larger id (`node`) to the smaller id (`root`) and drop self-loops."""
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    return edges.filter(col("node") != col("root"))


def _with_min_root(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], "root", least=(F.min, least("node", "root"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    neighbours = _with_min_root(
        edges.select(inline(array(struct("node", "root"), reversed_edge)))
    )
    return _orient_edges(
        neighbours.filter(col("root") > col("node")).select("root", "least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return _orient_edges(
        _with_min_root(edges).select(explode(array("node", "root")), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return node_stats.filter((col("hangs") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the minimum id in its component. Roots are omitted."""
    edges = materialize_parquet(_orient_edges(pairs).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_parquet(_small_star(_large_star(edges)).distinct(), "edges")
    return edges
