"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). The number of edges never grows, and a chain of n nodes needs about log n
iterations, compared with n for label propagation.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
    zeroifnull,
)

from lotline.operators.reshape import explode_records
from lotline.operators.skew import get_skew_threshold, lookup_join
from lotline.sources.scratch import materialize

EDGE_COLUMNS = ("node", "other")


class Shape(NamedTuple):
    """Graph statistics used to detect skew and convergence.

    `has_hub` is true if a node has too many edges for one task. `all_stars` is true once every
    node with a lower neighbour has no other neighbour.
    """

    edge_count: int
    has_hub: bool
    all_stars: bool

    @classmethod
    def of(cls, edges: DataFrame) -> "Shape":
        degree = count("*").alias("degree")
        min_neighbour = F.min("other").alias("lowest")
        nodes = _symmetrize_edges(edges).groupBy("node").agg(degree, min_neighbour)
        degree_sum, max_degree, unconverged_count = nodes.agg(
            zeroifnull(F.sum("degree")),
            zeroifnull(F.max("degree")),
            count_if((col("lowest") < col("node")) & (col("degree") > 1)),
        ).first()
        return cls(
            degree_sum // 2,
            max_degree > get_skew_threshold(edges.sparkSession, degree_sum // 2),
            not unconverged_count,
        )

    def join(
        self, edges: DataFrame, nodes: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join edges to nodes on `join_key`, checking for hot keys only if the graph has a hub."""
        if not self.has_hub:
            return edges.join(nodes, join_key, how)
        return lookup_join(
            edges,
            nodes,
            [join_key],
            how,
            spread_by=EDGE_COLUMNS,
            row_count=self.edge_count,
        )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked `node` with its `component`, the lowest node reachable from it.

    Component roots are omitted. Leaves, whose only edge is to a lower node, are excluded from the
    iterations and then inherit that node's component, so large numbers of duplicates do not slow
    the iterations down.
    """
    edges = materialize(_canonicalize_edges(df, col(src_col), col(dst_col)))
    initial_shape = Shape.of(edges)
    if initial_shape.all_stars:
        return edges.toDF("node", "component")
    internal_nodes = (
        _symmetrize_edges(edges).groupBy("node").count().filter("count > 1")
    )
    edges = materialize(initial_shape.join(edges, internal_nodes, "node", "left"))
    leaf_edges, core_edges = (
        edges.filter(f"count {predicate}").drop("count")
        for predicate in ("IS NULL", "> 1")
    )

    while not (shape := Shape.of(core_edges)).all_stars:
        # Large-star never increases a node's lower-neighbour count, so both steps can share `shape`.
        core_edges = materialize(
            _small_star(materialize(_large_star(core_edges, shape)), shape)
        )
    leaves_with_roots = initial_shape.join(
        leaf_edges, core_edges.toDF("other", "root"), "other", "left"
    )
    leaf_components = leaves_with_roots.select("node", coalesce("root", "other"))
    return materialize(core_edges.union(leaf_components).toDF("node", "component"))


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops, orient edges from the higher `node` to the lower `other`, and deduplicate."""
    endpoints = greatest(src, dst), least(src, dst)
    return df.filter(src != dst).select(*endpoints).toDF(*EDGE_COLUMNS).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, other = map(col, EDGE_COLUMNS)
    return edges.select(
        explode_records(
            [{"node": node, "other": other}, {"node": other, "other": node}]
        )
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least(F.min("other"), col("node")).alias("lowest"))


def _large_star(edges: DataFrame, shape: Shape) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "other"
    )
    joined_df = shape.join(edges, min_neighbours, "other")
    return _canonicalize_edges(joined_df, col("node"), col("lowest"))


def _small_star(edges: DataFrame, shape: Shape) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined_df = shape.join(edges, _find_min_neighbours(edges), "node")
    src = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return _canonicalize_edges(joined_df, src, col("lowest"))
