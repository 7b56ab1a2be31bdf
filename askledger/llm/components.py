"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm.staging import Materializer
from askledger.operators.reshaping import broadcast_if_small


def component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to its component's minimum node, given edges `(node, root)` with `root < node`.

    Component roots have no row of their own, and duplicate edges may remain. The number of
    iterations is logarithmic in the component size. Neighbours are aggregated rather than
    collected into lists, so there is no limit on node degree.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, materialize), materialize))
    return edges


def _min_neighbours(edges: DataFrame, materialize: Materializer) -> DataFrame:
    return broadcast_if_small(
        materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
    )


def _large_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, materialize).withColumnRenamed(
        "node", "root"
    )
    joined_df = edges.join(min_neighbours, "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_min_neighbours(edges, materialize), "node")
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has at most one root and no root points to another node."""
    assignments = edges.select("node", "root").union(edges.select("root", "root"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("disputed")
    )
    return conflict_flags.where("disputed").count() == 0
