"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tickfold.operators.joins import Lookup
from tickfold.workspace import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = materialize(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour. Roots are hot join keys."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = Lookup(min_neighbours, ["root"]).join(edges, "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = edges.join(_smallest_neighbours(edges), "node")
    new_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, points)")
    degrees = endpoints.groupBy("member").agg(
        F.sum("points").alias("out"), count("*").alias("degree")
    )
    return degrees.filter("out > 0 AND degree > 1").isEmpty()
