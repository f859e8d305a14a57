"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never
grows, a long chain converges in a logarithmic number of iterations, and a node's neighbours are
only ever aggregated to their minimum. Joining that minimum back uses skew joins to handle
high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import enable_skew_join
from daybook.sources.scratch import ScratchTable


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list.

    A component's id is its smallest node. Those root nodes, and nodes with only self-loops, are
    omitted from the result.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    table = ScratchTable()
    edges = table.save(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = table.save(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return enable_skew_join(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node is a leaf with one smaller neighbour or a root with only larger ones."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
