"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows logarithmically with path length, and no step generates all pairs of a
group's members or collects them in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from billfold.operators.groups import join_salted_summary, with_salt, collect_salts
from billfold.session import cut_lineage, working_tables


def link_by_shared_keys(memberships: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) from each node to the smallest node that shares its ``key``."""
    members = with_salt(memberships, "node")
    groups = members.groupBy("key").agg(
        F.min("node").alias("other"), count("*").alias("size"), collect_salts()
    )
    return join_salted_summary(members, groups.filter(col("size") > 1), ["key"]).select(
        "node", "other"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its smallest node. That node itself is omitted."""
    node = col("node")
    other = col("other")
    min_neighbour = col("smallest")
    edges = edges.filter(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    with working_tables(edges.sparkSession, "components") as materialize:
        while True:
            edges = materialize(edges.distinct())
            symmetric_edges = with_salt(edges.union(edges.select(other, node)), "other")
            neighbours = materialize(_aggregate_neighbours(symmetric_edges))
            # The graph has converged to a set of stars once every node with a smaller neighbour has degree 1.
            if neighbours.filter(
                (min_neighbour < node) & (col("degree") > 1)
            ).isEmpty():
                return cut_lineage(edges.select(node, other.alias("component")))

            large_star = join_salted_summary(
                symmetric_edges.filter(other > node), neighbours, ["node"]
            ).select(other.alias("node"), least(node, min_neighbour).alias("other"))
            directed_edges = with_salt(materialize(large_star), "other")
            edges = join_salted_summary(
                directed_edges, _aggregate_neighbours(directed_edges), ["node"]
            ).select(
                when(other == min_neighbour, node).otherwise(other).alias("node"),
                min_neighbour.alias("other"),
            )


def with_component(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, linking nodes by shared keys. An isolated node is its own component."""
    components = connected_components(link_by_shared_keys(memberships))
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), count("*").alias("degree"), collect_salts()
    )
