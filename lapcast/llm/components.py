"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from lapcast.llm.staging import Workspace, join_salted


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's minimum node.

    Roots have no row of their own. The number of iterations is logarithmic in component size, and
    no iteration collects all of a node's neighbours in one task.
    """
    workspace = Workspace(input_edges.sparkSession)
    endpoints = [
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    ]
    edges = workspace.keep(
        "edges-0", input_edges.select(endpoints).where("node != root").distinct()
    )
    for step in count(1):
        if _is_star_forest(edges):
            return edges
        large_star_edges = workspace.keep(f"moved-{step}", _large_star(edges))
        edges = workspace.keep(f"edges-{step}", _small_star(large_star_edges))
        workspace.drop(f"edges-{step - 1}", f"moved-{step}")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).toDF("root", "least")
    joined = join_salted(edges, min_neighbours, "root", "node", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_salted(edges, _min_neighbours(edges), "node", "root")
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.where("has_root = 1 AND n > 1").isEmpty()
