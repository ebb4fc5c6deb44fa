"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from morrowcast.llm.tables import Store
from morrowcast.operators.frames import summarise


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges with columns ``one`` and ``other``.

    Roots themselves are omitted. Each iteration makes every node's smallest neighbour its parent, shortcuts
    that edge to the grandparent, and redirects all other edges to their endpoints' parents (Liu and Tarjan,
    2019). Path lengths shrink geometrically, and no step collects all of a node's edges in one place.
    """
    edges = store(
        edge_list.filter("one != other").selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        )
    )
    while True:
        parents = store(summarise(edges, ["node"], parent="min(root)"))
        redirected = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS one",
                "coalesce(above, root) AS other",
                "root != parent OR above IS NOT NULL AS moved",
            )
        )
        endpoints = ["greatest(one, other) AS node", "least(one, other) AS root"]
        next_edges = store(summarise(redirected, endpoints, moved="bool_or(moved)"))
        edges = next_edges.filter("node != root").drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges
