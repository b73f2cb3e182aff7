"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns
from scorebook.operators.joins import look_up
from scorebook.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected edge list (``node``, ``neighbour``) with its ``component``.

    Each iteration uses a new pseudo-random order, maps every node to the first among itself and its
    neighbours, and rewrites the edges between those representatives. This removes a constant fraction
    of the nodes even from a long chain, so the number of iterations is logarithmic, and converged
    components drop out. The neighbours of a high-degree node are only aggregated, never collected.
    """
    edges = materialize(edges)
    mappings = []
    for seed in count():
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        parent_labels_df = labels_df.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels_df = look_up(mapping_df, parent_labels_df, "component").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return materialize(labels_df)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS node)"
        for endpoint in ("node", "neighbour")
    )
    endpoints_df = edges.selectExpr(
        f"least({hashed_endpoints}) AS first_end",
        "explode(array(node, neighbour)) AS node",
    )
    return endpoints_df.groupBy("node").agg(
        *to_named_columns(component="min(first_end).node")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    node_mapped_df = look_up(
        edges, representatives.toDF("node", "one"), "node", "inner"
    )
    both_mapped_df = look_up(
        node_mapped_df, representatives.toDF("neighbour", "other"), "neighbour", "inner"
    )
    cross_edges_df = both_mapped_df.filter("one != other")
    return cross_edges_df.selectExpr(
        "least(one, other) AS node", "greatest(one, other) AS neighbour"
    ).distinct()
