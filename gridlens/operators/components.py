"""Connected components, computed by contracting each component into a star around its smallest node.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Their small-star
step is generalised here to a union-find over all edges in a batch.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, posexplode

from gridlens.operators.arrow import (
    Batches,
    Columns,
    map_partitions,
    column_to_numpy,
    rebatch_by_key,
)
from gridlens.operators.joins import join_skewed
from gridlens.runtime import materialize

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``edges`` has the same two columns. Edge direction is ignored and duplicates are allowed.
    """
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            map_partitions(partitioned_edges, _contract_local_components, EDGE_SCHEMA)
        )
        if _has_converged(stars):
            return stars
        parents = (
            stars.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        with_grandparents = join_skewed(
            stars, parents, ["root"], salt="node", how="left"
        )
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. ``roots`` maps each index directly to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_local_components(batches: Batches) -> Iterator[Columns]:
    for edges in rebatch_by_key(batches, "node"):
        nodes, endpoints = np.unique(
            [column_to_numpy(edges, "node"), column_to_numpy(edges, "root")],
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        union_components(roots, *endpoints.reshape(2, -1))
        has_root = nodes[roots] != nodes
        yield {"node": nodes[has_root], "root": nodes[roots[has_root]]}


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    return (
        endpoints.groupBy("id")
        .agg(expr("max(has_root) = 1 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
