"""Connected components by iterative graph contraction.

Each iteration maps every node to its neighbor with the smallest hash (itself included) and drops
the edges within each resulting group. The graph shrinks by a constant fraction per iteration,
regardless of its diameter. See Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020.

Each task treats all nodes connected by its local edges as neighbors. This avoids a long tail of
iterations with few remaining edges.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import join_lookup, estimate_scan_bytes
from closebook.sources.scratch import materialize

# Target bytes of materialized edges per task, and the number of batches per union-find pass.
_TASK_BYTES = 8 * 2**20
_UNITED_BATCHES = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node to a ``component``, identified by a member node.

    ``edges`` is an undirected edge list with the non-null bigint columns ``node`` and ``other``.
    """
    contractions: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        contractions.append(_choose_contractions(edges, seed=len(contractions)))
        edges = _deduplicate_edges(_contract_edges(edges, contractions[-1]))

    # Later contractions are smaller, so composing them in reverse joins the largest only once.
    components = edges.selectExpr("node", "node AS component").limit(0)
    for contraction in reversed(contractions):
        target_components = components.withColumnRenamed("node", "target")
        components = join_lookup(contraction, target_components, "target").selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(ordered.where("node != other").distinct())


def _choose_contractions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``target`` it is contracted into in this iteration."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in map(pd.concat, batched(batches, _UNITED_BATCHES)):
            endpoints = np.concatenate([batch["node"], batch["other"]])
            hashes = np.concatenate([batch["node_hash"], batch["other_hash"]])
            nodes = pd.Index(endpoints[np.argsort(hashes)]).unique()
            src, dst = np.split(nodes.get_indexer(endpoints), 2)
            # Vectorized union-find. Nodes are indexed in hash order, so a root has the lowest hash.
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                lower, higher = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "target": nodes[root]})

    hashed = edges.coalesce(estimate_scan_bytes(edges) // _TASK_BYTES + 1).selectExpr(
        "*",
        f"xxhash64({seed}, node) AS node_hash",
        f"xxhash64({seed}, other) AS other_hash",
    )
    candidates = hashed.mapInPandas(find_local_roots, "node bigint, target bigint")
    min_hash_target = F.expr(f"min_by(target, xxhash64({seed}, target)) AS target")
    return materialize(candidates.groupBy("node").agg(min_hash_target))


def _contract_edges(edges: DataFrame, contraction: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("node", "other"):
        targets = contraction.selectExpr(
            f"node AS {endpoint}", f"target AS {endpoint}_target"
        )
        contracted = join_lookup(contracted, targets, endpoint, "inner", origin=edges)
    return contracted.selectExpr("node_target AS node", "other_target AS other")
