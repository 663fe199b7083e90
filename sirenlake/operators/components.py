"""Connected components by iterative graph contraction.

Each iteration finds components within each batch of edges, maps every node to its lowest-ranked
root across batches, and rewrites the edges to connect those roots. Ranks come from a hash that is
reseeded per iteration, so even a long chain shrinks by a constant factor and needs only
logarithmically many iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). No step has to collect all edges of a single node or component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import materialize, spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges (`src`, `dst`) with its `component`.

    Nodes must be non-null numbers or strings. Each component is labeled with an arbitrary one of
    its nodes. Returns the columns `node` and `component`.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    root_lookups = []
    while True:
        roots = Lookup.of(_find_local_roots(edges, seed=len(root_lookups)))
        root_lookups.append(roots)
        edges, num_edges = spool(_contract_edges(edges, roots))
        if not num_edges:
            break

    labels = root_lookups.pop()
    for roots in reversed(root_lookups):
        joined = labels.named("leader", "final").join(roots.table, "left")
        labels = Lookup.of(
            joined.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return labels.table.toDF("node", "component")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node connected to it within any single batch of edges."""

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(
                [batch["src"], batch["dst"]]
            ).dictionary_encode()
            nodes = endpoints.dictionary
            indices = endpoints.indices.to_numpy()
            ranks = np.empty(len(nodes), dtype=np.int64)
            ranks[indices] = np.concatenate([batch["src_rank"], batch["dst_rank"]])
            rank_order = np.argsort(ranks)
            nodes = nodes.take(rank_order)
            src, dst = np.split(np.argsort(rank_order)[indices], 2)

            parent = np.arange(len(nodes))
            while (parent[src] != parent[dst]).any():
                low, high = np.sort([parent[src], parent[dst]], axis=0)
                np.minimum.at(parent, high, low)
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch({"node": nodes, "leader": nodes.take(parent)})

    node_type = edges.schema["src"].dataType.simpleString()
    rank_cols = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    ranked_edges = edges.withColumns(rank_cols)
    candidates = ranked_edges.mapInArrow(
        find_batch_roots, f"node {node_type}, leader {node_type}"
    )
    best_root = F.min_by("leader", F.xxhash64("leader", F.lit(seed)))
    return candidates.groupBy("node").agg(best_root.alias("leader"))


def _contract_edges(edges: DataFrame, roots: Lookup) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    return (
        roots.named("dst", "other")
        .join(roots.named("src", "one").join(edges))
        .filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("src"),
            F.greatest("one", "other").alias("dst"),
        )
        .distinct()
    )
