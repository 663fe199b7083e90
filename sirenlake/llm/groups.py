"""Connected components for grouping duplicates, using only DataFrame operations.

Edges are partitioned into slices of bounded size. Within each slice, without a shuffle, edges are
rewired towards the smallest nearby node (Kiveris et al., "Connected components in MapReduce and
beyond", 2014). Nodes take that node's id as their label, and the remaining edges between different
labels are processed recursively. Labels are hashed between levels, so that even a chain of
ascending node ids shrinks by a constant factor at each level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.corpus import int_div
from sirenlake.operators.lookup import Lookup
from sirenlake.operators.materialize import spool

LINKS_PER_SLICE = 250_000

_REWIRING_ROUNDS = 3


def connected_components(edges: DataFrame) -> Lookup:
    """Map each `node` in the edges (`src`, `dst`) to its `group`, the smallest reachable node."""
    return _compute_components(*spool(edges.select("src", "dst").filter("src <> dst")))


def extend_components(groups: Lookup, edges: DataFrame) -> Lookup:
    """Return the connected components after adding `edges` to the existing `groups`."""
    return connected_components(groups.table.toDF("src", "dst").unionByName(edges))


def with_component(rows: DataFrame, groups: Lookup, node: str, name: str) -> DataFrame:
    """Add column `name` with the component id of column `node`. Isolated nodes use their own id."""
    return (
        groups.named(node, name)
        .join(rows, "left")
        .withColumn(name, F.coalesce(name, node))
    )


def _compute_components(edges: DataFrame, count: int) -> Lookup:
    local_labels = Lookup.of(_compute_local_components(edges, count))
    labelled_edges = local_labels.named("dst", "other").join(
        local_labels.named("src", "one").join(edges)
    )
    cross_edges = labelled_edges.filter("one <> other").select(
        F.xxhash64("one"), F.xxhash64("other")
    )
    cross_edges, count = spool(cross_edges.toDF("src", "dst").distinct())
    if not count:
        return local_labels

    hashed_labels = local_labels.table.select("node", F.xxhash64("group").alias("name"))
    labelled_nodes = with_component(
        hashed_labels, _compute_components(cross_edges, count), "name", "label"
    )
    min_nodes = Lookup.of(
        labelled_nodes.groupBy("label").agg(F.min("node").alias("group"))
    )
    return Lookup.of(min_nodes.join(labelled_nodes).select("node", "group"))


def _compute_local_components(edges: DataFrame, count: int) -> DataFrame:
    """Map each `node` to a `group`, the smallest node reached by rewiring edges within a slice."""
    num_slices = count // LINKS_PER_SLICE + 1
    edges = (
        edges.coalesce(num_slices)
        .withColumn("slice", int_div(F.monotonically_increasing_id(), LINKS_PER_SLICE))
        .repartition(num_slices, "slice")
    )
    both_directions = "inline(array((src, dst), (dst AS src, src AS dst)))"
    min_neighbour = "min(least(src, dst)) OVER (PARTITION BY slice, src) AS smallest"
    for _ in range(_REWIRING_ROUNDS):
        # Large-star, then small-star: connect each node's larger, then smaller, neighbours to the
        # smallest node in its neighbourhood.
        edges = (
            edges.selectExpr("slice", both_directions)
            .selectExpr("*", min_neighbour)
            .filter("dst > src")
            .selectExpr("slice", "dst AS src", "smallest AS dst")
            .selectExpr("*", min_neighbour)
            .selectExpr(
                "slice", "IF(dst = smallest, src, dst) AS src", "smallest AS dst"
            )
        )
    candidate_labels = edges.selectExpr("explode(array(src, dst)) AS node", "dst")
    return candidate_labels.groupBy("node").agg(F.min("dst").alias("group"))
