"""Connected components and chain traversal in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so lineage stays short and losing an executor
costs at most one iteration. Joins read checkpointed tables, so adaptive query execution (AQE)
handles their skewed keys.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.operators.skew import get_min_split_rows
from millrace.storage import saved

# Maximum number of Arrow batches of edges that a task holds in memory at once.
_BATCHES_PER_CHUNK = 100
# An edge is only two integers, so a task can process this many edges per regular row.
_EDGES_PER_ROW = 40
_LABEL_SCHEMA = "node bigint, component bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node in its ``component``.

    Uses randomized contraction: each iteration ranks the nodes randomly, merges every node into
    the lowest-ranked one reachable within its task, and keeps the edges between distinct merged
    nodes. On average this removes a constant fraction of the nodes, regardless of topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Iteration
    stops once the remaining edges fit in a single task. Self-loops are ignored.
    """
    merge_maps = []
    remaining_edges = saved(edges.filter("a != b").select("a", "b").distinct())
    while remaining_edges.count() > _EDGES_PER_ROW * get_min_split_rows(
        edges.sparkSession
    ):
        merge_maps.append(
            saved(_find_merge_targets(remaining_edges, seed=len(merge_maps)))
        )
        contracted_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges, "a", merge_maps[-1]), "b", merge_maps[-1]
        )
        cross_edges = contracted_edges.filter("a != b").selectExpr(
            "least(a, b) a", "greatest(a, b) b"
        )
        remaining_edges = saved(cross_edges.distinct())

    components = saved(
        remaining_edges.coalesce(1).mapInArrow(
            _local_connected_components, _LABEL_SCHEMA
        )
    )
    if not merge_maps:
        return components
    for merge_map in reversed(merge_maps):
        components = saved(_relabel_nodes(merge_map, "component", components))
    min_labels = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return saved(_relabel_nodes(components, "component", saved(min_labels)))


def follow_chains(steps: DataFrame) -> DataFrame:
    """Follow the ``next`` pointers from each ``step`` until null. All chains must terminate.

    Returns each step's other columns, ``length`` (the number of steps through the end of the
    chain) and the last step's ``value``. Pointer jumping doubles the distance each iteration.
    """
    current_df = saved(steps.withColumn("length", F.lit(1).cast("bigint")))
    resolved_dfs = [current_df.filter("next IS NULL")]
    while not (unresolved_df := current_df.filter("next IS NOT NULL")).isEmpty():
        successors_df = union_all([unresolved_df, *resolved_dfs]).selectExpr(
            "step AS next", "next AS _next", "value AS _value", "length AS _length"
        )
        advanced_df = unresolved_df.join(successors_df, "next").withColumns(
            {
                "next": F.col("_next"),
                "value": F.col("_value"),
                "length": F.expr("length + _length"),
            }
        )
        current_df = saved(advanced_df.select(*current_df.columns))
        resolved_dfs.append(current_df.filter("next IS NULL"))
    return union_all(resolved_dfs).drop("next")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    bidirectional_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    ranked_edges = bidirectional_edges.hint("rebalance", "a").selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    return (
        ranked_edges.mapInArrow(_find_lowest_reachable, _LABEL_SCHEMA)
        .groupBy("node")
        .agg(F.expr(f"min_by(component, xxhash64({seed}, component)) AS component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabeled nodes unchanged."""
    lookup_df = labels.selectExpr(f"node AS {node_col}", "component AS _label")
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def _find_lowest_reachable(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map every node to its lowest-ranked reachable node within each bounded chunk of edges."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        a, b, rank_a, rank_b = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(np.concatenate([a, b]), True, True)
        rank_order = np.argsort(
            np.concatenate([rank_a, rank_b])[first_indices], kind="stable"
        )
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints]
        roots = min_component_labels(len(nodes), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _local_connected_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if chunk := list(batches):
        a, b = (column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
        roots = min_component_labels(len(nodes), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component. Node IDs are zero-based."""
    parent = np.arange(n_nodes)
    while (is_cross_edge := parent[src] != parent[dst]).any():
        src = parent[src[is_cross_edge]]
        dst = parent[dst[is_cross_edge]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
