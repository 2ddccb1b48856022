"""Connected components for clustering near-duplicates.

Each task contracts its partition of the graph in memory and Spark merges the results, so the graph shrinks much
faster per iteration than with neighbour joins alone.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.hashing import hash_ints
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import pin

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of rows `left[i]` and `right[i]`. Each component is labelled by its lowest row index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build a minimal edge set for each component by linking every non-root node to its root."""
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[labels[non_roots]]})


def propagate_component_min(
    nodes: DataFrame,
    edges: DataFrame,
    column: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Replace `column` with its minimum over each component. `nodes` must be pinned and have one row per `node`."""
    labelled = pin(
        nodes.select("node", column).join(
            label_connected_components(edges, edges_per_task), "node"
        )
    )
    component_mins = labelled.groupBy("label").agg(F.min(column).alias("least"))
    node_mins = lookup_join(
        labelled.drop(column), component_mins, ["label"], ["node"]
    ).drop("label")
    return (
        nodes.join(node_mins, "node", "left")
        .withColumn(column, F.coalesce("least", column))
        .drop("least")
    )


def label_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each `node` in the (`a`, `b`) edge list with a `label` unique to its connected component.

    Edges are partitioned evenly across tasks regardless of degree skew. Each node is mapped to the lowest-ranked
    root that any task finds for it, and the remaining edges between roots are processed recursively. Ranks are
    hashes reseeded on each iteration, so even a path graph shrinks by a constant factor.
    """
    edges = pin(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    num_partitions = max(ceil(edges.count() / edges_per_task), 1)

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if pairs:
            ids = np.concatenate(pairs, axis=1).ravel()
            ranks, first, inverse = np.unique(
                hash_ints(ids, seed).view(np.int64),
                return_index=True,
                return_inverse=True,
            )
            nodes = ids[first]
            root_indices = merge_labels(np.arange(len(ranks)), *inverse.reshape(2, -1))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "label": nodes[root_indices],
                    "rank": ranks[root_indices],
                }
            )

    local_roots = edges.repartition(num_partitions, "a", "b").mapInArrow(
        find_local_roots, "node long, label long, rank long"
    )
    if num_partitions == 1:
        return local_roots.drop("rank")

    roots = pin(
        local_roots.groupBy("node").agg(F.min_by("label", "rank").alias("label"))
    )
    for key, other_key in ("ab", "ba"):
        edges = lookup_join(
            edges, roots.toDF(key, "label"), [key], [other_key]
        ).selectExpr(other_key, f"label AS {key}")
    root_labels = pin(label_connected_components(edges, edges_per_task, seed + 1)).toDF(
        "label", "later"
    )
    return lookup_join(roots, root_labels, ["label"], ["node"]).selectExpr(
        "node", "coalesce(later, label) AS label"
    )
