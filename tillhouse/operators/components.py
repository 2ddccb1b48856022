"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.workspace import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its component's unique `label`, given `edges` between nodes `a` and `b`.

    Each iteration merges every node into the lowest-ranked node in its neighbourhood. Ranks are hashes reseeded per
    iteration, so the graph shrinks by a constant factor regardless of topology, and a chain of n nodes takes about
    log n iterations.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = (
                skew_join(edges, representatives.toDF(endpoint, "label"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = _normalize_edges(edges)

    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for representatives in reversed(contractions):
        merged = skew_join(
            representatives, labels.toDF("label", "later_label"), ["label"], "left"
        )
        labels = merged.selectExpr("node", "coalesce(later_label, label) AS label")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return pin(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.selectExpr(
        "*", f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lower"
    )
    candidates = ranked_edges.selectExpr("explode(array(a, b)) AS node", "lower")
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(lower, xxhash64(lower, {seed})) AS label")
    )
