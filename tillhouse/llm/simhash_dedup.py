"""SimHash near-duplicate detection using a range join on the bit counts of fingerprint segments.

Each fingerprint is split into segments, whose set-bit counts form the coordinates of a point. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. The range join finds candidate pairs within the threshold, and only those are compared exactly.

A single grid with cells as wide as the range would put nearly all points into neighbouring cells. The join therefore
uses several grids of unit cells, each over a subset of the axes: points within distance r differ on at most r axes,
so they share a cell in a grid that excludes those axes.
"""

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.buckets import compare_within_buckets
from tillhouse.llm.fingerprints import (
    BITS,
    TILE_ROWS,
    find_close_pairs,
    build_covering_masks,
    majority_bits,
    explode_masked_buckets,
)
from tillhouse.llm.frames import broadcast_if_small
from tillhouse.llm.graph import (
    EDGE_SCHEMA,
    propagate_component_min,
    merge_labels,
    build_star_edges,
)
from tillhouse.llm.hashing import shingle_hashes
from tillhouse.llm.texts import to_utf8_bytes
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import pin

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASHES_PER_BATCH = 1 << 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    segment_bits: int = 2,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the doc_id, signed 64-bit fingerprint and component_id for each row of `docs`.

    Fingerprints share an edge if they differ in at most `max_distance` bits, and component_id is the smallest doc_id
    in the connected component. Null and empty texts have fingerprint zero and are matched like any other. Duplicate
    rows are preserved; component_id is null only if every doc_id in the component is null. Columns other than doc_id
    and text are ignored.

    Fingerprints are deduplicated before the join. `segment_bits` and `tile_rows` affect only performance: narrow
    segments give the tightest bound.
    """
    fingerprints = pin(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = pin(fingerprints.groupBy("node").agg(F.min("doc_id").alias("component_id")))

    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    grid_masks = build_covering_masks(
        nodes.count(), max_distance, segment_bits, collision_prob
    )
    points = nodes.select("node", segment_counts("node", segment_bits).alias("point"))
    cells = points.select(
        "node", "point", explode_masked_buckets("point", grid_masks)
    ).drop("mask")
    edges = compare_within_buckets(
        cells,
        partial(_find_spanning_edges, max_distance=max_distance),
        EDGE_SCHEMA,
        tile_rows,
    )

    components = pin(propagate_component_min(nodes, edges, "component_id"))
    return lookup_join(
        fingerprints, components, ["node"], ["doc_id"]
    ).withColumnRenamed("node", "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate group, preserving all columns.

    Rows that share a doc_id are treated as one document, which is kept if it has the smallest doc_id in any group.
    Rows with a null doc_id are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_flags = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS leads")
    )
    duplicate_ids = broadcast_if_small(
        pin(canonical_flags.filter("NOT leads").select("doc_id"))
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint: the bits that are set in more than half of its `shingle_hashes`."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(list(_compute_fingerprints(texts, shingle_words)))
        )

    return fingerprint_udf(to_utf8_bytes(text))


def segment_counts(fingerprint_col: str, segment_bits: int) -> Column:
    """Map a fingerprint to a point by replacing each segment with its unary-encoded bit count.

    With unary encoding, the Hamming distance between two points equals their Manhattan distance.
    """
    segment_mask = (1 << segment_bits) - 1
    coordinates = (
        f"shiftleft(shiftleft(1L, bit_count(shiftright({fingerprint_col}, {offset}) & {segment_mask}L)) - 1, {offset})"
        for offset in range(0, BITS, segment_bits)
    )
    return F.expr(" | ".join(coordinates))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    hashes, counts = [], []
    for text in texts:
        text_hashes = shingle_hashes(text.as_py(), shingle_words)
        hashes += text_hashes
        counts.append(len(text_hashes))
        if len(hashes) >= HASHES_PER_BATCH:
            yield majority_bits(np.array(hashes, np.uint64), counts)
            hashes, counts = [], []
    yield majority_bits(np.array(hashes, np.uint64), counts)


def _find_spanning_edges(cells: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Verify candidate pairs by Hamming distance and return a minimal edge set with the same connected components."""
    fingerprints = cells["node"].to_numpy()
    labels = np.arange(len(cells))
    for left, right in find_close_pairs(cells, "point", max_distance):
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        labels = merge_labels(labels, left[is_match], right[is_match])
    return build_star_edges(fingerprints, labels)
