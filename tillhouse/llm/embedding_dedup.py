"""Near-duplicate detection for embeddings using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector matches it if their inner product exceeds a threshold. The directions form a
random product code, so a vector's matching filters can be listed without testing each one. Vectors are self-joined on
filter, and cosine similarity is verified in double precision. A pair is counted only in the first filter it shares.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from math import ceil, inf, log, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.buckets import compare_within_buckets, find_run_bounds
from tillhouse.llm.graph import propagate_component_min, merge_labels
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import pin

MIN_COSINE = 0.98
# Match margin below a vector's best filter score, in standard deviations of a linked pair's score difference.
REACH = 2.5
# Shuffling a vector to one more filter costs about as much as computing this many cosine similarities.
COSINES_PER_ROW = 200
MAX_BLOCK_WORDS = 1024
TILE_ROWS = 512
VECTORS_PER_BATCH = 128

_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class ProductCode:
    """Unit directions formed by concatenating one codeword from each of the `blocks`, in a randomly rotated space."""

    rotation: np.ndarray
    blocks: list[np.ndarray]
    height: float
    margin: float

    @classmethod
    def random(
        cls,
        rotation: np.ndarray,
        num_filters: int,
        margin: float,
        rng: np.random.Generator,
    ) -> "ProductCode":
        """Generate about `num_filters` filters, with the threshold (`height`) set so a random vector matches about one."""
        dimensions = len(rotation)
        num_blocks = min(max(ceil(log(num_filters, MAX_BLOCK_WORDS)), 2), dimensions)
        codewords = rng.normal(size=(dimensions, ceil(num_filters ** (1 / num_blocks))))
        blocks = [
            block / np.linalg.norm(block, axis=0) / sqrt(num_blocks)
            for block in np.array_split(codewords, num_blocks)
        ]
        return cls(
            rotation,
            blocks,
            NormalDist().inv_cdf(1 - 1 / num_filters) / sqrt(dimensions),
            margin,
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching (row index, filter id) pairs for `unit_vectors`, sorted by row and filter.

        If a vector would match no filters at the `height` threshold, or would match only narrowly, its threshold is
        lowered to `margin` below its best score (inner product). Codewords are chosen block by block, and a candidate
        is pruned as soon as it cannot reach the threshold even with the best codewords of the remaining blocks.
        """
        subvectors = np.array_split(
            unit_vectors @ self.rotation, len(self.blocks), axis=1
        )
        block_scores = [
            subvector @ block for subvector, block in zip(subvectors, self.blocks)
        ]
        max_scores = [scores.max(axis=1) for scores in block_scores]
        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        slack = np.maximum(sum(max_scores) - self.height, self.margin)
        for scores, block_max in zip(block_scores, max_scores):
            next_slack = (slack - block_max[rows])[:, None] + scores[rows]
            viable, codes = (next_slack >= 0).nonzero()
            rows = rows[viable]
            filters = filters[viable] * scores.shape[1] + codes
            slack = next_slack[viable, codes]
        return rows, filters


def embedding_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return vec_id, n_links, component_id (the smallest connected vec_id) and kept for each row of `vectors`.

    Rows are linked if they have the same label and dimension and a cosine similarity of at least `min_cosine`. Pairs
    below the threshold are never linked; a pair exactly at it is missed less than once in 100,000 times. A row has no
    links if its label is null, or its embedding is null, empty, all zeros, or has a null or non-finite element. Exact
    duplicates link to each other. Columns other than vec_id, embedding and label are ignored.

    Identical vectors are deduplicated by a 64-bit hash before the join. `tile_rows` affects only performance.
    """
    hashed = vectors.selectExpr(
        "vec_id",
        "embedding",
        "label",
        f"IF({_COMPARABLE}, xxhash64(label, embedding), NULL) AS node",
    )
    nodes = pin(
        hashed.filter("node IS NOT NULL")
        .groupBy("node", F.xxhash64("label", F.size("embedding")).alias("space"))
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    (max_space_rows,) = nodes.groupBy("space").count().agg(F.max("count")).first()
    filters = _assign_filters("embedding", max_space_rows or 0, min_cosine, seed)

    # The arrays are never empty. posexplode_outer only stops Spark from evaluating the UDF again to check for that.
    exploded = nodes.withColumn("filters", filters).select(
        "*", F.posexplode_outer("filters").alias("place", "filter")
    )
    members = exploded.selectExpr(
        "xxhash64(space, filter) AS bucket",
        *("node", "space", "filter", "copies", "embedding"),
        "slice(filters, 1, place) AS earlier_filters",
    )
    find_links = partial(_find_links_in_filters, min_cosine=min_cosine)
    edges = pin(
        compare_within_buckets(
            members, find_links, "a long, b long, links long", tile_rows
        )
    )

    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = propagate_component_min(
        nodes.select("node", "copies", "first_id"), edges.select("a", "b"), "first_id"
    )
    node_stats = pin(components.join(link_counts, "node", "left"))
    return lookup_join(
        hashed.select("vec_id", "node"), node_stats, ["node"], ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(first_id, vec_id) AS component_id",
        "vec_id <=> coalesce(first_id, vec_id) AS kept",
    )


def choose_product_code(
    dimensions: int, num_rows: int, min_cosine: float, seed: int
) -> ProductCode:
    """Return the cheapest code for joining `num_rows` vectors. Larger codes put each in more, but smaller, buckets."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    sample_vectors = _l2_normalise(rng.normal(size=(VECTORS_PER_BATCH, dimensions)))
    margin = REACH * sqrt(2 * (1 - min_cosine) / dimensions) + 1e-9

    best_code, min_cost = None, inf
    for num_filters in (4**power for power in count(2)):
        code = ProductCode.random(rotation, num_filters, margin, rng)
        fanout = len(code.decode(sample_vectors)[0]) / len(sample_vectors)
        if (
            cost := fanout * (COSINES_PER_ROW + num_rows * fanout / num_filters / 2)
        ) < min_cost:
            best_code, min_cost = code, cost
        if num_filters >= num_rows or fanout * COSINES_PER_ROW >= min_cost:
            return best_code


def _assign_filters(
    embedding_column: str, num_rows: int, min_cosine: float, seed: int
) -> Column:
    @F.arrow_udf("array<long>")
    def find_matching_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code_cache: dict[int, ProductCode] = {}
        for vectors in batches:
            lengths = pc.list_value_length(vectors).to_numpy()
            filter_lists = []
            for start, end in pairwise(
                np.union1d(
                    find_run_bounds(lengths),
                    np.arange(0, len(vectors), VECTORS_PER_BATCH),
                )
            ):
                dimensions = int(lengths[start])
                if dimensions not in code_cache:
                    code_cache[dimensions] = choose_product_code(
                        dimensions, num_rows, min_cosine, seed
                    )
                rows, filters = code_cache[dimensions].decode(
                    _to_unit_vectors(vectors[start:end])
                )
                filter_lists.append(
                    pa.ListArray.from_arrays(
                        find_run_bounds(rows).astype(np.int32), filters
                    )
                )
            yield pa.concat_arrays(filter_lists)

    return find_matching_filters(embedding_column)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return _l2_normalise(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_links_in_filters(
    members: pa.RecordBatch, min_cosine: float
) -> pa.RecordBatch:
    """For each node `a` with new links in its group, return the link count and the first node `b` connected to it."""
    keys = ("group", "space", "filter")
    members = members.sort_by([(key, "ascending") for key in keys])
    nodes, sides, copies = (
        members[name].to_numpy() for name in ("node", "side", "copies")
    )
    roots = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)

    for start, end in pairwise(
        find_run_bounds(*(members[key].to_numpy() for key in keys)).tolist()
    ):
        if end - start > 1:
            group = slice(start, end)
            unit_vectors = _to_unit_vectors(members["embedding"][group])
            adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1) & (
                sides[group, None] == -sides[group]
            )
            if adjacency.any():
                adjacency &= ~_pairwise_overlap(members["earlier_filters"][group])
                link_counts[group] = (adjacency | adjacency.T) @ copies[group]
                roots[group] = start + merge_labels(
                    np.arange(end - start), *adjacency.nonzero()
                )
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "a": nodes[has_links],
            "b": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _pairwise_overlap(lists: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking the pairs of lists that share a value."""
    values, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(lists), len(values)), np.float32)
    membership[pc.list_parent_indices(lists).to_numpy(), columns] = 1
    return membership @ membership.T > 0
