"""Test embedding deduplication and the list decoder against brute-force references."""

from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tillhouse.llm.embedding_dedup import (
    embedding_duplicate_groups,
    choose_product_code,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * unit(orthogonal)


def brute_force_groups(rows):
    valid_vectors = {
        vec_id: (unit(np.array(vector, np.float32).astype(float)), label)
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, (u, label_a)), (b, (v, label_b)) in combinations(
            valid_vectors.items(), 2
        )
        if label_a == label_b and len(u) == len(v) and u @ v >= 0.98
    ]
    roots = find_connected_components([row[0] for row in rows], edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    return [
        (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in sorted(roots)
    ]


@pytest.mark.parametrize("tile_rows", [32, 512])
def test_groups_match_brute_force_for_clusters_chains_and_edge_cases(
    spark, no_broadcasts, tile_rows
):
    rng = np.random.default_rng(12)
    base = unit(rng.normal(size=(200, 64)))
    chain = [base[0]]
    while len(chain) < 30:
        chain.append(rotate_vectors(rng, chain[-1], 0.985))
    vectors = [
        *base,
        *rotate_vectors(rng, base[:100], 0.98001),
        *rotate_vectors(rng, base[100:], 0.97999),
        *rotate_vectors(rng, np.tile(base[1], (200, 1)), 0.99),
        *chain,
        *[base[2], 1e30 * base[2], 1e-30 * base[2], -base[2]] * 10,
    ]
    labelled = [(vector.tolist(), 1) for vector in vectors] + [
        (base[3].tolist(), label) for label in (2, None, None)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 2.0],
        [2.0, 4.1],
        [5.0],
    ]
    labelled += [(vector, 1) for vector in edge_cases * 2]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]

    actual = embedding_duplicate_groups(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        tile_rows=tile_rows,
    )
    assert sorted(actual.collect()) == brute_force_groups(rows)


def test_duplicate_rows_match_each_other(spark):
    vectors = spark.createDataFrame(
        [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)], SCHEMA
    )
    assert {row[1:3] for row in embedding_duplicate_groups(vectors).collect()} == {
        (2, 1)
    }


def test_list_decoding_matches_brute_force():
    code = choose_product_code(16, 20_000, 0.98, seed=0)
    directions = np.array(
        [
            np.concatenate(codewords)
            for codewords in product(*(block.T for block in code.blocks))
        ]
    )
    vectors = unit(np.random.default_rng(13).normal(size=(50, 16)))
    dot_products = vectors @ code.rotation @ directions.T
    thresholds = np.minimum(
        code.height, dot_products.max(axis=1, keepdims=True) - code.margin
    )
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    assert np.array_equal(code.decode(vectors), (dot_products >= thresholds).nonzero())


@pytest.mark.parametrize("dimensions, rows", [(64, 10**4), (64, 10**7), (384, 10**6)])
def test_pairs_at_similarity_threshold_share_a_filter(dimensions, rows):
    rng = np.random.default_rng(14)
    code = choose_product_code(dimensions, rows, 0.98, seed=0)
    vectors = unit(rng.normal(size=(2000, dimensions)))
    filters, rotated_filters = (
        set(zip(*code.decode(side)))
        for side in (vectors, rotate_vectors(rng, vectors, 0.98))
    )
    assert len({row for row, _ in filters & rotated_filters}) == len(vectors)
