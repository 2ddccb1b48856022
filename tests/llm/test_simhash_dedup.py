"""Test SimHash groups against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.queries import simhash_near_duplicates
from tillhouse.llm.simhash_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    segment_counts,
)


def fingerprint(text):
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def brute_force_groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = find_connected_components(fingerprints, edges)
    return {doc_id: (fingerprints[doc_id], components[doc_id]) for doc_id in texts}


@pytest.mark.parametrize("segment_bits, tile_rows", [(2, 16), (8, 1000)])
def test_groups_match_brute_force_on_dense_cluster_chain_and_edge_cases(
    spark, no_broadcasts, segment_bits, tile_rows
):
    rng = random.Random(3)
    original = generate_text(rng, 600)
    chain = [generate_text(rng, 600)]
    while len(chain) < 60:
        chain.append(perturb_text(rng, chain[-1]))
    cluster = [perturb_text(rng, original, rng.randrange(3)) for _ in range(150)]
    corpus = [
        *cluster,
        *chain,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 80_000),
        *(generate_text(rng, 30) for _ in range(80)),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))

    docs = with_conflicting_columns(documents(spark, texts.items()))
    actual = near_duplicate_groups(
        docs, segment_bits=segment_bits, tile_rows=tile_rows
    ).collect()
    expected = brute_force_groups(texts)
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in actual
    } == expected
    assert any(
        (simhash ^ expected[component_id][0]).bit_count() > 4
        for simhash, component_id in expected.values()
    )


def test_encoded_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    values = [0, -1, 0b0110_1001, 0b1001_0110, 0b1111_0001, -(2**63)]
    encoded = (
        spark.createDataFrame(zip(values), "value long")
        .select(segment_counts("value", 4))
        .collect()
    )
    counts = [
        [(value >> start & 15).bit_count() for start in range(0, 64, 4)]
        for value in values
    ]
    for a, b in combinations(range(len(values)), 2):
        manhattan = sum(abs(x - y) for x, y in zip(counts[a], counts[b]))
        assert ((encoded[a][0] ^ encoded[b][0]) % 2**64).bit_count() == manhattan


def test_deduplication_keeps_group_representatives_and_all_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A  b\nC"),
        (3, None),
        (4, ""),
        (None, "a b c"),
        (5, "other words"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [0, 1, 1, 3, 5]


def test_sample_documents(spark, sample_folder, sample_documents):
    expected = brute_force_groups(
        {doc_id: row["text"] for doc_id, row in sample_documents.items()}
    )
    actual = simhash_near_duplicates(spark, sample_folder).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, (simhash, component_id) in expected.items()
    )
