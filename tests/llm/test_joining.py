"""Test the shared operator utilities: bucket joins, hashing, fingerprint matching and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import find_connected_components, generate_text
from tillhouse.llm import hashing
from tillhouse.llm.buckets import CHUNK_BYTES, compare_within_buckets, rebatch_by_group
from tillhouse.llm.fingerprints import (
    find_close_pairs,
    build_covering_masks,
    majority_bits,
)
from tillhouse.llm.frames import rebatch_by_bytes
from tillhouse.llm.graph import propagate_component_min
from tillhouse.workspace import pin


def test_skewed_bucket_is_tiled_and_each_pair_is_compared_once(spark):
    members = spark.range(300).selectExpr(
        "IF(id < 150, 0L, id div 3) AS bucket", "id AS node"
    )

    def generate_pairs(batch):
        group, side, node = (
            batch[name].to_numpy() for name in ("group", "side", "node")
        )
        left, right = (
            (group[:, None] == group)
            & (side[:, None] == -side)
            & (node[:, None] < node)
        ).nonzero()
        return pa.record_batch(
            {
                "a": node[left],
                "b": node[right],
                "rows": (group[:, None] == group).sum(1)[left],
            }
        )

    actual = compare_within_buckets(
        members, generate_pairs, "a long, b long, rows long", tile_rows=20
    ).collect()
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if b < 150 or (a >= 150 and a // 3 == b // 3)
    ]
    assert sorted((row.a, row.b) for row in actual) == expected
    assert max(row.rows for row in actual) < 70


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = np.repeat(np.arange(40), np.r_[[7000] * 20, CHUNK_BYTES // 3, [5] * 19])
    batches = pa.table({"group": keys}).to_batches(10_000)
    assert (
        pa.concat_batches(list(rebatch_by_bytes(batches, 1000)))["group"]
        .to_numpy()
        .tolist()
        == keys.tolist()
    )
    chunks = list(rebatch_by_group(batches))
    assert len(chunks) > 2 and sum(map(len, chunks)) == len(keys)
    assert (
        max(
            Counter(
                key for chunk in chunks for key in chunk["group"].unique().to_pylist()
            ).values()
        )
        == 1
    )


def test_windowing_does_not_drop_or_duplicate_ngrams(monkeypatch):
    def get_sorted_buckets(text):
        return sorted(np.concatenate(list(hashing.ngram_buckets(text, (1, 3, 8), 22))))

    text = generate_text(random.Random(0), 30, "bb")
    expected = get_sorted_buckets(text)
    monkeypatch.setattr(hashing, "WINDOW_CHARS", 5)
    assert (
        get_sorted_buckets(text) == expected and len(expected) == 3 * len(text) - 2 - 7
    )


def test_majority_bits_handles_any_run_length():
    counts = [0, 1, 2, 254, 255, 256, 0, 1000, 0]
    hashes = np.random.default_rng(0).integers(
        0, 2**64, sum(counts), np.uint64
    ) | np.uint64(1)
    runs = [run.tolist() for run in np.split(hashes, np.cumsum(counts)[:-1])]
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in run) > len(run)
        )
        for run in runs
    ]
    assert majority_bits(hashes, counts).view(np.uint64).tolist() == expected


@pytest.mark.parametrize("rows", [0, 10**6, 10**9, 10**11])
@pytest.mark.parametrize("field_bits, agreement", [(1, 0.5), (2, 0.375), (8, 0.2)])
def test_covering_masks_have_no_false_negatives_at_any_corpus_size(
    rows, field_bits, agreement
):
    masks = build_covering_masks(rows, 4, field_bits, agreement)
    rng = random.Random(rows)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_buckets_stay_small_for_a_huge_corpus():
    assert min(mask.bit_count() for mask in build_covering_masks(10**11, 4)) >= 27


def test_close_pairs_match_brute_force():
    rng = np.random.default_rng(1)
    group = np.sort(rng.integers(0, 9, 900) ** 2 // 9)
    side = rng.integers(-1, 2, 900)
    value = rng.integers(-99, 99, 900)
    actual = find_close_pairs(
        pa.record_batch({"group": group, "side": side, "value": value}), "value", 3
    )
    assert sorted(pair for left, right in actual for pair in zip(left, right)) == [
        (a, b)
        for a, b in combinations(range(900), 2)
        if group[a] == group[b]
        and side[a] == -side[b]
        and (int(value[a] ^ value[b]) % 2**64).bit_count() <= 3
    ]


def test_connected_components_of_graph_too_large_for_one_task(spark, no_broadcasts):
    rng = random.Random(2)
    chain = rng.sample(range(-300, 0), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(200)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    nodes = pin(spark.range(-300, 700).selectExpr("id AS node", "id AS value"))
    actual = propagate_component_min(
        nodes,
        spark.createDataFrame(edges, "a long, b long"),
        "value",
        edges_per_task=60,
    )
    assert dict(actual.collect()) == find_connected_components(range(-300, 700), edges)
