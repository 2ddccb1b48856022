"""Test line deduplication against hand-computed results and a brute-force pairwise reference."""

import random
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    find_connected_components,
    documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)
from tests.metrics import measure_shuffle_write
from tillhouse.llm import frames, line_dedup
from tillhouse.llm.edit_distance import (
    are_similar,
    edit_distance,
    edit_distances,
    edit_distance_lower_bounds,
    edit_distance_upper_bound,
    encode_prefixes,
    are_similar_batch,
)
from tillhouse.llm.hashing import hash_ints
from tillhouse.llm.line_dedup import (
    FINGERPRINTS,
    drop_duplicate_lines,
    line_fingerprints,
)
from tillhouse.llm.line_pairs import search_sketches
from tillhouse.llm.parities import Parities, character_parities
from tillhouse.llm.texts import normalize_lines, normalize_text


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def fingerprint(line, shingle_size=5, seed=0):
    shingles = {
        line[start : start + shingle_size].ljust(shingle_size)
        for start in range(len(line))
    }
    bits = [
        f"{value:064b}"
        for value in hash_ints(
            np.array([int.from_bytes(s, "little") for s in shingles]), seed
        )
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)), 2
    )


def brute_force_kept_indices(lines):
    """Return the indices of the lines retained when every pair is compared by edit distance alone."""

    def is_near_duplicate(left, right):
        max_distance = max(len(left), len(right)) // 5
        return (
            abs(len(left) - len(right)) <= max_distance
            and edit_distance(left, right) <= max_distance
        )

    indices = range(len(lines))
    return set(
        find_connected_components(
            indices,
            [
                (a, b)
                for a, b in combinations(indices, 2)
                if is_near_duplicate(lines[a], lines[b])
            ],
        ).values()
    )


@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_edit_distance_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert (
        edit_distance(left, right) == distance <= edit_distance_upper_bound(left, right)
    )
    assert are_similar(left, right, 0.5) == (2 * distance <= max(len(left), len(right)))


@given(st.lists(st.text("aA .\n\r\t\x1cΣé\u0301\u00a0ﬁ").map(str.encode), min_size=1))
def test_batch_normalisation_matches_per_line_normalisation(texts):
    assert normalize_lines(texts) == [
        normalize_text(line).encode() for text in texts for line in text.split(b"\n")
    ]


def test_fingerprint_is_independent_of_neighbouring_lines():
    lines = [b"a", b"short", "größer als gedacht".encode(), b"long line " * 100]
    expected = [
        [fingerprint(line, 5, seed) for seed in range(FINGERPRINTS)] for line in lines
    ]
    assert line_fingerprints(lines, 5).view(np.uint64).tolist() == expected


def test_fingerprints_are_exact_with_bounded_memory():
    line = generate_text(random.Random(20), 10_000)[:30_000].encode()
    tracemalloc.start()
    try:
        fingerprints = line_fingerprints([line], 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fingerprints.view(np.uint64).tolist() == [
        [fingerprint(line, 5, seed) for seed in range(FINGERPRINTS)]
    ]
    assert peak_bytes < 8 * FINGERPRINTS * len(line)


def test_frequent_words_do_not_give_long_lines_similar_fingerprints():
    rng = random.Random(14)
    fingerprints = line_fingerprints(
        [generate_text(rng, 300).replace(" ", " of the ").encode() for _ in range(100)],
        5,
    )
    assert (
        min(
            np.bitwise_count(a ^ b).min()
            for a, b in combinations(fingerprints.view(np.uint64), 2)
        )
        > 5
    )


def test_removes_duplicate_lines(spark):
    rows = [
        (2, "ALL rights   reserved!\r\nown words\n\n---\nOwn words."),
        (1, "first\nAll rights reserved.\n\n---\n"),
        (3, "all rights reserved"),
        (4, None),
        (5, ""),
        *[(6, "twin\nfirst")] * 2,
        (6, "other\ntext"),
        (None, "first\nnameless"),
        (7, "again\n" * 50_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = drop_duplicate_lines(docs)
    assert actual.columns == [*docs.columns, "lines_removed"]
    assert sorted(
        map(
            repr, map(tuple, actual.select("doc_id", "text", "lines_removed").collect())
        )
    ) == sorted(
        repr(row)
        for row in [
            (2, "own words\n\n---", 2),
            (1, "first\nAll rights reserved.\n\n---\n", 0),
            (3, "", 1),
            (4, None, 0),
            (5, "", 0),
            *[(6, "twin", 1)] * 2,
            (6, "other\ntext", 0),
            (None, "nameless", 1),
            (7, "again\n", 49_999),
        ]
    )


def test_texts_without_words_are_unchanged(spark):
    actual = drop_duplicate_lines(documents(spark, [(1, "\n-"), (2, None)]))
    assert sorted(actual.collect()) == [(1, "\n-", 0), (2, None, 0)]


@pytest.mark.parametrize("tile_rows, broadcast_rows", [(64, -1), (1000, 1000)])
def test_fuzzy_deduplication_matches_brute_force(
    spark, no_broadcasts, monkeypatch, tile_rows, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(15)
    templates = [generate_text(rng, num_words) for num_words in [80, 10, 26] * 4]
    lines = [
        perturb_text(rng, rng.choice(templates[:1] * 6 + templates), rng.randrange(4))
        for _ in range(280)
    ]
    # Swapping halves keeps nearly all shingles, so only the edit distance can tell these lines apart.
    halves = [
        (generate_text(rng, 150), generate_text(rng, 150, "bb")) for _ in range(10)
    ]
    lines += [" ".join(order) for pair in halves for order in (pair, pair[::-1])]
    rng.shuffle(lines)

    expected_indices = brute_force_kept_indices(lines)
    assert len(expected_indices) < len(set(lines)) - 50

    docs = documents(
        spark, [(n, "\n".join(lines[n : n + 5])) for n in range(0, 300, 5)]
    )
    assert {
        row.doc_id: row.text
        for row in drop_duplicate_lines(docs, tile_rows=tile_rows).collect()
    } == {
        n: "\n".join(lines[i] for i in range(n, n + 5) if i in expected_indices)
        for n in range(0, 300, 5)
    }


@pytest.mark.parametrize("edit", ["words", "typos", "start"])
def test_detects_near_duplicates_across_line_lengths(spark, edit):
    # The lines and their corrupted copies are synthetic test data.
    rng, lines = random.Random(16), []
    for length in [10, 22, 50, 90, 170, 330, 700, 1500] * 4:
        line = generate_text(rng, length)[: length - 1] + "a"
        variants = {
            "words": perturb_text(rng, line, max(line.count(" ") // 5, 1)),
            "typos": "".join("x" if rng.random() < 0.12 else char for char in line),
            "start": line[length // 5 :].strip(),
        }
        lines += [line, variants[edit]]
    expected_indices = brute_force_kept_indices(lines)
    assert len(expected_indices) < len(set(lines)) - 20
    actual = drop_duplicate_lines(documents(spark, enumerate(lines))).collect()
    assert {row.doc_id for row in actual if row.text} == expected_indices


def test_batch_edit_distances_match_scalar_implementation():
    rng = random.Random(17)
    texts = [
        "".join(rng.choices("ab é\0語", k=size))
        for size in [1, 2, 30, 63, 64, 65, 127, 128, 129, 300] * 2
    ]
    pairs = [*combinations(texts, 2), *((text, text[1:] + "b") for text in texts)]
    distances = [edit_distance(*pair) for pair in pairs]
    assert edit_distances(pairs).tolist() == distances
    for min_similarity in (0.3, 0.8, 1):
        assert are_similar_batch(pairs, min_similarity).tolist() == [
            are_similar(*pair, min_similarity) for pair in pairs
        ]
    bounds = edit_distance_lower_bounds(
        *(encode_prefixes(list(side)) for side in zip(*pairs))
    )
    assert (bounds <= distances).all() and bounds.max() >= 63


def test_split_cells_and_multiple_passes_find_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MIN_PASS_BYTES", 400_000)
    rng = random.Random(18)
    templates = [generate_text(rng, 100)[:250] + "a" for _ in range(30)]
    lines = [perturb_text(rng, template, 2) for template in templates * 3]
    actual = drop_duplicate_lines(
        documents(spark, enumerate(lines)), cell_lines=50
    ).collect()
    assert (
        {row.doc_id for row in actual if row.text}
        == brute_force_kept_indices(lines)
        == set(range(30))
    )


def test_lines_are_not_shuffled_once_per_band(spark):
    rng = random.Random(19)
    docs = documents(
        spark,
        [(n, "\n".join(generate_text(rng, 40) for _ in range(100))) for n in range(30)],
    )
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: drop_duplicate_lines(docs).collect()
    )
    assert shuffle_bytes < 3000 * 3000


@pytest.mark.parametrize(
    "alphabet",
    ["01", "0" * 200 + "1", "abc de\0éж語😀"],
    ids=["bits", "runs", "letters"],
)
def test_parity_filter_prunes_pairs_without_false_negatives(monkeypatch, alphabet):
    monkeypatch.setattr("tillhouse.llm.parities.MIN_PAIRS", 1)
    # The texts and their corrupted copies are synthetic test data.
    rng, pairs = random.Random(21), []
    for size in [1, 7, 8, 63, 64, 65, 128, 300, 700] * 8:
        text, edit_rate = "".join(rng.choices(alphabet, k=size)), rng.random()
        edited = "".join(
            rng.choice(["", "1", "1" + char]) if rng.random() < edit_rate else char
            for char in text
        )
        pairs.append(sorted([text, edited[rng.choice([0, 0, 70]) :] + "1"], key=len))
    texts = [text for pair in pairs for text in pair]
    rows = 2 * np.arange(len(pairs))
    parities = Parities(
        b"".join(character_parities(texts)), np.array([len(text) for text in texts])
    )
    parity_strings = {
        text: "".join(str((ord(char) % 256).bit_count() % 2) for char in text)
        for text in texts
    }
    bounds = np.array(
        [
            edit_distance(parity_strings[left], parity_strings[right])
            for left, right in pairs
        ]
    )
    assert parities.may_be_within(
        rows, rows + 1, np.array([edit_distance(*pair) for pair in pairs])
    ).all()
    assert parities.may_be_within(rows, rows + 1, bounds).all()
    assert not parities.may_be_within(rows, rows + 1, bounds - 1).any()


def test_false_positive_candidate_pairs_are_not_shuffled(spark):
    rng = random.Random(22)
    vocabulary = generate_text(rng, 100).split()
    lines = [" ".join(rng.choices(vocabulary, k=70)) for _ in range(1000)]
    lines += [perturb_text(rng, line, 7) for line in lines[:50]]
    docs = documents(spark, enumerate(lines))
    actual = []
    shuffle_rows, _ = measure_shuffle_write(
        spark, lambda: actual.extend(drop_duplicate_lines(docs).collect())
    )
    assert {row.doc_id for row in actual if row.text} == set(range(1000))
    assert shuffle_rows < 3 * len(lines)


def test_each_pass_stays_within_shuffle_limit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MIN_PASS_BYTES", 850_000)
    original_pin, shuffle_sizes = line_dedup.pin, []

    def instrumented_pin(df, **kwargs):
        checkpointed = []
        shuffle_sizes.append(
            measure_shuffle_write(
                spark, lambda: checkpointed.append(original_pin(df, **kwargs))
            )[1]
        )
        return checkpointed[0]

    monkeypatch.setattr(line_dedup, "pin", instrumented_pin)
    rng = random.Random(23)
    docs = documents(
        spark, [(n, generate_text(rng, 100)[:250] + "a") for n in range(1000)]
    )
    assert drop_duplicate_lines(docs).filter("lines_removed = 0").count() == 1000
    assert 400_000 < max(shuffle_sizes) <= 850_000


def test_sketches_are_replicated_less_when_cells_have_spare_capacity(spark):
    rng = random.Random(24)
    docs = documents(
        spark, [(n, generate_text(rng, 100)[:250] + "a") for n in range(1000)]
    )
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: drop_duplicate_lines(docs).collect()
    )
    assert shuffle_bytes < 1000 * 1200


def test_long_near_duplicates_are_verified_faster_than_full_edit_distance():
    # The line and its corrupted copy are synthetic test data.
    line = generate_text(random.Random(25), 20_000)[:50_000]
    edited = "".join("x" if i % 9 == 0 else char for i, char in enumerate(line))
    batch_start = time.thread_time()
    assert are_similar_batch([(line, edited)], 0.8).all()
    batch_end = time.thread_time()
    assert edit_distance(line, edited) <= 10_000
    assert 3 * (batch_end - batch_start) < time.thread_time() - batch_end


def test_similarity_is_exact_for_long_lines_with_large_offsets():
    line = generate_text(random.Random(26), 2000)[:4500]
    pairs = [("#" * offset + line, line + "%" * offset) for offset in (300, 500, 501)]
    assert (
        are_similar_batch(pairs, 0.8).tolist()
        == [are_similar(*pair, 0.8) for pair in pairs]
        == [True, True, False]
    )


@pytest.mark.parametrize(
    "alphabet",
    ["a ", "a" * 50 + "b", "abc de\0éж語😀"],
    ids=["spaces", "runs", "letters"],
)
def test_banded_edit_distance_is_exact_within_margin_and_never_underestimates(alphabet):
    # The texts and their corrupted copies are synthetic test data.
    rng, pairs = random.Random(27), []
    for size in [1, 2, 7, 8, 9, 63, 64, 65, 255, 256, 300] * 8:
        text, edit_rate = "".join(rng.choices(alphabet, k=size)), rng.random() ** 2
        edited = "".join(
            rng.choice(["", "b", "b" + char]) if rng.random() < edit_rate else char
            for char in text
        )
        pairs += [(text, edited[rng.choice([0, 0, 30]) :] + "a"), (text, text)]
    distances = np.array([edit_distance(*pair) for pair in pairs])
    margins = (distances - [abs(len(left) - len(right)) for left, right in pairs]) // 2
    assert (edit_distances(pairs, margins) == distances).all()
    assert (edit_distances(pairs, margins // 8) >= distances).all()


def test_sketch_search_matches_brute_force_across_bucket_sizes(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.line_pairs.COMPARISONS_AT_ONCE", 50)
    rng = np.random.default_rng(28)
    sketches = np.empty(600, line_dedup._sketch_dtype(3))
    sketches["node"], sketches["length"] = np.arange(600), rng.integers(100, 140, 600)
    sketches["keys"] = rng.zipf(1.3, (600, 3)) % 1000
    sketches["prints"] = rng.integers(2**64, size=(600, FINGERPRINTS), dtype=np.uint64)
    left, right = (sketches[rows] for rows in np.triu_indices(600, 1))
    is_close = np.bitwise_count(left["prints"] ^ right["prints"]).sum(1) <= 245
    is_close &= (left["keys"] == right["keys"]).any(1)
    is_close &= (
        abs(left["length"] - right["length"])
        <= np.maximum(left["length"], right["length"]) // 5
    )

    parities = b"".join(
        character_parities(["a" * length for length in sketches["length"].tolist()])
    )
    oversized_buckets, pairs = search_sketches(sketches, [], parities, 245, 0.8)
    assert not oversized_buckets.size and is_close.sum() > 1000
    assert sorted(zip(pairs.min(0), pairs.max(0))) == list(
        zip(left["node"][is_close], right["node"][is_close])
    )
