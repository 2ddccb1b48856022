"""Test mix targets against hand-calculated values and thresholds against a per-source sort by sampling hash."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.mixing import MixConfig, mix_documents, compute_mix_allocations
from tillhouse.llm.queries import MIX_CONFIG, source_mix


def make_source_docs(spark, rows):
    return documents(spark, rows, ", source string")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 50, None: 240}
    docs = make_source_docs(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    # The budget of 600 is split 3:1:2:3. B is capped at 20 and é at 100, leaving 480 to split 1:3.
    assert {
        row.source: row.target
        for row in compute_mix_allocations(docs, MIX_CONFIG).collect()
    } == pytest.approx({"B": 20, "a": 120, "é": 100, None: 360})


def test_thresholds_match_sort_based_reference(spark, no_broadcasts):
    rng = random.Random(4)
    rows = [
        (n, "w " * rng.randrange(40), rng.choice(["hot"] * 6 + ["x", "y", None]))
        for n in range(9000)
    ]
    rows += [(-1 - n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-50, None, "void"), (-51, "w " * 90_000, "x")]
    allocations = compute_mix_allocations(
        with_conflicting_columns(make_source_docs(spark, rows)), MIX_CONFIG
    )
    actual = allocations.withColumn(
        "draw", F.expr("shiftrightunsigned(xxhash64(0, doc_id), 4)")
    ).collect()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }

    running_sizes = defaultdict(int)
    for row in sorted((row for row in actual if row.size), key=lambda row: row.draw):
        passes, remainder = divmod(int(row.target + 0.5), row.source_size)
        assert row.taken == row.size * (
            passes + (running_sizes[row.source] + row.size / 2 <= remainder)
        )
        running_sizes[row.source] += row.size
    assert sum({row.source: row.target for row in actual}.values()) == pytest.approx(
        1.5 * sum(running_sizes.values())
    )


def test_smaller_mix_is_subset_of_larger_and_text_is_not_shuffled(spark):
    docs = with_conflicting_columns(
        make_source_docs(spark, [(n, "two words", "abc"[n % 3]) for n in range(600)])
    )
    small, large = (
        mix_documents(docs, MixConfig({"a": 3, "b": 1}, budget, max_passes=3))
        for budget in (0.2, 1.0)
    )
    assert large.columns == docs.columns
    assert "hashpartitioning" not in get_physical_plan(
        large
    ) and "Sort" not in get_physical_plan(large)
    small, large = small.collect(), large.collect()
    assert Counter(row.source for row in small) == {"a": 90, "b": 30}
    assert Counter(row.source for row in large) == {"a": 450, "b": 150}
    assert Counter(small) <= Counter(large)


def test_oversized_budget_gives_max_copies_to_all_rows_including_duplicates(spark):
    docs = make_source_docs(spark, [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")])
    assert [
        row.copies
        for row in compute_mix_allocations(
            docs, MixConfig([1], budget=9, max_passes=2)
        ).collect()
    ] == [2, 2, 2]
    with pytest.raises(ValueError):
        MixConfig([1, -1])


def test_sample_documents(spark, sample_folder):
    sources = (
        source_mix(spark, sample_folder)
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2 + 1
        for _, target, sampled_size, max_size in sources
    )
