"""Tests that compare the generic operators with brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.ordered import (
    first_after,
    last_before,
    max_before,
    number_rows,
    with_running_aggregates,
    sum_before,
)
from tillhouse.operators.text_search import search


def test_row_numbers_are_contiguous_across_partitions(spark, many_slices):
    values = random.Random(1).sample(range(-(10**18), 10**18), 500)
    numbered_df = number_rows(
        spark.createDataFrame([(value,) for value in values], "value long"),
        [F.desc("value")],
    )
    assert dict(numbered_df.collect()) == {
        value: n for n, value in enumerate(sorted(values, reverse=True), start=1)
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_state_across_partitions(spark, many_slices, keys):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("aaaaaabcd"),
            n,
            rng.randint(-9, 9) if rng.random() < 0.04 else None,
        )
        for n in range(400)
    ]
    aggregates = {
        "total": sum_before("v"),
        "peak": max_before("v"),
        "last": last_before("v"),
        "next": first_after("v"),
    }
    actual = with_running_aggregates(
        spark.createDataFrame(rows, "key string, n long, v long"),
        keys,
        ["n"],
        **aggregates,
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        non_null = [
            (n, v)
            for key, n, v in rows
            if v is not None and (not keys or key == row.key)
        ]
        before = [v for n, v in non_null if n < row.n]
        after = [v for n, v in non_null if n > row.n]
        assert row[3:] == (
            sum(before),
            max(before, default=None),
            (before or [None])[-1],
            (after or [None])[0],
        )


@pytest.mark.parametrize("few_anchors", [0, 1000])
def test_search_matches_brute_force(spark, few_anchors):
    rng = random.Random(3)

    def make_text(max_length):
        return "".join(rng.choices("aaabbB%_\\.$é🐟\n", k=rng.randint(0, max_length)))

    def matches_like(term, name):
        tokens = re.findall(r"\\.|.", f"%{term or ''}%", re.DOTALL)
        pattern = "".join(
            {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
        )
        return name is not None and re.fullmatch(pattern, name, re.DOTALL)

    names = [(n, make_text(14), make_text(3) or None) for n in range(200)]
    terms = [
        None,
        *(make_text(6) for _ in range(200)),
        *(name[2:9] for _, name, _ in names[:60]),
    ]
    names_df = spark.createDataFrame(names, "id long, first string, last string")
    terms_df = spark.createDataFrame([(term,) for term in terms], "search_term string")
    matches_df = search(names_df, ["first", "last"], terms_df, few_anchors)
    assert Counter(matches_df.select("search_term", "id").collect()) == Counter(
        (term, n)
        for term in set(terms)
        for n, *texts in names
        if any(matches_like(term, name) for name in texts)
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    components = [range(200), range(1000, 1200), range(2000, 2002), range(-5, -3)]
    edges = (
        [(n, n + 1) for n in range(199)]
        + [(n, 1100) for n in components[1]]
        + [(2000, 2001), (2001, 2000), (-5, -4)]
    )
    nodes_by_label = defaultdict(list)
    for node, label in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(map(list, components))


@pytest.mark.parametrize("wide", [3, 100])
def test_frequent_itemsets_are_exact_regardless_of_basket_size_threshold(spark, wide):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(14), size))
        for size in [14, 13, 6, 5, *[4] * 5, *[3] * 15, *[2] * 10, 1]
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 8)
        for itemset in combinations(basket, size)
    )
    expected = {itemset: count for itemset, count in counts.items() if count >= 4}
    items_df = spark.createDataFrame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        ["basket", "item"],
    )

    assert sorted(
        (tuple(itemset), count)
        for itemset, count in find_frequent_itemsets(items_df, 4, wide).collect()
    ) == sorted(expected.items())
    assert sorted(find_frequent_pairs(items_df, 4, wide).collect()) == sorted(
        (*itemset, count) for itemset, count in expected.items() if len(itemset) == 2
    )
