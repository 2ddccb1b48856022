"""Exact frequent itemset mining over distinct (`basket`, `item`) rows, without collecting a basket into one row.

Pair generation is quadratic in basket size, so wide baskets are handled separately. A pair with support n must occur
outside the n - 1 widest baskets of its items. Each item is therefore excluded from candidate generation in those
baskets, which are only probed for candidates from other baskets (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006). The rest of a wide basket is split into tiles that are distributed across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.workspace import pin

WIDE_BASKET_THRESHOLD = 128


def count_item_support(items: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each item."""
    return items.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, wide_threshold: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return item pairs `a` < `b` that occur in at least `min_baskets` baskets, with their support as `baskets`."""
    frequent_items = _filter_frequent_items(items, min_baskets).select("basket", "item")
    return _count_frequent_itemsets(
        _generate_pair_occurrences(frequent_items, min_baskets, wide_threshold),
        ["a", "b"],
        min_baskets,
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, wide_threshold: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return all sorted sets of two or more `items` that occur in at least `min_baskets` baskets, with their support.

    Itemsets grow by one item per iteration, by joining two frequent itemsets with the same basket and prefix (all but
    the last item). Items are ordered by ascending support, so a best-seller only ever ends an itemset and never fans
    out. The items that extend a prefix within a basket are treated as a new basket, so every iteration applies the same
    prefix filtering and tiling to wide baskets.
    """
    basket_items = _filter_frequent_items(items, min_baskets).selectExpr(
        "struct(basket AS id, slice(array(item), 1, 0) AS stem) AS basket",
        "struct(slice(array(item), 1, 0) AS stem, baskets AS support, item AS id) AS item",
    )
    levels = []
    while True:
        prefix_expr = "array_append(a.stem, a.id) AS stem"
        occurrences = pin(
            _generate_pair_occurrences(
                basket_items, min_baskets, wide_threshold
            ).selectExpr(
                f"struct(basket.id, {prefix_expr}) AS basket",
                f"struct({prefix_expr}, b.support, b.id) AS item",
            )
        )
        frequent = pin(_count_frequent_itemsets(occurrences, ["item"], min_baskets))
        levels.append(
            frequent.selectExpr(
                "sort_array(array_append(item.stem, item.id)) AS items", "baskets"
            )
        )
        if frequent.isEmpty():
            return union_all(levels)
        basket_items = skew_join(occurrences, frequent, ["item"], "left_semi")


def _filter_frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    return skew_join(
        items, count_item_support(items).filter(f"baskets >= {min_baskets}"), ["item"]
    )


def _count_frequent_itemsets(
    occurrences: DataFrame, item_cols: list[str], min_baskets: int
) -> DataFrame:
    return (
        occurrences.groupBy(*item_cols)
        .agg(F.count("*").alias("baskets"))
        .filter(f"baskets >= {min_baskets}")
    )


def _generate_pair_occurrences(
    items: DataFrame, min_baskets: int, wide_threshold: int
) -> DataFrame:
    """Generate (`basket`, `a`, `b`) rows that include every occurrence of every frequent pair exactly once."""
    items = pin(items)
    wide_baskets = pin(
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(f"size > {wide_threshold}")
    )
    if wide_baskets.isEmpty():
        return _generate_pairs_by_tile(items.selectExpr("*", "1 AS tiles"))

    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    wide_basket_items = skew_join(items, wide_baskets, ["basket"]).withColumn(
        "rank", size_rank
    )
    excluded = pin(
        wide_basket_items.filter(f"rank < {min_baskets}").select("basket", "item")
    )
    retained = items.join(excluded, ["basket", "item"], "left_anti")
    tile_counts = retained.groupBy("basket").agg(
        F.expr(f"int(ceil(count(*) / {wide_threshold})) AS tiles")
    )
    retained = pin(skew_join(retained, tile_counts, ["basket"]))

    occurrences = _generate_pairs_by_tile(retained)
    candidates = pin(occurrences.select("a", "b").distinct())
    return union_all(
        [
            occurrences,
            _probe_candidate_pairs(candidates, "a", excluded, "b", items),
            _probe_candidate_pairs(candidates, "b", excluded, "a", retained),
        ]
    )


def _generate_pairs_by_tile(items: DataFrame) -> DataFrame:
    """Self-join items within each basket. The merge hint forces a shuffle, which distributes tiles across tasks."""
    left = items.selectExpr("basket", "pmod(hash(item), tiles) AS tile", "item AS a")
    right = items.selectExpr(
        "basket", "explode(sequence(0, tiles - 1)) AS tile", "item AS b"
    )
    return (
        left.join(right.hint("merge"), ["basket", "tile"]).filter("a < b").drop("tile")
    )


def _probe_candidate_pairs(
    pairs: DataFrame,
    excluded_col: str,
    excluded: DataFrame,
    other_col: str,
    other_items: DataFrame,
) -> DataFrame:
    """Find the baskets where one item of a pair is in `excluded` and the other is in `other_items`."""
    candidate_baskets = skew_join(
        pairs, excluded.withColumnRenamed("item", excluded_col), [excluded_col]
    )
    return skew_join(
        candidate_baskets,
        other_items.withColumnRenamed("item", other_col),
        ["basket", other_col],
        "left_semi",
    )
