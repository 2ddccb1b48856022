"""Market basket analysis. A basket is the set of products with a positive quantity on one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_item_support,
)
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import Tables
from tillhouse.workspace import pin


def find_frequent_product_pairs(tables: Tables, min_support: int = 3) -> DataFrame:
    """Return product pairs that occur in at least `min_support` baskets, with their confidence (a -> b) and lift."""
    items = pin(_basket_items(tables))
    pairs = find_frequent_pairs(items, min_support).toDF(
        "product_a", "product_b", "together"
    )
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            count_item_support(items).toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
        )
    return pairs.withColumn(
        "all_baskets", items.agg(F.count_distinct("basket")).scalar()
    ).selectExpr(
        "product_a",
        "product_b",
        "together",
        "baskets_a",
        "baskets_b",
        "together / baskets_a AS confidence",
        "double(together) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def find_bundle_candidates(tables: Tables, min_support: int = 5) -> DataFrame:
    """Return itemsets of three or more products that occur in at least `min_support` baskets."""
    itemsets = find_frequent_itemsets(_basket_items(tables), min_support)
    return itemsets.selectExpr(
        "items AS product_ids", "size(items) AS set_size", "baskets"
    ).filter("set_size >= 3")


def _basket_items(tables: Tables) -> DataFrame:
    return (
        tables["sales_line"]
        .filter("quantity > 0")
        .selectExpr("sales_id AS basket", "product_id AS item")
        .distinct()
    )
