"""Entry points that run the warehouse jobs on the tables at a given location.

The source location is never modified. Each job writes to a branch of the store at `target` (by default, a new
directory in the shared working directory) and reads its result from that branch.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loads.purchases import load_purchases
from tillhouse.loads.sales import load_sales
from tillhouse.schemas import STOCK
from tillhouse.sources.csv_feeds import parse_lines
from tillhouse.sources.store import Replace, Store
from tillhouse.warehouse.changes import log_changes
from tillhouse.warehouse.incremental import rebuild_stock_facts, refresh_stock_facts
from tillhouse.warehouse.price_history import build_price_history


def refresh_product_facts_incremental(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the purchase feed, refresh facts for the affected products only, and return their old and new values."""
    store_before = rebuild_stock_facts(Store.open(spark, location).branch(target))
    load_result = load_purchases(store_before, store_before["purchase_feed"])
    affected_ids = load_result.upserted(STOCK).select("product_id").distinct()
    store_after = refresh_stock_facts(load_result.store, affected_ids)
    old_facts = store_before["fact_product_stock"].toDF(
        "product_id", "old_on_hand", "old_purch_price"
    )
    new_facts = store_after["fact_product_stock"].toDF(
        "product_id", "new_on_hand", "new_purch_price"
    )
    comparison = affected_ids.join(new_facts, "product_id").join(
        old_facts, "product_id", "left"
    )
    return comparison.select(
        "product_id", "old_on_hand", "new_on_hand", "old_purch_price", "new_purch_price"
    )


def product_price_history(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write and return each product's list price history, built from the stored price and the inbox feed files."""
    store = Store.open(spark, location).branch(target)
    price_history = build_price_history(
        store, parse_lines(store["feed_lines"], "products")
    )
    return store.commit({"price_history": Replace(price_history)})["price_history"]
