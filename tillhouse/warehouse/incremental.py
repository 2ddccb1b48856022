"""Incremental updates to `fact_product_stock`, avoiding a full refresh after a purchase load."""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import skew_join
from tillhouse.plans.ledgers import on_hand
from tillhouse.plans.pricing import avg_purchase_price
from tillhouse.schemas import LEDGERS, Tables
from tillhouse.sources.store import Merge, Replace, Store
from tillhouse.workspace import pin


def compute_stock_facts(tables: Tables) -> DataFrame:
    """Compute stock on hand and average purchase price for each product with at least one stock movement."""
    return on_hand(tables).join(
        avg_purchase_price(tables).toDF("product_id", "purch_price"),
        "product_id",
        "left",
    )


def rebuild_stock_facts(store: Store) -> Store:
    """Recompute and overwrite the stock facts for all products."""
    return store.commit({"fact_product_stock": Replace(compute_stock_facts(store))})


def refresh_stock_facts(store: Store, products_df: DataFrame) -> Store:
    """Upsert the stock facts for the given `product_id`s, leaving all other rows unchanged.

    Values are recomputed from those products' postings rather than from deltas, so the refresh is idempotent.
    """
    product_ids_df = products_df.select("product_id").distinct()
    ledgers = {
        ledger: skew_join(store[ledger], product_ids_df, ["product_id"], "left_semi")
        for ledger in LEDGERS.values()
    }
    return store.commit(
        {"fact_product_stock": Merge(pin(compute_stock_facts(ledgers)), ["product_id"])}
    )
