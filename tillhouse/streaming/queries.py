"""Replay the streaming jobs over the tables at a location in several batches, restarting between batches.

The source location is never modified. Live tables and checkpoints are written to a branch of it at `target`, by
default a new directory in the shared working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.store import Store
from tillhouse.streaming import feeds, ledgers, orders, purchases
from tillhouse.streaming.replay import replay


def stream_on_hand(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Replay the inventory ledger and return stock on hand per product."""
    return replay(ledgers.STOCK_ON_HAND, Store.open(spark, location).branch(target))[
        "live_stock"
    ]


def stream_bank_balance(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Replay the finance ledger and return each registered account's balance."""
    return ledgers.live_bank_balance(
        replay(ledgers.BANK_BALANCE, Store.open(spark, location).branch(target))
    )


def stream_daily_takings(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Replay the finance ledger and return customer payments by day, shop account and category."""
    return replay(ledgers.DAILY_TAKINGS, Store.open(spark, location).branch(target))[
        "live_takings"
    ]


def stream_match_purchases(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Replay both ledgers and return goods receipts matched to vendor payments, with the unit cost."""
    return replay(
        purchases.PURCHASE_MATCHES, Store.open(spark, location).branch(target)
    )["live_purchase_matches"]


def stream_load_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Replay the customer feed and return all customers. Invalid lines are quarantined."""
    return replay(feeds.CUSTOMERS, Store.open(spark, location).branch(target))[
        "live_customers"
    ]


def stream_load_sales(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Replay the sales feed and return the order lines. Invalid rows are quarantined."""
    return feeds.live_sales_lines(
        replay(feeds.SALES, Store.open(spark, location).branch(target))
    )


def stream_order_status(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Replay the call log and return the status of each order referenced by a status call."""
    return orders.live_statuses(
        replay(orders.ORDER_STATUS, Store.open(spark, location).branch(target))
    )
