"""Entry points that run the loads on the feeds and tables at a location.

The source location is never modified. Each load writes to a branch of it at `target` (by default, a new folder in
the shared working directory), and the result is read from that branch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loads import customers, products, purchases, sales
from tillhouse.loads.accounts import find_new_accounts
from tillhouse.loads.backlog import load_sales_backlog
from tillhouse.loads.inbox import load_lines
from tillhouse.loads.intake import LoadResult, summarize_file_validation
from tillhouse.loads.preview import preview_order_lines
from tillhouse.loads.rules import (
    filter_error_rows,
    find_rows_with_violations,
    validate_rows,
)
from tillhouse.operators.joins import union_all
from tillhouse.plans.lines import order_lines, with_amount
from tillhouse.schemas import LEDGERS, TYPED_FEEDS
from tillhouse.sources.csv_feeds import parse_lines
from tillhouse.sources.store import Append, Replace, Store
from tillhouse.workspace import pin

_POSTING_COLUMNS = (
    "type",
    "created_date",
    "quantity",
    "amount",
    "from_bank_account",
    "to_bank_account",
)


def load_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the inbox's customer files; return all customers after the load."""
    store = Store.open(spark, location).branch(target)
    updated_store = customers.load_customers(
        store, parse_lines(store["feed_lines"], "customers")
    ).store
    return _with_stored_id(store, updated_store, "shop_customer").select(
        "customer_num", "id", "stored_id", *customers.ATTRIBUTES
    )


def load_purchases(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the purchase feed; return the upserted stock and money postings."""
    store = Store.open(spark, location).branch(target)
    postings = _get_upserted_postings(
        purchases.load_purchases(store, store["purchase_feed"])
    )
    return postings.select(
        "ledger", "last_seq", "stored_id", "purch_num", "product_id", *_POSTING_COLUMNS
    )


def load_sales(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the sales feed into all its target tables; return all order lines after the load.

    A line's amount is the amount billed in the feed, falling back to the amount invoiced before the load.
    """
    store = Store.open(spark, location).branch(target)
    result = sales.load_sales(store, store["sales_feed"])
    billed_amounts = (
        result.upserted("sales_line", "amount")
        .selectExpr("id AS line_id", "amount AS billed")
        .dropna()
    )
    lines = with_amount(order_lines(result.store), store).join(
        billed_amounts, "line_id", "left"
    )
    amount = F.coalesce("billed", "amount").alias("amount")
    return lines.select(
        "order_num",
        "product_id",
        "quantity",
        amount,
        "status",
        "customer_id",
        "created_date",
    )


def load_sales_invoices(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the sales feed into the orders and their invoices only; return all invoices after the load."""
    store = Store.open(spark, location).branch(target)
    updated_store = sales.load_sales(
        store, store["sales_feed"], [sales.post_orders]
    ).store
    return (
        updated_store["sales_order"]
        .filter("invoice_id IS NOT NULL")
        .join(
            store["sales_order"].selectExpr("id", "invoice_id AS stored_invoice_id"),
            "id",
            "left",
        )
        .select(
            "order_num",
            "stored_invoice_id",
            "invoice_date",
            "customer_bank_account",
            "bank_account",
        )
    )


def load_sales_ledgers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the sales feed into the two ledgers only; return the upserted postings."""
    store = Store.open(spark, location).branch(target)
    postings = _get_upserted_postings(
        sales.load_sales(
            store, store["sales_feed"], [sales.post_issues, sales.post_takings]
        )
    )
    return postings.select(
        "ledger", "sales_num", "product_id", "stored_id", *_POSTING_COLUMNS
    )


def load_inbox_and_refresh(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load all four inbox feeds and refresh the warehouse; return the product sales fact table by item number."""
    store = Store.open(spark, location).branch(target)
    updated_store, _ = load_lines(store, store["feed_lines"])
    return (
        updated_store["product_dim"]
        .select("id", "item_num")
        .join(updated_store["fact_product_sales"], "id")
        .drop("id")
    )


def resume_sales_load(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Load the sales feed's orders in three commits, stopping after the first and resuming from persisted state only.

    Returns all orders after the load, each with the number of feed rows applied to it.
    """
    store = Store.open(spark, location).branch(target)
    next(load_sales_backlog(store, store["sales_feed"], 3, [sales.post_orders]))
    resumed_store = Store.open(spark, store.location)
    *_, result = load_sales_backlog(
        resumed_store, resumed_store["sales_feed"], 2, [sales.post_orders]
    )
    counts = (
        result.store["order_load_counts"]
        .groupBy("order_num")
        .agg(F.sum("rows_applied").alias("rows_applied"))
    )
    return (
        _with_stored_id(store, result.store, "sales_order")
        .join(counts, "order_num", "left")
        .select(
            "order_num",
            "stored_id",
            "created_date",
            "customer_id",
            "customer_num",
            "status",
            "rows_applied",
        )
        .fillna({"rows_applied": 0})
    )


def preview_sales_load(spark: SparkSession, location: str) -> DataFrame:
    """Report which order lines the sales feed would insert, update or leave unchanged."""
    store = Store.open(spark, location)
    return preview_order_lines(store, store["sales_feed"])


def validate_sales_feed(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Quarantine the sales rows that would cause their file to be rejected; return one row per rule violation."""
    violations = _quarantine_invalid_rows(
        Store.open(spark, location).branch(target), "sales", "sales_quarantine"
    )
    return violations.select("seq", "rule", "file_name", "bad_value")


def validate_purchase_feed(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Quarantine the purchase rows that would cause their file to be rejected; return all errors and warnings."""
    violations = _quarantine_invalid_rows(
        Store.open(spark, location).branch(target), "purchases", "purchase_quarantine"
    )
    return violations.select("seq", "rule", "file_name", "severity")


def feed_file_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each purchase and sales file would be accepted, and the position of its first invalid row."""
    store = Store.open(spark, location)
    file_results = (
        summarize_file_validation(validate_rows(store, feed, store[table]), feed)
        for feed, table in TYPED_FEEDS.items()
    )
    return union_all(file_results).select(
        "feed", "file_name", "total_rows", "bad_rows", "first_bad_seq", "accepted"
    )


def register_bank_accounts(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Register the accounts referenced by any purchase or sales row, valid or not; return existing and new accounts."""
    store = Store.open(spark, location).branch(target)
    new_accounts = find_new_accounts(
        store, purchases=store["purchase_feed"], sales=store["sales_feed"]
    )
    updated_store = store.commit({"bank_accounts": Append(new_accounts)})
    return _with_stored_id(store, updated_store, "bank_accounts").select(
        "account_num", "name", "stored_id", "id"
    )


def _with_stored_id(
    original_store: Store, updated_store: Store, table: str
) -> DataFrame:
    """Return the updated table with `stored_id`, which is null for new rows (ids above the previous maximum)."""
    is_existing = F.col("id") <= original_store[table].agg(F.max("id")).scalar()
    return updated_store[table].withColumn(
        "stored_id", F.when(is_existing, F.col("id"))
    )


def _get_upserted_postings(result: LoadResult) -> DataFrame:
    return union_all(
        result.upserted(table, "last_seq").withColumn("ledger", F.lit(ledger))
        for ledger, table in LEDGERS.items()
    )


def _quarantine_invalid_rows(
    store: Store, feed: str, quarantine_table: str
) -> DataFrame:
    rows_with_violations = pin(
        find_rows_with_violations(store, feed, store[TYPED_FEEDS[feed]])
    )
    store.commit({quarantine_table: Replace(filter_error_rows(rows_with_violations))})
    return rows_with_violations.selectExpr("seq", "file_name", "inline(faults)")
