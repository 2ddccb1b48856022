"""Entry points that run a view or lookup against the tables at a location and register it for use in SQL.

The lookups process the requests logged in the `shop_calls` table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import lookups
from tillhouse.plans.catalog import register_lookup, register_view
from tillhouse.sources.store import Store


def on_hand(spark: SparkSession, location: str) -> DataFrame:
    """Return stock on hand per product."""
    return register_view(Store.open(spark, location), "on_hand")


def account_debit(spark: SparkSession, location: str) -> DataFrame:
    """Return the total received per bank account."""
    return register_view(Store.open(spark, location), "account_debit")


def account_credit(spark: SparkSession, location: str) -> DataFrame:
    """Return the total sent per bank account."""
    return register_view(Store.open(spark, location), "account_credit")


def bank_balance(spark: SparkSession, location: str) -> DataFrame:
    """Return every registered account with its debit (total received) and credit (total sent, negated)."""
    return register_view(Store.open(spark, location), "bank_balance")


def avg_purchase_price(spark: SparkSession, location: str) -> DataFrame:
    """Return the average unit cost per product."""
    return register_view(Store.open(spark, location), "avg_purchase_price")


def avg_sales_price(spark: SparkSession, location: str) -> DataFrame:
    """Return the average unit price per product across invoiced and delivered orders."""
    return register_view(Store.open(spark, location), "avg_sales_price")


def product_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's list price, average prices and margins."""
    return register_view(Store.open(spark, location), "product_prices")


def product_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return prices, margins, invoiced amount and stock on hand for every product with inventory transactions."""
    return register_view(Store.open(spark, location), "product_sales")


def sales_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return every order line with its customer, order date and invoiced amount."""
    return register_view(Store.open(spark, location), "sales_lines")


def invoices(spark: SparkSession, location: str) -> DataFrame:
    """Return every invoice with its order, date, accounts and total amount. The SQL view is named `invoice`."""
    return register_view(Store.open(spark, location), "invoice")


def find_product_by_name(spark: SparkSession, location: str) -> DataFrame:
    """Return the products matching each product name search."""
    return lookups.products_by_name(
        *_open_lookup(spark, location, "find_product_by_name")
    )


def find_customer_by_name(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers matching each customer name search."""
    return lookups.customers_by_name(
        *_open_lookup(spark, location, "find_customer_by_name")
    )


def find_products_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the products in each requested category."""
    return lookups.products_by_category(
        *_open_lookup(spark, location, "find_products_by_category")
    )


def find_products_by_pet_type(spark: SparkSession, location: str) -> DataFrame:
    """Return the products for each requested pet type."""
    return lookups.products_by_pet_type(
        *_open_lookup(spark, location, "find_products_by_pet_type")
    )


def find_product_on_hand(spark: SparkSession, location: str) -> DataFrame:
    """Return the product name and stock on hand for each stock request."""
    store, requests = _open_lookup(spark, location, "find_product_on_hand")
    return lookups.product_stock(
        store, requests.select("call_id", "product_id").distinct()
    )


def _open_lookup(
    spark: SparkSession, location: str, name: str
) -> tuple[Store, DataFrame]:
    store = Store.open(spark, location)
    register_lookup(store, name)
    return store, store["shop_calls"].filter(f"call_type = '{name}'")
