"""Queries that run the CSV readers on the `feed_lines` input table at a given store location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.csv_feeds import parse_typed_rows
from tillhouse.sources.store import Store


def read_customer_csv(spark: SparkSession, location: str) -> DataFrame:
    """Parse customer lines into typed rows, flagging invalid headers and malformed lines."""
    return parse_typed_rows(Store.open(spark, location)["feed_lines"], "customers")


def read_product_csv(spark: SparkSession, location: str) -> DataFrame:
    """Parse product lines into typed rows, flagging invalid headers and malformed lines."""
    return parse_typed_rows(Store.open(spark, location)["feed_lines"], "products")


def read_purchase_csv(spark: SparkSession, location: str) -> DataFrame:
    """Parse purchase lines into typed rows, preserving whitespace and leading zeros in account numbers."""
    return parse_typed_rows(Store.open(spark, location)["feed_lines"], "purchases")


def read_sales_csv(spark: SparkSession, location: str) -> DataFrame:
    """Parse sales lines into typed rows. The invoice columns are null until an order is invoiced."""
    return parse_typed_rows(Store.open(spark, location)["feed_lines"], "sales")
