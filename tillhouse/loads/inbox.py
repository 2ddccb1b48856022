"""CSV ingestion entry points: load a single feed's folder, or load a mixed inbox and refresh the warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loads.customers import load_customers
from tillhouse.loads.intake import LoadResult
from tillhouse.loads.products import load_products
from tillhouse.loads.purchases import load_purchases
from tillhouse.loads.sales import load_sales
from tillhouse.operators.joins import union_all
from tillhouse.sources.csv_feeds import list_files, parse_lines, read_feed, read_lines
from tillhouse.sources.store import Store
from tillhouse.warehouse.refresh import refresh

# In dependency order: later feeds reference the customers and items loaded by earlier ones.
FEED_LOADERS = {
    "customers": load_customers,
    "products": load_products,
    "purchases": load_purchases,
    "sales": load_sales,
}


def load_folder(
    spark: SparkSession, feed: str, folder: str, location: str
) -> LoadResult:
    """Load all CSV files in `folder` as `feed` files into the tables at `location`, rejecting any other file."""
    rows = read_feed(spark, folder, feed)
    result = FEED_LOADERS[feed](
        Store.open(spark, location, create=True).create_missing_tables(), rows
    )
    return replace(
        result,
        files=union_all([result.files, reject_unsupported_files(spark, folder, feed)]),
    )


def load_inbox(
    spark: SparkSession, inbox: str, location: str
) -> tuple[Store, DataFrame]:
    """Run `load_lines` on the CSV files in `inbox` that are prefixed with a feed name, rejecting any other file."""
    lines = read_lines(spark, inbox)
    store, file_results = load_lines(Store.open(spark, location, create=True), lines)
    return store, union_all([file_results, reject_unsupported_files(spark, inbox)])


def reject_unsupported_files(
    spark: SparkSession, folder: str, feed: str | None = None
) -> DataFrame:
    """Return a rejection record for each file in `folder` that is not a CSV file or does not match a feed."""
    return (
        list_files(spark, folder, feed)
        .filter("error IS NOT NULL")
        .selectExpr("*", "false AS accepted")
    )


def load_lines(store: Store, lines: DataFrame) -> tuple[Store, DataFrame]:
    """Load raw lines by feed and refresh the warehouse; return the store and each new file's validation result.

    Each load commits separately and skips files that are already loaded, so an interrupted run is safe to retry.
    """
    store = store.create_missing_tables()
    file_results = []
    for feed, loader in FEED_LOADERS.items():
        result = loader(store, parse_lines(lines, feed))
        store = result.store
        file_results.append(result.files)
    return refresh(store, store), union_all(file_results)
