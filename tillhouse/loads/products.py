"""The product load: upsert products by item number, taking all attributes from each item's latest row."""

from pyspark.sql import DataFrame

from tillhouse.loads.intake import (
    Accepted,
    LoadResult,
    publish,
    validate_feed,
    upserted,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.upsert import fold_feed, last
from tillhouse.plans.name_lists import unlisted_names
from tillhouse.schemas import Tables
from tillhouse.sources.store import Append, Changes, Store

ATTRIBUTES = ("name", "price", "category_name", "pet_type_name")


def load_products(store: Store, rows: DataFrame) -> LoadResult:
    """Load parsed product lines. New categories and pet types are committed first, even if their file is rejected."""
    validated_feed = validate_feed(store, "products", rows)
    return publish(
        register_names(store, validated_feed.rows),
        validated_feed,
        _aggregate_products,
        [_upsert_products],
    )


def register_names(store: Store, rows: DataFrame) -> Store:
    """Append new categories and pet types from any parseable line of a product file with a valid header."""
    invalid_header_files = rows.filter("error = 'header'").select("file_name")
    candidate_rows = skew_join(rows, invalid_header_files, ["file_name"], "left_anti")
    return store.commit(
        {
            table: Append(names)
            for table, names in unlisted_names(store, candidate_rows).items()
        }
    )


def _aggregate_products(rows: DataFrame) -> DataFrame:
    products = rows.withColumnRenamed("product_name", "name")
    return fold_feed(
        products, ["item_num"], **{column: last(column) for column in ATTRIBUTES}
    )


def _upsert_products(tables: Tables, feed: Accepted) -> Changes:
    return {
        "product": upserted(tables, "product", feed.folded, ["item_num"], ATTRIBUTES)
    }
