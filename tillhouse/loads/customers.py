"""Upsert customers by customer number, taking all attributes from each customer's latest row."""

from pyspark.sql import DataFrame

from tillhouse.loads.intake import (
    Accepted,
    LoadResult,
    publish,
    validate_feed,
    upserted,
)
from tillhouse.operators.upsert import fold_feed, last
from tillhouse.schemas import Tables
from tillhouse.sources.store import Changes, Store

ATTRIBUTES = ("first_name", "last_name", "gender", "birth_date", "phone_num")


def load_customers(store: Store, rows: DataFrame) -> LoadResult:
    """Load parsed customer rows, rejecting any file that contains an invalid row."""
    return publish(
        store,
        validate_feed(store, "customers", rows),
        _aggregate_customers,
        [_upsert_customers],
    )


def _aggregate_customers(rows: DataFrame) -> DataFrame:
    return fold_feed(
        rows, ["customer_num"], **{column: last(column) for column in ATTRIBUTES}
    )


def _upsert_customers(tables: Tables, feed: Accepted) -> Changes:
    return {
        "shop_customer": upserted(
            tables, "shop_customer", feed.folded, ["customer_num"], ATTRIBUTES
        )
    }
