"""SCD Type 2 history of list prices, which the product load overwrites."""

from pyspark.sql import DataFrame

from tillhouse.loads.intake import select_rows_from_valid_files
from tillhouse.loads.rules import validate_rows
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import (
    first_after,
    last_before,
    with_running_aggregates,
    sum_before,
)
from tillhouse.schemas import Tables
from tillhouse.workspace import pin


def build_price_history(tables: Tables, feed_df: DataFrame) -> DataFrame:
    """Return one row per item and price validity period: the existing price, followed by the changes in `feed_df`.

    `feed_df` contains parsed product lines. Files that the load would reject are excluded.
    """
    validated_df = validate_rows(tables, "products", feed_df)
    feed_prices_df = pin(
        validated_df.select(
            "seq", "file_name", "delivered_at", "is_data", "error", "item_num", "price"
        )
    )
    prices_df = union_all(
        [
            tables["product"].selectExpr(
                "item_num", "price", "false AS is_change", "id AS seq"
            ),
            select_rows_from_valid_files(feed_prices_df).selectExpr(
                "item_num",
                "price",
                "true AS is_change",
                "seq",
                "delivered_at AS valid_from",
            ),
        ]
    )
    partition_by = ["item_num"]
    order_by = ["is_change", "seq"]
    price_changes_df = with_running_aggregates(
        prices_df, partition_by, order_by, previous=last_before("price")
    ).filter("NOT price <=> previous")
    versions_df = with_running_aggregates(
        price_changes_df.selectExpr("*", "1 AS one"),
        partition_by,
        order_by,
        earlier=sum_before("one"),
        valid_to=first_after("valid_from"),
    )
    return versions_df.selectExpr(
        "item_num", "int(earlier + 1) AS version_no", "price", "valid_from", "valid_to"
    )
