"""Streaming ingestion. A stream has no end of file to wait for, so invalid data is quarantined by row, not by file."""

from pyspark.sql import DataFrame

from tillhouse.functions.conditions import BILLABLE
from tillhouse.loads.customers import ATTRIBUTES
from tillhouse.loads.rules import find_rows_with_violations, validate_rows
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import Tables
from tillhouse.sources.csv_feeds import parse_lines
from tillhouse.sources.store import Append, Changes, Replace
from tillhouse.streaming.runner import StreamJob
from tillhouse.workspace import pin


def _parse_customer_lines(lines_df: DataFrame) -> DataFrame:
    return parse_lines(lines_df, "customers")


def _seed_customers(tables: Tables) -> Changes:
    return {
        "live_customers": Replace(
            tables["shop_customer"].selectExpr("*", "NULL AS last_seq")
        )
    }


def _merge_customers(tables: Tables, batch_df: DataFrame) -> Changes:
    validated_df = pin(validate_rows(tables, "customers", batch_df))
    valid_df = validated_df.filter("is_data AND error IS NULL").selectExpr(
        "customer_num", *ATTRIBUTES, "seq AS last_seq"
    )
    return {
        "live_customers": Append(valid_df),
        "line_quarantine": Append(validated_df.filter("error IS NOT NULL")),
    }


CUSTOMERS = StreamJob(
    "customers",
    ("feed_lines",),
    _parse_customer_lines,
    _merge_customers,
    _seed_customers,
)
"""Maintains `live_customers`: existing customers, upserted with the latest valid line by `seq` per `customer_num`."""


def _merge_sales(tables: Tables, batch_df: DataFrame) -> Changes:
    valid_df = pin(validate_rows(tables, "sales", batch_df).filter("error IS NULL"))
    order_lines_df = valid_df.selectExpr(
        "order_num",
        "product_id",
        "quantity",
        "invoice_line_amount AS amount",
        "created_date AS issued_date",
        "seq AS first_seq",
        f"IF({BILLABLE}, seq, NULL) AS billed_seq",
        "seq AS last_seq",
    )
    return {
        "live_order_lines": Append(order_lines_df),
        "live_orders": Append(
            valid_df.selectExpr("order_num", "status", "seq AS last_seq")
        ),
        "sales_quarantine": Append(
            find_rows_with_violations(tables, "sales", batch_df)
        ),
    }


SALES = StreamJob("sales", ("sales_feed",), lambda df: df, _merge_sales)
"""Maintains `live_order_lines` and `live_orders`. Values carry their `seq`, so late rows cannot overwrite them."""


def live_sales_lines(tables: Tables) -> DataFrame:
    """Return the live order lines joined with their order's current status."""
    order_lines_df = skew_join(
        tables["live_order_lines"],
        tables["live_orders"].select("order_num", "status"),
        ["order_num"],
    )
    return order_lines_df.select(
        "order_num",
        "product_id",
        "quantity",
        "amount",
        "issued_date",
        "status",
        "last_seq",
    )
