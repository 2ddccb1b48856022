"""Order lines enriched with order, invoice and product data: the grain of the sales fact table and sales reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import null_salted_join, skew_join
from tillhouse.schemas import Tables


def order_lines(tables: Tables) -> DataFrame:
    """Join each line to its order's number, customer, date, status and invoice id, dropping orphaned lines."""
    lines = tables["sales_line"].selectExpr(
        "id AS line_id", "sales_id", "product_id", "quantity"
    )
    orders = tables["sales_order"].selectExpr(
        "id AS sales_id",
        "order_num",
        "customer_id",
        "created_date",
        "status",
        "invoice_id",
    )
    return skew_join(lines, orders, ["sales_id"])


def with_amount(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add the `amount` that the order's invoice charges for the line's product, or null if there is none.

    If an invoice lists a product more than once, only the latest amount is used, to avoid join fan-out.
    """
    join_keys = ["invoice_id", "product_id"]
    invoice_lines = tables["invoice_line"].filter("amount IS NOT NULL")
    latest_amounts = invoice_lines.groupBy(*join_keys).agg(
        F.expr("max_by(amount, id) AS amount")
    )
    return null_salted_join(
        lines, latest_amounts, join_keys, spread_by=lines.columns[0]
    )


def with_invoice_total(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add each order's invoice total as `amount`, or null if no invoice line has an amount."""
    totals = (
        tables["invoice_line"]
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return null_salted_join(orders, totals, ["invoice_id"], spread_by="id")


def invoices(tables: Tables) -> DataFrame:
    """Return each order's invoice with its date, accounts and total, even if the order's status was later reverted."""
    return with_invoice_total(
        tables["sales_order"].filter("invoice_id IS NOT NULL"), tables
    ).selectExpr(
        "invoice_id AS id",
        "amount",
        "id AS sales_id",
        "invoice_date AS created_date",
        "customer_bank_account",
        "bank_account",
        "order_num",
    )


def with_product(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Join the product columns on `product_id`. Rows with unknown products are dropped unless `how` is 'left'."""
    return skew_join(
        df, tables["product"].withColumnRenamed("id", "product_id"), ["product_id"], how
    )


def billed_lines(tables: Tables) -> DataFrame:
    """Return order lines with a known product and an invoiced amount, regardless of current order status."""
    return with_product(
        with_amount(order_lines(tables), tables).filter("amount IS NOT NULL"), tables
    )


def sales_lines(tables: Tables) -> DataFrame:
    """Return every order line with its customer, order date and invoiced amount."""
    lines = with_amount(order_lines(tables), tables)
    return lines.select(
        "product_id", "quantity", "customer_id", "order_num", "amount", "created_date"
    )


def latest_created_date(df: DataFrame) -> Column:
    """Return the day of the latest `created_date` in `df`. Reports use it as their as-of date to be reproducible."""
    return df.agg(F.expr(day_of("max(created_date)"))).scalar()
