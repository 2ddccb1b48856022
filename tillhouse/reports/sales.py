"""Sales reports: totals by period, product group and customer demographics, and open order aging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import age_band, age_in_years, month_of
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.plans.lines import (
    billed_lines,
    latest_created_date,
    order_lines,
    with_amount,
    with_product,
)
from tillhouse.schemas import Tables


def sales_cube(tables: Tables) -> DataFrame:
    """Aggregate sales by month, category and pet type, including all subtotals. Rolled-up dimensions are null.

    Each order has one customer and one month, so pre-aggregating by order and then by customer turns both exact
    distinct counts into plain counts. This expands each line to 4 rows, versus 24 for a cube with two distinct counts.
    """
    lines = with_product(with_amount(order_lines(tables), tables), tables).selectExpr(
        "*", f"{month_of('created_date')} AS order_month", "1 AS line_count"
    )
    order_keys = ["sales_id", "customer_id", "order_month"]
    product_dims = ["category_name", "pet_type_name"]
    per_order = lines.groupingSets(
        [
            order_keys + dims
            for dims in (product_dims, product_dims[:1], product_dims[1:], [])
        ],
        *order_keys,
        *product_dims,
    ).agg(*_sum_columns("line_count", "quantity", "amount"))
    customer_keys = ["customer_id", *product_dims]
    per_customer = per_order.groupingSets(
        [[*customer_keys, "order_month"], customer_keys], *customer_keys, "order_month"
    ).agg(
        F.count("*").alias("order_count"),
        *_sum_columns("line_count", "quantity", "amount"),
    )
    return per_customer.groupBy("order_month", *product_dims).agg(
        *_sum_columns("line_count", "order_count"),
        F.count("*").alias("customer_count"),
        *_sum_columns("quantity", "amount"),
    )


def sales_by_age_and_gender(tables: Tables) -> DataFrame:
    """Aggregate billed sales by customer gender, ten-year age band at order time, and pet type."""
    customers = tables["shop_customer"].selectExpr(
        "id AS customer_id", "gender", "birth_date"
    )
    group_keys = ["gender", "age_band", "pet_type_name"]
    return (
        skew_join(billed_lines(tables), customers, ["customer_id"])
        .selectExpr("*", f"{age_in_years('birth_date', 'created_date')} AS age")
        .selectExpr("*", "IF(age < 0, NULL, int(age div 10 * 10)) AS age_band")
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            *_sum_columns("quantity", "amount"),
        )
    )


def open_order_aging(tables: Tables) -> DataFrame:
    """Return the count, quantity and list value of undelivered orders by status and age band."""
    orders = tables["sales_order"]
    age_band_expr = age_band("created_date", "today", (7, 30, 90))
    open_orders = (
        orders.filter("status IN ('CREATED', 'CONFIRMED', 'INVOICED')")
        .withColumn("today", latest_created_date(orders))
        .selectExpr(
            "id AS sales_id", "status", f"{age_band_expr} AS age_band", "created_date"
        )
    )
    lines = with_product(
        skew_join(tables["sales_line"], open_orders, ["sales_id"]), tables
    )
    return (
        union_all(
            [open_orders, lines.select("status", "age_band", "quantity", "price")]
        )
        .groupBy("status", "age_band")
        .agg(
            F.expr("count(sales_id) AS order_count"),
            F.expr("coalesce(sum(quantity), 0) AS quantity"),
            F.expr("coalesce(sum(quantity * price), 0) AS list_value"),
            F.expr("min(created_date) AS oldest_date"),
        )
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]
