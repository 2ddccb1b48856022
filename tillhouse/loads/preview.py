"""A dry run of the sales load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loads.intake import select_rows_from_valid_files
from tillhouse.loads.rules import validate_rows
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import Tables


def preview_order_lines(tables: Tables, rows: DataFrame) -> DataFrame:
    """For each order and item in the valid files, report whether its line would be inserted, updated or unchanged."""
    incoming_lines = (
        select_rows_from_valid_files(validate_rows(tables, "sales", rows))
        .groupBy("order_num", "item_num", "product_id")
        .agg(
            F.expr("count(*) AS feed_rows"),
            F.expr("max_by(quantity, seq) AS new_quantity"),
        )
    )
    orders = skew_join(
        tables["sales_order"],
        rows.select("order_num").distinct(),
        ["order_num"],
        "left_semi",
    )
    existing_lines = (
        skew_join(
            tables["sales_line"].drop("order_num"),
            orders.selectExpr("id AS sales_id", "order_num"),
            ["sales_id"],
        )
        .groupBy("order_num", "product_id")
        .agg(F.expr("min_by(quantity, id) AS old_quantity"))
    )
    change_type = """
        CASE WHEN old_quantity IS NULL THEN 'insert'
             WHEN old_quantity != new_quantity THEN 'update'
             ELSE 'unchanged'
        END"""
    return incoming_lines.join(
        existing_lines, ["order_num", "product_id"], "left"
    ).selectExpr(
        "order_num",
        "item_num",
        "feed_rows",
        "old_quantity",
        "new_quantity",
        f"{change_type} AS effect",
    )
