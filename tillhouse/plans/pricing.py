"""Average unit prices, margins and the main product report.

Neither ledger stores a unit price. It is derived by joining finance and inventory postings on document and product,
and is truncated toward zero to whole minor currency units. Averages are taken over these pairs and are not weighted by
quantity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import BILLABLE
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.schemas import Tables

MEAN_UNIT_PRICE = "sum(double(unit_price) * pairs) / sum(pairs)"
SALE, PURCHASE = "sales_num", "purch_num"

_LINE_KEY = ["product_id", "is_sale", "number"]


def priced_pairs(
    tables: Tables, document_columns: Sequence[str], finance_columns: Sequence[str] = ()
) -> DataFrame:
    """Join finance and inventory postings on product and document `number`, and compute `unit_price`.

    `document_columns` selects sales, purchases or both, which are processed in a single pass. Zero quantities and
    sales whose order is not currently invoiced or delivered are excluded.

    Duplicate postings are aggregated before the join to avoid quadratic fan-out. The `pairs` column holds the number
    of posting pairs that each row represents.
    """
    stack_args = ", ".join(f"{column == SALE}, {column}" for column in document_columns)

    def count_postings(
        ledger: DataFrame, count_column: str, *value_columns: str
    ) -> DataFrame:
        postings = ledger.filter(
            " OR ".join(f"{column} IS NOT NULL" for column in document_columns)
        )
        lines = postings.selectExpr(
            "*", f"stack({len(document_columns)}, {stack_args}) AS (is_sale, number)"
        )
        return lines.groupBy(*_LINE_KEY, *value_columns).agg(
            F.expr(f"count(*) AS {count_column}")
        )

    quantities = count_postings(
        tables["inventory_transaction"].filter("quantity != 0"),
        "stock_rows",
        "quantity",
    )
    amounts = count_postings(
        tables["finance_transaction"], "money_rows", "amount", *finance_columns
    )
    pairs = skew_join(amounts, quantities, _LINE_KEY).selectExpr(
        "*",
        "stock_rows * money_rows AS pairs",
        "amount div IF(is_sale, -quantity, quantity) AS unit_price",
    )
    if SALE not in document_columns:
        return pairs
    billed_orders = (
        tables["sales_order"]
        .filter(BILLABLE)
        .selectExpr("order_num AS number", "true AS is_billed")
    )
    if PURCHASE not in document_columns:
        return skew_join(pairs, billed_orders, ["number"], "left_semi")
    return skew_join(pairs, billed_orders.distinct(), ["number"], "left").filter(
        "is_billed OR NOT is_sale"
    )


def purchase_pairs(tables: Tables, finance_columns: Sequence[str] = ()) -> DataFrame:
    """Return matched finance and inventory postings for purchases, with their `unit_price`."""
    return priced_pairs(tables, [PURCHASE], finance_columns)


def avg_purchase_price(tables: Tables) -> DataFrame:
    """Return the average unit cost per product."""
    return _mean_price(purchase_pairs(tables))


def avg_sales_price(tables: Tables) -> DataFrame:
    """Return the average unit price per product across orders that are currently invoiced or delivered."""
    return _mean_price(priced_pairs(tables, [SALE]))


def invoiced_amounts(tables: Tables) -> DataFrame:
    """Return the total invoiced amount per product, excluding invoice lines with a null amount."""
    invoice_lines = tables["invoice_line"].filter("amount IS NOT NULL")
    return invoice_lines.groupBy("product_id").agg(
        F.sum("amount").alias("invoiced_amount")
    )


def product_prices(tables: Tables) -> DataFrame:
    """Return each product's list price, average prices and margins, with nulls where it has no purchases or sales."""
    return _aggregate_product_metrics(tables)


def product_sales(tables: Tables) -> DataFrame:
    """Return prices, margins, invoiced amount and stock on hand for every product with inventory transactions."""
    amounts = tables["invoice_line"].selectExpr(
        "product_id", "amount AS invoiced_amount"
    )
    quantities = tables["inventory_transaction"].selectExpr(
        "product_id", "quantity AS on_hand"
    )
    return _aggregate_product_metrics(
        tables, invoiced_amount=amounts, on_hand=quantities
    ).filter("on_hand IS NOT NULL")


def _aggregate_product_metrics(
    tables: Tables, **additive_measures: DataFrame
) -> DataFrame:
    """Compute prices and margins per product, plus the sum of each column named in `additive_measures`.

    All inputs are unioned and aggregated in one shuffle, where partial aggregation avoids skew from best-sellers.
    """
    list_prices = tables["product"].selectExpr("id AS product_id", "price")

    def build_avg_price_expr(condition: str) -> str:
        return f"sum(double(unit_price) * pairs) FILTER (WHERE {condition}) / sum(pairs) FILTER (WHERE {condition})"

    measures = {
        "current_price": "max(price)",
        "avg_sales_price": build_avg_price_expr("is_sale"),
        "avg_purch_price": build_avg_price_expr("NOT is_sale"),
        "avg_margin": f"{build_avg_price_expr('is_sale')} - {build_avg_price_expr('NOT is_sale')}",
        "current_margin": f"max(price) - {build_avg_price_expr('NOT is_sale')}",
        **{name: f"sum({name})" for name in additive_measures},
    }
    unioned = union_all(
        [
            list_prices,
            priced_pairs(tables, [SALE, PURCHASE]),
            *additive_measures.values(),
        ]
    )
    aggregates = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in measures.items()
    )
    return (
        unioned.groupBy(F.expr("product_id AS id"))
        .agg(*aggregates)
        .filter("current_price IS NOT NULL")
    )


def _mean_price(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_id").agg(F.expr(f"{MEAN_UNIT_PRICE} AS price"))
