"""Batch product, customer and stock lookups. Each processes a DataFrame of requests in one job.

`catalog.register_lookup` exposes the same lookups to SQL, one argument at a time.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import skew_join
from tillhouse.operators.text_search import search
from tillhouse.plans.ledgers import on_hand
from tillhouse.schemas import Tables


def products_by_name(tables: Tables, requests: DataFrame) -> DataFrame:
    """For each distinct `search_term`, return the products whose name contains it."""
    return search(tables["product"], ["name"], requests)


def customers_by_name(tables: Tables, requests: DataFrame) -> DataFrame:
    """For each distinct `search_term`, return the customers whose first or last name contains it."""
    return search(tables["shop_customer"], ["first_name", "last_name"], requests)


def products_by_category(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the products whose category exactly matches a `search_term`."""
    return _filter_products_by_column(tables, "category_name", requests)


def products_by_pet_type(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the products whose pet type exactly matches a `search_term`."""
    return _filter_products_by_column(tables, "pet_type_name", requests)


def product_stock(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add the product name and stock on hand to each request by `product_id`.

    Requests for unknown products or products with no inventory transactions are dropped.
    """
    product_names = tables["product"].selectExpr(
        "id AS product_id", "name AS product_name"
    )
    stock = product_names.join(
        on_hand(tables).toDF("product_id", "quantity_on_hand"), "product_id"
    )
    return skew_join(requests, stock, ["product_id"])


def _filter_products_by_column(
    tables: Tables, column: str, requests: DataFrame
) -> DataFrame:
    products = tables["product"].selectExpr(f"{column} AS search_term", "*")
    return skew_join(
        products,
        requests.select("search_term").distinct(),
        ["search_term"],
        "left_semi",
    )
