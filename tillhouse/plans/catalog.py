"""Register tables, views and lookup functions in the Spark SQL session catalog."""

from contextlib import suppress

from pyspark.sql import DataFrame

from tillhouse.functions.patterns import contains_pattern
from tillhouse.plans import ledgers, lines, pricing
from tillhouse.schemas import OPERATIONAL, REQUIRED_TABLES, Tables
from tillhouse.sources.store import MissingTableError, Store

VIEWS = {
    "on_hand": ledgers.on_hand,
    "account_debit": ledgers.account_debit,
    "account_credit": ledgers.account_credit,
    "bank_balance": ledgers.bank_balance,
    "avg_purchase_price": pricing.avg_purchase_price,
    "avg_sales_price": pricing.avg_sales_price,
    "product_prices": pricing.product_prices,
    "product_sales": pricing.product_sales,
    "sales_lines": lines.sales_lines,
    "invoice": lines.invoices,
}

_PATTERN = contains_pattern("wanted")

# Maps each table function to its argument type, source tables and SQL body. The argument is named `wanted`.
LOOKUPS = {
    "find_product_by_name": (
        "STRING",
        ["product"],
        f"SELECT * FROM lookup_product WHERE name LIKE {_PATTERN}",
    ),
    "find_customer_by_name": (
        "STRING",
        ["shop_customer"],
        f"SELECT * FROM lookup_shop_customer WHERE first_name LIKE {_PATTERN} OR last_name LIKE {_PATTERN}",
    ),
    "find_products_by_category": (
        "STRING",
        ["product"],
        "SELECT * FROM lookup_product WHERE category_name = wanted",
    ),
    "find_products_by_pet_type": (
        "STRING",
        ["product"],
        "SELECT * FROM lookup_product WHERE pet_type_name = wanted",
    ),
    "find_product_on_hand": (
        "BIGINT",
        ["product", "inventory_transaction"],
        """SELECT product_id, name AS product_name, quantity_on_hand
           FROM (SELECT product_id, sum(quantity) AS quantity_on_hand
                 FROM lookup_inventory_transaction WHERE product_id = wanted GROUP BY product_id)
           JOIN lookup_product ON id = product_id""",
    ),
}


def register_view(tables: Tables, name: str) -> DataFrame:
    """Register one of `VIEWS` as a temporary view in this session and return it."""
    view = VIEWS[name](tables)
    view.createOrReplaceTempView(name)
    return view


def register_lookup(tables: Tables, name: str) -> None:
    """Register one of `LOOKUPS` as a SQL table function, as in `SELECT * FROM find_product_by_name('Chew')`."""
    argument_type, sources, body = LOOKUPS[name]
    for source in sources:
        tables[source].createOrReplaceTempView(f"lookup_{source}")
    spark = tables[sources[0]].sparkSession
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted {argument_type}) RETURNS TABLE RETURN {body}"
    )


def register_all(store: Store) -> None:
    """Register every table, view and lookup with Spark SQL, skipping those that need a table missing from the store."""
    for table in {*OPERATIONAL} - REQUIRED_TABLES | {*store}:
        store[table].createOrReplaceTempView(table)
    for register, names in ((register_view, VIEWS), (register_lookup, LOOKUPS)):
        for name in names:
            with suppress(MissingTableError):
                register(store, name)
