"""Look up surrogate keys by business key, and find the high-water mark for assigning new ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.schemas import FOREIGN_KEYS, Tables
from tillhouse.sources.store import Store


def with_product_id(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add `product_id` by looking up `item_num`; null for an unknown item."""
    return _with_id(rows, tables["product"], "item_num", "product_id")


def with_customer_id(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add `customer_id` by looking up `customer_num`; null for an unknown customer."""
    return _with_id(rows, tables["shop_customer"], "customer_num", "customer_id")


def last_id(tables: Tables, table: str, column: str = "id") -> Column:
    """Return the highest id in use, with a minimum of 0.

    Foreign key values in other tables are included. Otherwise a new invoice or product could reuse an id referenced
    by an orphaned row, and that row's amounts would be attributed to it.
    """
    references = [
        (fk.table, fk.column)
        for fk in FOREIGN_KEYS
        if (fk.parent, fk.parent_column) == (table, column)
    ]
    max_ids = [
        _get_max_value(tables, name, col)
        for name, col in [(table, column), *references]
        if name in tables
    ]
    return F.lit(max(max_ids, default=0)).cast("bigint")


def _get_max_value(tables: Tables, table: str, column: str) -> int:
    if isinstance(tables, Store):
        return tables.highest(table, column)
    return tables[table].selectExpr(f"greatest(max({column}), 0)").first()[0]


def _with_id(
    rows: DataFrame, lookup_df: DataFrame, business_key: str, id_column: str
) -> DataFrame:
    """Add the surrogate id, using the lowest id for duplicate business keys to avoid join fan-out."""
    return skew_join(
        rows,
        lookup_df.groupBy(business_key).agg(F.min("id").alias(id_column)),
        [business_key],
        "left",
    )
