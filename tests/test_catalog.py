"""Tests for the SQL views and lookup functions."""

import pytest

from tests.compare import assert_matches_sql
from tests.shops import SEARCH_TERMS, day, make_rows, write_shop
from tillhouse import Store
from tillhouse.plans import duckdb_sql, queries
from tillhouse.plans.catalog import VIEWS, register_all


def test_registered_views_match_reference_sql(spark, messy_folder):
    register_all(Store.open(spark, messy_folder))
    for view in VIEWS:
        reference_sql = (
            duckdb_sql.INVOICES
            if view == "invoice"
            else getattr(duckdb_sql, view.upper())
        )
        assert_matches_sql(
            spark.sql(f"SELECT * FROM {view}"), reference_sql, messy_folder
        )


@pytest.mark.parametrize(
    ("lookup", "terms"),
    [
        ("find_product_by_name", SEARCH_TERMS),
        ("find_customer_by_name", [None, "C_ew", "pack\\"]),
        ("find_products_by_category", ["Food", "Fo%", None]),
        ("find_products_by_pet_type", ["Cat", "dog"]),
    ],
)
def test_sql_lookup_matches_bulk_lookup(spark, messy_folder, lookup, terms):
    bulk_rows = getattr(queries, lookup)(spark, messy_folder).collect()
    for term in terms:
        sql_rows = spark.sql(f"SELECT * FROM {lookup}(?)", args=[term]).collect()
        assert sorted(sql_rows) == sorted(
            row[1:] for row in bulk_rows if row.search_term == term
        )


def test_sql_stock_lookup_returns_only_products_with_transactions(spark, messy_folder):
    bulk_rows = {
        row[1:] for row in queries.find_product_on_hand(spark, messy_folder).collect()
    }
    values_clause = "VALUES (1), (9), (12), (NULL) AS asked (product)"
    sql_rows = spark.sql(
        f"SELECT stock.* FROM {values_clause}, LATERAL find_product_on_hand(product) stock"
    ).collect()
    assert sql_rows == [row for row in bulk_rows if row[0] == 1]


def test_product_sales_matches_hand_computed_values(spark, tmp_path):
    folder = write_shop(
        tmp_path,
        product=make_rows(
            "product", *((n, "Hay", f"I{n}", 100, "Food", "Dog") for n in (1, 2, 3))
        ),
        sales_order=make_rows(
            "sales_order",
            (1, day(0), 1, "DELIVERED", "kept"),
            (2, day(0), 1, "CREATED", "sent back"),
        ),
        inventory_transaction=make_rows(
            "inventory_transaction",
            (1, 2, 1, day(0), "RECEIPT", None, "P1"),
            (2, 10, 1, day(0), "RECEIPT", None, "P2"),
            (3, 0, 1, day(0), "RECEIPT", None, "P2"),
            (4, -3, 1, day(1), "ISSUED", "kept"),
            (5, -1, 1, day(1), "ISSUED", "sent back"),
            (6, 4, 2, day(1), "ADJUSTMENT"),
        ),
        finance_transaction=make_rows(
            "finance_transaction",
            (1, "own", "vendor", -7, day(0), "ISSUED", None, "P1", 1),
            (2, "own", "vendor", 409, day(0), "ISSUED", None, "P2", 1),
            (3, "buyer", "own", 272, day(1), "RECEIPT", "kept", None, 1),
            (4, "buyer", "own", 500, day(1), "RECEIPT", "sent back", None, 1),
        ),
        invoice_line=make_rows(
            "invoice_line",
            (1, 272, 1, 1),
            (2, 500, 1, 2),
            (3, None, 2, 2),
            (4, 9, 3, 2),
        ),
    )
    # Product 1 was bought at -3 and 40 and sold at 90. Product 2 has only an adjustment; 3 has no stock transactions.
    assert sorted(queries.product_sales(spark, folder).collect()) == [
        (1, 100, 90.0, 18.5, 71.5, 81.5, 772, 8),
        (2, 100, None, None, None, None, None, 4),
    ]
