"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import duckdb_over
from tillhouse.reports import queries
from tillhouse.reports.duckdb_sql import BILLED_LINES, PRODUCT_LINES


@pytest.fixture(params=["sample", "messy"])
def folder(request, samples, messy_folder):
    return str(samples / "sf0.1") if request.param == "sample" else messy_folder


def run_duckdb_query(folder, sql):
    with duckdb_over(folder) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_buyers_is_within_tolerance(spark, folder):
    sql = f"""SELECT category_name, order_month, count(*), count(DISTINCT customer_id) FROM ({PRODUCT_LINES})
              GROUP BY category_name, ROLLUP (order_month)"""
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in run_duckdb_query(folder, sql)
    }
    assert {
        row[:2]: row[2:]
        for row in queries.approx_distinct_buyers(spark, folder).collect()
    } == expected


def test_approx_unit_price_quantiles_are_within_rank_tolerance(spark, folder):
    sql = f"""SELECT category_name, list_sort(list(amount // nullif(quantity, 0)) FILTER (quantity != 0)) AS prices
              FROM ({BILLED_LINES}) GROUP BY 1 HAVING prices IS NOT NULL"""
    prices = dict(run_duckdb_query(folder, sql))
    rows = queries.approx_unit_price_quantiles(spark, folder).collect()
    assert {row.category_name: row.line_count for row in rows} == {
        name: len(values) for name, values in prices.items()
    }
    for name, count, *estimates in rows:
        for quantile, price in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(prices[name], price) + 1
            max_rank = bisect_right(prices[name], price)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_busiest_products_matches_exact_counts(spark, folder):
    counts = run_duckdb_query(
        folder,
        "SELECT product_id, count(*), sum(count(*)) OVER () FROM inventory_transaction GROUP BY 1",
    )
    expected = [row for row in counts if 500 * row[1] >= row[2]]
    assert sorted(queries.approx_busiest_products(spark, folder).collect()) == sorted(
        expected
    )
