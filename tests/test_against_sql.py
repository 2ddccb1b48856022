"""Compare queries with their DuckDB SQL on messy, sample and empty data, and check they tolerate duplicate keys."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from tests.shops import write_shop
from tillhouse.cli import discover_queries
from tillhouse.plans.catalog import VIEWS
from tillhouse.schemas import OPERATIONAL

QUERIES = discover_queries()

# The reference SQL for all other queries assumes unique business keys.
QUERIES_SUPPORTING_DUPLICATE_KEYS = {
    *VIEWS,
    "invoices",
    "price_elasticity",
    "audit_unique_keys",
    "publish_checked_tables",
}


def statement(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, messy, messy_folder, tmp_path_factory):
    """Yield futures for the selected comparisons, run four at a time because small Spark jobs are latency-bound.

    Partition coalescing is disabled for the messy dataset so that its groups span partition boundaries.
    """
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    duplicates = {
        table: [row | {"id": -row["id"]} for row in messy[table][::2]]
        for table in messy.keys() & OPERATIONAL
    }
    tables_with_duplicates = {
        table: rows + duplicates.get(table, []) for table, rows in messy.items()
    }
    shops = {
        "messy": (no_coalesce_session, messy_folder),
        "sample": (spark, str(samples / "sf0.01")),
        "empty": (
            spark,
            write_shop(tmp_path_factory.mktemp("empty"), **dict.fromkeys(messy, [])),
        ),
        "repeated": (
            spark,
            write_shop(tmp_path_factory.mktemp("repeated"), **tables_with_duplicates),
        ),
    }

    def compare(name: str, shop: str) -> None:
        session, folder = shops[shop]
        result = QUERIES[name](session, folder)
        if statement(name) and (
            shop != "repeated" or name in QUERIES_SUPPORTING_DUPLICATE_KEYS
        ):
            assert_matches_sql(result, statement(name), folder)
        else:
            result.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["shop"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["messy", "sample"])
@pytest.mark.parametrize("name", [name for name in QUERIES if statement(name)])
def test_query_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()


@pytest.mark.parametrize("shop", ["empty", "repeated"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_duplicate_keys(comparisons, name, shop):
    comparisons[name, shop].result()
