"""Tests for warehouse tables loaded by full refresh, incrementally and from a remote database."""

from tests.compare import assert_same_rows
from tests.shops import day, make_rows, write_shop
from tillhouse import Store
from tillhouse.plans.duckdb_sql import BANK_BALANCE, PRODUCT_SALES, SALES_LINES
from tillhouse.schemas import WAREHOUSE
from tillhouse.sources.store import Replace
from tillhouse.warehouse.changes import log_changes
from tillhouse.warehouse.incremental import refresh_stock_facts, compute_stock_facts
from tillhouse.warehouse.queries import refresh_product_facts_incremental

FACTS = {
    "fact_product_sales": PRODUCT_SALES,
    "fact_sales": SALES_LINES,
    "fact_bank_balance": BANK_BALANCE,
}


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, messy_folder, tmp_path
):
    affected_products = refresh_product_facts_incremental(spark, messy_folder, tmp_path)
    store = Store.open(spark, tmp_path)
    rebuilt = compute_stock_facts(store).collect()
    assert_same_rows(store["fact_product_stock"].collect(), rebuilt)
    assert_same_rows(
        refresh_stock_facts(store, affected_products)["fact_product_stock"].collect(),
        rebuilt,
    )


def test_incremental_refresh_is_empty_after_all_files_are_loaded(
    spark, messy, tmp_path
):
    feed = make_rows(
        "purchase_feed",
        (1, "a.csv", day(1), "I1", day(0), 2, 3, "Bank", "777", "Bank", "888", "P1"),
    )
    folder = write_shop(tmp_path / "shop", **messy | {"purchase_feed": feed})
    assert (
        refresh_product_facts_incremental(spark, folder, tmp_path / "store").count()
        == 1
    )
    assert refresh_product_facts_incremental(spark, tmp_path / "store").isEmpty()


def test_change_log_handles_null_keys_duplicates_and_empty_facts(spark, tmp_path):
    def commit_balances(store, *rows):
        balances = spark.createDataFrame(
            make_rows("fact_bank_balance", *rows), WAREHOUSE["fact_bank_balance"]
        )
        return store.commit({"fact_bank_balance": Replace(balances)})

    before = commit_balances(
        Store.open(spark, tmp_path, create=True),
        (1, None, None, 5),
        (2, None, ""),
        (3, None, "7"),
    )
    after = commit_balances(
        before, (1, None, None, None), (2, None, ""), (2, None, ""), (3, None, "7")
    )
    logged, changes = log_changes(before, after)
    expected = [(None, "debit"), ("", "credit,debit,id,name")]
    assert_same_rows(
        changes.select("account_num", "changed_columns").collect(), expected
    )
    images = logged["change_log"].filter("account_num = ''").select("image", "row_json")
    assert sorted(images.collect()) == [
        (image, '{"id":2,"account_num":""}') for image in ("new", "new", "old")
    ]
    assert log_changes(after, logged)[1].isEmpty()
