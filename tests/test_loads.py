"""Tests that bulk loads produce the same tables as the row-by-row reference implementation."""

import gzip
import os
import shutil
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, duckdb_over
from tests.row_by_row import ReferenceShop, assert_same_state
from tests.shops import day, make_rows, write_shop
from tillhouse import Store
from tillhouse.loads import queries
from tillhouse.loads.backlog import load_sales_backlog
from tillhouse.loads.inbox import load_folder, load_inbox, load_lines
from tillhouse.loads.purchases import load_purchases
from tillhouse.loads.sales import ALL_POSTINGS, load_sales, post_orders
from tillhouse.plans.duckdb_sql import PRODUCT_SALES
from tillhouse.schemas import SCHEMAS
from tillhouse.sources import duckdb_sql as readers
from tillhouse.sources.store import Append


def run_reference_inbox_load(tables, folder) -> ReferenceShop:
    shop = ReferenceShop(tables)
    with duckdb_over(folder) as connection:
        for load, sql in [
            (shop.load_customers, readers.READ_CUSTOMER_CSV),
            (shop.load_products, readers.READ_PRODUCT_CSV),
            (shop.load_purchases, readers.READ_PURCHASE_CSV),
            (shop.load_sales, readers.READ_SALES_CSV),
        ]:
            relation = connection.sql(sql)
            load([dict(zip(relation.columns, row)) for row in relation.fetchall()])
    return shop


def test_purchase_load_matches_reference(store, messy):
    expected = ReferenceShop(messy)
    expected.load_purchases(messy["purchase_feed"])
    result = load_purchases(store, store["purchase_feed"])
    assert_same_state(result.store, expected, messy)
    assert result.store.version == store.version + 1
    load_log = result.store["load_log"].collect()
    assert {(file.accepted, file.error is None) for file in load_log} == {
        (True, True),
        (False, False),
    }


def test_sales_load_matches_reference_and_is_idempotent_on_redelivery(store, messy):
    expected = ReferenceShop(messy)
    expected.load_sales(messy["sales_feed"])
    loaded = load_sales(store, store["sales_feed"]).store
    assert_same_state(loaded, expected, messy)

    rerun = load_sales(
        loaded,
        store["sales_feed"].withColumn(
            "delivered_at", store["sales_feed"].created_date
        ),
    )
    assert not rerun.files.filter("accepted").isEmpty()
    for table in rerun.touched:
        assert sorted(rerun.store[table].collect()) == sorted(loaded[table].collect())


def test_failed_load_leaves_store_unchanged(spark, store):
    def failing_posting(tables, feed):
        return {
            "pet_type": Append(
                feed.rows.selectExpr("seq AS id", "raise_error('disk full') AS name")
            )
        }

    with pytest.raises(Exception, match="disk full"):
        load_sales(store, store["sales_feed"], [ALL_POSTINGS[-1], failing_posting])
    assert Store.open(spark, store.location).version == store.version


def test_amount_overflow_rejects_file_on_load_but_passes_validation(
    spark, store, messy, tmp_path
):
    rows = make_rows(
        "purchase_feed",
        (
            1,
            "huge.csv",
            day(1),
            "I1",
            day(0),
            10**17,
            10**17,
            "Bank",
            "777",
            "Bank",
            "888",
            "P1",
        ),
        (2, "fine.csv", day(1), "I1", day(0), 2, 3, "Bank", "777", "Bank", "888", "P1"),
    )
    files_df = load_purchases(
        store, spark.createDataFrame(rows, SCHEMAS["purchase_feed"])
    ).files
    assert dict(files_df.select("file_name", "error").collect()) == {
        "huge.csv": "amount_overflow",
        "fine.csv": None,
    }

    folder = write_shop(
        tmp_path / "shop", **messy | {"purchase_feed": rows, "sales_feed": []}
    )
    assert queries.validate_purchase_feed(spark, folder).isEmpty()
    assert [
        file.accepted for file in queries.feed_file_verdicts(spark, folder).collect()
    ] == [True, True]


def sale(seq, file_name, order_num, item_num, quantity, amount=None):
    invoice = (
        (amount, day(seq), "Bank", f"payer {seq}", "Bank", "777") if amount else ()
    )
    return (
        seq,
        file_name,
        day(0),
        order_num,
        item_num,
        quantity,
        day(seq),
        "C1",
        "INVOICED" if amount else "CREATED",
        *invoice,
    )


def test_sales_load_handles_shared_invoices_and_duplicate_order_numbers(
    spark, messy, tmp_path
):
    tables = messy | {
        "sales_order": make_rows(
            "sales_order",
            *(
                (n, day(0), 1, "INVOICED", f"O{num}", "C1", 7)
                for n, num in enumerate([1, 2, 3, 1])
            ),
        ),
        "sales_line": make_rows(
            "sales_line", *((n, n, 1, 9, "copy") for n in range(4))
        ),
        "invoice_line": make_rows("invoice_line", (1, 50, 1, 7)),
        "sales_feed": make_rows(
            "sales_feed",
            sale(1, "a", "O1", "I1", 1, 111),
            sale(2, "a", "O2", "I1", 2, 222),
        ),
    }
    lines_df = queries.load_sales(
        spark, write_shop(tmp_path / "shop", **tables), tmp_path / "store"
    )
    assert sorted(line[:4] for line in lines_df.collect()) == [
        ("O1", 1, 1, 111),
        ("O1", 1, 9, 50),
        ("O2", 1, 2, 222),
        ("O3", 1, 9, 50),
    ]
    assert Store.open(spark, tmp_path / "store")["invoice_line"].collect() == [
        (1, 222, 1, 7)
    ]


def test_full_load_after_partial_load_matches_reference(store, messy):
    partial_store = load_sales(store, store["sales_feed"], [post_orders]).store
    rerun = load_sales(partial_store, store["sales_feed"], [post_orders])
    assert rerun.files.filter("accepted").isEmpty()
    expected = ReferenceShop(messy)
    expected.load_sales(messy["sales_feed"])
    assert_same_state(
        load_sales(rerun.store, store["sales_feed"]).store, expected, messy
    )


def test_multi_commit_load_of_interleaved_files_matches_single_load(
    spark, messy, tmp_path
):
    feed = make_rows(
        "sales_feed",
        *(
            sale(1, "a", "N1", "I1", 1),
            sale(7, "a", "N2", "I1", 7, 70),
            sale(9, "a", "N1", "I1", 9),
        ),
        *(
            sale(2, "b", "N2", "I2", 2, 20),
            sale(4, "b", "N2", "I1", 4, 40),
            sale(8, "b", "N1", "I1", 8, 80),
        ),
        *(sale(3, "bad", "N2", "I1", 3, 30), sale(10, "bad", "N1", "unknown", 10)),
    )
    tables = messy | {"sales_feed": feed}
    store = Store.open(spark, write_shop(tmp_path, **tables))
    partial_store = next(
        load_sales_backlog(store, store["sales_feed"], commits=2)
    ).store
    lines_df = (
        partial_store["sales_line"]
        .filter("order_num LIKE 'N%'")
        .select("order_num", "product_id", "quantity")
    )
    assert sorted(lines_df.collect()) == [("N1", 1, 9), ("N2", 1, 7)]

    (resumed,) = load_sales_backlog(
        Store.open(spark, tmp_path), store["sales_feed"], commits=1
    )
    expected = ReferenceShop(tables)
    expected.load_sales(feed)
    assert_same_state(resumed.store, expected, tables)


def test_resumed_backlog_load_matches_reference(spark, store, messy):
    partial_store = next(
        load_sales_backlog(store, store["sales_feed"], commits=3)
    ).store
    (resumed,) = load_sales_backlog(
        Store.open(spark, store.location), store["sales_feed"], commits=1
    )

    expected = ReferenceShop(messy)
    expected.load_sales(messy["sales_feed"])
    assert_same_state(resumed.store, expected, messy)
    assert 0 < partial_store["load_log"].count() < resumed.store["load_log"].count()
    assert sorted(
        file.file_name for file in resumed.store["load_log"].collect()
    ) == sorted({row["file_name"] for row in messy["sales_feed"]})
    first_commit_ids = set(
        partial_store["sales_order"].select("id", "order_num").collect()
    )
    assert first_commit_ids <= set(
        resumed.store["sales_order"].select("id", "order_num").collect()
    )


def test_inbox_pipeline_matches_reference_and_is_idempotent(
    spark, messy, messy_folder, tmp_path
):
    facts_df = queries.load_inbox_and_refresh(spark, messy_folder, tmp_path / "store")
    loaded = Store.open(spark, tmp_path / "store")
    expected = run_reference_inbox_load(messy, messy_folder)
    assert_same_state(loaded, expected, messy)
    with duckdb_over(
        write_shop(tmp_path / "expected", **expected.tables)
    ) as connection:
        sql = f"SELECT item_num, f.* EXCLUDE (id) FROM ({PRODUCT_SALES}) f JOIN product USING (id)"
        assert_same_rows(facts_df.collect(), connection.sql(sql).fetchall())

    reloaded, files_df = load_lines(loaded, loaded["feed_lines"])
    assert {file.accepted for file in files_df.collect()} == {False}
    assert_same_state(reloaded, expected, messy)
    assert sorted(reloaded["product_category"].collect()) == sorted(
        loaded["product_category"].collect()
    )


def test_loading_csv_files_matches_loading_feed_lines(spark, samples, tmp_path):
    source = Store.open(spark, samples / "sf0.001")
    tables = {name: [row.asDict() for row in source[name].collect()] for name in source}
    lines_by_file = defaultdict(list)
    for line in sorted(tables["feed_lines"], key=lambda line: line["seq"]):
        lines_by_file[line["feed"], line["file_name"]].append(line["line_text"])
    (tmp_path / "inbox").mkdir()
    for n, ((feed, _), raw_lines) in enumerate(lines_by_file.items()):
        (tmp_path / "inbox" / f"{feed}_{n:04d}.csv").write_bytes(
            "\r\n".join(raw_lines).encode()
        )

    loaded, files_df = load_inbox(
        spark, tmp_path / "inbox", source.branch(tmp_path / "store").location
    )
    assert_same_state(
        loaded, run_reference_inbox_load(tables, samples / "sf0.001"), tables
    )
    assert files_df.count() == len(lines_by_file)


def test_load_folder_reports_every_file_keeps_latest_and_skips_duplicates(
    spark, tmp_path
):
    def make_product_csv(item_num, price):
        return f"product_name,item_num,price,category_name,pet_type_name\nHay,{item_num},{price},Food,Dog".encode()

    files = {
        "products_9.csv": make_product_csv("I1", 9),
        "products_10.CSV": make_product_csv("I1", 10),
        "products_11.csv.gz": gzip.compress(make_product_csv("I2", 11)),
        "products_12.csv": b"",
        "products.xlsx": b"other",
    }
    (inbox := tmp_path / "inbox").mkdir()
    for mtime, (name, content) in enumerate(files.items(), start=1_700_000_000):
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (mtime, mtime))

    result = load_folder(spark, "products", inbox, tmp_path / "store")
    errors = dict(result.files.select("file_name", "error").collect())
    assert errors == dict.fromkeys(files) | {
        "products_12.csv": "header",
        "products.xlsx": "not_csv",
    }
    assert dict(result.store["product"].select("item_num", "price").collect()) == {
        "I1": 10,
        "I2": 11,
    }
    inbox_copy = shutil.copytree(inbox, tmp_path / "copy", copy_function=shutil.copy)
    assert (
        load_folder(spark, "products", inbox_copy, tmp_path / "store")
        .files.filter("accepted")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("validate", "feed", "quarantine"),
    [
        (queries.validate_sales_feed, "sales_feed", "sales_quarantine"),
        (queries.validate_purchase_feed, "purchase_feed", "purchase_quarantine"),
    ],
)
def test_invalid_rows_are_quarantined_once_with_all_columns(
    spark, messy, messy_folder, tmp_path, validate, feed, quarantine
):
    failed_rules = defaultdict(list)
    for violation in validate(spark, messy_folder, tmp_path).collect():
        failed_rules[violation.seq].append(violation.rule)
    invalid_rows = [
        row
        for row in messy[feed]
        if set(failed_rules[row["seq"]]) - {"missing_purch_num"}
    ]
    quarantined_rows = Store.open(spark, tmp_path)[quarantine].collect()
    assert invalid_rows
    assert sorted(quarantined_rows) == sorted(
        (*row.values(), failed_rules[row["seq"]]) for row in invalid_rows
    )
