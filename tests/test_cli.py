"""End-to-end CLI tests that build a store from scratch with synthetic data."""

import pytest

from tests.shops import day, make_rows, write_shop
from tillhouse import Store
from tillhouse.cli import EXIT_FILES_REJECTED, main
from tillhouse.schemas import FEED_LAYOUTS

INBOX = {
    "customers.csv": ("customers", "Ada,Quill,FEMALE,1969-07-20,C1,555-0100"),
    "customers_none.csv": ("customers",),
    "products.csv": (
        "products",
        "Chew Rope,I1,700,Toys,Dog",
        "Seed Mix,I2,300,Food,Bird",
    ),
    "products_bad.csv": ("products", "Heat Lamp,I3,12.50,Lighting,Reptile"),
    "purchase.csv": (
        "purchases",
        "I1,2024-01-02 09:00:00,10,500,Own Bank,001,Vendor Bank, 002,P1",
    ),
    "sales.csv": (
        "sales",
        "S1,I1,3,2024-01-03 10:00:00,C1,INVOICED,2400,2024-01-04 10:00:00,Home Bank,003,Own Bank,001",
        "S2,I1,1,2024-01-05 10:00:00,C1,CONFIRMED,,,,,,",
    ),
}


def test_end_to_end_from_inbox_to_reports(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    store_path = str(tmp_path / "shop")
    inbox.mkdir()
    for name, (feed, *lines) in INBOX.items():
        (inbox / name).write_text(
            "\n".join([",".join(FEED_LAYOUTS[feed].names), *lines])
        )

    assert (
        main(["inbox", store_path, str(inbox), "--output", str(tmp_path / "files")])
        == EXIT_FILES_REJECTED
    )
    files = spark.read.parquet(str(tmp_path / "files")).collect()
    errors = {file.file_name: (file.first_bad_line, file.error) for file in files}
    assert errors == dict.fromkeys(INBOX, (None, None)) | {
        "products_bad.csv": (2, "value")
    }
    store = Store.open(spark, store_path)
    assert store["fact_product_sales"].collect() == [
        (1, 700, 800.0, 500.0, 300.0, 200.0, 2400, 6)
    ]
    assert sorted(store["pet_type"].collect()) == [
        (1, "Dog"),
        (2, "Bird"),
        (3, "Reptile"),
    ]

    calls = make_rows(
        "shop_calls", (1, day(9), "invoice", "S2", None, None, None, "001", "003")
    )
    assert (
        main(["calls", store_path, write_shop(tmp_path / "log", shop_calls=calls)]) == 0
    )
    assert (
        main(
            ["query", store_path, "bank_balance", "--output", str(tmp_path / "balance")]
        )
        == 0
    )
    balances = (
        spark.read.parquet(str(tmp_path / "balance")).drop("id", "name").collect()
    )
    assert sorted(balances) == [
        (" 002", 5000, None),
        ("001", 3100, -5000),
        ("003", None, -3100),
    ]

    capsys.readouterr()
    assert (
        main(["sql", store_path, "SELECT name FROM find_products_by_pet_type('Bird')"])
        == 0
    )
    assert "Seed Mix" in capsys.readouterr().out


def test_refresh_writes_to_separate_warehouse(spark, messy, messy_folder, tmp_path):
    assert main(["refresh", messy_folder, "--warehouse", str(tmp_path)]) == 0
    assert Store.open(spark, tmp_path)["customer_dim"].count() == len(
        messy["shop_customer"]
    )
    assert Store.open(spark, messy_folder).version == 0


def test_stream_backfill_includes_existing_rows(spark, tmp_path):
    existing, incoming = make_rows(
        "inventory_transaction",
        (1, 5, 7, day(0), "RECEIPT"),
        (2, -2, 7, day(1), "ISSUED"),
    )
    store_path = write_shop(tmp_path / "shop", inventory_transaction=[existing])
    landing_path = write_shop(tmp_path / "landing", inventory_transaction=[incoming])
    assert (
        main(["stream", store_path, "stock_on_hand", landing_path, "--backfill"]) == 0
    )
    assert Store.open(spark, store_path)["live_stock"].collect() == [(7, 3, 2, day(1))]


def test_invalid_store_path_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="no tables at"):
        main(["query", str(tmp_path / "typo"), "on_hand"])
