"""A checked store rejects constraint violations, and publishing quarantines exactly the violating rows."""

import json

import pytest

from tests.metrics import measure_rows_read
from tests.shops import day, make_rows, write_shop
from tillhouse import Store
from tillhouse.audits.publishing import PUBLISHED_TABLES
from tillhouse.audits.queries import publish_checked_tables
from tillhouse.schemas import SCHEMAS
from tillhouse.sources.constraints import ConstraintError
from tillhouse.sources.store import Append, Merge, Replace

TABLES = dict.fromkeys(PUBLISHED_TABLES, []) | {
    "shop_customer": make_rows(
        "shop_customer",
        *(
            (n, "A", "B", gender, day(0), "C1", "0")
            for n, gender in enumerate(["male", "MALE", "MALE"])
        ),
    ),
    "product": make_rows("product", (1, "Hay", "I1", 5, "Food", "Dog")),
    "sales_order": make_rows(
        "sales_order",
        (1, day(0), 0, "LOST", "O1"),
        (2, day(0), 2, "CREATED", "O1"),
        (3, day(0), 1, "CREATED", "O1", None, 7),
        (4, day(0), 1, "CREATED", "O1", None, 8),
        (5, day(0), 1, "CREATED", "O5", None, 8),
        (6, day(0), 1, "CREATED", "O6"),
        (7, day(0), 1, "CREATED", "O7"),
    ),
    "sales_line": make_rows(
        "sales_line", (1, 3, 1, 1, "O1"), (2, 4, 1, 1, "O1"), (3, 3, 1, 2, "O1")
    ),
    "invoice_line": make_rows("invoice_line", (1, 5, 1, 7), (2, 5, 1, 8), (3, 5, 9, 7)),
}
VALID_TABLES = dict.fromkeys(PUBLISHED_TABLES, []) | {
    "shop_customer": make_rows("shop_customer", (1, "A", "B", None, day(0), "C1", "0")),
    "product": TABLES["product"],
    "sales_order": make_rows("sales_order", (1, day(0), 1, "CREATED", "O1")),
}
DUPLICATE_ACCOUNT = {
    "bank_accounts": make_rows("bank_accounts", (1, "Bank", "7"), (2, "Bank", "7"))
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("checked")
    publish_checked_tables(
        spark, write_shop(tmp_path_factory.mktemp("raw"), **TABLES), target
    )
    return Store.open(spark, target)


def test_quarantines_expected_rows(spark, published):
    quarantined = sorted(published["row_quarantine"].collect())
    assert [row[:3] for row in quarantined] == [
        ("invoice_line", 2, "missing_parent"),
        ("invoice_line", 3, "missing_parent"),
        ("sales_line", 2, "missing_parent"),
        ("sales_line", 3, "repeated_key"),
        ("sales_order", 1, "bad_value"),
        ("sales_order", 2, "missing_parent"),
        ("sales_order", 4, "repeated_key"),
        ("sales_order", 5, "repeated_key"),
        ("shop_customer", 0, "bad_value"),
        ("shop_customer", 2, "repeated_key"),
    ]
    assert json.loads(quarantined[0].row_json) == TABLES["invoice_line"][1]
    assert sorted(order.id for order in published["sales_order"].collect()) == [3, 6, 7]
    assert (
        published.version == 2
        and publish_checked_tables(spark, published.location).isEmpty()
    )


@pytest.mark.parametrize(
    ("table", "change", "row", "rule"),
    [
        ("product", Append, (1, "Oats", "I2"), "needs distinct ids"),
        ("product", Append, (2, "Oats", "I1"), r"repeats its key \(item_num\)"),
        (
            "product",
            Replace,
            (2, "Oats", "I2"),
            "sales_line.product_id points to no product",
        ),
        ("sales_order", Merge, (6, day(0), 1, "LOST", "O6"), "status has a bad value"),
        (
            "sales_order",
            Merge,
            (3, day(0), 1, "CREATED", "O1"),
            "invoice_line.invoice_id points to no sales_order",
        ),
    ],
)
def test_invalid_commit_after_publish_reports_violated_constraint(
    spark, published, table, change, row, rule
):
    with pytest.raises(ConstraintError, match=rule):
        published.commit(
            {
                table: change(
                    spark.createDataFrame(make_rows(table, row), SCHEMAS[table])
                )
            }
        )
    assert Store.open(spark, published.location).version == published.version


def test_violation_does_not_reread_or_rewrite_valid_tables(spark, tmp_path):
    stock = make_rows(
        "inventory_transaction",
        *((n, 1, 1, day(0), "RECEIPT", None, f"P{n}") for n in range(1000)),
    )

    def measure_publish_reads(name, tables):
        folder = write_shop(
            tmp_path / f"raw_{name}", **tables | {"inventory_transaction": stock}
        )
        return measure_rows_read(
            spark, lambda: publish_checked_tables(spark, folder, tmp_path / name)
        )

    assert measure_publish_reads(
        "refused", VALID_TABLES | DUPLICATE_ACCOUNT
    ) < measure_publish_reads("sound", VALID_TABLES) + len(stock)
    assert len(list((tmp_path / "refused/data/inventory_transaction").iterdir())) == 1
    store = Store.open(spark, tmp_path / "refused")
    assert store["inventory_transaction"].count() == len(stock)
    assert (
        store["bank_accounts"].collect() == [(1, "Bank", "7")]
        and store.highest("bank_accounts", "id") == 1
    )


@pytest.mark.parametrize("breach", [{}, DUPLICATE_ACCOUNT])
def test_null_foreign_keys_and_child_rows_are_quarantined_only_after_violation(
    spark, tmp_path, breach
):
    orders = make_rows(
        "sales_order",
        (1, day(0), 1, "CREATED", None),
        (2, day(0), None, "CREATED", None),
    )
    lines = make_rows("sales_line", (1, 1, 1), (2, 2, 1), (3, 1, None))
    folder = write_shop(
        tmp_path, **VALID_TABLES | breach | {"sales_order": orders, "sales_line": lines}
    )
    expected_quarantined = [
        ("bank_accounts", 2, "repeated_key"),
        ("sales_line", 2, "missing_parent"),
        ("sales_line", 3, "missing_parent"),
        ("sales_order", 2, "missing_parent"),
    ]
    assert sorted(publish_checked_tables(spark, folder).collect()) == (
        expected_quarantined if breach else []
    )


def test_duplicate_id_is_rejected_unless_quarantined(spark, tmp_path):
    def publish(status):
        orders = VALID_TABLES["sales_order"] + make_rows(
            "sales_order", (1, day(0), 1, status, "O2")
        )
        return publish_checked_tables(
            spark,
            write_shop(tmp_path / status, **VALID_TABLES | {"sales_order": orders}),
        )

    assert publish("LOST").collect() == [("sales_order", 1, "bad_value")] * 2
    with pytest.raises(ConstraintError, match="sales_order needs distinct ids"):
        publish("CREATED")


def test_retry_excluding_wrong_rows_is_rejected(spark, tmp_path):
    raw = Store.open(
        spark, write_shop(tmp_path / "raw", **VALID_TABLES | DUPLICATE_ACCOUNT)
    )
    target = Store.create_checked(spark, tmp_path / "checked")
    with pytest.raises(ConstraintError) as exc_info:
        target.commit({table: Replace(raw[table]) for table in PUBLISHED_TABLES})
    with pytest.raises(
        ConstraintError,
        match="bank_accounts repeats its key.*points to no shop_customer",
    ):
        target.commit_without(
            exc_info.value, {"shop_customer": raw["shop_customer"]}, {}
        )
    assert Store.open(spark, target.location).version == target.version
