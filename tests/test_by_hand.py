"""Test reports and audits on small inputs against hand-calculated results."""

from datetime import date

import pytest

from tests.shops import day, make_rows, write_shop
from tillhouse.audits import deliveries
from tillhouse.cli import discover_queries
from tillhouse.schemas import REQUIRED_TABLES

HAY = make_rows("product", (1, "Hay", "I1", 20, "Food", "Dog"))

# Receive 10 units at 10.5 each, issue 4, receive 10 at 20, issue 18 (oversold by 2), then receive 5 with no payment.
STOCK = make_rows(
    "inventory_transaction",
    (1, 10, 1, day(0), "RECEIPT", None, "P1"),
    (2, -4, 1, day(1), "ISSUED", "O1"),
    (3, 10, 1, day(2), "RECEIPT", None, "P2"),
    (4, -18, 1, day(3), "ISSUED", "O2"),
    (5, 5, 1, day(9), "RECEIPT", None, "P3"),
)
PAYMENTS = make_rows(
    "finance_transaction",
    (1, "own", "vendor", 105, day(0), "ISSUED", None, "P1", 1),
    (2, "own", "vendor", 200, day(2), "ISSUED", None, "P2", 1),
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a named query on the tables above, plus any overrides, and returns sorted rows."""

    def run_query(name, **overrides):
        tables = {
            "product": HAY,
            "inventory_transaction": STOCK,
            "finance_transaction": PAYMENTS,
            **overrides,
        }
        folder = write_shop(tmp_path, **dict.fromkeys(REQUIRED_TABLES, []) | tables)
        return sorted(discover_queries()[name](spark, folder).collect())

    return run_query


def test_fifo_cost(run):
    assert run("fifo_cost_of_issues") == [
        (2, 1, 4, 4, 4 * 10),
        (4, 1, 18, 16, 6 * 10 + 10 * 20),
    ]


def test_moving_average_cost(run):
    assert run("moving_average_cost") == [
        (1, 3, 2, pytest.approx((6 * 10.5 + 200) / 16))
    ]


def test_margin_uses_latest_cost_as_of_order_date(run):
    margins = run(
        "margin_at_time_of_sale",
        sales_order=make_rows(
            "sales_order",
            *((n, day(n), 1, "INVOICED", f"O{n}", "C1", n) for n in (-1, 1, 2)),
        ),
        sales_line=make_rows(
            "sales_line", *((n, n, 1, 3, f"O{n}") for n in (-1, 1, 2))
        ),
        invoice_line=make_rows("invoice_line", *((n, 100, 1, n) for n in (-1, 1, 2))),
    )
    assert [row[4:] for row in margins] == [
        (None, None, None),
        ("P1", 10, 70),
        ("P2", 20, 40),
    ]


def test_stockouts(run):
    later_issues = make_rows(
        "inventory_transaction",
        (6, -3, 1, day(20), "ISSUED"),
        (7, -1, 1, day(25), "ISSUED"),
    )
    assert run("stockout_periods", inventory_transaction=STOCK + later_issues) == [
        (1, date(2024, 1, 4), date(2024, 1, 10), 6, -2),
        (1, date(2024, 1, 21), None, None, -1),
    ]


def test_stock_aging_attributes_on_hand_units_to_latest_receipts(run):
    later_receipts = make_rows("inventory_transaction", (6, 4, 1, day(40), "RECEIPT"))
    aging_buckets = run("stock_aging", inventory_transaction=STOCK + later_receipts)
    assert aging_buckets == [("Food", "0-30", 4, 80), ("Food", "31-90", 3, 60)]


def test_stock_turnover(run):
    mean_stock = sum([10, 6, 16, -2, -2, -2, -2, -2, -2, 3]) / 365
    assert run("stock_turnover") == [
        ("Food", 22, pytest.approx(mean_stock), pytest.approx(22 / mean_stock))
    ]


def test_receivables_exclude_paid_and_overpaid_invoices(run):
    days = {1: 0, 2: 5, 3: 70, 4: 100, 5: 100}
    payments = {2: 30, 4: 100, 5: 130}
    receivables = run(
        "receivables_aging",
        sales_order=make_rows(
            "sales_order",
            *((n, day(days[n]), 7, "INVOICED", f"O{n}", "C7", n) for n in days),
        ),
        invoice_line=make_rows("invoice_line", *((n, 100, 1, n) for n in days)),
        finance_transaction=make_rows(
            "finance_transaction",
            *(
                (n, "buyer", "own", payments[n], day(100), "RECEIPT", f"O{n}")
                for n in payments
            ),
        ),
    )
    assert receivables == [(7, "0-30", 1, 100), (7, "91+", 2, 170)]


def test_elasticity(run):
    # Product 1 sells twice as much at a quarter of the price. Product 2 has a constant quantity,
    # 3 has a constant price, and 4 has too few observations.
    sales = [
        (1, 1, 400),
        (1, 2, 200),
        (2, 1, 100),
        (2, 1, 300),
        (3, 1, 100),
        (3, 2, 200),
    ] * 15 + [(4, 1, 1), (4, 2, 6)]
    estimates = run(
        "price_elasticity",
        sales_order=make_rows(
            "sales_order",
            *((n, day(0), 1, "INVOICED", f"O{n}", "C1", n) for n in range(len(sales))),
        ),
        sales_line=make_rows(
            "sales_line",
            *((n, n, item, units, "") for n, (item, units, _) in enumerate(sales)),
        ),
        invoice_line=make_rows(
            "invoice_line",
            *((n, amount, item, n) for n, (item, _, amount) in enumerate(sales)),
        ),
    )
    assert estimates[0] == pytest.approx((1, 30, 250, -0.5, 0), abs=1e-7)
    assert estimates[1:] == [
        (2, 30, 200, 0, 0),
        (3, 30, 100, None, None),
        (4, 2, 2, None, None),
    ]


def test_redelivery_requires_same_rows_and_counts_in_any_order(run):
    files = {"first": "ab", "reordered": "ba", "longer": "abb", "other": "ac"}
    rows = [(name, day(0), item) for name, items in files.items() for item in items]
    feed = make_rows("purchase_feed", *((seq, *row) for seq, row in enumerate(rows)))
    assert run("redelivered_files", purchase_feed=feed) == [
        ("purchases", "reordered", "first", 2)
    ]


def test_future_dated_posting_does_not_mark_others_as_late(run, monkeypatch):
    monkeypatch.setattr(deliveries, "_POSTINGS_PER_BLOCK", 16)
    days = {n: n for n in range(60)} | {2: 3000, 48: 20}
    ledger = make_rows(
        "inventory_transaction",
        *((n, 1, 1, day(offset), "RECEIPT") for n, offset in days.items()),
    )
    # Posting 48 follows the postings for days 40 to 47, so the median of the last nine is day 43.
    assert run(
        "late_postings", inventory_transaction=ledger, finance_transaction=[]
    ) == [
        ("stock", date(2024, 1, 1), 31, 1, 1, 23),
        ("stock", date(2024, 2, 1), 28, 0, 0, 0),
        ("stock", date(2032, 3, 1), 1, 0, 0, 0),
    ]


def test_detects_duplicate_primary_keys(run):
    findings = run("audit_primary_keys", product=HAY * 3)
    assert [row for row in findings if row.repeated_keys] == [
        ("product", "id", 3, 1, 2)
    ]


def test_detects_nulls_in_required_columns(run):
    findings = run(
        "audit_required_columns",
        product=[*HAY, *(HAY[0] | {"id": n, "price": None} for n in (5, 4))],
    )
    assert [row for row in findings if row.null_rows] == [("product", "price", 3, 2, 4)]
