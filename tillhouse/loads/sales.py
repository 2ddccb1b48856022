"""The sales load.

Every row updates an order, one of its lines and the stock ledger. A billable row (status INVOICED or DELIVERED) also
updates the invoice, an invoice line and the money ledger. Billability is evaluated per row and nothing is ever
deleted, so an order that reverts to an earlier status keeps its invoice and payments.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import BILLABLE
from tillhouse.loads.accounts import find_new_accounts
from tillhouse.loads.intake import (
    ALL_TABLES,
    Accepted,
    LoadResult,
    ChangeBuilder,
    publish,
    validate_feed,
    upserted,
)
from tillhouse.loads.ledgers import post_to_ledger
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import POSITION
from tillhouse.operators.upsert import first, fold_feed, last
from tillhouse.plans.keys import last_id
from tillhouse.schemas import MONEY, STOCK, Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Append, Changes, Merge, Store
from tillhouse.workspace import pin

_ORDER_ATTRIBUTES = ("created_date", "customer_id", "customer_num", "status")


def fold_sales(rows: DataFrame, is_due: str = "true") -> DataFrame:
    """Aggregate rows by order and product into the values needed for orders, invoices, their lines and both ledgers.

    Rows that do not satisfy `is_due` are deferred to a later commit. Until then, they contribute only to columns
    taken from a key's first row. A key with only deferred rows has a null `last_seq`.
    """
    is_billable_and_due = f"{BILLABLE} AND {is_due}"
    return fold_feed(
        rows,
        ["order_num", "product_id"],
        **{column: last(column, is_due) for column in (*_ORDER_ATTRIBUTES, "quantity")},
        last_seq=last("seq", is_due),
        issued_date=first("created_date"),
        first_billed_seq=first("seq", BILLABLE),
        billed_date=first("invoice_date", BILLABLE),
        first_payer=first("customer_bank_account", BILLABLE),
        first_payee=first("bank_account", BILLABLE),
        last_billed_seq=last("seq", is_billable_and_due),
        amount=last("invoice_line_amount", is_billable_and_due),
        last_payer=last("customer_bank_account", is_billable_and_due),
        last_payee=last("bank_account", is_billable_and_due),
    )


def post_accounts(tables: Tables, feed: Accepted) -> Changes:
    """Append new customer and shop bank accounts."""
    return {"bank_accounts": Append(find_new_accounts(tables, sales=feed.rows))}


def post_orders(tables: Tables, feed: Accepted) -> Changes:
    """Upsert orders and their invoice headers. Each order takes its latest row's status, whatever the previous status.

    If the order has no invoice, the first billable row creates one and sets its date. The last billable row sets the
    invoice's bank accounts. If several stored orders share an order number, only the one with the lowest id is matched.
    """
    agg_exprs = {
        column: f"max_by({column}, last_seq)" for column in _ORDER_ATTRIBUTES
    } | {
        "billed_date": "min_by(billed_date, first_billed_seq)",
        "payer": "max_by(last_payer, last_billed_seq)",
        "payee": "max_by(last_payee, last_billed_seq)",
    }
    order_headers = feed.folded.groupBy("order_num").agg(
        F.min(POSITION).alias(POSITION),
        *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()),
    )
    order_merge = upserted(
        tables,
        "sales_order",
        pin(order_headers),
        ["order_num"],
        list(agg_exprs),
        one_match=True,
    )
    is_first_invoice = F.expr("invoice_id IS NULL AND payer IS NOT NULL")
    new_invoice_id = last_id(tables, "sales_order", "invoice_id") + F.col(POSITION)
    invoice_columns = {
        "invoice_id": F.when(is_first_invoice, new_invoice_id).otherwise(
            F.col("invoice_id")
        ),
        "invoice_date": F.when(is_first_invoice, F.col("billed_date")).otherwise(
            F.col("invoice_date")
        ),
        "customer_bank_account": F.coalesce("payer", "customer_bank_account"),
        "bank_account": F.coalesce("payee", "bank_account"),
    }
    return {
        "sales_order": replace(
            order_merge, rows=pin(order_merge.rows.withColumns(invoice_columns))
        )
    }


def post_documents(tables: Tables, feed: Accepted) -> Changes:
    """Upsert orders and invoices, then upsert their lines using the resulting parent ids.

    The upserted order lines also include their billed `amount`. If several orders share an invoice, each invoice line
    takes the latest amount billed on any of them.
    """
    changes = post_orders(tables, feed)
    parent_ids = changes["sales_order"].rows.selectExpr(
        "order_num", "id AS sales_id", "invoice_id"
    )
    due_lines = _filter_ordered_lines(feed.folded).select(
        POSITION, "order_num", "product_id", "quantity", "amount", "last_billed_seq"
    )
    lines = pin(skew_join(due_lines, parent_ids, ["order_num"]))
    order_lines = lines.select(
        POSITION, "sales_id", "product_id", "quantity", "order_num", "amount"
    )
    billed_groups = _filter_billed_lines(lines).groupBy("invoice_id", "product_id")
    invoice_lines = pin(
        billed_groups.agg(
            F.min(POSITION).alias(POSITION),
            F.expr("max_by(amount, last_billed_seq) AS amount"),
        )
    )

    def build_upsert_task(
        table: str, rows: DataFrame, parent_key: str, *update_columns: str
    ) -> dict[str, Callable[[], Merge]]:
        return {
            table: partial(
                upserted,
                tables,
                table,
                rows,
                [parent_key, "product_id"],
                update_columns,
            )
        }

    tasks = build_upsert_task(
        "sales_line", order_lines, "sales_id", "quantity", "amount"
    )
    return changes | run_concurrently(
        lines.sparkSession,
        tasks
        | build_upsert_task("invoice_line", invoice_lines, "invoice_id", "amount"),
    )


def post_issues(tables: Tables, feed: Accepted) -> Changes:
    """Post a stock issue as soon as a line is ordered, regardless of order status."""
    posting_exprs = [
        "order_num AS sales_num",
        "'ISSUED' AS type",
        "issued_date AS created_date",
        "-quantity AS quantity",
    ]
    return post_to_ledger(
        tables, STOCK, "sales_num", _filter_ordered_lines(feed.folded), posting_exprs
    )


def post_takings(tables: Tables, feed: Accepted) -> Changes:
    """Post a customer payment to the money ledger for each billed line."""
    posting_exprs = [
        "order_num AS sales_num",
        "'RECEIPT' AS type",
        "billed_date AS created_date",
        "amount",
        "first_payer AS from_bank_account",
        "first_payee AS to_bank_account",
    ]
    return post_to_ledger(
        tables, MONEY, "sales_num", _filter_billed_lines(feed.folded), posting_exprs
    )


ALL_POSTINGS = (post_accounts, post_documents, post_issues, post_takings)


def load_sales(
    store: Store, rows: DataFrame, builders: Sequence[ChangeBuilder] = ALL_POSTINGS
) -> LoadResult:
    """Load typed rows or parsed lines of sales files in a single commit.

    `builders` can restrict the load to some tables. A later load of the same files can still populate the others.
    """
    return publish(
        store,
        validate_feed(store, "sales", rows, get_load_scope(builders)),
        fold_sales,
        builders,
    )


def get_load_scope(builders: Sequence[ChangeBuilder]) -> str:
    """Return the scope under which a load with these `builders` records its files in `load_log`."""
    return (
        ALL_TABLES
        if set(ALL_POSTINGS) <= set(builders)
        else ",".join(sorted(builder.__name__ for builder in builders))
    )


def _filter_ordered_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("last_seq IS NOT NULL")


def _filter_billed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("last_billed_seq IS NOT NULL")
