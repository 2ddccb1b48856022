"""Write the orders, lines, invoices, and inventory and finance postings for accepted order calls."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import POSITION, number_rows
from tillhouse.orders.timeline import STATUS_TRANSITIONS
from tillhouse.orders.verdicts import ORDER_CALLS, validate_calls
from tillhouse.plans.keys import last_id
from tillhouse.plans.lines import with_product
from tillhouse.schemas import Tables
from tillhouse.sources.store import Append, Changes, Merge, Store


@dataclass(frozen=True)
class CallResult:
    """The updated `store`, the `verdicts` from `validate_calls`, and the rows `written` per table."""

    store: Store
    verdicts: DataFrame
    written: dict[str, DataFrame]


def apply_calls(
    store: Store, calls: DataFrame, call_types: Collection[str] = ORDER_CALLS
) -> CallResult:
    """Apply the calls of `call_types` in order and write all their changes in a single commit."""
    validated = validate_calls(store, calls, call_types)
    updated_store, written = store.commit_parts(
        _plan_changes(store, validated, call_types)
    )
    return CallResult(updated_store, validated, written)


def process_call_log(store: Store, calls: DataFrame) -> CallResult:
    """Apply the order calls that are not yet in the `call_log` table, and record each there with its outcome.

    Calls are recorded in the same commit, so a growing log can be reprocessed without applying any call twice.
    """
    validated = validate_calls(
        store, calls.join(store["call_log"].select("call_id"), "call_id", "left_anti")
    )
    planned_changes = _plan_changes(store, validated, ORDER_CALLS)
    updated_store, written = store.commit_parts(
        [*planned_changes, lambda: {"call_log": Append(validated)}]
    )
    return CallResult(updated_store, validated, written)


def _plan_changes(
    tables: Tables, validated: DataFrame, call_types: Collection[str]
) -> list[Callable[[], Changes]]:
    """Return callables that build the commit's changes, only for the tables that `call_types` can affect."""
    invoice_id = (
        last_id(tables, "sales_order", "invoice_id") + F.col(POSITION)
        if "invoice" in call_types
        else None
    )
    accepted = validated.filter("reason IS NULL").withColumn(
        "invoice_id", F.when(F.expr("call_type = 'invoice'"), invoice_id).cast("bigint")
    )
    updates_existing_orders = any(
        transition.call_type in call_types for transition in STATUS_TRANSITIONS
    )
    builders = {
        _merge_orders: updates_existing_orders,
        _append_orders: "create" in call_types and not updates_existing_orders,
        _add_lines: "add_line" in call_types,
        _bill_lines: "invoice" in call_types,
    }
    return [
        partial(builder, tables, accepted)
        for builder, is_needed in builders.items()
        if is_needed
    ]


def _build_order_updates(accepted: DataFrame) -> DataFrame:
    """Return one row per status change with the order columns it sets; the other columns are null."""
    return accepted.filter("moved").selectExpr(
        POSITION,
        "order_id AS id",
        "order_num",
        "status_after AS status",
        "IF(call_type = 'create', called_at, NULL) AS created_date",
        "IF(call_type = 'create', customer_id, NULL) AS customer_id",
        "IF(call_type = 'create', customer_num, NULL) AS customer_num",
        "invoice_id",
        "IF(call_type = 'invoice', called_at, NULL) AS invoice_date",
        "IF(call_type = 'invoice', customer_bank_account, NULL) AS customer_bank_account",
        "IF(call_type = 'invoice', bank_account, NULL) AS bank_account",
    )


def _append_orders(_: Tables, accepted: DataFrame) -> Changes:
    return {"sales_order": Append(_build_order_updates(accepted))}


def _merge_orders(tables: Tables, accepted: DataFrame) -> Changes:
    """Upsert each new or changed order, applying its updates (at most four) on top of its existing row, if any."""
    orders = tables["sales_order"]
    updates = _build_order_updates(accepted)
    changed_ids = updates.select("id")
    versions = union_all([orders.join(changed_ids, "id", "left_semi"), updates])
    latest_values = (
        F.expr(
            f"coalesce(max_by({column}, IF({column} IS NULL, NULL, {POSITION})), max({column})) AS {column}"
        )
        for column in orders.columns
        if column != "id"
    )
    return {
        "sales_order": Merge(
            versions.groupBy("id").agg(*latest_values), changed=changed_ids
        )
    }


def _add_lines(tables: Tables, accepted: DataFrame) -> Changes:
    """Build an order line and a stock issue per `add_line` call. Stock is not checked and may go negative."""
    line_calls = accepted.filter("call_type = 'add_line'")
    lines = line_calls.selectExpr(
        POSITION, "order_id AS sales_id", "product_id", "quantity", "order_num"
    )
    stock_issues = line_calls.selectExpr(
        POSITION,
        "product_id",
        "-quantity AS quantity",
        "called_at AS created_date",
        "'ISSUED' AS type",
        "order_num AS sales_num",
        "NULL AS purch_num",
    )
    return _build_appends(tables, sales_line=lines, inventory_transaction=stock_issues)


def _bill_lines(tables: Tables, accepted: DataFrame) -> Changes:
    """Build an invoice line and a customer payment, at list price, for each line on an order at invoicing time."""
    invoices = accepted.filter("call_type = 'invoice'").selectExpr(
        "order_id AS sales_id",
        "call_id",
        "invoice_id",
        "called_at AS created_date",
        "order_num AS sales_num",
        "customer_bank_account AS from_bank_account",
        "bank_account AS to_bank_account",
    )
    added_before_invoice = accepted.filter(
        f"call_type = 'add_line' AND {POSITION} < invoice_at"
    )
    lines = union_all(
        [
            tables["sales_line"].selectExpr(
                "sales_id", "product_id", "quantity", "id AS line_id"
            ),
            added_before_invoice.selectExpr(
                "order_id AS sales_id", "product_id", "quantity"
            ),
        ]
    )
    priced_lines = with_product(skew_join(lines, invoices, ["sales_id"]), tables)
    invoice_lines = number_rows(
        priced_lines.selectExpr(
            *invoices.columns, "product_id", "line_id", "price * quantity AS amount"
        ),
        ["call_id", "product_id", "line_id"],
    )
    payments = invoice_lines.selectExpr("*", "'RECEIPT' AS type", "NULL AS purch_num")
    return _build_appends(
        tables, invoice_line=invoice_lines, finance_transaction=payments
    )


def _build_appends(tables: Tables, **new_rows: DataFrame) -> Changes:
    return {
        table: Append(rows.withColumn("id", last_id(tables, table) + F.col(POSITION)))
        for table, rows in new_rows.items()
    }
