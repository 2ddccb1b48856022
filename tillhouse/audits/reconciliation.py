"""Reconciliation checks across orders, invoices, feeds and the inventory and finance ledgers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import BILLABLE, one_of
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import last_before, with_running_aggregates
from tillhouse.plans.lines import order_lines
from tillhouse.schemas import ORDER_STATUSES, Tables

ORDER_FINDINGS = {
    "no_lines": "has_unbilled IS NULL",
    "missing_invoice": f"{BILLABLE} AND invoice_id IS NULL",
    "sent_back": "status IN ('CREATED', 'CONFIRMED') AND invoice_id IS NOT NULL",
    "unbilled_lines": "invoice_id IS NOT NULL AND has_unbilled",
    "invoice_before_order": "invoice_id IS NOT NULL AND invoice_date < created_date",
}


def find_sales_mismatches(tables: Tables) -> DataFrame:
    """Return totals per order and product where ordered and issued quantities, or invoiced and paid amounts, differ."""
    invoices = tables["sales_order"].select("invoice_id", "order_num")
    totals = _sum_by_document_and_product(
        "order_num",
        tables["sales_line"].selectExpr(
            "order_num", "product_id", "quantity AS ordered"
        ),
        tables["inventory_transaction"].selectExpr(
            "sales_num AS order_num", "product_id", "-quantity AS issued"
        ),
        skew_join(tables["invoice_line"], invoices, ["invoice_id"]).selectExpr(
            "order_num", "product_id", "amount AS invoiced"
        ),
        tables["finance_transaction"].selectExpr(
            "sales_num AS order_num", "product_id", "amount AS paid"
        ),
    )
    flagged_df = totals.selectExpr(
        "*",
        "NOT ordered <=> issued AS stock_differs",
        "NOT invoiced <=> paid AS money_differs",
    )
    return flagged_df.filter("stock_differs OR money_differs")


def find_purchase_mismatches(tables: Tables) -> DataFrame:
    """Return totals per purchase and product that lack a receipt, a payment or an integer unit cost."""
    totals = _sum_by_document_and_product(
        "purch_num",
        tables["inventory_transaction"].selectExpr(
            "purch_num", "product_id", "quantity AS received"
        ),
        tables["finance_transaction"].selectExpr(
            "purch_num", "product_id", "amount AS paid"
        ),
    )
    finding_sql = """
        CASE WHEN received IS NULL THEN 'no_receipt'
             WHEN paid IS NULL THEN 'no_payment'
             WHEN received = 0 THEN 'zero_quantity'
             WHEN try_mod(paid, received) != 0 THEN 'uneven_amount'
        END"""
    return totals.selectExpr("*", f"{finding_sql} AS finding").filter(
        "finding IS NOT NULL"
    )


def find_order_inconsistencies(tables: Tables) -> DataFrame:
    """Return one row per order and matching `ORDER_FINDINGS` condition."""
    billed_lines = (
        tables["invoice_line"]
        .selectExpr("invoice_id", "product_id", "true AS billed")
        .distinct()
    )
    billing_coverage = (
        skew_join(
            order_lines(tables), billed_lines, ["invoice_id", "product_id"], "left"
        )
        .groupBy(F.expr("sales_id AS id"))
        .agg(F.expr("bool_or(billed IS NULL) AS has_unbilled"))
    )
    findings_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in ORDER_FINDINGS.items()
    )
    return (
        tables["sales_order"]
        .join(billing_coverage, "id", "left")
        .selectExpr(
            "id AS order_id",
            f"explode(array({findings_sql})) AS finding",
            "order_num",
            "status",
        )
        .filter("finding IS NOT NULL")
    )


def find_invalid_status_transitions(tables: Tables, sales_df: DataFrame) -> DataFrame:
    """Return sales rows that revert or skip an order status. Loads allow these transitions; order calls do not."""
    status_updates = sales_df.filter(
        f"order_num IS NOT NULL AND {one_of('status', ORDER_STATUSES)}"
    )
    transitions = with_running_aggregates(
        status_updates.select("seq", "order_num", "status"),
        ["order_num"],
        ["seq"],
        fed=last_before("status"),
    )
    stored_statuses = (
        skew_join(
            tables["sales_order"],
            status_updates.select("order_num").distinct(),
            ["order_num"],
            "left_semi",
        )
        .groupBy("order_num")
        .agg(F.expr("min_by(status, id) AS stored"))
    )
    return (
        skew_join(
            transitions.filter("NOT status <=> fed"),
            stored_statuses,
            ["order_num"],
            "left",
        )
        .selectExpr(
            "seq", "order_num", "coalesce(fed, stored) AS previous_status", "status"
        )
        .selectExpr(
            "*",
            f"{_status_rank_sql('status')} - {_status_rank_sql('previous_status')} AS steps",
        )
        .filter("steps NOT IN (0, 1)")
        .selectExpr(
            "seq",
            "order_num",
            "previous_status",
            "status",
            "IF(steps < 0, 'back', 'skip') AS jump",
        )
    )


def _sum_by_document_and_product(
    document_column: str, *sources: DataFrame
) -> DataFrame:
    """Sum each source's measure by document and product, using one shuffle instead of a chain of outer joins."""
    keys = [document_column, "product_id"]
    union_df = union_all(sources).dropna(subset=keys)
    return union_df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in union_df.drop(*keys).columns)
    )


def _status_rank_sql(status_column: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(ORDER_STATUSES)
    )
    return f"CASE {status_column} {when_clauses} END"
