"""Order operations that apply the `shop_calls` log to the tables at a location.

The source location is never modified. Changed tables are written to a branch at `target`, which defaults to a new
directory in the shared working directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, skew_join, union_all
from tillhouse.orders.postings import CallResult, apply_calls, process_call_log
from tillhouse.sources.store import Store


def create_orders(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Create orders with unused numbers for known customers; return each call with its order or rejection reason."""
    order_exprs = _null_if_rejected(
        order_id="order_id",
        customer_id="customer_id",
        created_date="called_at",
        status="status_after",
    )
    validated = _apply_call_type(spark, location, target, "create").verdicts
    return validated.selectExpr(
        "call_id", "order_num", "customer_num", "reason", *order_exprs
    )


def add_order_lines(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Add lines to orders and issue their stock; return each call with its stock posting or rejection reason."""
    posting_exprs = _null_if_rejected(
        sales_id="order_id", stock_quantity="-quantity", stock_date="called_at"
    )
    validated = _apply_call_type(spark, location, target, "add_line").verdicts
    return validated.selectExpr(
        "call_id", "order_num", "product_id", "quantity", "reason", *posting_exprs
    )


def confirm_orders(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Confirm created orders; return each call with its outcome and the resulting order state."""
    return _with_orders(_apply_call_type(spark, location, target, "confirm"))


def deliver_orders(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Mark invoiced orders as delivered; return each call with its outcome and the resulting order state."""
    return _with_orders(_apply_call_type(spark, location, target, "deliver"))


def invoice_orders(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Invoice confirmed orders at list prices; return each invoice line, plus one row per call that billed nothing."""
    result = _apply_call_type(spark, location, target, "invoice")
    invoice_exprs = _null_if_rejected(
        from_bank_account="customer_bank_account",
        to_bank_account="bank_account",
        invoice_date="called_at",
    )
    calls = result.verdicts.selectExpr("call_id", "order_num", "reason", *invoice_exprs)
    lines = (
        result.written["invoice_line"]
        .select("id", "call_id", "product_id", "amount")
        .dropna(subset="call_id")
    )
    unbilled = calls.join(lines.select("call_id").distinct(), "call_id", "left_anti")
    # Use `lookup_join` because the lines are stored sorted by call, and AQE cannot split a single map task's output.
    return union_all(
        [lookup_join(lines, calls, ["call_id"], ["id"], "inner"), unbilled]
    ).select(
        "call_id",
        "product_id",
        "order_num",
        "reason",
        "amount",
        "from_bank_account",
        "to_bank_account",
        "invoice_date",
    )


def process_order_calls(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply calls of all five types in order; return each call's outcome, resulting status and billed total."""
    store = Store.open(spark, location).branch(target)
    result = process_call_log(store, store["shop_calls"])
    totals = (
        result.written["invoice_line"]
        .groupBy("call_id")
        .agg(F.sum("amount").alias("total"))
    )
    billed_expr = "IF(call_type = 'invoice' AND outcome = 'ok', coalesce(total, 0), NULL) AS billed"
    return result.verdicts.join(totals, "call_id", "left").selectExpr(
        "call_id", "call_type", "order_num", "outcome", "status_after", billed_expr
    )


def _apply_call_type(
    spark: SparkSession, location: str, target: str | None, call_type: str
) -> CallResult:
    store = Store.open(spark, location).branch(target)
    return apply_calls(store, store["shop_calls"], [call_type])


def _null_if_rejected(**exprs: str) -> list[str]:
    return [
        f"IF(reason IS NULL, {expr}, NULL) AS {name}" for name, expr in exprs.items()
    ]


def _with_orders(result: CallResult) -> DataFrame:
    calls = result.verdicts.selectExpr(
        "call_id", "order_num", "outcome", "order_id", "status_after AS status"
    )
    orders = result.store["sales_order"].selectExpr(
        "id AS order_id", "created_date", "customer_id", "customer_num"
    )
    return skew_join(calls, orders, ["order_id"], "left").select(
        "call_id",
        "order_num",
        "outcome",
        "order_id",
        "created_date",
        "customer_id",
        "customer_num",
        "status",
    )
