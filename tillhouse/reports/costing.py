"""Inventory costing by average purchase price, latest purchase price, FIFO and moving average.

The last three depend on the order of a product's postings. They are expressed as running totals and as-of lookups, so
that `with_running_aggregates` can distribute a high-volume product's history across many tasks.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of
from tillhouse.operators.joins import null_salted_join, skew_join, union_all
from tillhouse.operators.ordered import last_before, with_running_aggregates, sum_before
from tillhouse.plans.lines import billed_lines
from tillhouse.plans.pricing import MEAN_UNIT_PRICE, avg_purchase_price, purchase_pairs
from tillhouse.schemas import Tables

_PRODUCT_KEY = ["product_id"]
_PURCHASE_KEY = ["purch_num", "product_id"]
_POSTING_ORDER = ["created_date", "id"]


def monthly_gross_profit(tables: Tables) -> DataFrame:
    """Return revenue, cost at average purchase prices and gross profit per month and category.

    Lines for products with no purchases are included in revenue but excluded from cost and profit.
    """
    costs = avg_purchase_price(tables).toDF("product_id", "mean_cost")
    return (
        skew_join(billed_lines(tables), costs, _PRODUCT_KEY, "left")
        .groupBy(F.expr(f"{month_of('created_date')} AS order_month"), "category_name")
        .agg(
            F.expr("sum(amount) AS revenue"),
            F.expr("count_if(mean_cost IS NULL) AS uncosted_lines"),
            F.expr("sum(quantity * mean_cost) AS cost"),
            F.expr("sum(amount - quantity * mean_cost) AS gross_profit"),
        )
    )


def vendor_prices(tables: Tables) -> DataFrame:
    """For products bought from multiple vendors, return each vendor's average unit cost and the lowest average."""
    vendor_costs = (
        purchase_pairs(tables, ["to_bank_account"])
        .groupBy("product_id", F.expr("to_bank_account AS vendor_account"))
        .agg(
            F.expr("sum(pairs) AS purchases"),
            F.expr("sum(quantity * pairs) AS quantity"),
            F.expr("sum(amount * pairs) AS spend"),
            F.expr(f"{MEAN_UNIT_PRICE} AS mean_cost"),
        )
    )
    min_costs = vendor_costs.groupBy("product_id").agg(
        F.expr("min(mean_cost) AS best_mean_cost"), F.expr("count(*) AS vendors")
    )
    return skew_join(
        vendor_costs, min_costs.filter("vendors > 1").drop("vendors"), _PRODUCT_KEY
    )


def margin_at_time_of_sale(tables: Tables) -> DataFrame:
    """Compute each billed line's margin using the product's latest purchase cost as of the order time."""
    latest_payments = _group_purchase_payments(tables).agg(
        F.expr("max_by(amount, id) AS amount")
    )
    receipts = tables["inventory_transaction"].filter("quantity != 0")
    purchases = skew_join(receipts, latest_payments, _PURCHASE_KEY).selectExpr(
        "product_id",
        *_POSTING_ORDER,
        "false AS is_sale",
        "struct(purch_num, amount div quantity AS unit_cost) AS paid",
    )
    sales = billed_lines(tables).selectExpr(
        "product_id",
        "created_date",
        "true AS is_sale",
        "line_id AS id",
        "quantity",
        "amount",
    )
    events = with_running_aggregates(
        union_all([purchases, sales]),
        _PRODUCT_KEY,
        ["created_date", "is_sale", "id"],
        cost=last_before("paid"),
    )
    return events.filter("is_sale").selectExpr(
        "id AS line_id",
        "product_id",
        "quantity",
        "amount",
        "cost.*",
        "amount - quantity * cost.unit_cost AS margin",
    )


def fifo_cost_of_issues(tables: Tables) -> DataFrame:
    """Compute the FIFO cost of each sales issue, matching a product's nth unit issued to its nth unit received.

    Running totals over receipts give the cumulative cost of the first n units. An issue covers a range of units, so
    its cost is the cumulative cost at the end of the range minus that at the start. This takes two as-of lookups per
    issue, regardless of how many receipts it spans.
    """
    ledger = tables["inventory_transaction"]
    receipts = _with_receipt_value(
        ledger.filter("quantity > 0"), tables, "inner"
    ).selectExpr(
        "product_id",
        *_POSTING_ORDER,
        "false AS is_issue",
        "quantity AS units",
        "value div quantity AS unit_cost",
    )
    issues = ledger.filter("quantity < 0 AND sales_num IS NOT NULL").selectExpr(
        "product_id", *_POSTING_ORDER, "true AS is_issue", "-quantity AS units"
    )
    movements = union_all([receipts, issues]).selectExpr(
        "*", "units * unit_cost AS cost"
    )
    running_totals = with_running_aggregates(
        movements,
        [*_PRODUCT_KEY, "is_issue"],
        _POSTING_ORDER,
        start=sum_before("units"),
        spent=sum_before("cost"),
    )

    boundaries = running_totals.selectExpr(
        "*", "explode(IF(is_issue, array(-1, 1), array(0))) AS sign"
    ).selectExpr(
        "product_id",
        "id",
        "sign",
        "is_issue",
        "IF(sign = 1, start + units, start) AS unit",
        "IF(is_issue, NULL, struct(start, units, unit_cost, spent)) AS layer",
    )
    return (
        with_running_aggregates(
            boundaries, _PRODUCT_KEY, ["unit", "is_issue"], open=last_before("layer")
        )
        .filter("is_issue")
        .selectExpr("*", "least(unit - open.start, open.units) AS taken")
        .groupBy("id", "product_id")
        .agg(
            F.expr("sum(sign * unit) AS units"),
            F.expr("coalesce(sum(sign * (open.start + taken)), 0) AS covered_units"),
            F.expr(
                "coalesce(sum(sign * (open.spent + taken * open.unit_cost)), 0) AS cost"
            ),
        )
    )


def moving_average_cost(tables: Tables) -> DataFrame:
    """Compute each product's closing stock and perpetual moving average cost, revalued at every paid receipt.

    Each receipt weights the previous cost by stock / (stock + quantity) and adds value / (stock + quantity). The
    average resets on the first receipt and on any receipt into zero or negative stock. Unrolling this recurrence, the
    final cost is the sum of each receipt's contribution since the last reset, times the weights of all later receipts.
    """
    postings = _with_receipt_value(
        tables["inventory_transaction"], tables, "left"
    ).selectExpr(
        "product_id",
        *_POSTING_ORDER,
        "quantity",
        "value",
        "int(quantity > 0 AND value IS NOT NULL) AS is_receipt",
    )
    ledger = with_running_aggregates(
        postings,
        _PRODUCT_KEY,
        _POSTING_ORDER,
        stock=sum_before("quantity"),
        earlier=sum_before("is_receipt"),
    )
    receipts = (
        ledger.filter("is_receipt = 1")
        .selectExpr("*", "IF(earlier = 0, 0, greatest(stock, 0)) AS costed_stock")
        .selectExpr(
            "product_id",
            "earlier",
            "int(costed_stock = 0) AS fresh_start",
            "value / (costed_stock + quantity) AS added",
            "IF(costed_stock = 0, 0, -log1p(quantity / costed_stock)) AS log_kept",
        )
    )
    latest_first = [F.desc("earlier")]
    costs = (
        with_running_aggregates(
            receipts,
            _PRODUCT_KEY,
            latest_first,
            restarts=sum_before("fresh_start"),
            log_weight=sum_before("log_kept"),
        )
        .filter("restarts = 0")
        .groupBy("product_id")
        .agg(F.expr("sum(added * exp(log_weight)) AS average_cost"))
    )
    totals = ledger.groupBy("product_id").agg(
        F.expr("sum(quantity) AS on_hand"), F.expr("sum(is_receipt) AS receipts")
    )
    return totals.join(costs, "product_id", "left")


def _group_purchase_payments(tables: Tables) -> GroupedData:
    return (
        tables["finance_transaction"]
        .filter("purch_num IS NOT NULL")
        .groupBy(*_PURCHASE_KEY)
    )


def _with_receipt_value(postings: DataFrame, tables: Tables, how: str) -> DataFrame:
    """Add `value`, the total amount paid for the posting's purchase and product."""
    payment_totals = _group_purchase_payments(tables).agg(
        F.sum("amount").alias("value")
    )
    return (
        null_salted_join(postings, payment_totals, _PURCHASE_KEY, "id")
        if how == "left"
        else skew_join(postings, payment_totals, _PURCHASE_KEY)
    )
