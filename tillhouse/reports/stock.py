"""Stock reports: daily balances, stockouts, valuation, aging, turnover and reorder quantities.

The ledger is aggregated per product and day before applying window functions, so each window partition is bounded by
the number of days rather than the number of transactions.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import age_band, day_of, days_between
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import with_running_aggregates, sum_before
from tillhouse.plans.ledgers import on_hand
from tillhouse.plans.lines import latest_created_date
from tillhouse.plans.pricing import avg_purchase_price
from tillhouse.schemas import Tables


def daily_balance(tables: Tables) -> DataFrame:
    """Return inflow, outflow and closing stock for each product and day with postings."""
    return (
        tables["inventory_transaction"]
        .groupBy("product_id", F.expr(f"{day_of('created_date')} AS stock_day"))
        .agg(
            F.expr("sum(greatest(quantity, 0)) AS quantity_in"),
            F.expr("-sum(least(quantity, 0)) AS quantity_out"),
        )
        .withColumn(
            "closing",
            F.expr("sum(quantity_in - quantity_out)").over(_product_day_window()),
        )
    )


def stockout_periods(tables: Tables) -> DataFrame:
    """Find each product's contiguous periods of zero or negative closing stock. `end_day` is null if still ongoing."""
    daily_balances = daily_balance(tables).withColumns(
        {
            "run": F.expr("count_if(closing > 0)").over(_product_day_window()),
            "next_day": F.lead("stock_day").over(_product_day_window()),
        }
    )
    return (
        daily_balances.filter("closing <= 0")
        .groupBy("product_id", "run")
        .agg(
            F.expr("min(stock_day) AS start_day"),
            F.expr("max_by(next_day, stock_day) AS end_day"),
            F.expr("min(closing) AS lowest_stock"),
        )
        .selectExpr(
            "product_id",
            "start_day",
            "end_day",
            "datediff(end_day, start_day) AS days_out",
            "lowest_stock",
        )
    )


def valuation(tables: Tables) -> DataFrame:
    """Return the value of positive stock at list price and at mean purchase cost, per category and pet type."""
    return (
        on_hand(tables)
        .filter("on_hand > 0")
        .join(tables["product"].withColumnRenamed("id", "product_id"), "product_id")
        .join(
            avg_purchase_price(tables).toDF("product_id", "mean_cost"),
            "product_id",
            "left",
        )
        .groupBy("category_name", "pet_type_name")
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("sum(on_hand) AS units"),
            F.expr("sum(on_hand * price) AS list_value"),
            F.expr("sum(on_hand * mean_cost) AS cost_value"),
            F.expr("sum(IF(mean_cost IS NULL, on_hand, 0)) AS uncosted_units"),
        )
    )


def aging(tables: Tables) -> DataFrame:
    """Aggregate stock on hand by category and age since receipt.

    Assumes FIFO, so the remaining units are attributed to the most recent inflows.
    """
    ledger = tables["inventory_transaction"]
    inflows = ledger.filter("quantity > 0").select(
        "product_id", "id", "created_date", "quantity"
    )
    fifo_layers = with_running_aggregates(
        inflows,
        ["product_id"],
        [F.desc("created_date"), F.desc("id")],
        newer=sum_before("quantity"),
    )
    product_stock = on_hand(tables).join(
        tables["product"].withColumnRenamed("id", "product_id"), "product_id"
    )
    return (
        skew_join(fifo_layers, product_stock, ["product_id"])
        .filter("newer < on_hand")
        .withColumns(
            {
                "today": latest_created_date(ledger),
                "units": F.expr("least(quantity, on_hand - newer)"),
            }
        )
        .groupBy(
            "category_name",
            F.expr(f"{age_band('created_date', 'today', (30, 90, 365))} AS age_band"),
        )
        .agg(F.expr("sum(units) AS units"), F.expr("sum(units * price) AS list_value"))
    )


def turnover(tables: Tables, lookback_days: int = 365) -> DataFrame:
    """Compute units issued, mean closing stock and turnover ratio per category over the last `lookback_days`.

    The ratio is null unless mean stock is positive. A posting contributes to every closing balance from its date
    onward, so the mean can be computed without generating a row per day.
    """
    ledger = tables["inventory_transaction"]
    age_days = days_between("created_date", "today")
    return (
        ledger.withColumn("today", latest_created_date(ledger))
        .groupBy(F.expr("product_id AS id"))
        .agg(
            F.expr(
                f"-sum(IF(type = 'ISSUED' AND {age_days} < {lookback_days}, quantity, 0)) AS issued"
            ),
            F.expr(
                f"sum(quantity * least({age_days} + 1, {lookback_days})) AS unit_days"
            ),
        )
        .join(tables["product"], "id")
        .groupBy("category_name")
        .agg(
            F.expr("sum(issued) AS issued"),
            F.expr(f"sum(unit_days) / {lookback_days} AS mean_stock"),
        )
        .selectExpr("*", "IF(mean_stock > 0, issued / mean_stock, NULL) AS turns")
    )


def reorder_report(
    tables: Tables, demand_days: int = 90, cover_days: int = 30
) -> DataFrame:
    """Return reorder quantities for products with less than `cover_days` of stock cover.

    The demand rate is measured over the last `demand_days`.
    """
    ledger = tables["inventory_transaction"]
    is_recent_issue = (
        f"type = 'ISSUED' AND {days_between('created_date', 'today')} < {demand_days}"
    )
    return (
        ledger.withColumn("today", latest_created_date(ledger))
        .groupBy("product_id")
        .agg(
            F.expr("sum(quantity) AS on_hand"),
            F.expr(f"-sum(IF({is_recent_issue}, quantity, 0)) AS demand"),
        )
        .filter(f"demand > 0 AND on_hand * {demand_days} < demand * {cover_days}")
        .join(
            tables["product"].selectExpr("id AS product_id", "item_num"), "product_id"
        )
        .selectExpr(
            "product_id",
            "item_num",
            "on_hand",
            "demand",
            f"{demand_days} * on_hand / demand AS cover_days",
            f"(demand * {cover_days} + {demand_days - 1}) div {demand_days} - on_hand AS order_quantity",
        )
    )


def _product_day_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("stock_day")
