"""Customer RFM scoring, cohort retention and household resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, month_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import with_running_aggregates, sum_before
from tillhouse.plans.lines import latest_created_date, with_invoice_total
from tillhouse.schemas import Tables
from tillhouse.workspace import pin

TOP_SCORE = 5
MIN_PHONE_DIGITS = 7

# The SQL expression ranked for each score; higher is better.
_RFM_EXPRESSIONS = {
    "recency_score": "bigint(-recency_days)",
    "frequency_score": "order_count",
    "spend_score": "spend",
}


def rfm_metrics(tables: Tables) -> DataFrame:
    """Return the order count, days since the last order and invoiced spend for each `customer_id` with orders."""
    orders = tables["sales_order"]
    return (
        with_invoice_total(orders, tables)
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr(f"{day_of('max(created_date)')} AS last_day"),
            F.expr("coalesce(sum(amount), 0) AS spend"),
        )
        .select(
            "customer_id",
            "order_count",
            F.datediff(latest_created_date(orders), "last_day").alias("recency_days"),
            "spend",
        )
    )


def rfm_scores(tables: Tables) -> DataFrame:
    """Score each known customer with orders by recency, frequency and spend quintile (1 to 5). Ties score the same.

    Only distinct values are ranked. This gives the lower bound for each score, at most 15 thresholds in total, so
    customers can be scored without a global sort.
    """
    customer_ids = tables["shop_customer"].selectExpr("id AS customer_id")
    metrics = pin(rfm_metrics(tables).join(customer_ids, "customer_id", "left_semi"))
    stack_args = ", ".join(
        f"'{name}', {expr}" for name, expr in _RFM_EXPRESSIONS.items()
    )
    unpivoted = metrics.selectExpr(
        f"stack({len(_RFM_EXPRESSIONS)}, {stack_args}) AS (measure, value)"
    )
    thresholds = (
        with_running_aggregates(
            unpivoted.groupBy("measure", "value").count(),
            ["measure"],
            ["value"],
            worse=sum_before("count"),
        )
        .groupBy(
            "measure",
            F.expr(f"1 + {TOP_SCORE} * worse div {max(metrics.count(), 1)} AS score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score_expr(name: str) -> str:
        cases = [
            f"IF({_RFM_EXPRESSIONS[name]} >= {row.lowest}, {row.score}, 1)"
            for row in thresholds
            if row.measure == name
        ]
        return f"array_max(array({', '.join(['1', *cases])})) AS {name}"

    return metrics.selectExpr("*", *map(build_score_expr, _RFM_EXPRESSIONS))


def cohort_retention(tables: Tables) -> DataFrame:
    """Return monthly active customers and retention per cohort, defined by month of first order.

    Both windows have at most one row per month in each partition, regardless of how many orders a customer places.
    """
    active_months = (
        tables["sales_order"]
        .selectExpr("customer_id", f"{month_of('created_date')} AS month")
        .distinct()
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def resolve_households(tables: Tables) -> DataFrame:
    """Assign customers to households using connected components over shared payment accounts and phone numbers.

    Customers sharing an identifier are linked to the lowest id among them, not pairwise, so edge count grows linearly.
    """
    customers = tables["shop_customer"].withColumnRenamed("id", "customer_id")
    accounts = tables["sales_order"].selectExpr(
        "customer_id", "'account' AS kind", "customer_bank_account AS token"
    )
    phones = customers.selectExpr(
        "customer_id",
        "'phone' AS kind",
        "regexp_replace(phone_num, '[^0-9]', '') AS token",
    )
    identifiers = union_all(
        [
            skew_join(
                accounts.dropna().distinct(), customers, ["customer_id"], "left_semi"
            ),
            phones.filter(f"length(token) >= {MIN_PHONE_DIGITS}"),
        ]
    )
    identifier_stats = identifiers.groupBy("kind", "token").agg(
        F.expr("min(customer_id) AS b"), F.expr("count(*) AS holders")
    )
    edges = skew_join(
        identifiers, identifier_stats.filter("holders > 1"), ["kind", "token"]
    ).selectExpr("customer_id AS a", "b")

    members = pin(connected_components(edges))
    households = members.groupBy("label").agg(
        F.expr("min(node) AS lowest"), F.expr("count(*) AS size")
    )
    return customers.join(
        skew_join(members, households, ["label"]).withColumnRenamed(
            "node", "customer_id"
        ),
        "customer_id",
        "left",
    ).selectExpr(
        "customer_id",
        "coalesce(lowest, customer_id) AS household_id",
        "coalesce(size, 1) AS household_size",
    )
