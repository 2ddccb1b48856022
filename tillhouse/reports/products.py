"""Product reports: revenue ranking, ABC classification, list price deviations and price elasticity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_running_aggregates, sum_before
from tillhouse.plans.ledgers import on_hand
from tillhouse.plans.lines import billed_lines, sales_lines
from tillhouse.plans.pricing import invoiced_amounts
from tillhouse.schemas import Tables


def top_products_by_category(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue in each category, with their revenue share and stock on hand.

    Category totals are aggregated separately so that the window only needs a rank filter. Spark applies that filter
    in each task before the shuffle, so no single task has to process an entire category.
    """
    revenue = _product_revenue(tables)
    rank = F.row_number().over(
        Window.partitionBy("category_name").orderBy(
            F.desc("invoiced_amount"), "product_id"
        )
    )
    category_totals = revenue.groupBy("category_name").agg(
        F.sum("invoiced_amount").alias("total")
    )
    return (
        revenue.withColumn("place", rank)
        .filter(f"place <= {top_n}")
        .join(category_totals, "category_name")
        .join(on_hand(tables), "product_id", "left")
        .withColumn("share", F.try_divide("invoiced_amount", "total"))
        .select(
            "category_name",
            "place",
            "product_id",
            "name",
            "invoiced_amount",
            "share",
            "on_hand",
        )
    )


def abc_classes(tables: Tables) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign ABC classes.

    A product is class A if higher-ranked products account for under 80% of revenue, B if under 95%, and C otherwise.
    """
    products_with_revenue = _product_revenue(tables).filter("invoiced_amount > 0")
    revenue = products_with_revenue.selectExpr(
        "product_id", "invoiced_amount AS revenue", "1 AS one"
    )
    ranked = with_running_aggregates(
        revenue,
        [],
        [F.desc("revenue"), "product_id"],
        ahead=sum_before("one"),
        earned=sum_before("revenue"),
    )
    return ranked.withColumn("total", ranked.agg(F.sum("revenue")).scalar()).selectExpr(
        "product_id",
        "revenue",
        "ahead + 1 AS place",
        "earned + revenue AS cumulative_revenue",
        "CASE WHEN earned < total * 0.80BD THEN 'A' WHEN earned < total * 0.95BD THEN 'B' ELSE 'C' END AS abc_class",
    )


def invoice_price_deviations(tables: Tables) -> DataFrame:
    """Summarize billing deviations from the current list price for each product that has any.

    Includes the line counts and amounts below and above list price, and the order with the largest absolute deviation.
    """
    return (
        billed_lines(tables)
        .selectExpr("*", "amount - quantity * price AS deviation")
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS billed_lines"),
            F.expr("count_if(deviation < 0) AS lines_below"),
            F.expr("count_if(deviation > 0) AS lines_above"),
            F.expr("sum(least(deviation, 0)) AS amount_below"),
            F.expr("sum(greatest(deviation, 0)) AS amount_above"),
            F.expr(
                "min_by(order_num, struct(-abs(deviation), line_id)) AS worst_order_num"
            ),
        )
        .filter("lines_below + lines_above > 0")
    )


def price_elasticity(tables: Tables, min_sales: int = 30) -> DataFrame:
    """Estimate each product's price elasticity and its standard error from its billed lines.

    Elasticity is the least-squares slope of log quantity on log unit price. Both values are null with fewer than
    `min_sales` sales or if prices vary by less than 0.1%. Otherwise, both are 0 if the quantity is constant.
    """
    sales = (
        sales_lines(tables)
        .filter("quantity > 0 AND amount > 0")
        .selectExpr("*", "amount / quantity AS unit_price")
    )
    moments = sales.groupBy("product_id").agg(
        F.expr("count(*) AS sale_count"),
        F.expr("avg(unit_price) AS mean_price"),
        F.expr(
            f"count(*) >= {max(min_sales, 3)} AND 1000 * max(unit_price) >= 1001 * min(unit_price) AS measurable"
        ),
        F.expr("min(quantity) = max(quantity) AS is_flat"),
        *(
            F.expr(f"regr_{moment}(ln(quantity), ln(unit_price)) AS {moment}")
            for moment in ("sxx", "sxy", "syy")
        ),
    )
    residual_variance = "greatest(syy - sxy * sxy / sxx, 0) / (sale_count - 2)"
    estimates = {
        "elasticity": "sxy / sxx",
        "std_error": f"sqrt({residual_variance} / sxx)",
    }
    output_exprs = (
        f"IF(measurable, IF(is_flat, 0D, {expr}), NULL) AS {name}"
        for name, expr in estimates.items()
    )
    return moments.selectExpr("product_id", "sale_count", "mean_price", *output_exprs)


def _product_revenue(tables: Tables) -> DataFrame:
    return (
        tables["product"]
        .withColumnRenamed("id", "product_id")
        .join(invoiced_amounts(tables), "product_id")
    )
