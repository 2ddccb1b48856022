"""Approximate aggregations using mergeable sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of
from tillhouse.plans.lines import billed_lines, order_lines, with_product
from tillhouse.schemas import Tables

HLL_PRECISION_BITS = 14
QUANTILE_ACCURACY = 2000
SKETCH_BUCKETS = 16_384
PERCENTILES = (10, 50, 90, 99)


def distinct_buyers(tables: Tables) -> DataFrame:
    """Estimate distinct buyers per category and month with HyperLogLog, to within about 1%.

    The monthly sketches are also merged into a total row per category, with a null month.
    """
    monthly_sketches = (
        with_product(order_lines(tables), tables)
        .groupBy("category_name", F.expr(f"{month_of('created_date')} AS order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    keys = ["category_name", "order_month"]
    return monthly_sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
    )


def unit_price_quantiles(tables: Tables) -> DataFrame:
    """Estimate percentiles of billed unit prices per category.

    Each result is an observed price, with a rank error of at most 0.05% of the lines.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    price_quantiles = F.percentile_approx(
        F.expr("amount div quantity"), probabilities, QUANTILE_ACCURACY
    )
    return (
        billed_lines(tables)
        .filter("quantity != 0")
        .groupBy("category_name")
        .agg(F.count("*").alias("line_count"), price_quantiles.alias("prices"))
        .selectExpr(
            "category_name",
            "line_count",
            *(
                f"prices[{i}] AS p{percentile}"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_products(tables: Tables, min_share: float = 0.002) -> DataFrame:
    """Return the products that account for at least `min_share` of the stock ledger's rows.

    The first pass counts rows per hash bucket, like one row of a count-min sketch. A product can only reach the
    threshold if its bucket does, so the second pass counts only products in those buckets and avoids shuffling the
    long tail.
    """
    ledger = tables["inventory_transaction"]
    movements = ledger.selectExpr(
        "product_id", f"pmod(hash(product_id), {SKETCH_BUCKETS}) AS bucket"
    )
    total_rows = ledger.agg(F.count("*")).scalar()

    def find_frequent_keys(df: DataFrame, key: str) -> DataFrame:
        counts = (
            df.groupBy(key)
            .agg(F.count("*").alias("movements"))
            .withColumn("total_rows", total_rows)
        )
        return counts.filter(f"movements >= total_rows * {min_share}BD")

    # The broadcast side is bounded at `SKETCH_BUCKETS` rows.
    return find_frequent_keys(
        movements.join(
            F.broadcast(find_frequent_keys(movements, "bucket")), "bucket", "left_semi"
        ),
        "product_id",
    )
