"""Outlier detection for likely data entry errors in ledger postings.

The baseline for each product and posting type is the median and interquartile range of log quantity and log unit
price, which are robust to the errors themselves. These are shrunk toward the category's statistics, more strongly for
products with fewer postings. Prices are normalised by list price.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.plans.lines import with_product
from tillhouse.schemas import Tables
from tillhouse.workspace import pin

# Number of postings, excluding the one being scored, at which product and category statistics get equal weight.
EVEN_POSTINGS = 3
HISTOGRAM_BIN_WIDTH = 0.05
IQR_IN_SIGMAS = 1.349

_MEASURE_KEY = ["measure", "type"]


def detect_unusual_postings(
    tables: Tables, min_score: float = 4.0, min_factor: float = 3.0
) -> DataFrame:
    """Return postings that are zero, reversed, or off by `min_score` robust deviations and a factor of `min_factor`.

    `measure` identifies the scored value: 'quantity' for stock postings and 'unit_price' for money postings, or
    'amount' if there is no matching stock movement. `reason` is 'zero', 'reversed_sign', 'too_high' or 'too_low'. Zero
    values have no score, and a zero price is not flagged if the product's list price is also zero.
    """
    observations = pin(_build_observations(tables))
    product_stats = _compute_robust_stats(observations, "product_id", "own")
    peer_stats = _compute_robust_stats(observations, "peer_group", "peer")
    product_weight = (
        f"coalesce(1 - 1 / (1 + pow((own_count - 1) / {EVEN_POSTINGS}, 2)), 0)"
    )
    median, spread = (
        f"peer_{stat} + {product_weight} * nvl(own_{stat} - peer_{stat}, 0)"
        for stat in ("median", "spread")
    )
    spread = f"greatest({spread}, peer_spread, {math.log(min_factor) / min_score!r}D)"
    reason = f"""
        CASE WHEN value = 0 THEN IF(is_free, NULL, 'zero')
             WHEN reversed THEN 'reversed_sign'
             WHEN score >= {min_score} THEN 'too_high'
             WHEN score <= -{min_score} THEN 'too_low'
        END"""
    return (
        skew_join(
            skew_join(
                observations, product_stats, [*_MEASURE_KEY, "product_id"], "left"
            ),
            peer_stats,
            [*_MEASURE_KEY, "peer_group"],
            "left",
        )
        .selectExpr("*", f"{median} AS median")
        .selectExpr(
            "*",
            "exp(median) * yardstick AS usual",
            f"(size - median) / {spread} AS score",
        )
        .selectExpr(
            "ledger",
            "id",
            "product_id",
            *_MEASURE_KEY,
            "value",
            "usual",
            "score",
            f"{reason} AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def _build_observations(tables: Tables) -> DataFrame:
    """Return each posting's `value` and, if nonzero, its `size`: the log of its magnitude divided by `yardstick`."""
    inventory, finance = (
        tables[ledger].selectExpr(
            "*",
            "purch_num IS NULL AS is_sale",
            "coalesce(purch_num, sales_num) AS document",
        )
        for ledger in ("inventory_transaction", "finance_transaction")
    )
    join_keys = ["is_sale", "document", "product_id"]
    line_units = (
        inventory.filter("quantity != 0")
        .groupBy(*join_keys)
        .agg(F.expr("min_by(IF(is_sale, -quantity, quantity), id) AS units"))
    )
    quantities = inventory.selectExpr(
        "*",
        "'stock' AS ledger",
        "'quantity' AS measure",
        "double(quantity) AS value",
        "type = 'RECEIPT' AS must_be_positive",
    )
    prices = skew_join(finance, line_units, join_keys, "left").selectExpr(
        "*",
        "'money' AS ledger",
        "IF(units IS NULL, 'amount', 'unit_price') AS measure",
        "amount / coalesce(units, 1) AS value",
        "units IS NOT NULL AS must_be_positive",
    )
    scale = "IF(measure = 'quantity', 1, greatest(price, 1))"
    is_comparable = "measure = 'quantity' OR price IS NULL OR price > 0"
    return with_product(union_all([quantities, prices]), tables, "left").selectExpr(
        "ledger",
        "id",
        "product_id",
        *_MEASURE_KEY,
        "value",
        "must_be_positive AND value < 0 AS reversed",
        "measure != 'quantity' AND price <=> 0 AS is_free",
        f"IF({is_comparable}, concat_ws(' ', 'category', category_name), 'product ' || product_id) AS peer_group",
        f"{scale} AS yardstick",
        f"ln(abs(value) / {scale}) AS size",
    )


def _compute_robust_stats(
    observations: DataFrame, group_col: str, prefix: str
) -> DataFrame:
    """Compute each group's count, median and spread from a histogram, which never exceeds a few thousand bins."""
    return (
        observations.filter("value != 0")
        .groupBy(
            *_MEASURE_KEY,
            group_col,
            F.expr(
                f"rint(size / {HISTOGRAM_BIN_WIDTH}D) * {HISTOGRAM_BIN_WIDTH}D AS step"
            ),
        )
        .count()
        .groupBy(*_MEASURE_KEY, group_col)
        .agg(
            F.expr("sum(count) AS postings"),
            F.expr("percentile(step, array(0.25, 0.5, 0.75), count) AS quartiles"),
        )
        .selectExpr(
            *_MEASURE_KEY,
            group_col,
            f"postings AS {prefix}_count",
            f"quartiles[1] AS {prefix}_median",
            f"(quartiles[2] - quartiles[0]) / {IQR_IN_SIGMAS} AS {prefix}_spread",
        )
    )
