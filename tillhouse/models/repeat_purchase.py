"""Repeat purchase probability per customer.

A logistic regression is trained on the period just before the holdout, with features as of its start and a label for
whether the customer ordered during it. It then scores features as of the start of the holdout period. The prior, which
dominates when training data is scarce, assumes each customer keeps ordering at their historical rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.holdout import HELD_OUT_DAYS, with_holdout_day
from tillhouse.models.regression import fit_log_odds
from tillhouse.schemas import Tables
from tillhouse.workspace import pin

_FEATURES = [
    "ln(order_count)",
    "log1p(recency_days)",
    "log1p(tenure_days)",
    "log1p(quarter_pace)",
    "log1p(year_pace)",
]


def predict_repeat_probabilities(
    tables: Tables, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Return the holdout reorder probability and actual outcome for each customer with an earlier order."""
    orders = with_holdout_day(tables["sales_order"], tables, held_out_days)
    customer_features = pin(
        orders.selectExpr(
            "customer_id", "day", "explode(array(true, false)) AS for_training"
        )
        .selectExpr("*", f"IF(for_training, -{held_out_days}, 0) - day AS age")
        .filter(f"age > -{held_out_days}")
        .selectExpr("*", "IF(age > 0, age, NULL) AS past")
        .groupBy("customer_id", "for_training")
        .agg(
            F.expr("count(past) AS order_count"),
            F.expr("min(past) AS recency_days"),
            F.expr("max(past) AS tenure_days"),
            F.expr("sum(exp(-past / 90)) AS quarter_pace"),
            F.expr("sum(exp(-past / 365)) AS year_pace"),
            F.expr("bool_or(past IS NULL) AS reordered"),
        )
        .filter("order_count > 0")
    )
    # With an exponentially distributed order rate, the odds of at least one order equal the expected order count.
    prior = f"ln(order_count * {held_out_days} / (tenure_days + recency_days + {held_out_days}))"
    log_odds = fit_log_odds(
        customer_features.filter("for_training"),
        "reordered",
        [*_FEATURES, prior],
        prior,
    )
    return customer_features.filter("NOT for_training").selectExpr(
        "customer_id",
        "order_count",
        "recency_days",
        "reordered",
        f"1 / (1 + exp(-{log_odds})) AS probability",
    )
