"""Weekly demand forecast per category.

Trend and yearly seasonality are fitted to total demand with ridge regression, since small categories alone are too
noisy. The penalty acts as a prior: a short history yields mostly a trend, and seasonality emerges with more data.
The curve is then scaled to each category's level. Missing weeks count as 0, and older weeks are down-weighted.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_of
from tillhouse.plans.lines import latest_created_date, order_lines, with_product
from tillhouse.schemas import Tables
from tillhouse.workspace import pin

WEEKS_PER_YEAR = 52.1775
CURVE_HALF_LIFE_WEEKS = 104
LEVEL_HALF_LIFE_WEEKS = 26
# Prior scales, relative to mean demand: weekly noise, annual growth and seasonal amplitude.
NOISE, GROWTH, SEASON = 0.1, 2.0, 0.2


def forecast_demand(tables: Tables, horizon: int = 8) -> DataFrame:
    """Forecast the last `horizon` full weeks from earlier weeks, alongside actual demand and a flat baseline."""
    demand = pin(_aggregate_weekly_demand(tables, horizon))
    history = demand.filter("week < 0")
    decayed_demand = F.sum(F.expr(f"demand * pow(2, week / {LEVEL_HALF_LIFE_WEEKS})"))
    levels = history.groupBy("category_name", "origin").agg(
        F.expr(f"sum(IF(week >= -{horizon}, demand, 0)) / {horizon} AS baseline"),
        decayed_demand.alias("recent"),
    )
    # Safe to collect to the driver: there is only one row per week.
    weekly_totals = dict(history.groupBy("week").sum("demand").collect())
    return (
        levels.withColumn(
            "share",
            F.coalesce(
                F.try_divide("recent", history.agg(decayed_demand).scalar()), F.lit(0.0)
            ),
        )
        .select(
            "*",
            F.posexplode(F.lit(_forecast_total_demand(weekly_totals, horizon))).alias(
                "week", "shop_demand"
            ),
        )
        .join(demand.drop("origin"), ["category_name", "week"], "left")
        .selectExpr(
            "category_name",
            "date_add(origin, 7 * week) AS week_start",
            "coalesce(demand, 0) AS actual",
            "baseline",
            "share * shop_demand AS forecast",
        )
    )


def _aggregate_weekly_demand(tables: Tables, horizon: int) -> DataFrame:
    """Sum demand per category and `week`, an offset from `origin`, the Monday of the first holdout week."""
    return (
        with_product(order_lines(tables).filter("quantity > 0"), tables)
        .groupBy("category_name", F.expr(f"{week_of('created_date')} AS monday"))
        .agg(F.sum("quantity").alias("demand"))
        .withColumn(
            "origin",
            F.date_sub(
                F.trunc(latest_created_date(tables["sales_order"]), "week"), 7 * horizon
            ),
        )
        .selectExpr(
            "category_name",
            "origin",
            "int(datediff(monday, origin) div 7) AS week",
            "demand",
        )
    )


def _forecast_total_demand(weekly_totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast total demand for weeks 0 to `horizon` - 1 from `weekly_totals`, keyed by negative week offset."""
    weeks = np.arange(min(weekly_totals, default=-1), 0)
    demand = np.array([weekly_totals.get(week, 0) for week in weeks.tolist()], float)
    # A week gets full weight only once cumulative demand reaches a few typical weeks' worth. This down-weights a
    # partial first week, and the years of empty weeks that one misdated order would add before the real start.
    typical_demand = (demand @ demand + 1) / (demand.sum() + 1)
    cumulative_demand = np.cumsum(demand) + 1
    weights = (
        2 ** (weeks / CURVE_HALF_LIFE_WEEKS)
        * (cumulative_demand / (cumulative_demand + typical_demand)) ** 4
    )

    features = _build_trend_seasonal_features(weeks)
    penalty = np.diag((NOISE / np.array([np.inf, GROWTH, SEASON, SEASON])) ** 2)
    coefficients = np.linalg.solve(
        features * weights @ features.T + penalty, features @ (weights * demand)
    )
    return np.maximum(
        coefficients @ _build_trend_seasonal_features(np.arange(horizon)), 0
    ).tolist()


def _build_trend_seasonal_features(weeks: np.ndarray) -> np.ndarray:
    years = weeks / WEEKS_PER_YEAR
    return np.stack(
        [
            np.ones(len(weeks)),
            years,
            np.sin(2 * np.pi * years),
            np.cos(2 * np.pi * years),
        ]
    )
