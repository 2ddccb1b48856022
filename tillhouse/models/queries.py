"""Entry points that fit each model with default parameters on the tables at a given location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_probabilities
from tillhouse.models.segments import segment_customers
from tillhouse.models.unusual_postings import detect_unusual_postings
from tillhouse.sources.store import Store


def forecast_weekly_demand(spark: SparkSession, location: str) -> DataFrame:
    """Forecast eight holdout weeks per category, alongside actual demand and a flat baseline."""
    return forecast_demand(Store.open(spark, location))


def recommend_products(spark: SparkSession, location: str) -> DataFrame:
    """Recommend ten products per customer, excluding the last 90 days from training."""
    return recommend(Store.open(spark, location))


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    return segment_customers(Store.open(spark, location))


def repeat_purchase_model(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's reorder probability for the last 90 days, based on earlier orders, and the outcome."""
    return predict_repeat_probabilities(Store.open(spark, location))


def flag_unusual_postings(spark: SparkSession, location: str) -> DataFrame:
    """Return ledger postings whose quantity, unit price or sign is anomalous for their product."""
    return detect_unusual_postings(Store.open(spark, location))
