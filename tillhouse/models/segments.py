"""Customer segmentation using k-means on recency, order count and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import rfm_metrics
from tillhouse.schemas import Tables
from tillhouse.workspace import pin

# Log-transform the features so that a few very large buyers do not form their own clusters.
_FEATURES = ["log1p(recency_days)", "ln(order_count)", "log1p(greatest(spend, 0))"]


def segment_customers(
    tables: Tables, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer with orders a 0-based `segment`, using fewer segments if too few customers are distinct."""
    rfm = pin(
        rfm_metrics(tables).select(
            "customer_id", "recency_days", "order_count", "spend"
        )
    )
    stats = rfm.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    scaled = [
        f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(_FEATURES, stats)
        if stddev
    ]
    if not scaled:
        return rfm.withColumn("segment", F.lit(0))
    features_df = rfm.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
