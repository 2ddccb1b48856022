"""Logistic regression whose fitted form is a plain SQL expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How firmly each coefficient is held at 0, and the imagined cases per outcome that hold the intercept there.
L2_PENALTY = 50.0
PRIOR_CASES = 2


def fit_log_odds(
    rows: DataFrame, label: str, features: Sequence[str], prior: str
) -> str:
    """Learn how the SQL expressions `features` correct the `prior` log-odds of `label`; return the corrected log-odds.

    With few rows or none the result stays near the prior. Scoring with it stays in generated code.
    """
    values = f"array({', '.join(f'double({feature})' for feature in features)})"
    cases = rows.selectExpr(
        f"double({label}) AS label", f"{values} AS features", f"{prior} AS prior"
    )
    imagined = rows.sparkSession.range(2 * PRIOR_CASES, numPartitions=1)
    training = cases.union(
        imagined.selectExpr(
            "double(id % 2)", f"array_repeat(0D, {len(features)})", "0D"
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", offsetCol="prior", tol=1e-3
    )
    regression.setRegParam(L2_PENALTY / training.count())
    model = regression.fit(
        training.withColumn("features", array_to_vector(F.col("features")))
    )
    terms = [
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    ]
    return f"({' + '.join([prior, f'{model.intercept!r}D', *terms])})"
