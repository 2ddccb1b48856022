"""Time-based split of orders into training and holdout periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.plans.lines import latest_created_date
from tillhouse.schemas import Tables

HELD_OUT_DAYS = 90


def with_holdout_day(df: DataFrame, tables: Tables, held_out_days: int) -> DataFrame:
    """Add `day`, the signed offset from the start of the holdout period, which ends on the latest order date."""
    days_after_latest = F.datediff(
        F.expr(day_of("created_date")), latest_created_date(tables["sales_order"])
    )
    return df.withColumn("day", days_after_latest + held_out_days - 1)
