"""Build order calls from a table of requests, for callers that do not maintain a call log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.orders.verdicts import ORDER_CALLS
from tillhouse.schemas import SCHEMAS, Tables, conform_to_schema


def build_calls(
    tables: Tables, call_type: str, requests: DataFrame, called_at: datetime
) -> DataFrame:
    """Build calls of one type for `apply_calls`, all with the local timestamp `called_at` so reruns are deterministic.

    `requests` must have a unique `call_id` that defines their order, plus the arguments for the call type. They may
    identify an order by `order_id` instead of `order_num`.
    """
    if call_type not in ORDER_CALLS:
        raise ValueError(
            f"unknown call type {call_type!r}; choose from {', '.join(ORDER_CALLS)}"
        )
    if "order_num" not in requests.columns:
        order_numbers = tables["sales_order"].selectExpr("id AS order_id", "order_num")
        requests = skew_join(requests, order_numbers, ["order_id"], "left")
    missing_columns = {
        name: F.lit(None)
        for name in SCHEMAS["shop_calls"].names
        if name not in requests.columns
    }
    constant_columns = {
        "call_type": F.lit(call_type),
        "called_at": F.lit(f"{called_at:%Y-%m-%d %H:%M:%S}"),
    }
    return conform_to_schema(
        requests.withColumns(missing_columns | constant_columns), "shop_calls"
    )
