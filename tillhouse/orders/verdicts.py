"""Accept or reject each order call as if the calls ran sequentially."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import one_of
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import POSITION, number_rows
from tillhouse.orders.timeline import (
    HAS_ACCOUNTS,
    STATUS_CALLS,
    replay_status_transitions,
)
from tillhouse.plans.keys import last_id, with_customer_id
from tillhouse.schemas import Tables
from tillhouse.workspace import pin

ORDER_CALLS = (*STATUS_CALLS, "add_line")

_REJECTION_REASON = f"""
    CASE WHEN moved THEN NULL
         WHEN call_type = 'create' THEN
             CASE WHEN customer_id IS NULL THEN 'unknown_customer'
                  WHEN order_num IS NULL THEN 'missing_order_num'
                  ELSE 'duplicate_order' END
         WHEN call_type = 'confirm' THEN 'not_created'
         WHEN call_type = 'invoice' THEN
             CASE WHEN NOT status_after <=> 'CONFIRMED' THEN 'not_confirmed'
                  WHEN NOT ({HAS_ACCOUNTS}) THEN 'missing_account'
                  ELSE 'already_invoiced' END
         WHEN call_type = 'deliver' THEN 'not_invoiced'
         WHEN call_type = 'add_line' THEN
             CASE WHEN status_after IS NULL THEN 'unknown_order'
                  WHEN in_catalogue IS NULL THEN 'unknown_product'
                  WHEN quantity IS NULL THEN 'missing_quantity' END
    END"""

_OUTCOME = "CASE WHEN reason IS NULL THEN 'ok' WHEN call_type IN ('confirm', 'deliver') THEN 'notice' ELSE 'error' END"


def validate_calls(
    tables: Tables, calls: DataFrame, call_types: Collection[str] = ORDER_CALLS
) -> DataFrame:
    """Validate the calls of `call_types` in ascending `call_id` order, returning one row per distinct call.

    Each call sees the effects of earlier ones. A rejected call has a `reason` and the `outcome` 'error', or 'notice'
    if there was simply nothing to confirm or deliver. `order_id` and `status_after` describe the call's order and are
    null until that order exists.
    """
    replayed = replay_status_transitions(
        tables, _prepare_calls(tables, calls, call_types), call_types
    )
    validated = replayed.selectExpr(
        "*", f"{_REJECTION_REASON} AS reason", "stored_id AS order_id"
    )
    if "create" in call_types:
        new_order_id = F.when(
            F.expr(f"create_at <= {POSITION}"),
            last_id(tables, "sales_order") + F.col("create_at"),
        )
        validated = validated.withColumn(
            "order_id", F.coalesce("stored_id", new_order_id)
        )
    validated = pin(validated)
    if "add_line" in call_types:
        validated = _reject_duplicate_lines(tables, validated)
    return validated.selectExpr("*", f"{_OUTCOME} AS outcome")


def _prepare_calls(
    tables: Tables, calls: DataFrame, call_types: Collection[str]
) -> DataFrame:
    """Deduplicate calls and add `position`, `customer_id` and `in_catalogue`, skipping work their types do not need."""
    calls = calls.filter(one_of("call_type", call_types)).drop("search_term").distinct()
    if "create" in call_types:
        calls = with_customer_id(calls, tables)
    else:
        calls = calls.selectExpr("*", "bigint(NULL) AS customer_id")
    if "add_line" in call_types:
        products = tables["product"].selectExpr(
            "id AS product_id", "true AS in_catalogue"
        )
        calls = skew_join(calls, products, ["product_id"], "left")
    else:
        calls = calls.selectExpr("*", "boolean(NULL) AS in_catalogue")
    # New IDs are derived from positions, so calls that insert rows need positions that start at 1.
    if set(call_types) <= {"confirm", "deliver"}:
        return calls.selectExpr("*", f"call_id AS {POSITION}")
    return number_rows(calls, ["call_id"])


def _reject_duplicate_lines(tables: Tables, validated: DataFrame) -> DataFrame:
    """Accept only the first valid `add_line` call per order and product, or none if the line already exists."""
    keys = ["order_id", "product_id"]
    candidates = validated.filter("call_type = 'add_line' AND reason IS NULL").select(
        *keys, POSITION
    )
    existing_lines = tables["sales_line"].selectExpr(
        "sales_id AS order_id", "product_id", f"0L AS {POSITION}"
    )
    grouped = candidates.union(
        skew_join(
            existing_lines, candidates.select(*keys).distinct(), keys, "left_semi"
        )
    ).groupBy(*keys)
    duplicate_keys = grouped.agg(
        F.min(POSITION).alias("winner"), F.count("*").alias("claims")
    ).filter("claims > 1")
    duplicates = pin(
        skew_join(candidates, duplicate_keys, keys)
        .filter(f"{POSITION} > winner")
        .selectExpr(POSITION, "true AS loses")
    )
    # Materialize only the few rejected duplicates, and join only the `add_line` calls to them.
    line_calls = validated.filter("call_type = 'add_line'").join(
        duplicates, POSITION, "left"
    )
    line_calls = line_calls.withColumn(
        "reason", F.expr("IF(loses, 'duplicate_line', reason)")
    ).drop("loses")
    return validated.filter("call_type != 'add_line'").unionByName(line_calls)
