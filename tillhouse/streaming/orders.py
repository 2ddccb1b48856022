"""Track order status from a stream of calls that may arrive late or be duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import one_of
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import POSITION
from tillhouse.orders.timeline import STATUS_CALLS, replay_status_transitions
from tillhouse.plans.keys import with_customer_id
from tillhouse.schemas import Tables
from tillhouse.sources.store import Append, Changes
from tillhouse.streaming.runner import StreamJob
from tillhouse.workspace import pin


def _filter_status_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(
        f"{one_of('call_type', STATUS_CALLS)} AND order_num IS NOT NULL"
    )


def _update_order_statuses(tables: Tables, batch_df: DataFrame) -> Changes:
    """Update each order from its saved state, replaying its full history only if a call is late or a duplicate."""
    batch_orders_df = pin(
        batch_df.groupBy("order_num").agg(F.min("call_id").alias("first_call_id"))
    )
    saved_states_df = tables["live_order_status"].join(
        batch_orders_df, "order_num", "left_semi"
    )
    orders_df = pin(
        batch_orders_df.join(saved_states_df, "order_num", "left").selectExpr(
            "*", "last_call_id < first_call_id AS in_time"
        )
    )
    resumed_orders_df = orders_df.filter("in_time")
    late_orders_df = orders_df.filter("NOT in_time").select("order_num")

    input_calls_df = batch_df.selectExpr("*", "true AS is_new")
    if not late_orders_df.isEmpty():
        prior_calls_df = skew_join(
            tables["live_order_calls"], late_orders_df, ["order_num"], "left_semi"
        )
        input_calls_df = input_calls_df.unionByName(
            prior_calls_df.selectExpr("*", "false AS is_new")
        )
    deduplicated_df = input_calls_df.groupBy(*batch_df.columns).agg(
        F.expr("bool_and(is_new) AS is_new")
    )
    calls = pin(
        with_customer_id(deduplicated_df, tables).selectExpr(
            "*", f"call_id AS {POSITION}"
        )
    )

    transitions_df = replay_status_transitions(
        {"sales_order": _get_initial_order_states(tables, orders_df)}, calls
    ).selectExpr(
        "order_num",
        "status_after AS status",
        "bigint(moved) AS accepted",
        "bigint(NOT moved) AS refused",
        "IF(moved, called_at, NULL) AS changed_at",
        "call_id AS last_call_id",
        "has_invoice",
    )
    statuses_df = (
        transitions_df.union(resumed_orders_df.select(transitions_df.columns))
        .groupBy("order_num")
        .agg(
            F.expr("max_by(status, last_call_id) AS status"),
            F.expr("sum(accepted) AS accepted"),
            F.expr("sum(refused) AS refused"),
            F.expr(
                "max_by(changed_at, IF(accepted > 0, last_call_id, NULL)) AS changed_at"
            ),
            F.expr("max(last_call_id) AS last_call_id"),
            F.expr("bool_or(has_invoice) AS has_invoice"),
        )
    )
    return {
        "live_order_calls": Append(calls.filter("is_new")),
        "live_order_status": Append(statuses_df),
    }


def _get_initial_order_states(tables: Tables, orders_df: DataFrame) -> DataFrame:
    """Return order states before the calls are applied. Reads `sales_order` only if some order cannot be resumed."""
    resumed_orders_df = orders_df.filter("in_time AND status IS NOT NULL")
    initial_states_df = resumed_orders_df.selectExpr(
        "order_num", "0L AS id", "status", "IF(has_invoice, 0L, NULL) AS invoice_id"
    )
    replay_orders_df = orders_df.filter("NOT in_time <=> true").select("order_num")
    if replay_orders_df.isEmpty():
        return initial_states_df
    existing_orders_df = skew_join(
        tables["sales_order"], replay_orders_df, ["order_num"], "left_semi"
    )
    return initial_states_df.union(existing_orders_df.select(initial_states_df.columns))


ORDER_STATUS = StreamJob(
    "order_status", ("shop_calls",), _filter_status_calls, _update_order_statuses
)
"""Maintains `live_order_status`: status, accepted and refused call counts, and last change time per order."""


def live_statuses(tables: Tables) -> DataFrame:
    """Return the live order statuses without the internal state columns used to resume processing."""
    return tables["live_order_status"].drop("last_call_id", "has_invoice")
