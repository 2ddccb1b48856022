"""Determine which calls trigger each order's status transitions.

A status only moves forward, so calls need not be replayed one by one. Each transition is triggered by the first
eligible call after the previous transition. This takes one join and one min aggregation per transition, and both stay
distributed across tasks no matter how many calls a single order has.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import POSITION
from tillhouse.schemas import Tables
from tillhouse.workspace import pin

HAS_ACCOUNTS = "bank_account IS NOT NULL AND customer_bank_account IS NOT NULL"


class StatusTransition(NamedTuple):
    """A call type that moves an order from one status to the next if its `guard` condition is true."""

    call_type: str
    source: str
    target: str
    guard: str = "true"

    @property
    def column(self) -> str:
        return f"{self.call_type}_at"


STATUS_TRANSITIONS = (
    StatusTransition("confirm", "CREATED", "CONFIRMED"),
    StatusTransition(
        "invoice", "CONFIRMED", "INVOICED", f"NOT has_invoice AND {HAS_ACCOUNTS}"
    ),
    StatusTransition("deliver", "INVOICED", "DELIVERED"),
)
STATUS_CALLS = ("create", *(transition.call_type for transition in STATUS_TRANSITIONS))

_IS_STATUS_CHANGE = " OR ".join(
    f"{POSITION} <=> {call_type}_at" for call_type in STATUS_CALLS
)
_STATUS_AFTER = f"""
    CASE WHEN create_at > {POSITION} THEN NULL
         {" ".join(f"WHEN {transition.column} <= {POSITION} THEN {transition.target!r}" for transition in reversed(STATUS_TRANSITIONS))}
         ELSE first_status
    END"""


def replay_status_transitions(
    tables: Tables, calls: DataFrame, call_types: Collection[str] = STATUS_CALLS
) -> DataFrame:
    """Add `status_after` (null until the order exists) and `moved` (whether the status changed) to each call.

    `calls` must have a unique `position` that defines their order, and the `customer_id` for their customer number.
    Transitions outside `call_types` are skipped. Each call also gets its order's `stored_id`, `has_invoice` as stored,
    and the positions of the calls that triggered each transition: `create_at`, `confirm_at`, `invoice_at` and
    `deliver_at`.
    """
    timelines = orders = pin(_get_initial_states(tables, calls))
    previously_transitioned: list[DataFrame] = []
    for transition in STATUS_TRANSITIONS:
        if transition.call_type in call_types:
            source_orders = orders.filter(
                f"first_status = '{transition.source}'"
            ).withColumnRenamed("create_at", "since")
            transitioned = _apply_transition(
                calls, union_all([source_orders, *previously_transitioned]), transition
            )
            timelines = timelines.join(
                transitioned.selectExpr("order_num", f"since AS {transition.column}"),
                "order_num",
                "left",
            )
            previously_transitioned = [transitioned]
        else:
            timelines = timelines.selectExpr(
                "*", f"bigint(NULL) AS {transition.column}"
            )
            previously_transitioned = []
    calls_with_timeline = skew_join(calls, timelines, ["order_num"], "left")
    return calls_with_timeline.selectExpr(
        "*", f"{_STATUS_AFTER} AS status_after", f"{_IS_STATUS_CHANGE} AS moved"
    )


def _get_initial_states(tables: Tables, calls: DataFrame) -> DataFrame:
    """Return one row per order referenced by `calls` that either already exists or is created by them."""
    existing_orders = skew_join(
        tables["sales_order"],
        calls.select("order_num").distinct(),
        ["order_num"],
        "left_semi",
    )
    create_calls = calls.filter(
        "call_type = 'create' AND customer_id IS NOT NULL AND order_num IS NOT NULL"
    )
    return (
        union_all(
            [
                existing_orders.select("order_num", "id", "status", "invoice_id"),
                create_calls.select("order_num", POSITION),
            ]
        )
        .groupBy("order_num")
        .agg(
            F.expr("min(id) AS stored_id"),
            F.expr("coalesce(min_by(status, id), 'CREATED') AS first_status"),
            F.expr("min_by(invoice_id, id) IS NOT NULL AS has_invoice"),
            F.expr(f"IF(min(id) IS NULL, min({POSITION}), NULL) AS create_at"),
        )
    )


def _apply_transition(
    calls: DataFrame, eligible_orders: DataFrame, transition: StatusTransition
) -> DataFrame:
    """Return the `eligible_orders` that undergo `transition`, with `since` set to the triggering call's position."""
    candidate_calls = skew_join(
        calls.filter(f"call_type = '{transition.call_type}'"),
        eligible_orders,
        ["order_num"],
    )
    return (
        candidate_calls.filter(
            f"(since IS NULL OR {POSITION} > since) AND {transition.guard}"
        )
        .groupBy("order_num")
        .agg(
            F.expr("bool_or(has_invoice) AS has_invoice"),
            F.expr(f"min({POSITION}) AS since"),
        )
    )
