"""Tests that bulk order operations produce the same tables as applying the calls sequentially."""

import pytest

from tests.row_by_row import ReferenceShop, assert_same_state
from tests.shops import day
from tillhouse.orders.postings import apply_calls, process_call_log
from tillhouse.orders.requests import build_calls
from tillhouse.orders.verdicts import ORDER_CALLS


@pytest.mark.parametrize(
    "call_types",
    [*([name] for name in ORDER_CALLS), ["create", "confirm", "deliver"]],
    ids="+".join,
)
def test_apply_calls_matches_reference_for_selected_call_types(
    store, messy, call_types
):
    expected = ReferenceShop(messy)
    accepted = expected.apply_calls(messy["shop_calls"], call_types)
    result = apply_calls(store, store["shop_calls"], call_types)

    assert set(accepted.values()) == {True, False}
    assert sorted(
        result.verdicts.selectExpr("call_id", "outcome = 'ok'").collect()
    ) == sorted(accepted.items())
    assert_same_state(result.store, expected, messy)
    assert result.store.version == store.version + 1


def test_incremental_log_processing_applies_each_call_exactly_once(store, messy):
    expected = ReferenceShop(messy)
    accepted = expected.apply_calls(messy["shop_calls"], ORDER_CALLS)
    partial_store = process_call_log(
        store, store["shop_calls"].filter("call_id < 2000")
    ).store
    final_store = process_call_log(partial_store, store["shop_calls"]).store

    assert_same_state(final_store, expected, messy)
    assert sorted(
        final_store["call_log"].selectExpr("call_id", "reason IS NULL").collect()
    ) == sorted(accepted.items())


def test_requests_can_reference_orders_by_id(spark, store, messy):
    order_id = next(
        order["id"] for order in messy["sales_order"] if order["status"] == "CREATED"
    )
    requests_df = spark.createDataFrame(
        [(1, order_id), (2, order_id), (3, 999)], "call_id int, order_id int"
    )
    outcomes_df = apply_calls(
        store, build_calls(store, "confirm", requests_df, day(500)), ["confirm"]
    ).verdicts
    assert sorted(
        outcomes_df.select("call_id", "outcome", "status_after").collect()
    ) == [
        (1, "ok", "CONFIRMED"),
        (2, "notice", "CONFIRMED"),
        (3, "notice", None),
    ]
