"""Streaming aggregations over the ledgers: stock on hand, bank balances and daily takings."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import skew_join
from tillhouse.plans.ledgers import account_entries
from tillhouse.plans.lines import with_product
from tillhouse.schemas import Tables
from tillhouse.sources.store import Append, Changes
from tillhouse.streaming.runner import StreamJob


def _select_stock_movements(postings_df: DataFrame) -> DataFrame:
    return postings_df.selectExpr(
        "product_id",
        "quantity AS on_hand",
        "1 AS movements",
        "created_date AS last_movement",
    )


def _append_stock_movements(_: Tables, batch_df: DataFrame) -> Changes:
    return {"live_stock": Append(batch_df)}


STOCK_ON_HAND = StreamJob(
    "stock_on_hand",
    ("inventory_transaction",),
    _select_stock_movements,
    _append_stock_movements,
)
"""Maintains `live_stock`: stock on hand, movement count and latest movement time per product."""


def _select_transfers(postings_df: DataFrame) -> DataFrame:
    return postings_df.select("from_bank_account", "to_bank_account", "amount")


def _append_transfers(_: Tables, batch_df: DataFrame) -> Changes:
    return {
        "live_balances": Append(
            account_entries(batch_df).withColumnRenamed("bank_account", "account_num")
        )
    }


BANK_BALANCE = StreamJob(
    "bank_balance", ("finance_transaction",), _select_transfers, _append_transfers
)
"""Maintains `live_balances`: debit and credit totals for all accounts, so one registered later has its full history."""


def live_bank_balance(tables: Tables) -> DataFrame:
    """Return the live debit, credit and balance of each registered account."""
    balances_df = skew_join(
        tables["bank_accounts"], tables["live_balances"], ["account_num"], "left"
    )
    return balances_df.selectExpr(
        "id",
        "account_num",
        "debit",
        "credit",
        "nvl(debit, 0) + nvl(credit, 0) AS balance",
    )


def _select_customer_payments(postings_df: DataFrame) -> DataFrame:
    return postings_df.filter("type = 'RECEIPT'").selectExpr(
        f"{day_of('created_date')} AS takings_day",
        "to_bank_account AS bank_account",
        "product_id",
        "amount",
    )


def _append_takings(tables: Tables, batch_df: DataFrame) -> Changes:
    return {
        "live_takings": Append(
            with_product(batch_df, tables, "left").selectExpr("*", "1 AS payments")
        )
    }


DAILY_TAKINGS = StreamJob(
    "daily_takings",
    ("finance_transaction",),
    _select_customer_payments,
    _append_takings,
)
"""Maintains `live_takings`: customer payments by day, shop account and category. Late rows update their event date."""
