"""Match goods receipts to vendor payments from the two ledger streams, regardless of arrival order."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import days_between
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.schemas import Tables
from tillhouse.sources.store import Append, Changes
from tillhouse.streaming.runner import StreamJob

MATCH_DAYS = 45

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Bucket time into periods of MATCH_DAYS, so matching postings fall in the same or adjacent periods.
_PERIOD = f"floor({days_between(_EPOCH, 'created_date')} / {MATCH_DAYS})"
_ADJACENT_PERIODS = f"explode(sequence({_PERIOD} - 1, {_PERIOD} + 1)) AS period"
_PURCHASE_JOIN_KEYS = ["purch_num", "product_id"]


def _select_purchase_postings(stock: DataFrame, money: DataFrame) -> DataFrame:
    columns = ["id", *_PURCHASE_JOIN_KEYS, "created_date"]
    receipts_df = stock.selectExpr("'stock' AS ledger", *columns, "quantity AS value")
    payments_df = money.selectExpr("'money' AS ledger", *columns, "amount AS value")
    return receipts_df.unionByName(payments_df).dropna(subset=_PURCHASE_JOIN_KEYS)


def _append_matches(tables: Tables, batch_df: DataFrame) -> Changes:
    """Append new postings and matches. Each match is emitted exactly once, in the batch that completes the pair."""
    candidates_df = tables["live_purchase_postings"].filter(
        _build_period_filter(batch_df)
    )
    matches_df = union_all(
        [
            _join_receipts_to_payments(candidates_df, batch_df),
            _join_receipts_to_payments(batch_df, candidates_df.unionByName(batch_df)),
        ]
    )
    return {
        "live_purchase_postings": Append(batch_df),
        "live_purchase_matches": Append(matches_df),
    }


def _build_period_filter(batch_df: DataFrame) -> str:
    """Build a pushdown predicate that limits the scan to the batch's periods and adjacent ones, skipping any gaps."""
    periods = {
        period
        for (period,) in batch_df.selectExpr(_ADJACENT_PERIODS).distinct().collect()
    }
    boundaries = sorted(periods ^ {period + 1 for period in periods})
    timestamps = [
        f"{_EPOCH} + make_dt_interval({boundary * MATCH_DAYS})"
        for boundary in boundaries
    ]
    range_predicates = (
        f"(created_date >= {start} AND created_date < {end})"
        for start, end in zip(timestamps[::2], timestamps[1::2])
    )
    return " OR ".join(range_predicates) or "false"


def _join_receipts_to_payments(
    receipts_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    receipts_df = receipts_df.filter("ledger = 'stock'").selectExpr(
        *_PURCHASE_JOIN_KEYS,
        "id AS inventory_id",
        "value AS quantity",
        "created_date AS received_at",
        f"{_PERIOD} AS period",
    )
    payments_df = payments_df.filter("ledger = 'money'").selectExpr(
        *_PURCHASE_JOIN_KEYS,
        "id AS finance_id",
        "value AS amount",
        "created_date AS paid_at",
        _ADJACENT_PERIODS,
    )
    return (
        skew_join(receipts_df, payments_df, [*_PURCHASE_JOIN_KEYS, "period"])
        .filter(f"abs(paid_at - received_at) <= INTERVAL {MATCH_DAYS} DAYS")
        .selectExpr("*", "amount div nullif(quantity, 0) AS unit_cost")
    )


PURCHASE_MATCHES = StreamJob(
    "purchase_matches",
    ("inventory_transaction", "finance_transaction"),
    _select_purchase_postings,
    _append_matches,
)
"""Maintains `live_purchase_matches`: receipt and payment pairs for the same purchase line, at most 45 days apart."""
