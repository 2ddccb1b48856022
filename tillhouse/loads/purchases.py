"""The purchase load: each row records a stock receipt and a vendor payment."""

from pyspark.sql import DataFrame

from tillhouse.loads.accounts import find_new_accounts
from tillhouse.loads.intake import Accepted, LoadResult, publish, validate_feed
from tillhouse.loads.ledgers import post_to_ledger
from tillhouse.operators.upsert import first, fold_feed, last
from tillhouse.schemas import MONEY, STOCK, Tables
from tillhouse.sources.store import Append, Changes, Store


def load_purchases(store: Store, rows: DataFrame) -> LoadResult:
    """Load typed rows or parsed lines of purchase files into the bank accounts and both ledgers in a single commit."""
    builders = [_append_accounts, _post_receipts, _post_payments]
    return publish(
        store, validate_feed(store, "purchases", rows), _aggregate_purchases, builders
    )


def _aggregate_purchases(rows: DataFrame) -> DataFrame:
    return fold_feed(
        rows,
        ["purch_num", "product_id"],
        created_date=first("date"),
        from_bank_account=first("bank_account"),
        to_bank_account=first("vend_bank_account"),
        quantity=last("quantity"),
        amount=last("quantity * vend_price"),
    )


def _append_accounts(tables: Tables, feed: Accepted) -> Changes:
    return {"bank_accounts": Append(find_new_accounts(tables, purchases=feed.rows))}


def _post_receipts(tables: Tables, feed: Accepted) -> Changes:
    posting_exprs = ["purch_num", "'RECEIPT' AS type", "created_date", "quantity"]
    return post_to_ledger(tables, STOCK, "purch_num", feed.folded, posting_exprs)


def _post_payments(tables: Tables, feed: Accepted) -> Changes:
    posting_exprs = [
        "purch_num",
        "'ISSUED' AS type",
        "created_date",
        "amount",
        "from_bank_account",
        "to_bank_account",
    ]
    return post_to_ledger(tables, MONEY, "purch_num", feed.folded, posting_exprs)
