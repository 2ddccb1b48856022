"""Post feed rows to a ledger. A row that matches an existing posting updates only its quantity or amount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.loads.intake import upserted
from tillhouse.operators.ordered import POSITION
from tillhouse.schemas import MONEY, STOCK, Tables
from tillhouse.sources.store import Changes

_CORRECTED_COLUMN = {STOCK: "quantity", MONEY: "amount"}


def post_to_ledger(
    tables: Tables,
    ledger: str,
    document_key: str,
    source: DataFrame,
    exprs: Sequence[str],
) -> Changes:
    """Upsert into `ledger` by `document_key` and product; `exprs` are SQL expressions that map a row to a posting.

    The upserted postings also include `last_seq`, the sequence number of the last feed row applied to them.
    """
    postings = source.selectExpr(POSITION, "last_seq", "product_id", *exprs)
    update_columns = [_CORRECTED_COLUMN[ledger], "last_seq"]
    return {
        ledger: upserted(
            tables, ledger, postings, [document_key, "product_id"], update_columns
        )
    }
