"""Register the bank accounts referenced by purchase and sales rows, keeping the first bank name for each account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.upsert import insert_absent
from tillhouse.plans.keys import last_id
from tillhouse.schemas import Tables


def find_new_accounts(
    tables: Tables,
    *,
    purchases: DataFrame | None = None,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to insert into `bank_accounts`.

    Candidates take precedence in this order: purchases before sales, then by file order, and within a file all
    vendor or customer accounts before the shop's own.
    """
    feeds = enumerate([(purchases, "vend"), (sales, "customer")])
    candidates = union_all(
        _extract_account_candidates(rows, prefix, rank)
        for rank, (rows, prefix) in feeds
        if rows is not None
    )
    order_by = ["feed_rank", "file_seq", "is_own", "seq"]
    return insert_absent(
        tables["bank_accounts"],
        candidates,
        ["account_num"],
        order_by,
        last_id(tables, "bank_accounts"),
    )


def _extract_account_candidates(
    rows: DataFrame, prefix: str, feed_rank: int
) -> DataFrame:
    unpivot_expr = f"stack(2, false, {prefix}_bank_account, {prefix}_bank_name, true, bank_account, bank_name)"
    candidates = rows.selectExpr(
        f"{feed_rank} AS feed_rank",
        "file_name",
        "seq",
        f"{unpivot_expr} AS (is_own, account_num, name)",
    )
    file_order = rows.groupBy("file_name").agg(F.min("seq").alias("file_seq"))
    return skew_join(
        candidates.dropna(subset=["account_num", "name"]), file_order, ["file_name"]
    ).drop("file_name")
