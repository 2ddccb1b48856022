"""Stock on hand and account balances, computed from the inventory and finance ledgers.

Stock receipts are positive and issues are negative. An account's debit is the amount it received; its credit is the
amount it sent, negated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.schemas import Tables


def on_hand(tables: Tables) -> DataFrame:
    """Return stock on hand for each product with at least one inventory transaction."""
    return (
        tables["inventory_transaction"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("on_hand"))
    )


def account_debit(tables: Tables) -> DataFrame:
    """Return the total received per account, including unregistered accounts."""
    return _sum_amount_by_account(tables, "to_bank_account")


def account_credit(tables: Tables) -> DataFrame:
    """Return the total sent per account, including unregistered accounts. Amounts keep their posted sign."""
    return _sum_amount_by_account(tables, "from_bank_account")


def account_entries(postings: DataFrame) -> DataFrame:
    """Unpivot each finance posting into a `debit` row for the receiver and a `credit` row for the sender, in one scan."""
    stack_expr = (
        "stack(2, to_bank_account, amount, NULL, from_bank_account, NULL, -amount)"
    )
    return postings.selectExpr("*", f"{stack_expr} AS (bank_account, debit, credit)")


def account_totals(postings: DataFrame) -> DataFrame:
    """Return total debit and credit per `account_num`, each null if the account has no postings on that side."""
    return (
        account_entries(postings)
        .groupBy(F.expr("bank_account AS account_num"))
        .agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    )


def bank_balance(tables: Tables) -> DataFrame:
    """Return every registered account with its debit and credit totals.

    The shop's own accounts appear on every posting, so the ledger is aggregated before the join to avoid skew.
    """
    totals = account_totals(tables["finance_transaction"])
    balances = skew_join(tables["bank_accounts"], totals, ["account_num"], "left")
    return balances.select("id", "name", "account_num", "debit", "credit")


def _sum_amount_by_account(tables: Tables, account_column: str) -> DataFrame:
    return (
        tables["finance_transaction"]
        .groupBy(F.expr(f"{account_column} AS bank_account"))
        .agg(F.sum("amount").alias("amount"))
    )
