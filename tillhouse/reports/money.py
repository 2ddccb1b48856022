"""Finance reports: account statements, receivables aging and unregistered accounts omitted from the bank balance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import age_band, month_of
from tillhouse.operators.joins import skew_join
from tillhouse.plans.ledgers import account_entries
from tillhouse.plans.lines import latest_created_date
from tillhouse.schemas import Tables


def account_statements(tables: Tables) -> DataFrame:
    """Return the opening balance, debit, credit and closing balance for each account and month with postings."""
    closing_balance = F.expr("sum(debit + credit)").over(
        Window.partitionBy("bank_account").orderBy("statement_month")
    )
    return (
        account_entries(tables["finance_transaction"])
        .groupBy(
            "bank_account", F.expr(f"{month_of('created_date')} AS statement_month")
        )
        .agg(
            F.expr("coalesce(sum(debit), 0) AS debit"),
            F.expr("coalesce(sum(credit), 0) AS credit"),
        )
        .withColumn("closing", closing_balance)
        .selectExpr(
            "bank_account",
            "statement_month",
            "closing - debit - credit AS opening",
            "debit",
            "credit",
            "closing",
        )
    )


def unregistered_accounts(tables: Tables) -> DataFrame:
    """Summarize debits, credits and activity for accounts that have postings but are missing from `bank_accounts`."""
    return (
        account_entries(tables["finance_transaction"])
        .groupBy("bank_account")
        .agg(
            F.expr("sum(debit) AS debit"),
            F.expr("sum(credit) AS credit"),
            F.expr(
                "count_if(debit IS NOT NULL OR from_bank_account != to_bank_account) AS postings"
            ),
            F.expr("max(created_date) AS last_date"),
        )
        .join(
            tables["bank_accounts"].selectExpr("account_num AS bank_account"),
            "bank_account",
            "left_anti",
        )
    )


def receivables_aging(tables: Tables) -> DataFrame:
    """Return the count and outstanding balance (`owed`) of orders not fully paid, per customer and invoice age band."""
    orders = tables["sales_order"]
    ledger = tables["finance_transaction"]
    invoice_totals = (
        tables["invoice_line"]
        .groupBy("invoice_id")
        .agg(F.expr("sum(amount) AS invoiced"))
    )
    payment_totals = ledger.groupBy(F.expr("sales_num AS order_num")).agg(
        F.expr("sum(amount) AS paid")
    )
    age_band_expr = age_band(
        "coalesce(invoice_date, created_date)", "today", (30, 60, 90)
    )
    return (
        skew_join(
            skew_join(orders, invoice_totals, ["invoice_id"]),
            payment_totals,
            ["order_num"],
            "left",
        )
        .withColumns(
            {
                "today": latest_created_date(orders),
                "owed": F.expr("invoiced - coalesce(paid, 0)"),
            }
        )
        .filter("owed > 0")
        .groupBy("customer_id", F.expr(f"{age_band_expr} AS age_band"))
        .agg(F.expr("count(*) AS order_count"), F.expr("sum(owed) AS owed"))
    )
