"""Validation rules and violation reports for feed rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.conditions import BILLABLE, one_of
from tillhouse.plans.keys import with_customer_id, with_product_id
from tillhouse.schemas import FEED_LAYOUTS, GENDERS, ORDER_STATUSES, Tables

PURCHASE_REQUIRED = (
    "item_num",
    "date",
    "quantity",
    "vend_price",
    "bank_account",
    "vend_bank_account",
)
SALES_REQUIRED = (
    "order_num",
    "item_num",
    "quantity",
    "created_date",
    "customer_num",
    "status",
)
BILLING_REQUIRED = (
    "invoice_line_amount",
    "invoice_date",
    "customer_bank_account",
    "bank_account",
)


class ValidationRule(NamedTuple):
    """A named SQL predicate that is true when a row violates the rule. Rows with only warnings still load."""

    name: str
    broken_if: str
    bad_value: str = "NULL"
    severity: str = "error"


def _build_not_null_rules(*columns: str, where: str = "true") -> list[ValidationRule]:
    return [
        ValidationRule(f"missing_{column}", f"{where} AND `{column}` IS NULL")
        for column in columns
    ]


_KNOWN_ITEM_RULE = ValidationRule(
    "unknown_item", "item_num IS NOT NULL AND product_id IS NULL", "item_num"
)

RULES = {
    "customers": [
        *_build_not_null_rules(*FEED_LAYOUTS["customers"].names),
        ValidationRule("bad_gender", f"NOT {one_of('gender', GENDERS)}", "gender"),
    ],
    "products": _build_not_null_rules(*FEED_LAYOUTS["products"].names),
    "purchases": [
        *_build_not_null_rules(*PURCHASE_REQUIRED),
        _KNOWN_ITEM_RULE,
        ValidationRule("missing_purch_num", "purch_num IS NULL", severity="warning"),
    ],
    "sales": [
        *_build_not_null_rules(*SALES_REQUIRED),
        *_build_not_null_rules(*BILLING_REQUIRED, where=BILLABLE),
        ValidationRule(
            "bad_status", f"NOT {one_of('status', ORDER_STATUSES)}", "status"
        ),
        _KNOWN_ITEM_RULE,
        ValidationRule(
            "unknown_customer",
            "customer_num IS NOT NULL AND customer_id IS NULL",
            "customer_num",
        ),
    ],
}

# Reject otherwise valid rows at load time because their values cannot be stored.
STORAGE_LIMIT_RULES = {
    "purchases": [
        ValidationRule(
            "amount_overflow",
            "try_multiply(coalesce(quantity, 0), coalesce(vend_price, 0)) IS NULL",
        )
    ]
}

_ID_LOOKUPS = {
    "purchases": [with_product_id],
    "sales": [with_product_id, with_customer_id],
}


def validate_rows(
    tables: Tables,
    feed: str,
    rows: DataFrame,
    extra_rules: Sequence[ValidationRule] = (),
) -> DataFrame:
    """Add the looked-up ids, `is_data`, and `error`: the row's parse error, or else its first failed error-level rule.

    `rows` are either parsed CSV lines, including headers, or the rows of a typed feed table.
    """
    if "line_no" not in rows.columns:
        rows = rows.selectExpr("*", "bigint(NULL) AS line_no")
    is_data = "NOT line_no <=> 1"
    parse_error = "error" if "error" in rows.columns else "NULL"
    error_rules = [
        rule for rule in (*RULES[feed], *extra_rules) if rule.severity == "error"
    ]
    when_clauses = " ".join(
        f"WHEN {rule.broken_if} THEN '{rule.name}'" for rule in error_rules
    )
    rows_with_ids = _with_ids(tables, feed, rows)
    return rows_with_ids.selectExpr(
        *(column for column in rows_with_ids.columns if column != "error"),
        f"{is_data} AS is_data",
        f"coalesce({parse_error}, IF({is_data}, CASE {when_clauses} END, NULL)) AS error",
    )


def find_rows_with_violations(tables: Tables, feed: str, rows: DataFrame) -> DataFrame:
    """Return the typed rows that violate any rule, with all violations in `faults` and the rule names in `rules`."""
    violation_exprs = ", ".join(
        f"IF({rule.broken_if}, "
        f"struct('{rule.name}' AS rule, string({rule.bad_value}) AS bad_value, '{rule.severity}' AS severity), NULL)"
        for rule in RULES[feed]
    )
    return (
        _with_ids(tables, feed, rows)
        .filter(" OR ".join(f"({rule.broken_if})" for rule in RULES[feed]))
        .selectExpr("*", f"array_compact(array({violation_exprs})) AS faults")
        .selectExpr("*", "faults.rule AS rules")
    )


def filter_error_rows(rows_with_violations: DataFrame) -> DataFrame:
    """Filter `find_rows_with_violations` output to the rows to quarantine: those that would get their file rejected."""
    return rows_with_violations.filter("array_contains(faults.severity, 'error')")


def _with_ids(tables: Tables, feed: str, rows: DataFrame) -> DataFrame:
    for id_lookup in _ID_LOOKUPS.get(feed, []):
        rows = id_lookup(rows, tables)
    return rows
