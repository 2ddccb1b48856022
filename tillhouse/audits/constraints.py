"""Checks for the declared key, enum and not-null constraints, which Parquet does not enforce."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import BILLABLE, one_of
from tillhouse.loads.rules import BILLING_REQUIRED, PURCHASE_REQUIRED, SALES_REQUIRED
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.schemas import (
    ENUMERATIONS,
    FOREIGN_KEYS,
    OPERATIONAL,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    Tables,
)

Keys = Sequence[tuple[str, tuple[str, ...]]]
"""Unique keys as (table name, key columns) pairs."""

Requirements = Mapping[str, Mapping[str, Sequence[str]]]
"""Table name -> SQL predicate -> columns that must be non-null in the matching rows."""

REQUIRED_FOR_BILLING = {
    "purchase_feed": {"true": PURCHASE_REQUIRED},
    "sales_feed": {"true": SALES_REQUIRED, BILLABLE: BILLING_REQUIRED},
    "invoice_line": {"true": ("amount",)},
    "sales_order": {
        "invoice_id IS NOT NULL": (
            "invoice_date",
            "customer_bank_account",
            "bank_account",
        )
    },
}

REQUIRED_BY_SCHEMA = {
    table: {
        "true": [
            column
            for column in schema.names
            if column not in OPTIONAL_COLUMNS.get(table, ())
        ]
    }
    for table, schema in OPERATIONAL.items()
}


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return the non-null foreign key values that are missing from their parent table.

    Foreign keys that reference the same parent column are checked in a single anti join.
    """
    references = defaultdict(list)
    for key in FOREIGN_KEYS:
        values = tables[key.table].selectExpr(
            f"'{key.table}' AS table_name",
            f"'{key.column}' AS column_name",
            f"{_get_id_column(key.table)} AS row_id",
            f"{key.column} AS value",
        )
        references[key.parent, key.parent_column].append(
            values.filter("value IS NOT NULL")
        )

    def find_orphans_for_parent(parent: str, column: str) -> DataFrame:
        parent_keys = (
            tables[parent].selectExpr(f"{column} AS value").filter("value IS NOT NULL")
        )
        orphans = skew_join(
            union_all(references[parent, column]), parent_keys, ["value"], "left_anti"
        )
        return orphans.selectExpr(
            "table_name", "column_name", "row_id", "string(value) AS missing_value"
        )

    return union_all(find_orphans_for_parent(*parent) for parent in references)


def repeated_keys(tables: Tables, keys: Keys) -> DataFrame:
    """Return each duplicated value of a unique key with its row count. Keys containing a null are ignored."""
    return union_all(
        tables[table]
        .dropna(subset=list(columns))
        .groupBy(*columns)
        .count()
        .filter("count > 1")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{','.join(columns)}' AS key_name",
            f"array({', '.join(f'string({column})' for column in columns)}) AS key_value",
            "count AS row_count",
        )
        for table, columns in keys
    )


def summarise_duplicate_keys(
    tables: Tables, keys: Keys, duplicates: DataFrame
) -> DataFrame:
    """Count checked rows, duplicated values and surplus rows per key, including keys with no duplicates.

    `duplicates` is the output of `repeated_keys`.
    """
    count_exprs = defaultdict(list)
    for table, columns in keys:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        count_exprs[table].append(
            f"'{','.join(columns)}' AS key_name, count_if({all_not_null}) AS checked_rows"
        )
    return (
        union_all(
            [_aggregate_tables(tables, count_exprs), duplicates.drop("key_value")]
        )
        .groupBy("table_name", "key_name")
        .agg(
            F.expr("sum(checked_rows) AS checked_rows"),
            F.expr("count(row_count) AS repeated_keys"),
            F.expr("coalesce(sum(row_count - 1), 0) AS surplus_rows"),
        )
    )


def count_enum_values(tables: Tables) -> DataFrame:
    """Count each non-null value in the enum columns and flag whether it is allowed."""
    enum_values = union_all(
        tables[table]
        .filter(f"{column} IS NOT NULL")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS found_value",
            f"{_get_id_column(table)} AS row_id",
            f"{one_of(column, allowed)} AS allowed",
        )
        for table, column, allowed in ENUMERATIONS
    )
    return enum_values.groupBy("table_name", "column_name", "found_value").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(row_id) AS first_row_id"),
        F.expr("bool_and(allowed) AS allowed"),
    )


def count_missing_values(tables: Tables, requirements: Requirements) -> DataFrame:
    """Count checked rows and nulls per required column, including columns with no nulls."""
    count_exprs = {
        table: [
            f"""'{column}' AS column_name,
                count_if({predicate}) AS checked_rows,
                count_if({predicate} AND `{column}` IS NULL) AS null_rows,
                min(IF({predicate} AND `{column}` IS NULL, {_get_id_column(table)}, NULL)) AS first_row_id"""
            for predicate, columns in columns_by_predicate.items()
            for column in columns
        ]
        for table, columns_by_predicate in requirements.items()
    }
    return _aggregate_tables(tables, count_exprs)


def _aggregate_tables(
    tables: Tables, aggregates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per list of SQL aggregate expressions, scanning each table once."""
    return union_all(
        tables[table]
        .selectExpr(
            f"array({', '.join(f'struct({select_list})' for select_list in select_lists)}) AS findings"
        )
        .selectExpr(f"'{table}' AS table_name", "inline(findings)")
        for table, select_lists in aggregates.items()
    )


def _get_id_column(table: str) -> str:
    return SCHEMAS[table].names[0]
