"""Publish tables to a store that enforces constraints, quarantining the rows that violate them."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import one_of
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.schemas import (
    ENFORCED_FOREIGN_KEYS,
    ENUMERATIONS,
    OPERATIONAL,
    REQUIRED_TABLES,
    UNIQUE_KEYS,
    Tables,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.constraints import (
    ConstraintViolationError,
    ConstraintError,
    Rules,
)
from tillhouse.sources.store import Changes, Replace, Store
from tillhouse.workspace import pin

PUBLISHED_TABLES = [table for table in OPERATIONAL if table in REQUIRED_TABLES]


def publish_checked(tables: Tables, target: Store) -> Store:
    """Atomically commit the business tables to the checked store `target`.

    If validation fails, invalid rows are written in full, as JSON, to `row_quarantine` in the same commit as the rest.
    """
    try:
        return target.commit(
            {table: Replace(tables[table]) for table in PUBLISHED_TABLES}
        )
    except ConstraintViolationError as error:
        violations = find_invalid_rows(tables, error.passed)
        non_empty_violations = {
            table: df for table, df in violations.items() if not df.isEmpty()
        }
        return target.commit_without(
            error, non_empty_violations, _build_quarantine_changes(tables, violations)
        )
    except ConstraintError:
        # A null or duplicate id aborts the commit before any rule is checked, so there are no results to reuse.
        violations = find_invalid_rows(tables)
        valid_changes = {
            table: Replace(_drop_invalid_rows(tables[table], df))
            for table, df in violations.items()
        }
        return target.commit(
            valid_changes | _build_quarantine_changes(tables, violations)
        )


def find_invalid_rows(tables: Tables, passed: Rules = ()) -> dict[str, DataFrame]:
    """Return the `id` and first failure `reason` of each invalid row, per table, validating parent tables first.

    Reasons are 'bad_value', 'missing_parent' (no valid parent row) and 'repeated_key' (an otherwise valid row with a
    lower id shares a unique key). Checks are skipped for rules that the full tables have already `passed`.
    """
    parents = {
        table: {key.parent for key in ENFORCED_FOREIGN_KEYS if key.table == table}
        for table in PUBLISHED_TABLES
    }
    sorter, violations = TopologicalSorter(parents), {}
    sorter.prepare()
    while ready := sorter.get_ready():
        tasks = {
            table: partial(_find_table_violations, tables, table, violations, passed)
            for table in ready
        }
        violations = violations | run_concurrently(tables[ready[0]].sparkSession, tasks)
        sorter.done(*ready)
    return violations


def _find_table_violations(
    tables: Tables, table: str, parent_violations: dict[str, DataFrame], passed: Rules
) -> DataFrame:
    def get_pending_rules(rules: Rules) -> list[tuple]:
        return [rule for rule in rules if rule[0] == table and rule not in passed]

    bad_value_checks = [
        f"NOT {one_of(column, allowed)}"
        for _, column, allowed in get_pending_rules(ENUMERATIONS)
    ]
    unique_keys = [columns for _, columns in get_pending_rules(UNIQUE_KEYS)]
    foreign_keys = [key for key in ENFORCED_FOREIGN_KEYS if key.table == table]
    pending_fks = [
        key
        for key in foreign_keys
        if key not in passed or not parent_violations[key.parent].isEmpty()
    ]

    df = tables[table]
    for key in pending_fks:
        valid_parents = _drop_invalid_rows(
            tables[key.parent], parent_violations[key.parent]
        )
        parent_keys = valid_parents.selectExpr(
            f"{key.parent_column} AS {key.column}", f"true AS found_{key.column}"
        ).dropna()
        df = skew_join(df, parent_keys, [key.column], "left")
    # A null foreign key passes the store's check, but matches no parent row.
    orphan_checks = [
        f"found_{key.column} IS NULL" if key in pending_fks else f"{key.column} IS NULL"
        for key in foreign_keys
    ]
    has_bad_value, is_orphan = (
        F.expr(" OR ".join(conditions) or "false")
        for conditions in (bad_value_checks, orphan_checks)
    )
    flagged_df = df.withColumn(
        "reason", F.when(has_bad_value, "bad_value").when(is_orphan, "missing_parent")
    )
    invalid_df = flagged_df.filter(has_bad_value | is_orphan)
    if pending_fks and unique_keys:
        flagged_df = pin(
            flagged_df.select("id", "reason", *sorted(set().union(*unique_keys)))
        )
        invalid_df = flagged_df.filter("reason IS NOT NULL")

    violations = invalid_df.select("id", "reason")
    if unique_keys:
        duplicate_ids = union_all(
            _find_duplicate_row_ids(flagged_df.filter("reason IS NULL"), columns)
            for columns in unique_keys
        ).distinct()
        violations = violations.union(duplicate_ids.selectExpr("id", "'repeated_key'"))
    return _pin_findings(violations)


def _find_duplicate_row_ids(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    df = df.dropna(subset=list(key))
    duplicate_keys = (
        df.groupBy(*key)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        skew_join(df, _pin_findings(duplicate_keys), key)
        .filter("id > first_id")
        .select("id")
    )


def _pin_findings(findings: DataFrame) -> DataFrame:
    """Materialise `findings` so joins avoid shuffling the other table if there are few, or scanning it if none."""
    pinned = pin(findings)
    return pinned.limit(0) if pinned.isEmpty() else pinned


def _build_quarantine_changes(
    tables: Tables, violations: dict[str, DataFrame]
) -> Changes:
    quarantine_df = union_all(
        tables[table]
        .selectExpr("id", "struct(*) AS row")
        .join(table_violations, "id")
        .selectExpr(
            f"'{table}' AS table_name",
            "id AS row_id",
            "reason",
            "to_json(row) AS row_json",
        )
        for table, table_violations in violations.items()
    )
    return {"row_quarantine": Replace(quarantine_df)}


def _drop_invalid_rows(df: DataFrame, violations: DataFrame) -> DataFrame:
    return df.join(violations, "id", "left_anti")
