"""Constraint validation for commits, run after the data files are written and before they become visible."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import one_of
from tillhouse.operators.joins import skew_join
from tillhouse.schemas import (
    ENFORCED_FOREIGN_KEYS,
    ENUMERATIONS,
    UNIQUE_KEYS,
    Tables,
    id_columns,
)
from tillhouse.session import run_concurrently

Rules = Collection[tuple]
"""Entries of `ENUMERATIONS`, `UNIQUE_KEYS` and `ENFORCED_FOREIGN_KEYS`."""


class ConstraintError(ValueError):
    """Raised when a commit would violate the constraints listed in the message. Nothing is published."""


class ConstraintViolationError(ConstraintError):
    """Raised when the ids are valid but declared constraints are violated.

    Carries the rules that `passed` and the tables already `written`.
    """

    def __init__(self, message: str, passed: Rules = ()):
        super().__init__(message)
        self.passed = passed
        self.written = {}


def max_id_aggregates(table: str) -> list[Column]:
    """Return aggregate expressions for the maximum of each id column in `table`, floored at 0."""
    return [
        F.expr(f"greatest(max({column}), 0) AS {column}")
        for column in id_columns(table)
    ]


def validate_and_get_id_bounds(
    df: DataFrame, table: str
) -> tuple[int | None, dict[str, int]]:
    """Return the minimum id and the `max_id_aggregates` values. Raise `ConstraintError` on null or duplicate ids."""
    per_id_df = df.groupBy(F.col("id").alias("own_id")).agg(
        F.count("id").alias("uses"), *max_id_aggregates(table)
    )
    invalid_id_expr = F.expr(
        "min(IF(uses = 1, NULL, coalesce(string(own_id), 'null')))"
    )
    invalid_id, min_id, *max_ids = per_id_df.agg(
        invalid_id_expr, F.min("own_id"), *max_id_aggregates(table)
    ).first()
    if invalid_id:
        raise ConstraintError(
            f"{table} needs distinct ids that are not null, which {invalid_id} is not"
        )
    return min_id, dict(zip(id_columns(table), max_ids))


def validate_constraints(
    snapshot: Tables,
    changes: Mapping[str, DataFrame],
    replaced_tables: Collection[str],
    passed: Rules = (),
) -> None:
    """Raise a `ConstraintViolationError` listing every enum, unique key and foreign key violated by `changes`.

    `snapshot` is the post-commit state. Its unchanged rows are known to be valid and are only used for lookups,
    unless their parent table was replaced or the referenced key may have changed. Rules in `passed` are skipped.
    """
    violations = _find_violations(snapshot, changes, replaced_tables)
    checks = {
        (rule, message): df.first
        for rule, message, df in violations
        if rule not in passed
    }
    samples = run_concurrently(snapshot["product"].sparkSession, checks)
    if failures := {
        rule: f"{message}, as in {row.asDict()}"
        for (rule, message), row in samples.items()
        if row
    }:
        raise ConstraintViolationError(
            "; ".join(failures.values()),
            {*passed, *(rule for rule, _ in samples if rule not in failures)},
        )


def _find_violations(
    snapshot: Tables, changes: Mapping[str, DataFrame], replaced_tables: Collection[str]
) -> Iterator[tuple[tuple, str, DataFrame]]:
    for rule in ENUMERATIONS:
        table, column, allowed_values = rule
        if table in changes:
            values_df = changes[table].select(column)
            yield rule, f"{table}.{column} has a bad value", values_df.filter(
                f"NOT {one_of(column, allowed_values)}"
            )

    for rule in UNIQUE_KEYS:
        table, columns = rule
        if table in changes:
            keys_df = snapshot[table].select(*columns).dropna()
            if table not in replaced_tables:
                keys_df = skew_join(
                    keys_df,
                    changes[table].select(*columns).distinct(),
                    columns,
                    "left_semi",
                )
            duplicates_df = keys_df.groupBy(*columns).count().filter("count > 1")
            yield rule, f"{table} repeats its key ({', '.join(columns)})", duplicates_df

    for fk in ENFORCED_FOREIGN_KEYS:
        may_be_orphaned = fk.parent in replaced_tables or (
            fk.parent in changes and fk.parent_column != "id"
        )
        child_df = snapshot[fk.table] if may_be_orphaned else changes.get(fk.table)
        if child_df is not None:
            parent_keys_df = (
                snapshot[fk.parent]
                .selectExpr(f"{fk.parent_column} AS {fk.column}")
                .dropna()
            )
            orphans_df = (
                child_df.select(fk.column)
                .dropna()
                .distinct()
                .join(parent_keys_df, fk.column, "left_anti")
            )
            yield fk, f"{fk.table}.{fk.column} points to no {fk.parent}", orphans_df
