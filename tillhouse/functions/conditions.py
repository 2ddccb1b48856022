"""SQL predicates shared across jobs."""

from collections.abc import Iterable

from tillhouse.schemas import BILLABLE_STATUSES


def one_of(column: str, values: Iterable[str]) -> str:
    """Build an IN predicate that checks whether `column` exactly matches one of `values`."""
    literals = ", ".join(f"'{value}'" for value in values)
    return f"{column} IN ({literals})"


BILLABLE = one_of("status", BILLABLE_STATUSES)
