"""Date arithmetic on local timestamps, independent of the session time zone."""

from collections.abc import Sequence
from itertools import pairwise


def day_of(timestamp: str) -> str:
    """Cast `timestamp` to a date."""
    return f"CAST({timestamp} AS DATE)"


def week_of(timestamp: str) -> str:
    """Truncate `timestamp` to the first day of its week (Monday)."""
    return f"trunc({day_of(timestamp)}, 'week')"


def month_of(timestamp: str) -> str:
    """Truncate `timestamp` to the first day of its month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def days_between(start: str, end: str) -> str:
    """Count calendar days from `start` to `end`, ignoring the time of day."""
    return f"datediff({day_of(end)}, {day_of(start)})"


def age_band(timestamp: str, as_of: str, upper_bounds: Sequence[int]) -> str:
    """Bucket the days from `timestamp` to `as_of`; ascending `upper_bounds` of 7 and 30 give '0-7', '8-30' and '31+'."""
    age = days_between(timestamp, as_of)
    when_clauses = " ".join(
        f"WHEN {age} <= {high} THEN '{low + 1}-{high}'"
        for low, high in pairwise([-1, *upper_bounds])
    )
    return f"CASE {when_clauses} ELSE '{upper_bounds[-1] + 1}+' END"


def age_in_years(birth_date: str, as_of: str) -> str:
    """Compute the age at `as_of`, negative before birth. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = f"month({as_of}) * 100 + day({as_of}) < month({birth_date}) * 100 + day({birth_date})"
    return f"(year({as_of}) - year({birth_date}) - IF({before_birthday}, 1, 0))"
