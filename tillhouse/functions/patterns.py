"""LIKE pattern helpers: `%` matches any number of characters, `_` matches one, and a backslash escapes the next."""


def contains_pattern(term: str) -> str:
    """Build a LIKE pattern that matches `term` anywhere in a string. A null term matches everything.

    Spark allows a backslash only before a wildcard or another backslash, so all other backslashes are removed.
    """
    return rf"regexp_replace(concat_ws('', '%', {term}, '%'), r'(?s)(\\[\\%_])|\\(.)', '$1$2')"


def has_wildcards(term: str) -> str:
    """Check whether `term` contains a wildcard or escape character."""
    return rf"{term} RLIKE r'[\\%_]'"


def longest_literal(term: str) -> str:
    """Extract the longest literal substring of `term`. Every string that matches the term contains it."""
    literals = rf"split(coalesce({term}, ''), r'[\\%_]')"
    return f"array_max(transform({literals}, run -> struct(length(run) AS size, run AS text))).text"
