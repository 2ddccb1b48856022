"""Batch substring search that avoids a cross join of search terms and rows."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.patterns import (
    contains_pattern,
    has_wildcards,
    longest_literal,
)
from tillhouse.operators.joins import skew_join
from tillhouse.workspace import pin

ANCHOR_LENGTH = 4
MAX_DIRECT_SEARCH_ANCHORS = 500


def search(
    rows: DataFrame,
    columns: Sequence[str],
    terms: DataFrame,
    max_direct_anchors: int = MAX_DIRECT_SEARCH_ANCHORS,
) -> DataFrame:
    """Pair each distinct `search_term` with every row where one of `columns` contains it, honoring LIKE wildcards.

    Every match contains the term's anchor, a short n-gram from its longest literal substring. Rows are equi-joined
    to the terms on the anchors they contain, and only those candidates are tested against the full pattern. A term
    without literal characters has an empty anchor, which matches every row.
    """
    anchored_terms = pin(
        terms.select("search_term")
        .distinct()
        .selectExpr("search_term", f"{longest_literal('search_term')} AS _literal")
        .selectExpr(
            "search_term",
            "_literal",
            f"IF({has_wildcards('search_term')}, {contains_pattern('search_term')}, NULL) AS _pattern",
            f"substr(_literal, 1 + greatest(length(_literal) - {ANCHOR_LENGTH}, 0) div 2, {ANCHOR_LENGTH}) AS _anchor",
        )
    )
    anchors = [
        anchor
        for (anchor,) in anchored_terms.select("_anchor")
        .distinct()
        .take(max_direct_anchors + 1)
    ]
    row_anchors = (
        _find_matching_anchors(anchors)
        if len(anchors) <= max_direct_anchors
        else _extract_candidate_substrings()
    )
    # Rebalance because names compress well, so a file split takes far more work than its size suggests.
    texts = rows.hint("rebalance").withColumn("_text", F.concat_ws(" ", *columns))
    indexed = texts.withColumn("_anchor", F.explode(row_anchors))
    match_condition = " OR ".join(
        f"IF(_pattern IS NULL, contains(`{column}`, _literal), `{column}` LIKE _pattern)"
        for column in columns
    )
    return (
        skew_join(indexed, anchored_terms, ["_anchor"])
        .filter(match_condition)
        .select("search_term", *rows.columns)
    )


def _find_matching_anchors(anchors: list[str]) -> Column:
    """Return the `anchors` found in the text. For a short list, this is cheaper than extracting all n-grams."""
    return F.filter(
        F.from_json(F.lit(json.dumps(anchors)), "array<string>"),
        lambda anchor: F.contains("_text", anchor),
    )


def _extract_candidate_substrings() -> Column:
    """Extract every n-gram of the text that could be an anchor. The cost is independent of the number of terms."""
    ngram_exprs = [
        f"regexp_extract_all(_text, '(?s)(?=(.{{{length}}})).', 1)"
        for length in range(1, ANCHOR_LENGTH + 1)
    ]
    return F.expr(f"array_distinct(concat(array(''), {', '.join(ngram_exprs)}))")
