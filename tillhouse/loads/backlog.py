"""Load a backlog of sales files in batches, so an interruption loses only the commit in progress."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.loads.intake import (
    Accepted,
    ValidatedFeed,
    LoadResult,
    ChangeBuilder,
    summarize_file_validation,
    publish,
    validate_feed,
)
from tillhouse.loads.sales import ALL_POSTINGS, fold_sales, get_load_scope
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import with_running_aggregates, sum_before
from tillhouse.schemas import Tables
from tillhouse.sources.store import Append, Changes, Store
from tillhouse.workspace import pin


def load_sales_backlog(
    store: Store,
    rows: DataFrame,
    commits: int,
    change_builders: Sequence[ChangeBuilder] = ALL_POSTINGS,
) -> Iterator[LoadResult]:
    """Load the files not yet in `store` in up to `commits` batches, yielding a result after each commit.

    To resume after an interruption, reopen the store and call this again with the same feed. The final tables match
    those of a single uninterrupted load, apart from generated id values, even if rows from different files interleave.
    """
    if commits < 1:
        raise ValueError("commits must be at least 1")
    change_builders = [*change_builders, post_row_counts]
    validated = validate_feed(store, "sales", rows, get_load_scope(change_builders))
    valid_files = pin(
        summarize_file_validation(validated.rows, "sales")
        .filter("accepted")
        .select("file_name", "last_seq")
    )
    for start, end in pairwise(
        [None, *_compute_batch_boundaries(validated.files, commits), None]
    ):
        batch_files = validated.files.filter(_within("first_seq", start, end))
        pending_files = validated.files.filter(
            f"NOT ({_within('first_seq', None, end)})"
        )
        rows_in_range = _select_rows_in_batch_range(
            validated.rows, valid_files, batch_files, pending_files
        )
        aggregate_orders = partial(_aggregate_affected_orders, rows_in_range)
        result = publish(
            store,
            ValidatedFeed(rows_in_range, batch_files),
            aggregate_orders,
            change_builders,
        )
        store = result.store
        yield result


def post_row_counts(_: Tables, feed: Accepted) -> Changes:
    """Record how many feed rows this commit applies to each order, as a control total."""
    return {
        "order_load_counts": Append(
            feed.rows.groupBy("order_num").agg(F.expr("count(*) AS rows_applied"))
        )
    }


def _compute_batch_boundaries(files: DataFrame, commits: int) -> list[int]:
    """Return at most `commits` - 1 values of `first_seq` that split the accepted files into similarly sized batches."""
    accepted = files.filter("accepted AND total_rows > 0").select(
        "first_seq", "total_rows"
    )
    file_offsets = with_running_aggregates(
        accepted, [], ["first_seq"], rows_before=sum_before("total_rows")
    )
    # Assign each file to the batch that contains its midpoint.
    midpoint = (
        F.expr("rows_before + total_rows / 2")
        / accepted.agg(F.sum("total_rows")).scalar()
    )
    batch_starts = (
        file_offsets.withColumn("part", F.floor(midpoint * commits))
        .groupBy("part")
        .min("first_seq")
    )
    return sorted(start for _, start in batch_starts.collect())[1:]


def _select_rows_in_batch_range(
    rows: DataFrame,
    valid_files: DataFrame,
    batch_files: DataFrame,
    pending_files: DataFrame,
) -> DataFrame:
    """Return the rows of `batch_files` plus interleaved rows of other valid files; `is_due` is false for `pending_files`.

    Without the interleaved rows, a row in this batch could overwrite a later row that is already loaded, or take
    precedence over an earlier one.
    """
    file_states = valid_files.join(
        pending_files.selectExpr("file_name", "false AS is_due"), "file_name", "left"
    ).fillna(True)
    (min_seq,), (max_seq,) = (
        batch_files.agg(F.min("first_seq")).first(),
        file_states.filter("is_due").agg(F.max("last_seq")).first(),
    )
    rows_in_range = rows.filter(
        F.col("is_data") & F.col("seq").between(min_seq, max_seq)
    )
    return skew_join(rows_in_range, file_states.drop("last_seq"), ["file_name"])


def _aggregate_affected_orders(rows_in_range: DataFrame, own: DataFrame) -> DataFrame:
    return fold_sales(
        skew_join(
            rows_in_range,
            own.select("order_num").distinct(),
            ["order_num"],
            "left_semi",
        ),
        "is_due",
    )


def _within(column: str, start: int | None, end: int | None) -> str:
    predicates = [
        f"{column} {op} {bound}"
        for op, bound in ((">=", start), ("<", end))
        if bound is not None
    ]
    return " AND ".join(predicates) or "true"
