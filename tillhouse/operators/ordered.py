"""Row numbers, running totals and as-of values over groups of any size.

A window function sends each group to one task. Here rows are range-partitioned into evenly sized partitions (slices)
instead, so a large group spans many partitions. Each partition is scanned independently, and per-partition summary
rows carry the state across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.workspace import pin

POSITION = "position"
_SLICE = "_slice"
_ROW = "_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over either the preceding or the following rows of a group, excluding the current row."""

    column: str
    fold: Callable[[str], Column]
    slice_summary: Column
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(column: str) -> RunningAggregate:
    """Build an aggregate for the sum of `column` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        column,
        F.sum,
        F.sum(column),
        lambda local, carry: F.coalesce(local + carry, local, carry, F.lit(0)),
    )


def max_before(column: str) -> RunningAggregate:
    """Build an aggregate for the maximum of `column` over the preceding rows."""
    return RunningAggregate(column, F.max, F.max(column), F.greatest)


def last_before(column: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value of `column` in the preceding rows."""
    return RunningAggregate(
        column, _last_non_null, F.max_by(column, _row_if_not_null(column)), F.coalesce
    )


def first_after(column: str) -> RunningAggregate:
    """Build an aggregate for the first non-null value of `column` in the following rows."""
    return RunningAggregate(
        column,
        _last_non_null,
        F.min_by(column, _row_if_not_null(column)),
        F.coalesce,
        looks_ahead=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed in `order` within each group of non-null `keys`.

    Without keys, all rows form one group. `order` should be a total ordering, since tied rows share a partition.
    """
    partitioned = _range_partition(
        rows if keys else rows.withColumn("_group", F.lit(0)), [*keys, *order]
    )
    keys = list(keys) or ["_group"]

    summaries = partitioned.groupBy(*keys, _SLICE).agg(
        *(agg.slice_summary.alias(name) for name, agg in aggregates.items())
    )
    carryover = summaries.select(
        *keys,
        _SLICE,
        F.count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        *(
            agg.fold(name)
            .over(_build_directional_window(keys, _SLICE, agg))
            .alias(f"_far_{name}")
            for name, agg in aggregates.items()
        ),
    ).filter("_slices > 1")

    local_aggregates = partitioned.withColumns(
        {
            name: agg.fold(agg.column).over(
                _build_directional_window([*keys, _SLICE], _ROW, agg)
            )
            for name, agg in aggregates.items()
        }
    )
    # Only a partition's first and last groups can span partitions, so `carryover` has at most two rows per partition.
    return (
        local_aggregates.join(F.broadcast(carryover), [*keys, _SLICE], "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_far_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .select(*rows.columns, *aggregates)
    )


def number_rows(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add `position`, a 1-based row number in `order`. The rows are materialized, so numbers are stable on retry."""
    partitioned = _range_partition(rows, order)
    partition_stats = {
        row[_SLICE]: row
        for row in partitioned.groupBy(_SLICE).agg(F.min(_ROW), F.count("*")).collect()
    }
    offsets, total_rows = [], 0
    for partition_id in range(max(partition_stats, default=0) + 1):
        _, first_row_id, row_count = partition_stats.get(
            partition_id, (partition_id, 0, 0)
        )
        offsets.append(f"{total_rows + 1 - first_row_id}L")
        total_rows += row_count
    return partitioned.select(
        *rows.columns,
        F.expr(f"{_ROW} + array({', '.join(offsets)})[{_SLICE}] AS {POSITION}"),
    )


def _range_partition(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort the rows, adding partition and row IDs.

    There is at most one partition ID per shuffle partition. Materializing freezes the sampled range boundaries.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return pin(
        sorted_rows.select(
            "*",
            F.spark_partition_id().alias(_SLICE),
            F.monotonically_increasing_id().alias(_ROW),
        )
    )


def _build_directional_window(
    partition_keys: Sequence[str], order: str, aggregate: RunningAggregate
) -> WindowSpec:
    sort_order = F.desc(order) if aggregate.looks_ahead else order
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(column: str) -> Column:
    return F.last(column, ignorenulls=True)


def _row_if_not_null(column: str) -> Column:
    return F.expr(f"IF(`{column}` IS NULL, NULL, {_ROW})")
