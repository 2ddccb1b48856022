"""Physical table layout, designed so that a change rewrites only the affected partitions.

A table with a range column is range-partitioned on it and sorted within each partition, so changed ids map to their
directories without a scan. Appends add directories, and those of similar size are compacted once several have
accumulated, so that each row is rewritten only a logarithmic number of times.
"""

from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast
from tillhouse.paths import SharedPath
from tillhouse.schemas import RANGE_COLUMNS
from tillhouse.sources.footers import read_row_groups

# A few hundred megabytes of ledger rows. Partitions written with another range width are rewritten by the next merge.
IDS_PER_RANGE = 1 << 24
FOLDERS_PER_PACK = 8
# Skip the shuffle only if output files would average at least this many rows. Smaller files cost more than the shuffle.
MIN_ROWS_PER_FILE = 50_000
COMPRESSION = "zstd"


def write_partitions(
    rows: DataFrame, table: str, folder: str, unshuffled_df: DataFrame | None = None
) -> list[str]:
    """Write `rows` to the new directory `folder` and return the output paths.

    For range-partitioned tables, `unshuffled_df` supplies additional rows that are written without a shuffle.
    """
    if table not in RANGE_COLUMNS:
        rows.write.parquet(folder, compression=COMPRESSION)
        return [folder]
    partition_col = _partition_column_name()
    range_col = RANGE_COLUMNS[table]
    output_df = rows.withColumn(partition_col, id_range_partition(range_col)).hint(
        "rebalance", partition_col
    )
    if unshuffled_df is not None:
        output_df = output_df.unionByName(
            unshuffled_df.withColumn(partition_col, id_range_partition(range_col))
        )
    output_df.sortWithinPartitions(partition_col, range_col).write.partitionBy(
        partition_col
    ).parquet(folder, compression=COMPRESSION)
    partitions = [
        name
        for name in SharedPath(rows.sparkSession, folder).stems("")
        if name.startswith(partition_col)
    ]
    if not partitions:
        # An empty partitioned write produces no files, so write one from which other readers can infer the schema.
        partitions = [f"{partition_col}=0"]
        rows.limit(0).write.parquet(f"{folder}/{partitions[0]}")
    return sorted((f"{folder}/{name}" for name in partitions), key=range_of)


def should_write_without_shuffle(df: DataFrame, table: str) -> bool:
    """Return whether `df` is large, and clustered so that one file per task and id range would not create small files.

    Rows are counted with a scan only if the Parquet footer statistics are inconclusive.
    """
    if table not in RANGE_COLUMNS or fits_broadcast(df):
        return False
    range_col = RANGE_COLUMNS[table]
    if (row_groups := read_row_groups(df, [range_col])) is not None:
        file_limit = sum(group.rows for group in row_groups) // MIN_ROWS_PER_FILE
        if not file_limit:
            return False
        if (
            _estimate_max_files(
                [group.bounds[range_col] for group in row_groups],
                df.rdd.getNumPartitions(),
            )
            <= file_limit
        ):
            return True
    task_ranges_df = df.select(
        F.spark_partition_id().alias("task"), id_range_partition(range_col).alias("ids")
    )
    (rows_per_file,) = (
        task_ranges_df.groupBy("task", "ids").count().agg(F.avg("count")).first()
    )
    return (rows_per_file or 0) >= MIN_ROWS_PER_FILE


def id_range_partition(range_col: str) -> Column:
    """Return an expression that maps an id to its range partition number."""
    return F.expr(f"coalesce({range_col}, 0) div {IDS_PER_RANGE}")


def range_of(path: str) -> int | None:
    """Return the range partition number of `path`, or None if it may contain any id."""
    _, is_partitioned, range_id = path.rpartition("/")[2].partition(
        f"{_partition_column_name()}="
    )
    return int(range_id) if is_partitioned else None


def find_affected_paths(
    table: str, paths: Sequence[str], changed: DataFrame, keys: Collection[str]
) -> list[str]:
    """Return the paths that may contain a key in `changed`. Collects one value per affected range to the driver."""
    range_col = RANGE_COLUMNS.get(table)
    existing_ranges = set(map(range_of, paths))
    if range_col not in keys or existing_ranges <= {None}:
        return list(paths)
    affected_ranges = {
        None,
        *(
            range_id
            for (range_id,) in changed.select(id_range_partition(range_col))
            .distinct()
            .collect()
        ),
    }
    return [path for path in paths if range_of(path) in affected_ranges]


def find_paths_to_compact(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Select the most recent directories of the latest range partition for compaction.

    The selection starts at the first directory that is no larger than all later ones combined.
    """
    candidates = [path for path in paths if range_of(path) == range_of(paths[-1])]
    if len(candidates) < FOLDERS_PER_PACK:
        return []
    sizes = [SharedPath(spark, path).size() for path in candidates]
    start_indices = range(len(candidates) - FOLDERS_PER_PACK + 1)
    return next(
        (
            candidates[start:]
            for start in start_indices
            if sizes[start] <= sum(sizes[start + 1 :])
        ),
        [],
    )


def _estimate_max_files(bounds: Sequence[tuple[int, int]], num_tasks: int) -> int:
    """Return an upper bound on the file count of a shuffle-free write, given each row group's id `bounds`."""
    # Truncate the quotient toward zero to match `id_range_partition`.
    spans = [
        [int(Fraction(bound, IDS_PER_RANGE)) for bound in min_max] for min_max in bounds
    ]
    num_ranges = max(last for _, last in spans) - min(first for first, _ in spans) + 1
    return min(num_tasks * num_ranges, sum(last - first + 1 for first, last in spans))


def _partition_column_name() -> str:
    return f"id_div_{IDS_PER_RANGE}"
