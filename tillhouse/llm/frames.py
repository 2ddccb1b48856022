"""Helpers for DataFrames and Arrow record batches."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# With a few numeric columns per row, this gives a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def broadcast_if_small(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a materialised, narrow numeric DataFrame if its row count is within the limit.

    Broadcasting avoids shuffling the text on the other side of a join. Larger DataFrames are returned unchanged. If
    `df` just aggregates another DataFrame's rows into arrays, pass that source as `counted` to count it instead.
    """
    row_count = (df if counted is None else counted).count()
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Text data fills Spark's default 64 MB batches, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches of roughly `size` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        rows_per_slice = max(len(batch) * size // (4 * batch.nbytes + 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= size:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)
