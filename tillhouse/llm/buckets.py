"""Self-joins on a bucket key that never shuffle row pairs or load a large bucket into a single task.

The rows of a bucket are co-located and compared in memory, and the task emits only the comparison results. A skewed
bucket is split into tiles, and each pair of tiles becomes a separate group, so every pair of rows is still compared
exactly once.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import rebatch_by_bytes
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import pin

# Approximate rows sampled per tile to estimate bucket sizes. Affects partitioning, not which pairs are compared.
PROBES_PER_TILE = 64
CHUNK_BYTES = 1 << 20


def compare_within_buckets(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply `compare` to the groups of `members`, which has `bucket`, `node` and any payload columns.

    `compare` receives batches of complete groups, sorted by `group`, with a `side` column in place of `bucket`. It must
    compare exactly those pairs of rows that share a group and whose sides sum to zero.
    """
    sample_step = max(tile_rows // PROBES_PER_TILE, 1)
    sampled = members.filter(
        f"pmod(xxhash64('probe', node), {sample_step}) = 0"
    ).groupBy("bucket")
    skewed = pin(
        sampled.agg(
            F.expr(f"int(ceil(count(*) * {sample_step} / {tile_rows})) AS tiles")
        ).filter("tiles > 1")
    )

    payload_columns = [name for name in members.columns if name != "bucket"]
    tiled = lookup_join(members, skewed, ["bucket"], ["node"]).selectExpr(
        *members.columns,
        "int(pmod(xxhash64('tile', node), coalesce(tiles, 1))) AS own",
        "explode(sequence(0, coalesce(tiles, 1) - 1)) AS other",
    )
    groups = tiled.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS group",
        "tinyint(sign(own - other)) AS side",
        *payload_columns,
    )

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compare, rebatch_by_group(batches))

    return (
        groups.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare_groups, schema)
    )


def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `group` so that no group spans two batches."""
    remainder = []
    for batch in rebatch_by_bytes(batches, CHUNK_BYTES):
        combined = pa.concat_batches([*remainder, batch])
        last_group_start = int(find_run_bounds(combined["group"].to_numpy())[-2])
        remainder = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from remainder


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `keys`, followed by the row count. The input must not be empty."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.r_[True, key_changed, True])
