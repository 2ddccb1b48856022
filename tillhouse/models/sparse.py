"""Task-local helpers for sparse vectors stored as Arrow list columns of indices and values."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Group = dict[str, np.ndarray]


def iter_groups(table: pa.Table, *keys: str) -> Iterator[tuple[list[int], Group]]:
    """Group by the integer columns `keys` and yield each key with its other columns. Lists become nested arrays."""
    if not len(table):
        return
    key_values = np.stack([table[key].to_numpy() for key in keys])
    order = np.lexsort(key_values)
    key_values = key_values.T[order]
    columns = {
        name: table[name].to_numpy()[order]
        for name in table.column_names
        if name not in keys
    }
    starts = np.flatnonzero(np.r_[True, (key_values[1:] != key_values[:-1]).any(1)])
    for key, (start, end) in zip(
        key_values[starts].tolist(), pairwise([*starts.tolist(), len(table)])
    ):
        yield key, {name: column[start:end] for name, column in columns.items()}


def lookup_values(
    indices: np.ndarray, values: np.ndarray, query_indices: np.ndarray, default: int
) -> np.ndarray:
    """Return a sparse vector's values at `query_indices`, or `default` where absent. `indices` must be ascending."""
    if not len(indices):
        return np.full(len(query_indices), default)
    offsets = indices.searchsorted(query_indices)
    return np.where(
        indices.take(offsets, mode="clip") == query_indices,
        values.take(offsets, mode="clip"),
        default,
    )


def to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Convert `rows`, which hold an array for each list column, to an Arrow table."""

    def build_column(values: Sequence, data_type: pa.DataType) -> pa.Array:
        if not pa.types.is_list(data_type):
            return pa.array(values, data_type)
        offsets = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(np.concatenate(values), data_type.value_type)
        )

    return (
        pa.table(list(map(build_column, zip(*rows), schema.types)), schema=schema)
        if rows
        else schema.empty_table()
    )
