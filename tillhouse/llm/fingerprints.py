"""Compute 64-bit SimHash fingerprints and find pairs within a given Hamming distance."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.buckets import find_run_bounds

BITS = 64
TILE_ROWS = 8192
PAIRS_PER_BATCH = 1 << 16
# Shuffling and sorting one row costs about as much as this many in-memory comparisons.
COMPARISONS_PER_ROW = 500

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, counts: Sequence[int]) -> np.ndarray:
    """Return the strict bitwise majority of each segment of `counts[i]` hashes as a signed 64-bit integer."""
    counts = np.asarray(counts, np.int64)
    fingerprints = np.zeros(len(counts), np.int64)
    non_empty = counts > 0
    if non_empty.any():
        starts = (np.cumsum(counts) - counts)[non_empty]
        # Each addition counts eight bit positions, one per byte lane. Chunks of 255 hashes cannot overflow a lane.
        chunk_starts = np.union1d(starts, np.arange(0, len(hashes), 255))
        sums, masked = [], np.empty_like(hashes)
        for bit in range(8):
            np.right_shift(hashes, np.uint64(bit), out=masked)
            masked &= _LOWEST_BIT_OF_EACH_BYTE
            sums.append(np.add.reduceat(masked, chunk_starts))
        bit_counts = np.stack(
            [lanes.astype("<u8").view(np.uint8) for lanes in sums], axis=1
        ).reshape(-1, BITS)
        bit_counts = np.add.reduceat(
            bit_counts, np.searchsorted(chunk_starts, starts), dtype=np.int32
        )
        is_majority = bit_counts > counts[non_empty, None] // 2
        fingerprints[non_empty] = (
            np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()
        )
    return fingerprints


def column_majorities(chunks: Iterable[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of `counts` hashes, reducing along axis 1 of all `chunks`.

    Uses bit-sliced counters with one array per bit plane, so each addition counts all 64 bit positions. Chunks are
    accumulated as they arrive, then the rows are summed by tree reduction. All chunks must have the same shape and
    are overwritten.
    """
    pending = defaultdict(list)
    for chunk in chunks:
        level = 0
        pending[level].append(chunk)
        while len(pending[level]) == 3:
            pending[level + 1].append(_carry_save_add(*pending[level]))
            del pending[level][1:]
            level += 1
    bit_planes = []
    while addends := pending.pop(len(bit_planes), None):
        if len(addends) > 1:
            pending[len(bit_planes) + 1].append(_carry_save_add(*addends))
        bit_planes.append(addends[0].swapaxes(0, 1).copy())

    while len(bit_planes[0]) > 1:
        if len(bit_planes[0]) % 2:
            padding = np.zeros_like(bit_planes[0][:1])
            bit_planes = [np.concatenate([plane, padding]) for plane in bit_planes]
        half, carry = len(bit_planes[0]) // 2, None
        for plane in bit_planes:
            carry = _carry_save_add(plane[:half], plane[half:], carry)
        bit_planes = [*(plane[:half] for plane in bit_planes), carry]
    majority = np.zeros_like(bit_planes[0][0])
    for level, (plane,) in enumerate(bit_planes):
        majority = np.where(
            counts >> (level + 1) & 1, majority & plane, majority | plane
        )
    return majority


def _carry_save_add(
    total: np.ndarray, second: np.ndarray, third: np.ndarray | None = None
) -> np.ndarray:
    """Add bitwise into `total` and return the carry. Overwrites the other operands to avoid allocating memory."""
    if third is not None:
        second ^= third
        third ^= total
    total ^= second
    # The carry bit equals the sum bit where all addends agree, and is its complement elsewhere.
    second |= total if third is None else third
    second ^= total
    return second


def build_covering_masks(
    num_rows: int, max_distance: int, field_bits: int = 1, match_prob: float = 0.5
) -> list[int]:
    """Build bit masks such that two values differing in at most `max_distance` fields match under at least one.

    Fields are assigned to blocks round-robin, and each mask omits `max_distance` blocks. More blocks mean more masks
    but smaller buckets, so the block count minimises the estimated cost for `num_rows` values whose fields match by
    chance with probability `match_prob`. The block count affects only performance, not which pairs are found.
    """
    fields = [((1 << field_bits) - 1) << start for start in range(0, BITS, field_bits)]
    if BITS % field_bits or not 0 <= max_distance < len(fields):
        raise ValueError(
            f"{BITS} bits must divide into more than {max_distance} fields of {field_bits}"
        )

    def estimate_cost(num_blocks: int) -> float:
        bucket_rows = num_rows * match_prob ** (
            len(fields) * (1 - max_distance / num_blocks)
        )
        return comb(num_blocks, max_distance) * (COMPARISONS_PER_ROW + bucket_rows / 2)

    best_num_blocks = min(range(max_distance + 1, len(fields) + 1), key=estimate_cost)
    blocks = [sum(fields[index::best_num_blocks]) for index in range(best_num_blocks)]
    return [
        sum(subset) for subset in combinations(blocks, best_num_blocks - max_distance)
    ]


def explode_masked_buckets(
    column: str, masks: Sequence[int], namespace: str = "0"
) -> Column:
    """Explode to one row per mask, with its index as `mask` and the masked value's hash `bucket` within `namespace`."""
    signed = np.array(masks, np.uint64).view(np.int64)
    buckets = ", ".join(
        f"xxhash64({namespace}, {index}, {column} & {mask}L)"
        for index, mask in enumerate(signed)
    )
    return F.expr(f"posexplode(array({buckets})) AS (mask, bucket)")


def find_close_pairs(
    batch: pa.RecordBatch, column: str, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for candidate pairs whose `column` is within Hamming distance `max_distance`.

    For each offset, every row is compared with the row `offset` positions ahead. Sorting the largest groups first
    limits each offset to a prefix of the rows and lets all groups share the same few vectorised operations.
    """
    sizes = np.diff(find_run_bounds(batch["group"].to_numpy()))
    sizes = np.repeat(sizes, sizes)
    order = np.argsort(-sizes, kind="stable")
    group, side, values = (
        batch[name].to_numpy()[order] for name in ("group", "side", column)
    )
    values = values.view(np.uint64)
    max_size = sizes.max()

    buffer, num_pairs = [], 0
    for offset, end in enumerate(
        np.searchsorted(-sizes[order], -np.arange(1, max_size)).tolist(), 1
    ):
        (matches,) = (
            np.bitwise_count(values[: end - offset] ^ values[offset:end])
            <= max_distance
        ).nonzero()
        if len(matches):
            matches = matches[
                (group[matches] == group[matches + offset])
                & (side[matches] == -side[matches + offset])
            ]
            buffer.append(np.stack([order[matches], order[matches + offset]]))
            num_pairs += len(matches)
        if num_pairs >= PAIRS_PER_BATCH or (num_pairs and offset == max_size - 1):
            yield tuple(np.concatenate(buffer, axis=1))
            buffer, num_pairs = [], 0
