"""Near-duplicate line matching within a single task, using sketches or full texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillhouse.llm.buckets import find_run_bounds
from tillhouse.llm.edit_distance import (
    max_allowed_edits,
    edit_distance_lower_bounds,
    encode_prefixes,
    are_similar_batch,
)
from tillhouse.llm.graph import merge_labels
from tillhouse.llm.parities import Parities

# Buckets with more lines than this are probed for a dense cluster. Clustering affects only where pairs are verified,
# never whether they are.
DENSE_CLUSTER_LINES = 32
# Lines within this fraction of the maximum Hamming distance also form a dense cluster; they are too close for chance.
DENSE_CLUSTER_DISTANCE = 0.6
ROWS_PER_BATCH = 2048
# The fingerprints of this many pairs fit in the CPU cache.
COMPARISONS_AT_ONCE = 6144
# Compare a bucket offset by offset if at least this fraction of those comparisons is needed, up to this maximum offset.
DENSE_SHARE, MAX_GAP = 0.3, 2048
# Buffered pairs are flushed through the parity filter once there are this many.
PAIR_BUFFER_SIZE = 1 << 18


def search_sketches(
    sketches: np.ndarray,
    texts: list[str],
    parities: bytes,
    max_distance: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find nodes that share a band key and pass the sketch filters. Return dense cluster edges and all other pairs.

    If the lines' `texts` are given, pairs are verified immediately: the edges connect similar lines and no candidate
    pairs remain. Otherwise the concatenated `parities` filter out false positives, whose number grows quadratically
    with the number of lines.
    """
    order = np.argsort(sketches["length"])
    lengths, labels, pair_buffer, candidates = (
        sketches["length"][order],
        np.arange(len(order)),
        [],
        np.empty(0, np.int64),
    )
    max_edits, texts = max_allowed_edits(lengths, min_similarity), texts and [
        texts[row] for row in order.tolist()
    ]
    min_match_idx, fingerprints = (
        np.searchsorted(lengths, lengths - max_edits),
        sketches["prints"][order],
    )
    prefixes = np.concatenate(
        [
            encode_prefixes(texts[i : i + ROWS_PER_BATCH])
            for i in range(0, len(texts) + 1, ROWS_PER_BATCH)
        ]
    )
    parity_filter = Parities(parities, sketches["length"])

    def flush_pair_buffer() -> None:
        nonlocal candidates
        pairs = np.unique(np.concatenate(pair_buffer))
        pair_buffer.clear()
        pairs = pairs[labels[pairs // len(order)] != labels[pairs % len(order)]]
        left, right = np.divmod(pairs, len(order))
        candidates = np.union1d(
            candidates,
            pairs[
                parity_filter.may_be_within(order[left], order[right], max_edits[right])
            ],
        )

    def merge_close_pairs(
        close_pairs: np.ndarray, cluster_distance: float
    ) -> np.ndarray:
        left = close_pairs.min(0)
        right = close_pairs.max(0)
        left, right = pairs = np.stack([left, right])[
            :, (left >= min_match_idx[right]) & (labels[left] != labels[right])
        ]
        if texts:
            left, right = pairs = pairs[:, np.argsort(right)]
            pairs = pairs[
                :,
                edit_distance_lower_bounds(
                    prefixes.take(right, 0), prefixes.take(left, 0)
                )
                <= max_edits[right],
            ]
            return merge_similar(labels, *pairs, texts, min_similarity)
        is_cluster_edge = (
            _hamming_distances_by_index(fingerprints, left, right) <= cluster_distance
        )
        if sum(map(len, pair_buffer)) >= PAIR_BUFFER_SIZE:
            flush_pair_buffer()
        pair_buffer.append((left * len(order) + right)[~is_cluster_edge])
        return merge_labels(labels, left[is_cluster_edge], right[is_cluster_edge])

    for band_keys in sketches["keys"].T:
        # Sorted by key and length, a row's candidates are a contiguous range immediately before it.
        entries = np.sort(
            np.ascontiguousarray(band_keys)[order].astype(np.int64) << 32
            | np.arange(len(order))
        )
        same_key = np.diff(entries >> 32) == 0
        if not same_key.any():
            continue
        entries = entries.compress(np.r_[same_key, False] | np.r_[False, same_key])
        rows, positions, bounds = (
            entries & 0xFFFFFFFF,
            np.arange(len(entries)),
            find_run_bounds(entries >> 32),
        )
        candidate_counts = positions - np.searchsorted(
            entries, entries - rows + min_match_idx[rows]
        )
        starts, sizes = bounds[:-1], np.diff(bounds)

        # Use the middle row as a pivot to detect a dense cluster covering most of a bucket. Its members are then
        # compared only with rows outside the cluster.
        large_starts, large_sizes = (
            starts[sizes > DENSE_CLUSTER_LINES],
            sizes[sizes > DENSE_CLUSTER_LINES],
        )
        probe_idx, pivot_idx = _concat_ranges(large_starts, large_sizes), np.repeat(
            large_starts + large_sizes // 2, large_sizes
        )
        probes = np.stack([rows[probe_idx], rows[pivot_idx]])
        in_cluster = _hamming_distances_by_index(fingerprints, *probes) <= max_distance
        labels = merge_close_pairs(
            probes[:, in_cluster & _majority_by_run(in_cluster, large_sizes)],
            max_distance,
        )
        in_cluster = np.equal(*labels[probes])
        dense_idx = np.flatnonzero(_majority_by_run(in_cluster, large_sizes))
        reordered_idx = dense_idx[
            np.lexsort((~in_cluster[dense_idx], pivot_idx[dense_idx]))
        ]
        candidate_counts[probe_idx[dense_idx]] = np.where(
            in_cluster[reordered_idx],
            0,
            (probe_idx - np.repeat(large_starts, large_sizes))[dense_idx],
        )
        rows[probe_idx[dense_idx]] = rows[probe_idx[reordered_idx]]
        for close_pairs in _coalesce_batches(
            _find_close_preceding_pairs(
                fingerprints, rows, candidate_counts, starts, max_distance
            ),
            len(rows),
        ):
            labels = merge_close_pairs(
                close_pairs, DENSE_CLUSTER_DISTANCE * max_distance
            )

    if pair_buffer:
        flush_pair_buffer()
    nodes, non_roots = sketches["node"][order], np.flatnonzero(
        labels != np.arange(len(order))
    )
    pairs = np.stack(np.divmod(candidates, len(order)))
    return (
        nodes[np.stack([non_roots, labels[non_roots]])],
        nodes[pairs[:, labels[pairs[0]] != labels[pairs[1]]]],
    )


def merge_similar(
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    texts: list[str],
    min_similarity: float,
) -> np.ndarray:
    """Merge the components of rows `left[i]` and `right[i]` wherever their `texts` are similar."""
    max_attempts = 1
    while (disconnected := labels[left] != labels[right]).any():
        left, right = left[disconnected], right[disconnected]
        # Try a few pairs per component to merge it into an earlier one. Pairs connected as a result skip verification.
        max_labels = np.maximum(labels[left], labels[right])
        order = np.argsort(max_labels)
        batch = order[
            np.arange(len(order))
            - np.searchsorted(max_labels[order], max_labels[order])
            < max_attempts
        ][:ROWS_PER_BATCH]
        matches = batch[
            are_similar_batch(
                [(texts[left[i]], texts[right[i]]) for i in batch], min_similarity
            )
        ]
        labels = merge_labels(labels, left[matches], right[matches])
        left, right, max_attempts = (
            np.delete(left, batch),
            np.delete(right, batch),
            min(3 * max_attempts, ROWS_PER_BATCH),
        )
    return labels


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Hamming distance between two arrays with eight fingerprints per row."""
    popcounts = np.bitwise_count(left ^ right).view(np.uint64).ravel()
    # Add the eight popcounts pairwise, then accumulate the four sums in the top 16 bits with one multiplication.
    return (
        (popcounts + (popcounts >> 8)) & 0x00FF00FF00FF00FF
    ) * 0x0001000100010001 >> 48


def _hamming_distances_by_index(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(left), np.uint64)
    for start in range(0, len(left), COMPARISONS_AT_ONCE):
        batch = slice(start, start + COMPARISONS_AT_ONCE)
        distances[batch] = hamming_distances(
            fingerprints.take(left[batch], 0), fingerprints.take(right[batch], 0)
        )
    return distances


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts[i]` and have length `sizes[i]`."""
    return np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())


def _majority_by_run(flags: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Return, for each element of `flags`, whether more than half of its run is true."""
    return np.repeat(
        2 * np.add.reduceat(flags, run_lengths.cumsum() - run_lengths) > run_lengths,
        run_lengths,
    )


def _coalesce_batches(
    batches: Iterator[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Combine batches so that each one except the last has more than `target_size` pairs."""
    buffer, num_buffered = [], 0
    for pairs in batches:
        buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered > target_size:
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer, axis=1)


def _find_close_preceding_pairs(
    fingerprints: np.ndarray,
    rows: np.ndarray,
    candidate_counts: np.ndarray,
    bucket_starts: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Compare each `rows[i]` with the preceding `candidate_counts[i]` rows and yield pairs within `max_distance`."""
    sizes = np.diff(bucket_starts, append=len(rows))
    max_offsets = np.maximum.reduceat(candidate_counts, bucket_starts)
    dense = np.flatnonzero((max_offsets > 3) & (max_offsets <= MAX_GAP))
    dense = dense[
        np.add.reduceat(candidate_counts, bucket_starts)[dense]
        >= DENSE_SHARE * max_offsets[dense] * sizes[dense]
    ]
    dense = dense[np.argsort(max_offsets[dense])]
    dense_positions = _concat_ranges(bucket_starts[dense], sizes[dense])
    sparse = candidate_counts > 0
    yield from _find_close_pairs_by_offset(
        fingerprints,
        rows[dense_positions],
        candidate_counts[dense_positions],
        max_distance,
    )

    sparse[dense_positions] = False
    (sparse,) = sparse.nonzero()
    for batch in np.split(
        sparse,
        np.flatnonzero(np.diff(candidate_counts[sparse].cumsum() // PAIR_BUFFER_SIZE))
        + 1,
    ):
        counts = candidate_counts[batch]
        pairs = np.stack(
            [
                rows[_concat_ranges(batch - counts, counts)],
                np.repeat(rows[batch], counts),
            ]
        )
        yield pairs.compress(
            _hamming_distances_by_index(fingerprints, *pairs) <= max_distance, 1
        )


def _find_close_pairs_by_offset(
    fingerprints: np.ndarray,
    rows: np.ndarray,
    candidate_counts: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Compare a window of rows with itself at each offset, so that fingerprints are fetched per row, not per pair."""
    for start in range(0, len(rows), COMPARISONS_AT_ONCE):
        lookback = np.maximum.accumulate(
            candidate_counts[start : start + COMPARISONS_AT_ONCE]
        )
        window_start = max(start - lookback[-1], 0)
        window = fingerprints.take(rows[window_start : start + len(lookback)], 0)
        for offset, first in enumerate(
            (
                start
                - window_start
                + np.searchsorted(lookback, np.arange(lookback[-1]) + 1)
            ).tolist(),
            1,
        ):
            (matches,) = (
                hamming_distances(window[first:], window[first - offset : -offset])
                <= max_distance
            ).nonzero()
            if len(matches):
                matches += window_start + first
                yield rows[
                    matches[candidate_counts[matches] >= offset] - [[offset], [0]]
                ]
