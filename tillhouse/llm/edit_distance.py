"""Bit-parallel Levenshtein distance (Myers, 1999), which is fast enough in pure Python even for long lines."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ANCHOR_CHARS = 10
DRIFT_CHARS = 50
PREFIX_CHARS = 64
PREFIX_SYMBOLS = 64
# Near-duplicate alignments rarely drift by more diagonals than this, so long texts try this narrow band first.
NARROW_MARGIN = 128
# Batch sizes for band diagonals and cell comparisons, small enough to fit in the CPU cache.
DIAGONALS_PER_BATCH = 1 << 15
CELLS_PER_BATCH = 1 << 18


def are_similar(first: str, second: str, min_similarity: float) -> bool:
    """Return whether 1 - (edit distance / longer length) is at least `min_similarity`."""
    max_edits = int((1 - min_similarity) * max(len(first), len(second)) + 1e-9)
    if abs(len(first) - len(second)) > max_edits:
        return False
    return (
        edit_distance_upper_bound(first, second) <= max_edits
        or edit_distance(first, second) <= max_edits
    )


def edit_distance_upper_bound(first: str, second: str) -> int:
    """Return a fast upper bound: greedily match chunks of `first` nearby in `second` and count the gaps as edits."""
    edits = first_pos = second_pos = 0
    for start in range(0, len(first), ANCHOR_CHARS):
        anchor = first[start : start + ANCHOR_CHARS]
        gap = start - first_pos
        match_pos = second.find(
            anchor,
            second_pos + max(gap - DRIFT_CHARS, 0),
            second_pos + gap + DRIFT_CHARS,
        )
        if match_pos >= 0:
            edits += max(gap, match_pos - second_pos)
            first_pos = start + len(anchor)
            second_pos = match_pos + len(anchor)
    return edits + max(len(first) - first_pos, len(second) - second_pos)


def edit_distance(first: str, second: str) -> int:
    """Return the minimum number of character insertions, deletions and substitutions between two strings.

    One column of the dynamic programming (DP) matrix is stored as two bit vectors, `vp` and `vn`, which mark vertical
    deltas of +1 and -1. `hp` and `hn` mark the horizontal deltas, and `d0` marks diagonal deltas of zero.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(first):
        char_masks[char] |= 1 << position
    column_mask = (1 << len(first)) - 1
    vp, vn = column_mask, 0
    for char in second:
        matches = char_masks[char]
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
    return len(second) + vp.bit_count() - vn.bit_count()


def max_allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the largest edit distance that meets `min_similarity`, given the length of each pair's longer text."""
    return ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)


def are_similar_batch(
    pairs: list[tuple[str, str]], min_similarity: float
) -> np.ndarray:
    """Evaluate `are_similar` for many pairs of non-empty texts. Near-duplicates take time linear in their length."""
    shorter, longer = _sorted_lengths(pairs)
    max_edits = max_allowed_edits(longer, min_similarity)
    # An alignment that leaves this margin needs too many insertions and deletions.
    margins = (max_edits - (longer - shorter)) // 2
    similar = np.zeros(len(pairs), bool)
    for eligible, pass_margins in (
        (margins >= 0, np.minimum(margins, NARROW_MARGIN)),
        (margins > NARROW_MARGIN, margins),
    ):
        rows = np.flatnonzero(eligible & ~similar)
        similar[rows] = (
            edit_distances([pairs[row] for row in rows.tolist()], pass_margins[rows])
            <= max_edits[rows]
        )
    return similar


def edit_distances(
    pairs: list[tuple[str, str]], margins: np.ndarray | None = None
) -> np.ndarray:
    """Compute `edit_distance` for many pairs of non-empty texts.

    `margins` limits each alignment to a band extending about that far beyond its start and end diagonals. The result is
    then an upper bound, which is exact if the distance is at most the length difference plus twice the margin.
    """
    shorter, longer = _sorted_lengths(pairs)
    margins = shorter // 2 if margins is None else margins
    distances = np.empty(len(pairs), np.int64)
    length_bins = np.floor(3 * np.log2(longer))
    for bin_rows in (
        np.flatnonzero(length_bins == length_bin)
        for length_bin in np.unique(length_bins)
    ):
        step = max(
            DIAGONALS_PER_BATCH
            // (longer[bin_rows] - shorter[bin_rows] + 2 * margins[bin_rows] + 1).max(),
            1,
        )
        for rows in np.split(bin_rows, range(step, len(bin_rows), step)):
            distances[rows] = _banded_distances(
                [sorted(pairs[row], key=len) for row in rows.tolist()], margins[rows]
            )
    return distances


def _sorted_lengths(pairs: list[tuple[str, str]]) -> np.ndarray:
    return np.sort(
        np.array([len(text) for pair in pairs for text in pair], np.int64).reshape(
            -1, 2
        )
    ).T


def _banded_distances(pairs: list[tuple[str, str]], margins: np.ndarray) -> np.ndarray:
    """Compute banded edit distances (Hyyrö, 2003). Each pair must list its shorter text first.

    This follows `edit_distance`, shifting the band down one row per column. Each pair occupies a bit lane in shared big
    integers, with the lane's top bit left clear for the carry. Both texts get the same padding, which preserves their
    distance, so that all pairs finish together. Along the diagonal that ends in the DP matrix's last cell, each step
    costs one edit unless its diagonal delta is zero.
    """
    shorter, longer = _sorted_lengths(pairs)
    num_columns = int(shorter.max())
    end_diagonals = margins + longer - shorter
    count_bits = np.arange(num_columns.bit_length())
    lane = np.arange(
        -(-(end_diagonals + np.maximum(margins + 2, len(count_bits))).max() // 8) * 8
    )
    column_chars = _to_code_points([first.ljust(num_columns) for first, _ in pairs])
    row_texts = [
        (" " * n + second).ljust(num_columns + len(lane) - 1)
        for n, (_, second) in zip(margins.tolist(), pairs)
    ]
    windows = sliding_window_view(
        _to_code_points(row_texts), len(lane), axis=1
    ).swapaxes(0, 1)

    masks = np.broadcast_arrays(
        lane < lane[-1], lane < margins[:, None], lane == end_diagonals[:, None]
    )
    band_mask, vn, end_mask = _bits_to_ints(np.stack(masks))
    vp = band_mask ^ vn
    packed_counts = 0
    step = max(CELLS_PER_BATCH // windows[0].size, 1)
    for start in range(0, num_columns, step):
        batch = slice(start, start + step)
        for matches in _bits_to_ints(
            np.equal(windows[batch], column_chars.T[batch, :, None], order="C")
        ):
            d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
            hp = vn | (band_mask ^ (d0 | vp))
            d0_shifted = d0 >> 1 & band_mask
            vp = (vp & d0) | (band_mask ^ (d0_shifted | hp))
            vn = d0_shifted & hp
            packed_counts += d0 & end_mask
    bits = np.unpackbits(
        np.frombuffer(packed_counts.to_bytes(windows[0].size // 8, "little"), np.uint8),
        bitorder="little",
    )
    d0_counts = np.take_along_axis(
        bits.reshape(len(pairs), -1), end_diagonals[:, None] + count_bits, 1
    ) @ (1 << count_bits)
    return longer - shorter + num_columns - d0_counts


def _to_code_points(texts: list[str]) -> np.ndarray:
    """Convert equal-length texts to one row of code points each, using the smallest dtype that fits."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(
        len(texts), -1
    )
    return code_points.astype(np.min_scalar_type(code_points.max()))


def _bits_to_ints(bits: np.ndarray) -> Iterator[int]:
    """Pack each entry along the first axis into one integer, least significant bit first."""
    return (
        int.from_bytes(row, "little")
        for row in np.packbits(bits.reshape(len(bits), -1), 1, bitorder="little")
    )


def encode_prefixes(texts: list[str]) -> np.ndarray:
    """Encode each text's prefix as a zero-padded row, with characters hashed into a small alphabet."""
    code_points = (
        np.array(texts, f"U{PREFIX_CHARS}").view(np.uint32).reshape(-1, PREFIX_CHARS)
    )
    in_bounds = (
        np.arange(PREFIX_CHARS)
        < np.fromiter(map(len, texts), np.int64, len(texts))[:, None]
    )
    return (code_points % (PREFIX_SYMBOLS - 1) + 1).astype(np.uint8) * in_bounds


def edit_distance_lower_bounds(
    first: np.ndarray, second: np.ndarray, batch_size: int = 8192
) -> np.ndarray:
    """Return a lower bound on the edit distance of each pair of texts, given their `encode_prefixes` output.

    Any alignment consumes one prefix while still inside the other, and needs an edit for each of its characters outside
    their longest common subsequence (LCS). The LCS uses a bit-parallel algorithm (Crochemore et al., 2001). Consecutive
    pairs with the same `first` prefix share its table of symbol masks.
    """
    bounds = np.empty(len(first), np.int64)
    for start in range(0, len(first), batch_size):
        batch = slice(start, start + batch_size)
        is_new = np.r_[
            True, _flags_to_bitmasks(first[batch][1:] != first[batch][:-1]) != 0
        ]
        lengths = np.bitwise_count(
            _flags_to_bitmasks((first[batch] | second[batch]) != 0)
        )
        prefixes = first[batch][is_new, : lengths.max()]
        offsets = np.arange(is_new.sum()) * PREFIX_SYMBOLS
        symbol_masks = np.zeros(len(offsets) * PREFIX_SYMBOLS, np.uint64)
        unmatched = ~np.zeros(len(lengths), np.uint64)
        for position, symbols in enumerate(prefixes.T):
            symbol_masks[offsets + symbols] |= np.uint64(1 << position)
        symbol_masks[offsets] = 0
        offsets = offsets[is_new.cumsum() - 1]
        for symbols in second[batch, : lengths.max()].T:
            matches = unmatched & symbol_masks.take(offsets + symbols)
            unmatched = (unmatched + matches) | (unmatched - matches)
        bounds[batch] = lengths - np.bitwise_count(~unmatched)
    return bounds


def _flags_to_bitmasks(flags: np.ndarray) -> np.ndarray:
    """Pack each row of flags, one per prefix character, into a 64-bit mask."""
    return np.packbits(flags).view(np.uint64)
