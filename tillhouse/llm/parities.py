"""Edit distance prefilter that uses one parity bit per character.

Equal characters map to equal bits, so the edit distance of the bit strings is a lower bound on that of the texts and
there are no false negatives. The bit strings of unrelated texts still have a distance of about 30% of their length.
"""

import numpy as np

# Number of 64-bit words per batch, sized to fit in the CPU cache.
WORDS_PER_BATCH = 8192
# With fewer pairs of similar length, vectorisation is not worth the overhead, so they go straight to text verification.
MIN_PAIRS = 96

_PARITY = bytes(value.bit_count() % 2 for value in range(256))


def character_parities(texts: list[str]) -> list[bytes]:
    """Return, for each text, the parity of each code point's low byte, packed eight per byte."""
    byte_sizes = _packed_byte_sizes(np.fromiter(map(len, texts), np.int64, len(texts)))
    padded = "".join(map(str.ljust, texts, (8 * byte_sizes).tolist()))
    bits = (
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
        .astype(np.uint8)
        .tobytes()
        .translate(_PARITY)
    )
    packed = np.packbits(np.frombuffer(bits, np.uint8), bitorder="little").tobytes()
    ends = byte_sizes.cumsum().tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Parities:
    """Prefilter over a `buffer` of concatenated `character_parities`, in the same order as the text `lengths`."""

    def __init__(self, buffer: bytes, lengths: np.ndarray):
        self._words = np.frombuffer(buffer + bytes(-len(buffer) % 8), "<u8")
        self._lengths = lengths.astype(np.int64)
        self._starts = 8 * (
            _packed_byte_sizes(self._lengths).cumsum()
            - _packed_byte_sizes(self._lengths)
        )

    def may_be_within(
        self, shorter: np.ndarray, longer: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return False where rows `shorter[i]` and `longer[i]` are provably more than `max_edits[i]` edits apart."""
        is_candidate = self._lengths[longer] - self._lengths[shorter] <= max_edits
        widths = max_edits // 64 + 1
        for width in np.flatnonzero(
            np.bincount(widths[is_candidate]) >= MIN_PAIRS
        ).tolist():
            pairs = np.flatnonzero(is_candidate & (widths == width))
            pairs = pairs[np.argsort(self._lengths[shorter[pairs]])]
            batch_size = max(WORDS_PER_BATCH // width, 1)
            for batch in np.split(pairs, range(batch_size, len(pairs), batch_size)):
                is_candidate[batch] = self._within(
                    shorter[batch], longer[batch], max_edits[batch], width
                )
        return is_candidate

    def _within(
        self, shorter: np.ndarray, longer: np.ndarray, max_edits: np.ndarray, width: int
    ) -> np.ndarray:
        """Check each pair against `max_edits` using banded, bit-parallel edit distance.

        The diagonal band is `width` words wide and covers every alignment within the limit. The recurrence is that of
        `edit_distance`, shifted down one row per column (Hyyrö, 2003). The distance never decreases along the diagonal
        that ends in the DP matrix's final cell, so a pair is pruned as soon as it exceeds the limit there.
        """
        num_columns = self._lengths[shorter]
        distances = self._lengths[longer] - num_columns
        upper_band = (max_edits - distances) // 2
        word_offsets = 64 * np.arange(width + 1)[:, None]
        vert_neg = _low_bit_masks(upper_band - word_offsets[:-1])
        diag_mask = _low_bit_masks(
            upper_band + distances + 1 - word_offsets[:-1]
        ) ^ _low_bit_masks(upper_band + distances - word_offsets[:-1])
        vert_pos, pairs, column_offset = ~vert_neg, np.arange(len(num_columns)), 0
        while len(pairs):
            longer_bits = self._bits_from(
                self._starts[longer[pairs]]
                + column_offset
                - upper_band[pairs]
                + word_offsets
            )
            shorter_bits = self._bits_from(self._starts[shorter[pairs]] + column_offset)
            remaining = num_columns[pairs] - column_offset
            is_zero_cost = np.empty((min(remaining.max(), 64), *diag_mask.shape), bool)
            for step in range(len(is_zero_cost)):
                matches = (longer_bits[:-1] >> step | longer_bits[1:] << 64 - step) ^ (
                    (shorter_bits >> step & 1) - 1
                )
                diag_zero = (
                    (_add_multiword(matches & vert_pos, vert_pos) ^ vert_pos)
                    | matches
                    | vert_neg
                )
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                diag_shifted = diag_zero >> 1
                diag_shifted[:-1] |= diag_zero[1:] << 63
                vert_pos, vert_neg = (vert_pos & diag_zero) | ~(
                    diag_shifted | horiz_pos
                ), diag_shifted & horiz_pos
                np.not_equal(diag_zero & diag_mask, 0, out=is_zero_cost[step])
            distances[pairs] += (
                ~is_zero_cost.any(1)
                & (np.arange(len(is_zero_cost))[:, None] < remaining)
            ).sum(0, dtype=np.uint8)
            active = np.flatnonzero(
                (distances[pairs] <= max_edits[pairs]) & (remaining > 64)
            )
            pairs, vert_pos, vert_neg, diag_mask = (
                values.take(active, -1)
                for values in (pairs, vert_pos, vert_neg, diag_mask)
            )
            column_offset += 64
        return distances <= max_edits

    def _bits_from(self, bit_offsets: np.ndarray) -> np.ndarray:
        """Read 64 bits at each of `bit_offsets`. Bits outside a text never affect the final cell of its DP matrix."""
        low, high = (
            self._words.take((bit_offsets >> 6) + offset, mode="clip")
            for offset in (0, 1)
        )
        shifts = (bit_offsets & 63).astype(np.uint64)
        return low >> shifts | high << 64 - shifts


def _packed_byte_sizes(lengths: np.ndarray) -> np.ndarray:
    return -(-lengths // 8)


def _low_bit_masks(bit_counts: np.ndarray) -> np.ndarray:
    return (1 << np.clip(bit_counts, 0, 64).astype(np.uint64)) - 1


def _add_multiword(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add multiword integers stored along the first axis, least significant word first."""
    total = high_words = left + right
    carries = total[:-1] < right[:-1]
    while carries.any():
        high_words = high_words[1:]
        high_words += carries
        carries = carries[:-1] & (high_words[:-1] == 0)
    return total
