"""Hash functions for integers, word shingles and character n-grams, deterministic across machines and runs."""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh64_intdigest

SHINGLE_SEED = 42
WINDOW_CHARS = 1 << 13

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB
# A prime near 2 ** 32 divided by the golden ratio.
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_ints(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to well-mixed unsigned 64-bit values with SplitMix64. The mapping is one-to-one."""
    state = values.astype(np.uint64)
    state += np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    return _mix_in_place(state)


def hash_ints_multi_seed(values: np.ndarray, num_seeds: int) -> np.ndarray:
    """Compute `hash_ints` for every seed in `range(num_seeds)`, stacked along a new first axis."""
    offsets = np.arange(1, num_seeds + 1, dtype=np.uint64) * np.uint64(GOLDEN_GAMMA)
    return _mix_in_place(np.add.outer(offsets, values.astype(np.uint64)))


def _mix_in_place(state: np.ndarray) -> np.ndarray:
    for shift, multiplier in ((30, FIRST_MULTIPLIER), (27, SECOND_MULTIPLIER)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    state ^= state >> np.uint64(31)
    return state


def shingle_hashes(text: bytes, shingle_words: int) -> list[int]:
    """Return the XXH64 hash of each space-joined shingle of `shingle_words` words, including duplicates.

    Lower-casing and whitespace splitting are ASCII-only. Shorter texts give one shingle, or none if they have no words.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return [
        xxh64_intdigest(shingle, SHINGLE_SEED) for shingle in map(b" ".join, shingles)
    ]


def ngram_buckets(text: str, lengths: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """Hash each character n-gram of the given `lengths` to a bucket below `2 ** bits`, including duplicates.

    Yields one array per window of start positions to keep memory overhead bounded for very long texts.
    """
    for start in range(0, len(text), WINDOW_CHARS):
        window = text[start : start + WINDOW_CHARS + max(lengths) - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        ngram_hashes = []
        for length in range(1, max(lengths) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
            ) * NGRAM_MULTIPLIER
            if length in lengths:
                ngram_hashes.append(hashes[:WINDOW_CHARS])
        yield np.concatenate(ngram_hashes) >> (32 - bits)
