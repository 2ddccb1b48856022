"""Exact deduplication that avoids shuffling unique documents.

The first pass builds two Bloom filters over the text hashes: bits set by any row, and bits set by at least two rows.
In the second pass, only rows that match the latter are duplicate candidates. They are grouped by their full hash,
which also eliminates false positives, and all other rows skip the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each group keeps
the text with the most code points, breaking ties by smallest doc_id, nulls last.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.buckets import find_run_bounds
from tillhouse.llm.frames import MAX_BROADCAST_ROWS, rebatch_by_bytes
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import pin

WHITE_SPACE = " \t\n\v\f\r"

# Blocked Bloom filter: each hash sets one bit in each quarter of a single 64-bit word, with one word per row.
BITS_PER_HASH = 4
WORDS_PER_SHARD = 1 << 20
PARTIAL_FILTER_BYTES = 16 << 20

_PARTIAL_FILTER_SCHEMA = "shard int, slots binary, seen binary, twice binary"
_SURVIVOR_SORT_KEY = "struct(-length AS shortness, doc_id IS NULL AS nameless, doc_id)"


def exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return doc_id, keep_id (the retained document), group_size, kept and text_sha256 for each row of `docs`.

    Identical rows count towards group_size, and since they share a doc_id they also share `kept`. Columns other than
    doc_id and text are ignored. See `split_by_filter` for `max_filter_words`.
    """
    digests = pin(docs.select(*_dedup_columns()))
    unique, candidates = split_by_filter(digests, digests, max_filter_words)
    groups = candidates.groupBy("digest").agg(
        F.expr(f"min({_SURVIVOR_SORT_KEY}).doc_id AS keep_id"),
        F.count("*").alias("size"),
    )
    with_groups = lookup_join(candidates, pin(groups), ["digest"], ["doc_id"])
    return with_groups.unionByName(
        unique.selectExpr("*", "doc_id AS keep_id", "1L AS size")
    ).selectExpr(
        "doc_id",
        "keep_id",
        "size AS group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per text, keeping all columns, even when entire rows are identical.

    Each task shuffles at most one row per text, regardless of its frequency. `docs` is scanned three times.
    """
    hashed = docs.select(*_dedup_columns(), F.struct("*").alias("row"))
    unique, candidates = split_by_filter(
        hashed, pin(hashed.select("digest")), max_filter_words
    )
    deduped = candidates.groupBy("digest").agg(
        F.expr(f"min_by(row, struct({_SURVIVOR_SORT_KEY}, xxhash64(row.text))) AS row")
    )
    return unique.select("row.*").union(deduped.select("row.*"))


def split_by_filter(
    df: DataFrame, digests: DataFrame, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose digest is definitely unique in the pinned `digests`, and duplicate candidates.

    Only Bloom filter words that can match are broadcast. If there are more than `max_filter_words`, the filter is
    folded to fit, which sends more false positives to the exact comparison but does not change the final result.
    """
    num_words = 1 << digests.count().bit_length()
    bloom = pin(_build_duplicate_filter(digests, num_words))
    if bloom.count() > max_filter_words:
        num_words = 1 << (max_filter_words.bit_length() - 1)
        bloom = pin(
            bloom.groupBy(F.expr(f"word % {num_words} AS word")).agg(
                F.bit_or("twice").alias("twice")
            )
        )

    probed = df.withColumn("word", _word(num_words)).join(
        F.broadcast(bloom), "word", "left"
    )
    is_candidate = F.coalesce(
        F.col("twice").bitwiseAND(_filter_bitmask()) == _filter_bitmask(), F.lit(False)
    )
    return probed.filter(~is_candidate).select(df.columns), probed.filter(
        is_candidate
    ).select(df.columns)


def _dedup_columns() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    )
    return [
        F.col("doc_id"),
        F.unhex(F.sha2(normalised, 256)).alias("digest"),
        F.length(text).alias("length"),
    ]


def _word(num_words: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_words))


def _filter_bitmask() -> Column:
    width = 64 // BITS_PER_HASH
    bit_exprs = (
        f"shiftleft(1L, {lane * width} + pmod(hash({lane}, digest), {width}))"
        for lane in range(BITS_PER_HASH)
    )
    return F.expr(" | ".join(bit_exprs))


def _build_duplicate_filter(digests: DataFrame, num_words: int) -> DataFrame:
    """Build the Bloom filter of bits set at least `twice`, keyed by `word`, by merging partial filters per shard."""
    probes = digests.select(
        _word(num_words).alias("word"), _filter_bitmask().alias("bits")
    )
    partial_filters = probes.mapInArrow(_build_partial_filters, _PARTIAL_FILTER_SCHEMA)
    return partial_filters.groupBy("shard").applyInArrow(
        _merge_filter_shard, "word long, twice long"
    )


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(_build_partial_filter, rebatch_by_bytes(batches, PARTIAL_FILTER_BYTES))


def _build_partial_filter(probes: pa.RecordBatch) -> pa.RecordBatch:
    """Build both Bloom filters for one batch and pack their non-zero words into one row per shard."""
    probes = probes.sort_by("word")
    words = probes["word"].to_numpy()
    bits = probes["bits"].to_numpy()
    starts = find_run_bounds(words)[:-1]
    seen = np.bitwise_or.reduceat(bits, starts)
    seen_twice = np.zeros(len(starts), np.int64)
    for bit in range(64):
        seen_twice |= (np.add.reduceat((bits >> bit) & 1, starts) > 1).astype(
            np.int64
        ) << bit

    shards, slots = np.divmod(words[starts], WORDS_PER_SHARD)
    bounds = find_run_bounds(shards)
    columns = {"slots": slots.astype(np.int32), "seen": seen, "twice": seen_twice}
    packed = {
        name: [values[start:end].tobytes() for start, end in pairwise(bounds)]
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[bounds[:-1]].astype(np.int32), **packed})


def _merge_filter_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen, seen_twice = np.zeros((2, WORDS_PER_SHARD), np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            slots = np.frombuffer(row["slots"], np.int32)
            partial_seen = np.frombuffer(row["seen"], np.int64)
            seen_twice[slots] |= np.frombuffer(row["twice"], np.int64) | (
                seen[slots] & partial_seen
            )
            seen[slots] |= partial_seen
    slots = np.flatnonzero(
        np.bitwise_count(seen_twice.view(np.uint64)) >= BITS_PER_HASH
    )
    yield pa.record_batch(
        {"word": key[0].as_py() * WORDS_PER_SHARD + slots, "twice": seen_twice[slots]}
    )
