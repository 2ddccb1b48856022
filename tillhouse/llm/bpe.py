"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Split texts into pre-tokens, here called words. Each block of documents is dictionary-encoded: it stores its distinct
   words once, regardless of frequency, and the dictionary index (slot) of the word at each position.
2. Explode the dictionaries and shuffle by word. Encode each word once and emit its token ids for every (block, slot).
3. Join the token ids back to their block and reassemble the documents by position. Blocks are bucketed, so the
   per-position slots, which are the bulk of the data, are never shuffled.

Decoding looks up the token ids in a broadcast vocabulary table on the map side and concatenates their bytes.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.buckets import find_run_bounds
from tillhouse.llm.frames import set_default_arrow_batch_size, rebatch_by_bytes
from tillhouse.llm.texts import to_utf8_bytes
from tillhouse.workspace import checkpoint_bucketed

# The pre-tokenization pattern that the 50k byte-level vocabularies were trained with.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 32 << 20
PARTS_PER_BLOCK = 8
WORD_BYTES_PER_BATCH = 8 << 20
SEGMENTS_PER_BATCH = 1 << 15

Ranks = Mapping[bytes, int]

_BLOCK_SCHEMA = "parts array<struct<doc_ids: array<long>, word_counts: binary, slots: binary>>, words array<binary>"
_SLOT_ORDER = [("uses", "descending"), ("word", "ascending")]


class _Part(NamedTuple):
    """Documents as dictionary-encoded segments: the dictionary (`distinct`), counts (`uses`) and compressed indices."""

    doc_ids: list[int | None]
    first_positions: np.ndarray
    packed_positions: bytes
    distinct: pa.BinaryArray
    uses: np.ndarray


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a local `.tiktoken` file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Ranks, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return doc_id and the `token_ids` of the full text for each row of `docs`, without special tokens.

    Null and empty texts produce no tokens. Rows with a duplicate or null doc_id are encoded normally, and columns other
    than doc_id and text are ignored. Invalid UTF-8 bytes are preserved. `block_bytes` affects only performance.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"a byte-level vocabulary needs a token for every byte, but {len(missing)} have none"
        )
    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    blocks = texts.mapInArrow(
        partial(_build_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = checkpoint_bucketed(
        blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )

    block_words = blocks.select("block", F.posexplode("words").alias("slot", "word"))
    encodings = (
        block_words.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            partial(_encode_block_words, ranks=ranks),
            "block long, slots binary, id_counts binary, ids binary",
        )
    )
    # The encodings collected for a block are no larger than its word dictionary.
    block_encodings = encodings.groupBy("block").agg(
        F.expr("collect_list(struct(slots, id_counts, ids)) AS answers")
    )
    joined = blocks.drop("words").join(block_encodings.hint("merge"), "block", "left")
    return joined.mapInArrow(_reassemble_documents, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column with that name.

    A null or empty array decodes to empty bytes, and a null or unknown id to the replacement character U+FFFD.
    The vocabulary is broadcast as an array indexed by token id, so ids are looked up in place. Exploding and
    re-aggregating them would cost more than the entire encoding step.
    """
    vocab_array = F.expr(
        "transform(sort_array(collect_list(struct(token_id, piece))), token -> string(token.piece))"
    )
    with_vocab = encoded.withColumn(
        "decoded",
        build_vocab_table(encoded.sparkSession, ranks).agg(vocab_array).scalar(),
    )
    pieces = F.transform("token_ids", lambda token_id: F.get("decoded", token_id))
    return with_vocab.withColumn(
        "decoded", to_utf8_bytes(F.array_join(pieces, "", "\ufffd"))
    )


def build_vocab_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Return one row per `token_id` from 0 to the maximum, with its bytes as `piece` (null for unused ids)."""
    pieces = {rank: piece for piece, rank in ranks.items()}
    ids = range(max(pieces) + 1)
    return spark.createDataFrame(
        pa.table(
            {"token_id": ids, "piece": pa.array(map(pieces.get, ids), pa.binary())}
        )
    )


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Return a word's token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Pieces form a linked list keyed by start offset. `ends` points to the next piece, or is 0 for a removed piece.
    ends = [*range(1, size + 1), 0]
    previous = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(word[previous[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, previous[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group texts into blocks, compressing one part at a time so that a whole block is never held uncompressed."""
    parts = map(_build_part, rebatch_by_bytes(batches, block_bytes // PARTS_PER_BLOCK))
    while block_parts := list(islice(parts, PARTS_PER_BLOCK)):
        yield _build_block(block_parts)


def _build_part(docs: pa.RecordBatch) -> _Part:
    segments = _split_segments(docs["text"])
    encoded = segments.values.dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = segments.offsets.to_numpy()
    return _Part(
        docs["doc_id"].to_pylist(),
        offsets,
        _compress_ints(indices),
        encoded.dictionary,
        np.bincount(indices),
    )


def _build_block(parts: list[_Part]) -> pa.RecordBatch:
    """Build one block row: the word dictionary and, for each part, per-document word counts and per-position slots."""
    segments = pa.concat_arrays([part.distinct for part in parts]).dictionary_encode()
    words = _split_words(segments.dictionary)
    encoded_words = words.values.dictionary_encode()

    # Assign slots by descending frequency, then by word, so that both slots and words compress well.
    segment_freqs = np.bincount(
        segments.indices, np.concatenate([part.uses for part in parts])
    )
    word_freqs = np.bincount(
        encoded_words.indices, np.repeat(segment_freqs, words.value_lengths())
    )
    order = pc.sort_indices(
        pa.table({"uses": word_freqs, "word": encoded_words.dictionary}), _SLOT_ORDER
    )
    segment_slots = pa.ListArray.from_arrays(
        words.offsets, np.argsort(order).astype(np.int32)[encoded_words.indices]
    )

    part_rows = []
    for part, start in zip(
        parts, _lengths_to_offsets([len(part.distinct) for part in parts])
    ):
        slots = segment_slots.take(
            segments.indices[start:].take(_decompress_ints(part.packed_positions))
        )
        word_counts = _compress_ints(
            np.diff(slots.offsets.to_numpy()[part.first_positions])
        )
        part_rows.append(
            (part.doc_ids, word_counts, _compress_ints(slots.values.to_numpy()))
        )
    part_type = pa.struct(
        {
            "doc_ids": pa.list_(pa.int64()),
            "word_counts": pa.binary(),
            "slots": pa.binary(),
        }
    )
    sorted_words = pa.ListArray.from_arrays(
        [0, len(order)], encoded_words.dictionary.take(order)
    )
    return pa.record_batch(
        {"parts": pa.array([part_rows], pa.list_(part_type)), "words": sorted_words}
    )


def _split_segments(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text into segments before every space that follows a visible ASCII character.

    No word spans such a boundary and the pattern never looks across one, so the regex only needs to run on a block's
    distinct segments, which are about a tenth of the total.
    """
    text_offsets = _lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = b"".join(texts.to_pylist())
    chars = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (chars[1:] == ord(" ")) & (chars[:-1] > ord(" ")) & (chars[:-1] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    splits = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(splits, text_offsets).astype(np.int32),
        _split_at_offsets(data, splits),
    )


def _split_words(segments: pa.BinaryArray) -> pa.ListArray:
    """Split each segment into words. The words cover it entirely, so the data buffer is reused with new offsets."""
    find_words = regex.compile(WORD_PATTERN).findall
    counts = []
    sizes = []
    for start in range(0, len(segments), SEGMENTS_PER_BATCH):
        for segment in segments[start : start + SEGMENTS_PER_BATCH].to_numpy(
            zero_copy_only=False
        ):
            words = find_words(segment.decode("utf-8", "surrogateescape"))
            counts.append(len(words))
            sizes += [len(word.encode("utf-8", "surrogateescape")) for word in words]
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(counts),
        _split_at_offsets(segments.buffers()[2] or b"", _lengths_to_offsets(sizes)),
    )


def _split_at_offsets(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _encode_block_words(
    batches: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Encode (block, slot, word) rows that are sorted by word, and group the slots and their token ids by block."""
    # One cache entry is enough: only the last word of a batch can recur in the next.
    encode_word = lru_cache(maxsize=1)(partial(merge_bytes, ranks=ranks))
    for batch in rebatch_by_bytes(batches, WORD_BYTES_PER_BATCH):
        words = batch["word"].dictionary_encode()
        encoded = pa.array(
            map(encode_word, words.dictionary.to_pylist()), pa.list_(pa.int32())
        )

        order = np.argsort(batch["block"].to_numpy(), kind="stable")
        blocks, slots = (
            batch["block"].to_numpy()[order],
            batch["slot"].to_numpy()[order],
        )
        ids, bounds = encoded.take(words.indices.take(order)), find_run_bounds(blocks)
        yield pa.record_batch(
            {
                "block": blocks[bounds[:-1]],
                "slots": [
                    _compress_ints(slots[start:end]) for start, end in pairwise(bounds)
                ],
                "id_counts": [
                    _compress_ints(ids[start:end].value_lengths().to_numpy())
                    for start, end in pairwise(bounds)
                ],
                "ids": [
                    _compress_ints(ids[start:end].flatten().to_numpy())
                    for start, end in pairwise(bounds)
                ],
            }
        )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts, encodings in zip(batch["parts"], batch["answers"]):
            ids_by_slot = _gather_ids_by_slot(encodings.as_py() or [])
            for part in parts:
                ids_by_position = ids_by_slot.take(
                    _decompress_ints(part["slots"].as_py())
                )
                doc_offsets = ids_by_position.offsets.take(
                    _lengths_to_offsets(_decompress_ints(part["word_counts"].as_py()))
                )
                token_ids = pa.ListArray.from_arrays(
                    doc_offsets, ids_by_position.values
                )
                yield pa.record_batch(
                    {"doc_id": part["doc_ids"].values, "token_ids": token_ids}
                )


def _gather_ids_by_slot(encodings: list[dict[str, bytes]]) -> pa.ListArray:
    slots, id_counts, ids = (
        np.concatenate(
            [
                np.zeros(0, np.int32),
                *(_decompress_ints(encoding[name]) for encoding in encodings),
            ]
        )
        for name in ("slots", "id_counts", "ids")
    )
    return pa.ListArray.from_arrays(_lengths_to_offsets(id_counts), ids).take(
        np.argsort(slots)
    )


def _lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress int32 values. Small integers compress best with bytes grouped by significance."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<i4",
    )
