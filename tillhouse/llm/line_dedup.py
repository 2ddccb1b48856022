"""Exact and near-duplicate line removal across a corpus.

Lines are normalised, and each distinct line gets several SimHash fingerprints. Two lines are linked if their
fingerprints are close and their edit similarity is high. Only the first occurrence in each connected component is kept.

Editing a fifth of a line flips about a third of its fingerprint bits, too many for a join on bit blocks. Candidates are
therefore found by LSH banding: each band key combines two MinHashes of a line's shingles, and one match is enough.

The search shuffles only sketches, packed into blocks. Each task processes one cell: a subset of the bands for the lines
in one length range (a stripe). Cells run in several passes, each of which reads only the lengths it needs and releases
its shuffle data. Sketches of short lines include the text and are verified within the task. Longer lines include one
parity bit per character, which filters out unrelated lines with no false negatives. Only the remaining candidates are
joined with their texts, either as pairs or as dense clusters of near-duplicates, in which pairs that are already
connected skip verification.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.buckets import compare_within_buckets
from tillhouse.llm.edit_distance import max_allowed_edits, are_similar_batch
from tillhouse.llm.fingerprints import PAIRS_PER_BATCH, TILE_ROWS, column_majorities
from tillhouse.llm.frames import (
    broadcast_if_small,
    set_default_arrow_batch_size,
    rebatch_by_bytes,
)
from tillhouse.llm.graph import (
    EDGE_SCHEMA,
    label_connected_components,
    propagate_component_min,
    build_star_edges,
)
from tillhouse.llm.hashing import hash_ints, hash_ints_multi_seed
from tillhouse.llm.line_pairs import (
    ROWS_PER_BATCH,
    hamming_distances,
    merge_similar,
    search_sketches,
)
from tillhouse.llm.parities import character_parities
from tillhouse.llm.texts import normalize_lines, to_utf8_bytes
from tillhouse.operators.joins import lookup_join, skew_join, union_all
from tillhouse.workspace import pin, short_lived_shuffles

MIN_SIMILARITY = 0.8
FINGERPRINTS = 8
# Hamming distance over all 512 fingerprint bits. Lines at this distance share about a third of their shingles.
MAX_DISTANCE = 200
BANDS = 128
# Each scale: length range [start, end) of a pair's shorter line, parts per line, fingerprint and band shingle bytes.
# Short lines need short shingles for any to survive edits; long lines would share short shingles by chance.
SCALES = ((0, 20, 2, 2, 3), (20, 80, 3, 3, 4), (80, 640, 4, 4, 6), (640, inf, 4, 5, 6))
# Length ranges that are searched independently. Each lies within a single scale.
STRIPES = tuple(pairwise((0, 20, 80, 160, 320, 640, inf)))
# Below this length fingerprints give many false positives, so a sketch also includes the line's text.
WORDS_BELOW = 80
# Stripes with up to this many lines shuffle their fingerprints once per group of bands. Larger stripes are
# partitioned by band key.
CELL_LINES = 1_500_000
BANDS_PER_CELL = 16
# Lower bound on the shuffle budget per pass, which is otherwise the total size of the lines.
MIN_PASS_BYTES = 1 << 27
# When sizing a tile, a line that includes its text counts as this many rows.
ROWS_PER_TEXT = 8
TEXT_BYTES_AT_ONCE = 1 << 22
# Sized to fit in the CPU cache.
SHINGLES_AT_ONCE = 1 << 16
# Shingles are hashed and counted in this many chunks, so that the hashes for all fingerprints also fit in the cache.
SLABS = 15

_PRINTS = [f"prints_{scale}" for scale in range(len(SCALES))]
_OCCURRENCES = (
    "doc_id long, document long, line_no int, node long, length int, words string"
    + "".join(f", {name} binary" for name in _PRINTS)
)
_BLOCKS = "cell int, sketches binary, words binary, parities binary"
# Lines are written in length-sorted runs and small Parquet pages, so that a pass can skip pages outside its range.
_SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}
_FOUND = "a long, b long, scale long, kind string"
# Location of a line. `document` is a hash of id and text, which distinguishes different rows with the same doc_id.
_PLACE = "struct(coalesce(doc_id, 9223372036854775807L) AS doc_id, document, line_no)"


class _Cell(NamedTuple):
    """One task's unit of work: a range of bands for one slice of a stripe, partitioned by the first band's key."""

    stripe: int
    bands: range
    slice: int
    slices: int


def drop_duplicate_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    *,
    tile_rows: int = TILE_ROWS,
    cell_lines: int = CELL_LINES,
) -> DataFrame:
    """Return every row of `docs`, with duplicate lines removed from `text` and counted in `lines_removed`.

    Lines are split on `\\n` and compared after lowercasing, stripping ASCII punctuation and collapsing whitespace. Two
    lines are linked if they are then equal (by a 64-bit hash), or if 1 - edit distance / longer length is at least
    `min_similarity`. The first occurrence, ordered by doc_id (nulls last) and then by line number, is kept unchanged.

    Every link is verified, but the search is probabilistic: a pair must share a band, and its fingerprints may differ
    in at most `max_distance` bits in total. Both are tuned for a similarity of 0.8. False negatives are possible for
    lines near that threshold whose single-character edits are spread so evenly that few shingles stay intact, and for
    lines that repeat one phrase, whose few distinct shingles are outnumbered by those from their typos.

    Lines without words are always kept, a null text stays null, and a text that loses all its lines becomes empty. Rows
    with the same doc_id and text are treated as one document and get the same result. Other columns are preserved; an
    existing `lines_removed` column is overwritten.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    thresholds = {"max_distance": max_distance, "min_similarity": min_similarity}
    with short_lived_shuffles(docs.sparkSession):
        texts = docs.select(
            F.col("doc_id").cast("long"),
            _document_key(),
            to_utf8_bytes("text").alias("text"),
        )
        extract_lines = partial(
            _extract_line_occurrences, min_similarity=min_similarity
        )
        occurrences = pin(
            texts.mapInArrow(extract_lines, _OCCURRENCES),
            compression="zstd",
            **_SMALL_PAGES,
        )
        exact_dup_nodes = pin(
            occurrences.groupBy("node").count().filter("count > 1").select("node")
        )
        all_lines = occurrences.drop("doc_id", "document", "line_no")
        dup_lookup = broadcast_if_small(exact_dup_nodes)
        lines = all_lines.join(dup_lookup, "node", "left_anti").union(
            pin(all_lines.join(dup_lookup, "node", "left_semi").distinct())
        )

        total_chars, *stripe_sizes = lines.agg(
            F.sum("length"), *_stripe_size_aggregates(min_similarity)
        ).first()
        pass_bytes = max(total_chars or 0, MIN_PASS_BYTES)
        passes = _plan_passes(stripe_sizes, cell_lines, pass_bytes)
        edges = pin(
            union_all(
                pin(_search_cells(lines, cells, **thresholds)) for cells in passes
            ).distinct()
        )
        candidate_nodes = pin(
            edges.filter("kind != 'link'")
            .selectExpr("explode(array(a, b)) AS node")
            .distinct()
        )
        candidate_lines = pin(
            lines.join(broadcast_if_small(candidate_nodes), "node", "left_semi"),
            compression="zstd",
        )
        links = union_all(
            [
                edges.filter("kind = 'link'").select("a", "b"),
                pin(
                    _find_dense_cluster_links(
                        edges.filter("kind = 'crowd'"),
                        candidate_lines,
                        tile_rows,
                        **thresholds,
                    )
                ),
                *_verify_candidate_pairs(
                    edges.filter("kind = 'pair'"),
                    candidate_lines,
                    min_similarity,
                    pass_bytes,
                ),
            ]
        )

        all_dup_nodes = broadcast_if_small(
            pin(
                exact_dup_nodes.union(
                    links.selectExpr("explode(array(a, b))")
                ).distinct()
            )
        )
        locations = pin(
            occurrences.join(all_dup_nodes, "node", "left_semi").selectExpr(
                "node", f"{_PLACE} AS place"
            )
        )
        first_locations = pin(
            propagate_component_min(
                pin(locations.groupBy("node").agg(F.min("place").alias("first"))),
                links,
                "first",
            )
        )
        duplicates = lookup_join(
            locations, first_locations, ["node"], ["place"], "inner"
        ).filter("place != first")
        duplicates = pin(duplicates.select("place.document", "place.line_no"))
    return _remove_lines(docs, duplicates)


def line_fingerprints(
    lines: list[bytes], shingle_bytes: int, parts: int = 1
) -> np.ndarray:
    """Compute a row of independent SimHashes per line, over overlapping, space-padded shingles of `shingle_bytes`.

    Shingles are deduplicated within each of the line's `parts`. Otherwise the most frequent ones would give all long
    lines in a language nearly the same fingerprint.
    """
    fingerprints = np.empty((len(lines), FINGERPRINTS), np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    for rows in _batch_by_length(lengths, SHINGLES_AT_ONCE):
        spans = lengths[rows] + shingle_bytes
        width = ceil(lengths[rows[-1]] / SLABS) * SLABS
        buffer = (b" " * shingle_bytes).join(
            [*(lines[row] for row in rows.tolist()), bytes(8)]
        )
        # Pad shorter lines by repeating their last shingle; duplicates are not counted.
        offsets = (np.cumsum(spans) - spans)[:, None] + np.minimum(
            np.arange(width), lengths[rows, None] - 1
        )
        shingles = _extract_shingles(buffer, spans, shingle_bytes, parts).take(offsets)
        shingles.sort()
        shingles = shingles.T.copy()
        is_first = np.ones(shingles.shape, bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        hash_chunks = map(
            _hash_counted_shingles,
            *(values.reshape(SLABS, -1, len(rows)) for values in (shingles, is_first)),
        )
        fingerprints[rows] = column_majorities(hash_chunks, is_first.sum(0)).T
    return fingerprints.view(np.int64)


def line_bands(
    lines: list[bytes], shingle_bytes: int, parts: int = 1, bands: range = range(BANDS)
) -> np.ndarray:
    """Compute a row of MinHash LSH band keys per line.

    The probability that two lines share a key is the squared Jaccard similarity of their shingles. Lines are padded at
    both ends, so that an edit there affects no more shingles than one in the middle.
    """
    padding = b"\n" * (shingle_bytes - 1)
    spans = np.fromiter(map(len, lines), np.int64, len(lines)) + len(padding)
    multipliers = (
        hash_ints(np.arange(2 * bands.start, 2 * bands.stop)).astype(np.uint32) | 1
    ).tolist()
    # Each factor inverts the previous multiplier and applies the next, so that the hashes are permuted in place.
    factors = np.array(
        [pow(old, -1, 2**32) * new % 2**32 for old, new in pairwise([1, *multipliers])],
        np.uint32,
    )
    keys = np.empty((len(lines), len(bands)), np.int32)
    for rows in _batch_by_length(spans, 4 * SHINGLES_AT_ONCE):
        buffer = padding.join([b"", *(lines[row] for row in rows.tolist()), bytes(8)])
        hashes = hash_ints(
            _extract_shingles(buffer, spans[rows], shingle_bytes, parts)
        ).astype(np.uint32)
        offsets = np.cumsum(spans[rows]) - spans[rows]
        minhashes = np.empty((len(factors), len(rows)), np.uint32)
        for factor, minhash_row in zip(factors, minhashes):
            hashes *= factor
            np.minimum.reduceat(hashes, offsets, out=minhash_row)
        keys[rows] = hash_ints(minhashes.T.copy().view("<u8")).astype(np.int32)
    return keys


def _hash_counted_shingles(shingles: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Return shingle hashes indexed by (fingerprint, position, line), zeroed where `counted` is false."""
    hashes = hash_ints_multi_seed(shingles, FINGERPRINTS)
    hashes &= -counted.astype(np.uint64)
    return hashes


def _batch_by_length(lengths: np.ndarray, total: int) -> list[np.ndarray]:
    """Split length-sorted row indices into batches whose lengths sum to about `total` and differ by less than 2x."""
    rows = np.argsort(lengths)
    batch_ids = lengths[rows].cumsum() // total + np.frexp(lengths[rows])[1]
    return np.split(rows, np.flatnonzero(np.diff(batch_ids)) + 1) if len(rows) else []


def _extract_shingles(
    buffer: bytes, spans: np.ndarray, shingle_bytes: int, parts: int
) -> np.ndarray:
    """Return the shingle at each byte offset, tagged with the part of its line's span in which it starts.

    Edits shift a shingle only slightly, whereas unrelated lines share shingles at arbitrary positions.
    """
    part_sizes = np.diff(spans[:, None] * np.arange(parts + 1) // parts)
    part_tags = np.repeat(
        np.tile(np.arange(parts) * 256**shingle_bytes, len(spans)), part_sizes.ravel()
    )
    return (
        np.ndarray(spans.sum(), "<i8", buffer, strides=1) & (256**shingle_bytes - 1)
        | part_tags
    )


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("document")


def _extract_line_occurrences(
    batches: Iterator[pa.RecordBatch], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield each non-empty normalised line, fingerprinted at its scale and those of shorter lines it could match."""
    for docs in rebatch_by_bytes(batches, TEXT_BYTES_AT_ONCE):
        line_counts = pc.count_substring(docs["text"], b"\n").to_numpy() + 1
        lines = normalize_lines(docs["text"].to_pylist())
        non_empty_idx = np.flatnonzero(list(map(len, lines)))
        lines = list(filter(None, lines))
        doc_idx = np.repeat(np.arange(len(docs)), line_counts)[non_empty_idx]
        words = pa.array(lines, pa.string())
        columns = {
            "doc_id": docs["doc_id"].take(doc_idx),
            "document": docs["document"].take(doc_idx),
            "line_no": (
                non_empty_idx - (line_counts.cumsum() - line_counts)[doc_idx]
            ).astype(np.int32),
            "node": np.fromiter(
                map(xxh64_intdigest, lines), np.uint64, len(lines)
            ).view(np.int64),
            "length": pc.utf8_length(words),
            "words": words,
        }
        encoded = words.dictionary_encode()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        for name, (start, end, parts, shingle_bytes, _) in zip(_PRINTS, SCALES):
            in_scale = _can_match(lengths, start, end, min_similarity)
            fingerprints = line_fingerprints(
                _as_bytes(encoded.dictionary.filter(in_scale)), shingle_bytes, parts
            )
            fingerprint_idx = pa.array(in_scale.cumsum() - 1, mask=~in_scale).take(
                encoded.indices
            )
            columns[name] = pa.array(
                [row.tobytes() for row in fingerprints], pa.binary()
            ).take(fingerprint_idx)
        yield pa.record_batch(columns).sort_by("length")


def _as_bytes(words: pa.Array) -> list[bytes]:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _can_match(
    lengths: np.ndarray, start: int, end: float, min_similarity: float
) -> np.ndarray:
    """Return a mask of the lines that can be in a pair whose shorter line has a length in [`start`, `end`)."""
    return (lengths >= start) & (_min_match_length(lengths, min_similarity) < end)


def _min_match_length(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    return lengths - max_allowed_edits(lengths, min_similarity)


def _get_stripe_scale(stripe: int) -> int:
    return sum(end <= STRIPES[stripe][0] for _, end, *_ in SCALES)


def _stripe_includes_words(stripe: int) -> bool:
    return STRIPES[stripe][0] < WORDS_BELOW


def _sketch_dtype(num_bands: int) -> np.dtype:
    return np.dtype(
        [
            ("node", "<i8"),
            ("prints", "<u8", (FINGERPRINTS,)),
            ("keys", "<i4", (num_bands,)),
            ("length", "<i4"),
        ]
    )


def _stripe_size_aggregates(min_similarity: float) -> list[Column]:
    """Build one aggregate expression per stripe for its line count and character count."""
    min_length = F.col("length") - F.floor(
        (1 - min_similarity) * F.col("length") + 1e-9
    )
    length_cols = (
        F.when((F.col("length") >= start) & (min_length < end), F.col("length"))
        for start, end in STRIPES
    )
    return [
        F.array(F.count(length_col), F.sum(length_col)) for length_col in length_cols
    ]


def _plan_passes(
    stripe_sizes: list[list[int]], cell_lines: int, pass_bytes: int
) -> list[list[_Cell]]:
    """Plan cells that cover every band of every line, grouped into passes by shuffle size."""
    passes, remaining_bytes = [], 0
    for stripe, (num_lines, num_chars) in enumerate(stripe_sizes):
        if not num_lines:
            continue
        payload_bytes = num_lines + num_chars // (
            1 if _stripe_includes_words(stripe) else 8
        )
        # Weight very long lines by payload size to keep each cell's memory bounded.
        num_slices = ceil(max(num_lines, payload_bytes / WORDS_BELOW) / cell_lines)
        num_bands = BANDS_PER_CELL if num_slices == 1 else 1
        # Double the bands per cell if memory allows, halving how often lines are shuffled and links are rediscovered.
        if (
            num_slices == 1
            and num_lines * _sketch_dtype(2 * num_bands).itemsize
            <= cell_lines * _sketch_dtype(num_bands).itemsize
        ):
            num_bands *= 2
        shuffle_bytes = num_lines * _sketch_dtype(num_bands).itemsize + payload_bytes
        for first_band in range(0, BANDS, num_bands):
            if shuffle_bytes > remaining_bytes:
                passes = [*passes, []]
                remaining_bytes = pass_bytes
            passes[-1] += [
                _Cell(stripe, range(first_band, first_band + num_bands), i, num_slices)
                for i in range(num_slices)
            ]
            remaining_bytes -= shuffle_bytes
    return passes or [[_Cell(0, range(BANDS), 0, 1)]]


def _search_cells(
    lines: DataFrame, cells: list[_Cell], max_distance: int, min_similarity: float
) -> DataFrame:
    """Search `cells` for edges, tagged by `kind`: "link" (verified), "pair" (candidate) or "crowd" (dense cluster)."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch_buffers = defaultdict(bytearray)
        words = defaultdict(list)
        parities = defaultdict(bytearray)
        for batch in batches:
            for block in batch.to_pylist():
                sketch_buffers[cells[block["cell"]]] += block["sketches"]
                words[cells[block["cell"]]] += block["words"].decode().split("\n")[:-1]
                parities[cells[block["cell"]]] += block["parities"]
        for cell, buffer in sketch_buffers.items():
            sketches = np.frombuffer(buffer, _sketch_dtype(len(cell.bands)))
            kinds = "link" if _stripe_includes_words(cell.stripe) else "crowd", "pair"
            results = search_sketches(
                sketches, words[cell], parities[cell], max_distance, min_similarity
            )
            for kind, endpoints in zip(kinds, results):
                edges = pa.record_batch({"a": endpoints.min(0), "b": endpoints.max(0)})
                edges = edges.append_column(
                    "scale", pa.repeat(_get_stripe_scale(cell.stripe), len(edges))
                )
                yield edges.append_column("kind", pa.repeat(kind, len(edges)))

    start = STRIPES[cells[0].stripe][0]
    end = STRIPES[cells[-1].stripe][1]
    lines = lines.filter(F.col("length") >= start)
    if end < inf and min_similarity > 0:
        lines = lines.filter(F.col("length") <= ceil(end / min_similarity))
    blocks = lines.mapInArrow(
        partial(_build_sketch_blocks, cells=cells, min_similarity=min_similarity),
        _BLOCKS,
    )
    return blocks.repartitionById(len(cells), "cell").mapInArrow(
        search_partition, _FOUND
    )


def _build_sketch_blocks(
    batches: Iterator[pa.RecordBatch], cells: list[_Cell], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed sketches per cell for each batch of lines."""
    cells_by_stripe = defaultdict(dict)
    for cell_id, cell in enumerate(cells):
        cells_by_stripe[cell.stripe][cell_id] = cell
    for batch in rebatch_by_bytes(batches, TEXT_BYTES_AT_ONCE):
        for stripe, cells_by_id in cells_by_stripe.items():
            lines = batch.filter(
                _can_match(batch["length"].to_numpy(), *STRIPES[stripe], min_similarity)
            )
            if not len(lines):
                continue
            scale = _get_stripe_scale(stripe)
            first_bands = cells_by_id[min(cells_by_id)].bands
            last_bands = cells_by_id[max(cells_by_id)].bands
            keys = _band_keys(
                lines["words"], scale, range(first_bands.start, last_bands.stop)
            )
            sketches = np.empty(len(lines), _sketch_dtype(len(first_bands)))
            blocks = []
            sketches["node"], sketches["length"] = lines["node"], lines["length"]
            sketches["prints"] = _unpack_fingerprints(lines[_PRINTS[scale]])
            payload = _build_sketch_payload(lines["words"], stripe)
            for cell_id, cell in cells_by_id.items():
                if cell.slice == 0:
                    sketches["keys"] = keys[
                        :,
                        cell.bands.start
                        - first_bands.start : cell.bands.stop
                        - first_bands.start,
                    ]
                    slice_ids = sketches["keys"][:, 0] % cell.slices
                if len(rows := np.flatnonzero(slice_ids == cell.slice)):
                    block = {
                        "cell": np.int32(cell_id),
                        "sketches": sketches.take(rows).tobytes(),
                    }
                    blocks.append(
                        block
                        | {
                            name: b"".join(values[rows].tolist())
                            for name, values in payload.items()
                        }
                    )
            yield pa.RecordBatch.from_pylist(blocks)


def _build_sketch_payload(words: pa.Array, stripe: int) -> dict[str, np.ndarray]:
    """Build the payload shuffled with each sketch: the line's newline-terminated `words`, or their `parities`."""
    payload = {name: np.full(len(words), b"", object) for name in ("words", "parities")}
    if _stripe_includes_words(stripe):
        payload["words"][:] = [line + b"\n" for line in _as_bytes(words)]
    else:
        payload["parities"][:] = character_parities(
            words.to_numpy(zero_copy_only=False).tolist()
        )
    return payload


def _band_keys(words: pa.Array, scale: int, bands: range = range(BANDS)) -> np.ndarray:
    _, _, parts, _, shingle_bytes = SCALES[scale]
    return line_bands(_as_bytes(words), shingle_bytes, parts, bands)


def _unpack_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(_as_bytes(fingerprints)), np.uint64).reshape(
        -1, FINGERPRINTS
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float, pass_bytes: int
) -> Iterator[DataFrame]:
    """Yield the `pairs` whose lines are similar, as one materialised DataFrame per pass.

    Each pair's text is shuffled once and may spill once.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, ROWS_PER_BATCH)
                for start in range(0, len(batch), ROWS_PER_BATCH)
            ):
                text_pairs = list(
                    zip(chunk["a_words"].to_pylist(), chunk["b_words"].to_pylist())
                )
                yield chunk.select(["a", "b"]).filter(
                    are_similar_batch(text_pairs, min_similarity)
                )

    pairs = pin(pairs.select("a", "b").distinct())
    (total_chars,) = (
        skew_join(pairs, lines.selectExpr("node AS a", "length"), ["a"])
        .agg(F.sum("length"))
        .first()
    )
    num_passes = ceil(2 * (total_chars or 0) / pass_bytes)
    for pass_id in range(num_passes):
        pass_pairs = pairs.filter(f"pmod(xxhash64(a, b), {num_passes}) = {pass_id}")
        for side in "ab":
            pass_pairs = skew_join(
                pass_pairs,
                lines.selectExpr(f"node AS {side}", f"words AS {side}_words").hint(
                    "merge"
                ),
                [side],
            )
        yield pin(pass_pairs.mapInArrow(verify_partition, EDGE_SCHEMA))


def _find_dense_cluster_links(
    edges: DataFrame, lines: DataFrame, tile_rows: int, **thresholds: float
) -> DataFrame:
    """Return links that connect the similar lines within each dense cluster defined by `edges`."""
    members = edges.selectExpr("explode(array(a, b)) AS node", "scale").distinct()
    members = members.join(label_connected_components(edges.select("a", "b")), "node")
    members = members.selectExpr("node", "scale", "xxhash64(label, scale) AS bucket")
    fingerprints_sql = f"array({', '.join(_PRINTS)})[int(scale)] AS prints"
    members = pin(
        lines.join(members, "node").selectExpr(
            "bucket", "node", "scale", "length", "words", fingerprints_sql
        )
    )
    return compare_within_buckets(
        members,
        partial(_find_verified_links, **thresholds),
        EDGE_SCHEMA,
        ceil(tile_rows / ROWS_PER_TEXT),
    )


def _find_candidate_pairs(
    groups: pa.RecordBatch, max_distance: int, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate row pairs that pass the length and Hamming distance filters."""
    group, side, lengths = (
        groups[name].to_numpy() for name in ("group", "side", "length")
    )
    group_keys = np.unique(group, return_inverse=True)[1] << 32
    order = np.argsort(group_keys + lengths)
    group_keys = group_keys[order]
    side = side[order]
    lengths = lengths[order]
    fingerprints = _unpack_fingerprints(groups["prints"])[order]

    # Sorted by group and length, a row's candidates are a contiguous range immediately before it.
    candidate_counts = np.arange(len(order)) - np.searchsorted(
        group_keys + lengths, group_keys + _min_match_length(lengths, min_similarity)
    )
    for batch in np.split(
        np.arange(len(order)),
        np.flatnonzero(np.diff(candidate_counts.cumsum() // PAIRS_PER_BATCH)) + 1,
    ):
        counts = candidate_counts[batch]
        right = np.repeat(batch, counts)
        left = np.repeat(batch - counts.cumsum(), counts) + np.arange(len(right))
        distances = hamming_distances(
            fingerprints.take(left, 0), fingerprints.take(right, 0)
        )
        is_candidate = (distances <= max_distance) & (side[left] == -side[right])
        yield order[left[is_candidate]], order[right[is_candidate]]


def _find_verified_links(
    groups: pa.RecordBatch, max_distance: int, min_similarity: float
) -> pa.RecordBatch:
    words = groups["words"].to_pylist()
    labels = np.arange(len(groups))
    scales = groups["scale"].to_numpy()
    keys = np.empty((len(groups), BANDS), np.int32)
    for scale in np.unique(scales):
        keys[scales == scale] = _band_keys(
            groups["words"].filter(scales == scale), scale
        )
    for left, right in _find_candidate_pairs(groups, max_distance, min_similarity):
        # Require a shared band here too, so that the result does not depend on how dense clusters were formed.
        left, right = np.stack([left, right])[:, labels[left] != labels[right]]
        left, right = np.stack([left, right])[
            :, (keys.take(left, 0) == keys.take(right, 0)).any(1)
        ]
        labels = merge_similar(labels, left, right, words, min_similarity)
    return build_star_edges(groups["node"].to_numpy(), labels)


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    removals = broadcast_if_small(
        duplicates.groupBy("document").agg(F.collect_set("line_no").alias("surplus")),
        counted=duplicates,
    )
    rows = docs.select(_document_key(), F.struct("*").alias("row")).join(
        removals, "document", "left"
    )
    # Exclude lines by index, so that the cost stays linear regardless of how many are removed.
    deduped_text_sql = """transform(array(split(row.text, '\\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), surplus), n -> lines[n]), '\\n'))[0]"""
    deduped_row = F.col("row").withField(
        "text", F.expr(f"IF(surplus IS NULL, row.text, {deduped_text_sql})")
    )
    output_row = deduped_row.withField(
        "lines_removed", F.coalesce(F.array_size("surplus"), F.lit(0)).cast("long")
    )
    return rows.select(F.inline(F.array(output_row)))
