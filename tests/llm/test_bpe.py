"""Test that BPE encoding matches tiktoken and round-trips losslessly."""

import hashlib
import random
import unicodedata

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.bpe import WORD_PATTERN, decode, encode, merge_bytes
from tillhouse.llm.queries import load_production_ranks, token_round_trip


@pytest.fixture(scope="module")
def ranks():
    return load_production_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(word=st.text("aabnéß漢", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(ranks, expected_ids, word):
    assert merge_bytes(word.encode(), ranks) == expected_ids(word)


def test_edge_case_texts_round_trip_across_multiple_blocks(
    spark, no_broadcasts, ranks, expected_ids
):
    rng = random.Random(16)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\u00a0\u2003'.1²é😀\u0301",
        "  ",
        "'s",
        "'LL",
        "word",
        " x",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 20_000,
        " " * 5000 + "x",
        generate_text(rng, 150_000, "bb"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "nameless")]

    encoded = encode(
        with_conflicting_columns(documents(spark, rows)), ranks, block_bytes=20_000
    )
    actual = decode(encoded, ranks).collect()
    assert sorted(
        (str(row.doc_id), row.token_ids, row.decoded) for row in actual
    ) == sorted(
        (str(doc_id), expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_pretokenisation_matches_tiktoken_for_all_assigned_characters(
    spark, ranks, expected_ids
):
    """Use Python's Unicode database, since whether a recent character is a letter depends on each library's version."""
    code_points = [
        cp for cp in range(0xF0000) if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    actual = encode(documents(spark, enumerate(texts)), ranks).collect()
    assert [
        hex(ord(texts[n][0]))
        for n, ids in sorted(actual)
        if ids != expected_ids(texts[n])
    ] == []


def test_round_trip_preserves_invalid_utf8(spark, ranks):
    # Synthetic input with deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    assert decode(encode(docs, ranks), ranks).first().decoded == b"a\xff \xc3"


def test_decode_handles_null_and_invalid_ids_without_a_shuffle(spark, ranks):
    id_lists = [None, [], [64, 65], [64, None], [64, 99_999], [-1]]
    decoded = decode(
        with_conflicting_columns(
            spark.createDataFrame(zip(id_lists), "token_ids array<int>")
        ),
        ranks,
    )
    assert "hashpartitioning" not in get_physical_plan(decoded)
    assert [row.decoded.decode() for row in decoded.collect()] == [
        "",
        "",
        "ab",
        "a\ufffd",
        "a\ufffd",
        "\ufffd",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="255 have none"):
        encode(documents(spark, []), {b"a": 0})


def test_sample_documents_round_trip(
    spark, sample_folder, sample_documents, expected_ids
):
    def summarise(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    round_trip = token_round_trip(spark, sample_folder)
    assert get_physical_plan(round_trip).count("Exchange hashpartitioning") == 2
    assert sorted(round_trip.collect()) == sorted(
        (n, *summarise(row["text"])) for n, row in sample_documents.items()
    )
