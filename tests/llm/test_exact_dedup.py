"""Test exact deduplication against hand-computed and SQL results, and check Bloom filter selectivity."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.llm.corpora import documents, with_conflicting_columns
from tillhouse.llm.duckdb_sql import EXACT_DUPLICATES
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    split_by_filter,
)
from tillhouse.llm.queries import exact_duplicates
from tillhouse.workspace import pin

LONG_TEXT = "word " * 400_000
ROWS = [
    *[(5, "a b"), (3, "ab"), (9, "a\tb"), (None, "a\nb")],
    *[(10, None), (11, ""), (12, "\x0b\x0c\r")],
    *[(20, "a\u00a0b"), (21, "A b"), (22, "😀")],
    *[(30, "twice"), (30, "twice")],
    *[(40, LONG_TEXT), (41, LONG_TEXT + " "), (42, LONG_TEXT + "!")],
]


@pytest.mark.parametrize("max_filter_words", [1, 1000])
def test_duplicate_groups_match_expected(spark, no_broadcasts, max_filter_words):
    actual = exact_duplicate_groups(
        with_conflicting_columns(documents(spark, ROWS)), max_filter_words
    ).collect()
    assert len(actual) == len(ROWS)
    assert {row.doc_id: (row.keep_id, row.group_size) for row in actual} == {
        **dict.fromkeys([5, 3, 9, None], (5, 4)),
        **dict.fromkeys([10, 11, 12], (12, 3)),
        **{
            20: (20, 1),
            21: (21, 1),
            22: (22, 1),
            30: (30, 2),
            40: (41, 2),
            41: (41, 2),
            42: (42, 1),
        },
    }
    assert all(row.kept is (row.doc_id == row.keep_id) for row in actual)
    assert {row.text_sha256 for row in actual if row.keep_id == 5} == {
        hashlib.sha256(b"ab").hexdigest()
    }


def test_deduplication_keeps_one_row_per_text_and_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(row[:2] for row in deduped.collect()) == [
        (n, dict(ROWS)[n]) for n in (5, 12, 20, 21, 22, 30, 41, 42)
    ]


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    digest_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 = 1 THEN id % 600000 ELSE id END"
    )
    digests = pin(
        spark.range(1_200_000, numPartitions=4).select(
            F.expr(digest_expr).cast("string").alias("digest")
        )
    )
    duplicates = digests.groupBy("digest").count().filter("count > 1")
    unique, candidates = split_by_filter(digests, digests, 1_000_000)
    assert unique.join(duplicates, "digest").isEmpty()
    assert 408_000 <= candidates.count() < 410_000


def test_sample_documents_match_duckdb(spark, sample_folder):
    assert_matches_sql(
        exact_duplicates(spark, sample_folder), EXACT_DUPLICATES, sample_folder
    )
