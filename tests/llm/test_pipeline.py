"""Test the pipeline end to end on a synthetic corpus, and every query on empty tables."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.workspace import pin

QUERIES = [
    queries.simhash_near_duplicates,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.embedding_near_duplicates,
    queries.page_texts,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.exact_duplicates,
    queries.source_mix,
    queries.token_round_trip,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(17)
    texts = {n: generate_text(rng, 80) for n in range(200)}
    # The toxic words are made up for this test.
    texts |= {
        n: f"{generate_text(rng, 40)} snotgoblin {generate_text(rng, 40)} dunderpuff"
        for n in range(200, 260)
    }
    texts |= {
        300: texts[1],
        301: texts[2].replace(" ", "", 1),
        310: texts[3].upper(),
        320: None,
        321: "",
    }
    rows = [
        {"doc_id": n, "text": text, "source": ["a", "b", None][n % 3]}
        for n, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[5]]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(250), "toxic": [0] * 200 + [1] * 50}),
        tmp_path / "labels.parquet",
    )

    docs = with_conflicting_columns(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    columns, id_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = pin(stage(spark, docs, str(tmp_path)))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert set(texts) - set(id_counts[0]) == set(range(200, 260))
    assert id_counts[0] - id_counts[1] == Counter([5, 300, 301, 321])
    assert id_counts[1] - id_counts[2] == Counter([310])
    assert (
        set(id_counts[3]) <= set(id_counts[2])
        and max(id_counts[3].values()) == 2
        and abs(id_counts[3].total() - 301) <= 3
    )
    assert id_counts[4] == id_counts[3]
    for row in docs.collect():
        assert (
            row.decoded_sha256
            == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
        )
        assert row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables(spark, sample_folder, tmp_path, query):
    for table in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
