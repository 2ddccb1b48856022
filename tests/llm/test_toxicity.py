"""Test the toxicity classifier on held-out texts. The toxic words are made up for these tests."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

TOXIC_WORDS = ["blockwit", "dunderpuff", "grumbleworm", "snotgoblin"]


def make_toxicity_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels for 600 texts (every fifth toxic) and 300 near-duplicates of one long toxic text."""
    rng = random.Random(6)
    texts = [
        generate_text(rng, 60)
        + (f" {' '.join(rng.sample(TOXIC_WORDS, 2))}" if n % 5 == 0 else "")
        for n in range(600)
    ]
    duplicated_text = f"{generate_text(rng, 400, 'bb')} {TOXIC_WORDS[0]}"
    texts += [
        duplicated_text if n % 2 else perturb_text(rng, duplicated_text)
        for n in range(300)
    ]
    return documents(spark, enumerate(texts)), make_toxicity_labels(
        spark, ((n, int(n % 5 == 0 or n >= 600)) for n in range(900))
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, max_training_rows=200)


def test_scores_full_text_and_keeps_clean_documents(spark, model):
    rng = random.Random(7)
    toxic = [
        "You BLOCKWIT, you Snotgoblins!",
        f"{generate_text(rng, 100_000)} grumbleworm dunderpuff",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        generate_text(rng, 300, "bb"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(toxic + clean), (None, "one"), (None, "one")])
    )
    scored = score_toxicity(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text in toxic) for row in scored
    )
    filtered = drop_toxic(docs, model)
    assert (filtered.columns, filtered.count()) == (docs.columns, len(clean) + 2)


def test_fit_is_independent_of_partitioning(training, model):
    docs, labels = training
    refitted = fit_toxicity(
        docs.repartition(5), labels.repartition(2), max_training_rows=200
    )
    assert np.array_equal(refitted.buckets, model.buckets) and np.array_equal(
        refitted.weights, model.weights
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None)], [(1, 0), (2, 0)], [(1, 0), (2, 0), (3, 1)]]
)
def test_uninformative_labels_drop_no_documents(spark, labels):
    docs = documents(spark, [(1, "some text"), (2, None), (3, "more text")])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, make_toxicity_labels(spark, labels))
        ).count()
        == 3
    )


def test_training_drops_duplicates_but_keeps_partially_overlapping_texts(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 200)
    texts = [f"{passage} {generate_text(rng, 150)}" for _ in range(12)] + [passage, ""]
    rows = list(enumerate([*texts, *texts, f"{texts[0]} again", f"{texts[5]} again"]))
    model = fit_toxicity(
        documents(spark, rows),
        make_toxicity_labels(spark, ((doc_id, 0) for doc_id, _ in rows)),
    )
    # With only clean texts, the odds are 1 : (n + 2), where n is the number of texts after deduplication.
    assert np.exp(-model.intercept) - 2 == pytest.approx(len(texts))


def test_held_out_sample_documents(spark, samples):
    folder = str(samples / "sf0.1")
    scored = (
        toxicity_scores(spark, folder)
        .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert (
        np.mean([row.predicted for row in scored if row.held_out and row.toxic]) > 0.85
    )
    assert (
        np.mean([row.predicted for row in scored if row.held_out and not row.toxic])
        < 0.01
    )
