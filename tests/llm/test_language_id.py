"""Test language identification on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.queries import document_languages


def make_language_docs(spark, rows):
    return documents(spark, [(n, *row) for n, row in enumerate(rows)], ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on imbalanced data: one language is rare, and one text makes up a third of the rows."""
    rng = random.Random(8)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in ["aa"] * 600 + ["bb"] * 300 + ["cc"] * 30
    ]
    rows += [rows[0]] * 500 + [
        (None, "aa"),
        ("123", "dd"),
        (generate_text(rng, 40, "cc"), None),
    ]
    return fit_language_model(make_language_docs(spark, rows), max_training_rows=600)


def test_identifies_short_and_very_long_texts(model):
    rng = random.Random(9)
    assert list(model.languages) == list(SYLLABLES)
    for language in SYLLABLES:
        for num_words in (4, 50, 100_000):
            assert (
                model.predict(generate_text(rng, num_words, language).upper().encode())[
                    0
                ]
                == language
            )
    assert (
        model.predict(
            f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 30_000, 'cc')}".encode()
        )[0]
        == "cc"
    )


def test_rejects_only_unknown_languages(model):
    rng = random.Random(10)
    unknown_texts = [
        "Съешь же ещё этих мягких французских булок",
        "これは日本語の文章です",
        "why would jackdaws fly by my window",
    ]
    assert all(model.predict(text.encode())[2] for text in unknown_texts)
    assert not any(
        model.predict(generate_text(rng, 30, language).encode())[2]
        for language in [*SYLLABLES] * 20
    )


def test_scores_are_calibrated_where_languages_overlap(spark):
    rng = random.Random(11)

    def make_mixed_text(language, num_words):
        return " ".join(
            generate_text(rng, 1, language if rng.random() < 0.3 else "cc")
            for _ in range(num_words)
        )

    model = fit_language_model(
        make_language_docs(
            spark,
            [
                (make_mixed_text(language, 12), language)
                for language in ["aa", "bb"] * 1500
            ],
        )
    )
    trials = [
        (lang, model.predict(make_mixed_text(lang, rng.randint(1, 4)).encode()))
        for lang in ["aa", "bb"] * 1000
    ]
    correct = np.array([language == prediction[0] for language, prediction in trials])
    scores, rejected = (
        np.array([prediction[field] for _, prediction in trials]) for field in (1, 2)
    )
    assert (
        scores.mean() == pytest.approx(correct.mean(), abs=0.05)
        and correct.mean() < 0.85
    )
    assert correct[~rejected].mean() > 0.95 and rejected.mean() < 0.7


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 !? 😀 ™", "kalomi", "kalomi"]
    actual = identify_languages(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    ).collect()
    assert [row.lang_pred for row in actual] == ["und"] * 4 + ["aa"] * 2
    assert all(0 <= row.score <= 1 for row in actual)


@pytest.mark.parametrize(
    "rows, answer", [([], "und"), ([("words", None)], "und"), ([("words", "xx")], "xx")]
)
def test_handles_empty_or_minimal_training_data(spark, rows, answer):
    assert (
        fit_language_model(make_language_docs(spark, rows)).predict(b"text")[0]
        == answer
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_folder, sample_documents):
    actual = document_languages(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in actual
                if row.held_out
            ]
        )
        > 0.98
    )
