"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Character n-grams are hashed into an embedding table, each text is represented by its mean n-gram embedding, and a
softmax layer predicts the language. The model is trained by stochastic gradient descent on a bounded sample. A holdout
split of the sample is used to calibrate the probabilities and set the rejection thresholds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.hashing import ngram_buckets
from tillhouse.llm.texts import (
    PUNCTUATION_AND_DIGITS_TO_SPACE,
    normalize_text,
    to_utf8_bytes,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 18
DIMENSIONS = 16
MAX_LANGUAGES = 1000
SAMPLE_CHARS = 1000
LEARNING_RATE = 1.0
EPOCHS, MIN_STEPS = 2, 10_000
CALIBRATION_EVERY, CALIBRATION_EXCERPTS = 10, 3000

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `familiar` is a mask of the buckets seen during training.

    Calibration scales the logits of a text with n n-grams by `sharpness * n / (n + doubt)`, because predictions
    averaged over few embeddings are overconfident.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    classifier: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    min_score: float = 0.5
    min_familiar_share: float = 0.0

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Return the most likely language of the full text, its probability, and whether the prediction is rejected."""
        normalized = normalize_text(text, PUNCTUATION_AND_DIGITS_TO_SPACE)
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0, True
        logits, ngram_count, seen_ratio = self.evidence(normalized)
        probs = _softmax(
            logits * self.sharpness * ngram_count / (ngram_count + self.doubt)
        )
        rejected = probs.max() < self.min_score or seen_ratio < self.min_familiar_share
        return self.languages[probs.argmax()], float(probs.max()), bool(rejected)

    def evidence(self, text: str) -> tuple[np.ndarray, int, float]:
        """Return the raw logits, the n-gram count, and the fraction of n-grams in buckets seen during training."""
        embedding_sum = np.zeros(DIMENSIONS)
        ngram_count = 0
        seen_count = 0
        for buckets in _hash_subwords(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            ngram_count += len(buckets)
            seen_count += np.count_nonzero(self.familiar.take(buckets))
        return (
            embedding_sum / ngram_count @ self.classifier,
            ngram_count,
            seen_count / ngram_count,
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_training_rows: int = 20_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the `text` of `docs` with a non-null `lang`. The result is independent of row order.

    Samples at most `max_training_rows` distinct texts, roughly balanced by language, and reduces each to about a
    thousand characters of evenly spaced words. Rejection thresholds are tuned so that accepted predictions reach
    the target `precision` on holdout excerpts. With no labelled text, the model always predicts `und`.
    """
    sample = _sample_training_data(docs, max_training_rows, seed)
    languages = sorted({language for language, _ in sample})
    examples = [(languages.index(language), text.split()) for language, text in sample]
    # Sort by language so that taking every tenth example is stratified. A language's only example is never held out.
    examples.sort(key=lambda example: example[0])
    holdout_candidates = range(CALIBRATION_EVERY - 1, len(examples), CALIBRATION_EVERY)
    holdout = {i for i in holdout_candidates if examples[i][0] == examples[i - 1][0]}

    rng = np.random.default_rng(seed)
    model = _train_model(
        languages,
        [example for i, example in enumerate(examples) if i not in holdout],
        rng,
    )
    return (
        _calibrate_model(model, [examples[i] for i in sorted(holdout)], precision, rng)
        if holdout
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `rejected` to `docs`, overwriting any columns with those names.

    Texts that are null or have no letters get `und` with score 0 and are rejected. Others get the most likely trained
    language (the first on a tie) and are rejected if the score or the fraction of seen n-grams is too low.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text.as_py()) for text in texts], _PREDICTION_TYPE
        )

    prediction = predict(to_utf8_bytes("text"))
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def _hash_subwords(text: str) -> Iterator[np.ndarray]:
    return ngram_buckets(f" {text} ", NGRAM_LENGTHS, BUCKET_BITS)


def _sample_training_data(
    docs: DataFrame, max_rows: int, seed: int
) -> list[tuple[str, str]]:
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} values")
    if not counts:
        return []

    @F.arrow_udf("string")
    def downsample(texts: pa.Array) -> pa.Array:
        return pa.array([_downsample_text(text.as_py()) for text in texts], pa.string())

    # The sampling key `turn` is uniform between 0 and the language's row count, so one cutoff balances the languages.
    lang_count = F.create_map(*(F.lit(value) for row in counts for value in row))[
        F.col("lang")
    ]
    keyed = labelled.withColumn(
        "turn", (F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5) * lang_count
    )
    candidates = keyed.filter(F.col("turn") <= max_rows / len(counts)).select(
        "turn", "lang", downsample("text").alias("words")
    )
    sample = candidates.distinct().orderBy("turn", "lang").limit(max_rows).collect()
    return [(row.lang, row.words) for row in sample if any(map(str.isalpha, row.words))]


def _downsample_text(text: bytes) -> str:
    normalized = normalize_text(text, PUNCTUATION_AND_DIGITS_TO_SPACE)
    return " ".join(normalized.split()[:: len(normalized) // SAMPLE_CHARS + 1])[
        : 2 * SAMPLE_CHARS
    ]


def _generate_excerpts(
    examples: Sequence[tuple[int, list[str]]], rng: np.random.Generator
) -> Iterator[tuple[int, str]]:
    """Yield examples indefinitely, reshuffled each epoch, either whole or cropped to a random span of words."""
    while examples:
        for index in rng.permutation(len(examples)):
            label, words = examples[index]
            length = min(int(len(words) ** rng.uniform(0, 2)), len(words))
            start = rng.integers(len(words) - length + 1)
            yield label, " ".join(words[start : start + length])


def _train_model(
    languages: Sequence[str],
    examples: Sequence[tuple[int, list[str]]],
    rng: np.random.Generator,
) -> LanguageModel:
    # Initialise embeddings to zero so that unseen n-grams do not favour any language.
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    classifier = rng.normal(size=(DIMENSIONS, len(languages)))
    seen_mask = np.zeros(len(embeddings), bool)

    num_steps = max(EPOCHS * len(examples), MIN_STEPS)
    for step, (label, text) in enumerate(
        islice(_generate_excerpts(examples, rng), num_steps)
    ):
        buckets, counts = np.unique(
            np.concatenate([*_hash_subwords(text)]), return_counts=True
        )
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        gradient = _softmax(mean_embedding @ classifier)
        gradient[label] -= 1
        gradient *= LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] = vectors - np.outer(
            weights, (classifier @ gradient).astype(np.float32)
        )
        classifier -= np.outer(mean_embedding, gradient) / DIMENSIONS
        seen_mask[buckets] = True
    return LanguageModel(languages, embeddings, classifier, seen_mask)


def _calibrate_model(
    model: LanguageModel,
    examples: Sequence[tuple[int, list[str]]],
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    labels, texts = zip(
        *islice(_generate_excerpts(examples, rng), CALIBRATION_EXCERPTS)
    )
    logits, ngram_counts, seen_ratios = map(np.array, zip(*map(model.evidence, texts)))

    def compute_probs(scale: float, shrinkage: float) -> np.ndarray:
        return _softmax(
            logits * (scale * ngram_counts / (ngram_counts + shrinkage))[:, None]
        )

    def compute_log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            compute_probs(*params)[np.arange(len(labels)), labels] + 1e-9
        ).mean()

    scale, shrinkage = min(
        product(np.geomspace(1 / 4, 4, 17), (0, 8, 16, 32, 64, 128)),
        key=compute_log_loss,
    )
    probs = compute_probs(scale, shrinkage)
    score_order = np.argsort(-probs.max(axis=1), kind="stable")
    scores = probs.max(axis=1)[score_order]
    is_correct = (probs.argmax(axis=1) == labels)[score_order]
    meets_precision = np.cumsum(is_correct) >= precision * np.arange(
        1, len(is_correct) + 1
    )
    return replace(
        model,
        sharpness=float(scale),
        doubt=float(shrinkage),
        min_score=max(
            float(scores[meets_precision].min(initial=precision)), model.min_score
        ),
        min_familiar_share=0.9 * float(np.quantile(seen_ratios, 1 - precision)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
