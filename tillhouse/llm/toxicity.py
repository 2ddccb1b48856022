"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

An n-gram's ratio measures how much more often it occurs in toxic texts than in clean ones. The ratios come from a
distributed count over all labelled texts. Statistically significant n-grams become features, with the ratio as their
value, and a logistic regression on a bounded sample learns their coefficients. Scores depend only on the text.
"""

import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small, set_default_arrow_batch_size
from tillhouse.llm.hashing import ngram_buckets, shingle_hashes
from tillhouse.llm.texts import normalize_text, to_utf8_bytes
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.workspace import pin

NGRAM_LENGTHS = (4, 5, 6, 7, 8)
BUCKET_BITS = 22
COUNT_SHARDS = 256
TASKS_PER_PARTIAL_SUM = 1000
DEDUP_SHINGLE_WORDS = 5
DEDUP_SIMILARITY_THRESHOLD = 0.8
MAX_FEATURES = 32_768
# A feature needs a G statistic significant at p = 0.001 and an absolute log-count ratio of at least 1.
MIN_EVIDENCE, MIN_LOG_RATIO = 10.83, 1.0
L2_PENALTY = 3.0
THRESHOLD = 0.5

_COUNTS_SCHEMA = "shard int, counts binary"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log-odds are the `intercept` plus the `weights` of the n-gram `buckets` it contains."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored on the intercept alone."""

        @F.arrow_udf("double")
        def probability_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extract_features = _make_feature_extractor(self.buckets)
            for texts in batches:
                weight_sums = np.array(
                    [
                        self.weights[extract_features(text.as_py())].sum()
                        for text in texts
                    ]
                )
                yield pa.array(_sigmoid(weight_sums + self.intercept))

        return probability_udf(to_utf8_bytes(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    max_training_entries: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on the `docs` whose doc_id has a non-null `toxic` in `labels`; any non-zero value means toxic.

    Exact and near duplicates with the same label count once, so a heavily duplicated text cannot dominate the features.
    A text is dropped only if its word shingles have a Jaccard similarity of at least 0.8 with those of a retained text.
    The regression uses at most `max_training_rows` texts, half per class, and fewer if they would contain more than
    about `max_training_entries` non-zero feature values in total. If either class is missing, every text gets the same
    score, which is below the threshold unless all labels are toxic.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    binary_labels = labels.filter("toxic IS NOT NULL").selectExpr(
        "doc_id", "int(int(toxic) != 0) AS toxic"
    )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))

    def join_texts(df: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(df), "doc_id")

    examples = _deduplicate_examples(binary_labels, join_texts)
    class_counts = np.array(
        examples.agg(
            F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
        ).first()
    )
    if not class_counts.all():
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros(0),
            float(np.log((class_counts[1] + 1) / (class_counts[0] + 2))),
        )

    buckets, ratios, entry_counts = _compute_log_count_ratios(
        _count_ngrams(join_texts(examples).select("text", "toxic"))
    )
    sample_sizes = (
        np.minimum(
            max_training_rows,
            max_training_entries * class_counts // np.maximum(entry_counts, 1),
        )
        // 2
    )
    shuffled = examples.orderBy(F.xxhash64("family"), "family")
    sample = pin(
        union_all(
            shuffled.filter(f"toxic = {label}").limit(max(int(n), 1))
            for label, n in enumerate(sample_sizes)
        )
    )

    training = (
        join_texts(sample)
        .select("family", "toxic", _extract_features("text", buckets).alias("features"))
        .toArrow()
    )
    training = training.sort_by([("family", "ascending"), ("toxic", "ascending")])
    coefs, intercept = _fit_logistic_regression(training, ratios, class_counts)
    return ToxicityModel(buckets, coefs * ratios, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the `score` and `predicted` columns; `predicted` is 1 if the score is at least `threshold`."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows whose text scores below `threshold`, leaving their columns unchanged."""
    return docs.filter(model.score("text") < threshold)


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    return ngram_buckets(f" {normalize_text(text)} ", NGRAM_LENGTHS, BUCKET_BITS)


def _deduplicate_examples(
    labels: DataFrame, join_texts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one representative doc_id for each group (`family`) of near-duplicates with the same label.

    Texts are grouped by minimum shingle hash and compared with the text that has the group's smallest doc_id.
    Non-matches are regrouped by a shingle that this representative lacks, if they have one, until every text is
    either retained or matched.
    """
    keys = ["family", "toxic"]
    min_hashes = pin(
        join_texts(labels).select(
            "doc_id", "toxic", _min_shingle_hash("text").alias("family")
        )
    )
    representatives = pin(
        min_hashes.groupBy(*keys).agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("members")
        )
    )
    examples = [representatives.filter("members = 1").drop("members")]
    candidates = pin(
        lookup_join(
            min_hashes,
            representatives.filter("members > 1").select(*keys),
            keys,
            ["doc_id"],
            "inner",
        )
    )
    pending = pin(
        join_texts(candidates).select(
            *keys, "doc_id", _hash_shingles("text").alias("shingles")
        )
    )

    is_dissimilar = f"size(shingles) - size(own) < {DEDUP_SIMILARITY_THRESHOLD} * (size(first.shingles) + size(own))"
    next_group_key = "array_min(transform(IF(size(own) > 0, own, shingles), shingle -> xxhash64(family, shingle))) AS family"
    while not pending.isEmpty():
        representatives = pin(
            pending.groupBy(*keys).agg(F.expr("min(struct(doc_id, shingles)) AS first"))
        )
        examples.append(representatives.select(*keys, "first.doc_id"))
        pairs = lookup_join(pending, representatives, keys, ["doc_id"], "inner")
        pairs = pairs.withColumn("own", F.array_except("shingles", "first.shingles"))
        pending = pin(
            pairs.filter(is_dissimilar).selectExpr(
                next_group_key, "toxic", "doc_id", "shingles"
            )
        )
    return pin(union_all(examples))


def _hash_shingles(text_col: str) -> Column:
    @F.arrow_udf("array<long>")
    def distinct_shingles_udf(texts: pa.Array) -> pa.Array:
        hashes = (
            np.array(shingle_hashes(text.as_py(), DEDUP_SHINGLE_WORDS), np.uint64)
            for text in texts
        )
        return pa.array(
            [np.unique(text_hashes).view(np.int64) for text_hashes in hashes],
            pa.list_(pa.int64()),
        )

    return distinct_shingles_udf(text_col)


def _min_shingle_hash(text_col: str) -> Column:
    """Return a text's minimum shingle hash, which most of its near-duplicates share."""

    @F.arrow_udf("long")
    def min_hash_udf(texts: pa.Array) -> pa.Array:
        min_hashes = [
            min(shingle_hashes(text.as_py(), DEDUP_SHINGLE_WORDS), default=0)
            for text in texts
        ]
        return pa.array(np.array(min_hashes, np.uint64).view(np.int64))

    return min_hash_udf(text_col)


def _make_feature_extractor(buckets: np.ndarray) -> Callable[[bytes], np.ndarray]:
    """Build a function that maps a text to the distinct indices of its n-grams in `buckets`."""
    bucket_to_index = np.zeros(1 << BUCKET_BITS, np.uint16)
    bucket_to_index[buckets] = np.arange(1, len(buckets) + 1)

    def extract_features(text: bytes) -> np.ndarray:
        feature_indices = bucket_to_index[:0]
        for indices in map(bucket_to_index.take, _hash_ngrams(text)):
            feature_indices = np.union1d(feature_indices, indices[indices > 0])
        return feature_indices.astype(np.int32) - 1

    return extract_features


def _extract_features(text_col: str, buckets: np.ndarray) -> Column:
    @F.arrow_udf("array<int>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extract_features = _make_feature_extractor(buckets)
        for texts in batches:
            yield pa.array(
                [extract_features(text.as_py()) for text in texts], pa.list_(pa.int32())
            )

    return features_udf(text_col)


def _count_ngrams(examples: DataFrame) -> np.ndarray:
    """Compute document frequencies per label and n-gram bucket. The result size is independent of the corpus."""
    # Aggregate in two stages so that no single task has to sum the counts from every partition.
    partition_group = F.expr(f"spark_partition_id() div {TASKS_PER_PARTIAL_SUM}")
    shards = examples.mapInArrow(_count_partition_ngrams, _COUNTS_SCHEMA).withColumn(
        "team", partition_group
    )
    for keys in (["shard", "team"], ["shard"]):
        shards = shards.groupBy(*keys).applyInArrow(_sum_shard_counts, _COUNTS_SCHEMA)
    counts = np.zeros((2, COUNT_SHARDS, (1 << BUCKET_BITS) // COUNT_SHARDS), np.uint32)
    for shard, compressed in shards.collect():
        counts[:, shard] = _decompress_counts(compressed).reshape(2, -1)
    return counts.reshape(2, -1)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.uint32)
    last_seen_row = np.zeros(1 << BUCKET_BITS, np.uint32)
    examples = (
        example
        for batch in batches
        for example in zip(batch["text"], batch["toxic"].to_pylist())
    )
    for row_number, (text, label) in enumerate(examples, start=1):
        for buckets in _hash_ngrams(text.as_py()):
            # NumPy increments a repeated index only once, so this counts documents rather than occurrences.
            new_buckets = buckets[last_seen_row.take(buckets) != row_number]
            counts[label][new_buckets] += 1
            last_seen_row[new_buckets] = row_number
    if counts.any():
        shards = [
            zlib.compress(shard.tobytes(), 1)
            for shard in np.split(counts, COUNT_SHARDS, axis=1)
        ]
        yield pa.record_batch(
            {"shard": np.arange(COUNT_SHARDS, dtype=np.int32), "counts": shards}
        )


def _sum_shard_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        _decompress_counts(compressed.as_py())
        for batch in batches
        for compressed in batch["counts"]
    )
    yield pa.record_batch(
        {"shard": pa.array([key[0]]), "counts": [zlib.compress(total.tobytes(), 1)]}
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), np.uint32)


def _compute_log_count_ratios(
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top buckets by G statistic, their log-count ratios, and their total document frequency per label."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    class_shares = totals / totals.sum()
    g_statistics, ratios = [], []
    for shard in np.split(counts, COUNT_SHARDS, axis=1):
        expected = class_shares * np.maximum(shard.sum(axis=0), 1)
        # Smooth with one pseudo-count, split in proportion to the class totals, so unseen n-grams stay neutral.
        log_clean, log_toxic = np.log((shard + class_shares) / totals)
        ratios.append(log_toxic - log_clean)
        statistic = 2 * (shard * np.log(np.maximum(shard, 1) / expected)).sum(axis=0)
        g_statistics.append(
            np.where(np.abs(ratios[-1]) >= MIN_LOG_RATIO, statistic, 0).astype(
                np.float32
            )
        )
    g_statistics = np.concatenate(g_statistics)
    (significant,) = (g_statistics >= MIN_EVIDENCE).nonzero()
    buckets = np.sort(
        significant[
            np.argsort(-g_statistics[significant], kind="stable")[:MAX_FEATURES]
        ]
    )
    return (
        buckets,
        np.concatenate(ratios)[buckets],
        counts[:, buckets].sum(axis=1, dtype=np.int64),
    )


def _fit_logistic_regression(
    training: pa.Table, ratios: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized coefficients and an intercept, weighting rows to restore the original class proportions."""
    labels = training["toxic"].to_numpy()
    features = training["features"].combine_chunks()
    row_idx = pc.list_parent_indices(features).to_numpy()
    feature_idx = features.flatten().to_numpy().astype(np.intp)
    row_weights = (
        class_counts / class_counts.sum() * len(labels) / np.bincount(labels)
    )[labels]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, intercept = params[:-1], params[-1]
        log_odds = (
            np.bincount(row_idx, (coefs * ratios)[feature_idx], len(labels)) + intercept
        )
        errors = row_weights * (_sigmoid(log_odds) - labels)
        loss = (
            row_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + L2_PENALTY / 2 * coefs @ coefs
        )
        return loss, np.append(
            np.bincount(feature_idx, errors[row_idx], len(ratios)) * ratios
            + L2_PENALTY * coefs,
            errors.sum(),
        )

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(len(ratios) + 1))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth, strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(200):
        if np.abs(gradient).max() < 0.05:
            break
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            np.dot(*history[-1]) / np.square(history[-1][1]).sum()
            if history
            else 1 / np.linalg.norm(gradient)
        )
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
