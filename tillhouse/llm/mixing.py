"""Weighted sampling of sources into a data mix, without sorting the documents.

Each document gets a deterministic sample key (`draw`), the hash of its doc_id. A source's target is met by full passes
over the source, plus the documents whose key is below a threshold. The threshold comes from a histogram of word counts
by source and key prefix; only the bucket in which the budget runs out is refined with further bits, until it contains
one document. Because keys are stable, a source's sample in a smaller mix is a subset of its sample in any larger one.

Sizes are counts of words delimited by ASCII whitespace; a null text has size zero. Null is treated as its own source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, null_safe_join, union_all
from tillhouse.operators.ordered import POSITION, number_rows
from tillhouse.workspace import pin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLE_KEY_BITS = 60
BITS_PER_LEVEL = 10

_COPY_COUNT_SQL = "passes + int(draw < threshold)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total target is `budget` times the corpus size.
    Each source is capped at `max_passes` times its own size; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_passes: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_passes) < 0:
            raise ValueError(
                "a recipe needs weights, and no weight, budget or number of passes may be negative"
            )


def compute_mix_allocations(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    Returns one row per row of `docs`: doc_id, size, source_size, target, taken (size times copies), source and copies.

    Documents are never split, so a source misses its target by at most half of one document. Rows with the same
    doc_id, including null, share a sample key and count as one document. Columns other than doc_id, text and source are
    ignored, and the result does not depend on row order or partitioning.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    allocations = lookup_join(
        doc_sizes, _compute_source_quotas(doc_sizes, config), ["source"], ["draw"]
    ).withColumn("copies", F.expr(_COPY_COUNT_SQL))
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs`, with all its columns, once per copy allocated by `compute_mix_allocations`."""
    quotas = _compute_source_quotas(_compute_document_sizes(docs, config), config)
    keyed_docs = docs.select("source", _sample_key(config), F.struct("*").alias("row"))
    copies = F.explode(F.expr(f"array_repeat(0, int({_COPY_COUNT_SQL}))"))
    return (
        lookup_join(keyed_docs, quotas, ["source"], ["draw"])
        .select("row", copies)
        .select("row.*")
    )


def _sample_key(config: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id"), 64 - SAMPLE_KEY_BITS
    ).alias("draw")


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    return pin(
        docs.select("doc_id", "source", word_count.alias("size"), _sample_key(config))
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full passes, and the key threshold below which a row gets an extra copy."""
    sources = _with_weights(
        pin(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        config.weights,
    )
    targets = _with_targets(sources, config).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS wanted",
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, targets.filter("wanted > 0").select("source", "wanted")
    )
    return pin(
        null_safe_join(targets.drop("wanted"), thresholds, ["source"], "left").fillna(
            {"threshold": 0}
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return pin(
            null_safe_join(sources, source_weights, ["source"], "left").fillna(
                {"weight": 0}
            )
        )
    weight_idx = ((F.col(POSITION) - 1) % len(weights)).cast("int")
    numbered_sources = number_rows(sources, [F.asc_nulls_last("source")])
    return numbered_sources.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until sources below their cap cover the rest."""
    capacity = F.col("source_size") * config.max_passes
    rate = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * rate
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), F.col("weight") * rate)
            )
        rate = next_rate


def _compute_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source in `budgets`, find the sample key `threshold` that selects the word count closest to `wanted`."""
    thresholds = []
    pending = budgets.withColumn("bucket", F.lit(0).cast("long"))
    for shift in range(SAMPLE_KEY_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        bucket_docs = lookup_join(
            doc_sizes.filter("size > 0"), pending, ["source"], ["draw"], "inner"
        )
        bucket_docs = bucket_docs.filter(
            f"shiftright(draw, {shift + BITS_PER_LEVEL}) = bucket"
        )
        histogram = bucket_docs.groupBy(
            "source", "wanted", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        remaining_words = F.expr(
            "wanted + words - sum(words) OVER (PARTITION BY source ORDER BY bucket)"
        )
        boundary_buckets = pin(
            histogram.withColumn("wanted", remaining_words).filter(
                "wanted >= 0 AND wanted < words"
            )
        )

        resolved = boundary_buckets.filter("lowest = highest")
        thresholds.append(
            resolved.selectExpr(
                "source", "lowest + int(2 * wanted >= words) AS threshold"
            )
        )
        pending = boundary_buckets.filter("lowest < highest").select(
            "source", "wanted", "bucket"
        )
        if pending.isEmpty():
            break
    return union_all(thresholds)
