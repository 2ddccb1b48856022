"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
checkpointed as Parquet on shared storage, so losing an executor never requires recomputing more than one stage.

Run it as `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import bpe
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.queries import (
    MIX_CONFIG,
    load_production_ranks,
    read_table,
    with_token_digests,
    train_toxicity_model,
)
from tillhouse.llm.simhash_dedup import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.workspace import pin


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null and empty texts as equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to `MIX_CONFIG`."""
    return mix_documents(docs, MIX_CONFIG)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, token count, token digest and decoded text digest for each input row."""
    ranks = load_production_ranks()
    return with_token_digests(bpe.encode(docs, ranks), ranks)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mixing", mixed),
    ("bpe", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
