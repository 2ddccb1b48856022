"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.embedding_dedup import embedding_duplicate_groups
from tillhouse.llm.exact_dedup import exact_duplicate_groups
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.line_dedup import drop_duplicate_lines
from tillhouse.llm.mixing import MixConfig, compute_mix_allocations
from tillhouse.llm.simhash_dedup import near_duplicate_groups
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillhouse.operators.joins import skew_join

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_passes=2)
RANKS_FILE = "byte_bpe_50k.tiktoken"


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", _toxicity_hold_out(), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by host reputation.

    Pages are unlabelled, so labels are joined on the doc_id at the end of the URL path. A page counts as bad if its
    document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:/|\.html?)?(?:[?#]|$)", 1
    ).try_cast("long")
    doc_pages = pages.withColumn("doc_id", doc_id).filter("doc_id IS NOT NULL")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "greatest(quality = 0, toxic = 1) AS bad"
    )
    return classify_urls(pages, skew_join(doc_pages, labels, ["doc_id"]), URL_RULES)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near-duplicates with the same label and the smallest vec_id in its group."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of earlier lines in the corpus."""
    return drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return compute_mix_allocations(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks = load_production_ranks()
    return with_token_digests(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    ).drop("token_ids")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir`, holding out a fifth of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_toxicity_hold_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_production_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the BPE vocabulary from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def with_token_digests(encoded: DataFrame, ranks: bpe.Ranks) -> DataFrame:
    """Add the token count and SHA-256 digests of `token_ids` (as decimal strings) and of the decoded bytes."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return bpe.decode(encoded, ranks).withColumns(digests).drop("decoded")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _toxicity_hold_out() -> Column:
    return (_assign_fold(5) == 0).alias("held_out")
