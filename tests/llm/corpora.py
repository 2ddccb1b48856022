"""Synthetic test documents and a reference union-find implementation for verifying results."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu ta re si po an el".split(),
    "bb": "sch ung ver ein lich ach ter ge bü ößt".split(),
    "cc": "eau tion oi ré que ment ç ier aux la".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE two",
    "\x00\x1c\x85\u00a0\u2028",
    "İstanbul ÉTÉ 😀 漢字",
    "12 34 !?",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "bucket digest document draw group label length node row size surplus threshold word _salt a.b".split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def perturb_text(rng: random.Random, text: str, num_edits: int = 1) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{schema_suffix}"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
