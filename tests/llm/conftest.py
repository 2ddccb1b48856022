"""Spark configuration and sample data fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcasts so that joins shuffle across several partitions, as they do on large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def sample_folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
