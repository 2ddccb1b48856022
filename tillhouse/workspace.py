"""Manage the shared working directory, where jobs store intermediate tables that survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate tables are only read once or twice, so dictionary encoding is not worth the write overhead.
QUICK_WRITE = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_run_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for data that should persist after the application exits."""
    return f"{shared_folder(spark)}/tillhouse-{purpose}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    run_key = spark.sparkContext.applicationId, shared_folder(spark)
    if run_key not in _run_folders:
        scratch_dir = SharedPath(spark, new_persistent_path(spark, "scratch"))
        scratch_dir.make_folder()
        scratch_dir.remove_at_exit()
        _run_folders[run_key] = str(scratch_dir)
    return f"{_block_folder.get() or _run_folders[run_key]}/{uuid4().hex}"


def pin(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read the result back.

    This truncates the lineage and survives executor loss. Unlike a Spark checkpoint, the result also has accurate
    size statistics and supports column pruning, so a downstream join broadcasts it if and only if it is small.
    `options` are passed to the writer.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.options(**QUICK_WRITE, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` with one bucket per shuffle partition, so joins and aggregations on `key` avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"tillhouse_pin_{uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.write.options(**QUICK_WRITE, compression="zstd").bucketBy(
        num_buckets, key
    )
    writer.saveAsTable(table_name, format="parquet", path=scratch_path(spark))
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved its files and bucket spec. Dropping an external table only removes its
    # catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """On block exit, delete the data this thread materialized inside it. Required for long-running jobs."""
    block_dir = scratch_path(spark)
    token = _block_folder.set(block_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        SharedPath(spark, block_dir).remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
