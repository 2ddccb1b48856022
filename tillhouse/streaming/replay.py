"""Backfill a streaming job from existing tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.paths import SharedPath
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Store
from tillhouse.streaming.runner import StreamJob, read_stream, start
from tillhouse.workspace import QUICK_WRITE, scratch_path


def replay(job: StreamJob, store: Store, parts: int = 3) -> Store:
    """Replay the job's source tables in `parts` batches and return the updated store.

    The job processes one batch, stops, and resumes from its checkpoint for the next, as it would on a schedule.
    Rows are hash-partitioned, which keeps batch sizes balanced without a sort.
    """
    if job.name in store.progress:
        raise ValueError(
            f"{job.name} has already run on {store.location}; a replay would count its rows again"
        )
    spark = store.spark
    folder = scratch_path(spark)
    run_concurrently(
        spark,
        {
            source: partial(
                _write_replay_batches,
                store[source],
                parts,
                f"{folder}/waiting/{source}",
            )
            for source in job.sources
        },
    )
    for part in range(parts):
        for source in job.sources:
            SharedPath(spark, f"{folder}/landed/{source}").make_folder()
            batch_path = SharedPath(spark, f"{folder}/waiting/{source}/part={part}")
            if batch_path.exists():
                batch_path.move_to(
                    SharedPath(spark, f"{folder}/landed/{source}/{part}")
                )
        streams = [
            read_stream(spark, f"{folder}/landed/{source}", source)
            for source in job.sources
        ]
        start(job, store, streams).awaitTermination()
        store = Store.open(spark, store.location)
    return store


def _write_replay_batches(rows: DataFrame, parts: int, folder: str) -> None:
    partitioned_df = rows.withColumn(
        "part", F.pmod(F.xxhash64(rows.columns[0]), F.lit(parts))
    )
    partitioned_df.write.options(**QUICK_WRITE).partitionBy("part").parquet(folder)
