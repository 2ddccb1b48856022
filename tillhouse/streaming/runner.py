"""Run streaming jobs that write to a store with exactly-once semantics.

Ledger rows can arrive weeks late and must still be counted, so a watermark could never evict state. State is therefore
kept in the store's tables rather than in executor memory. Each micro-batch is one commit that also records the batch
id, which makes writes idempotent: a committed batch that Spark retries after a restart is skipped.

A batch appends only its own rows, aggregated by key according to `schemas.INCREMENT_AGGREGATIONS`, so write volume does
not grow with the state. Increments are merged on read, and the store compacts them periodically.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.paths import SharedPath
from tillhouse.schemas import SCHEMAS, Tables
from tillhouse.sources.store import Changes, Store
from tillhouse.workspace import short_lived_pins


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose inputs have the schemas of the tables in `sources`.

    `select` combines the inputs into one stream, `step` computes changes from the current tables and one micro-batch,
    and `seed` returns the changes to commit before the first batch.
    """

    name: str
    sources: tuple[str, ...]
    select: Callable[..., DataFrame]
    step: Callable[[Tables, DataFrame], Changes]
    seed: Callable[[Tables], Changes] = lambda tables: {}


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path` recursively, using the declared schema of `table`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(str(path))
    )


def start(
    job: StreamJob,
    store: Store,
    streams: Sequence[DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume `job`. It stops once caught up, unless a `trigger_interval` such as '1 minute' is given."""
    spark, location = store.spark, store.location
    checkpoint_path = f"{location}/_streams/{job.name}"
    if job.name not in store.progress:
        store.commit(job.seed(store), {job.name: -1})
    elif (
        store.progress[job.name] >= 0
        and not SharedPath(spark, checkpoint_path).exists()
    ):
        raise RuntimeError(
            f"{job.name} has committed batches but {checkpoint_path} is missing, so it cannot resume"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_store = Store.open(spark, location)
        if batch_id > current_store.progress[job.name]:
            with short_lived_pins(spark):
                current_store.commit(
                    job.step(current_store, batch_df), {job.name: batch_id}
                )

    return (
        job.select(*streams)
        .writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
