"""Read shuffle and input metrics for Spark jobs from the session's status store."""

from uuid import uuid4


def measure_shuffle_write(spark, action) -> tuple[int, int]:
    """Run `action` and return the number of shuffle records and bytes its jobs write."""
    stages = _collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def measure_rows_read(spark, action) -> int:
    """Run `action` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark, action) -> list:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    # In a long session some stages may be missing from the status store, which evicts skipped stages first.
    retained_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [
        scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
