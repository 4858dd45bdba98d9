"""Helpers for collecting Spark stage metrics in tests."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the stages that `action` triggers."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_latest_stage_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusStore().jobsList(None)
        return max(map(int, jobs.head().stageIds().mkString(" ").split()))

    spark.range(1).count()
    baseline_stage_id = get_latest_stage_id()
    action()
    spark.range(1).count()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for stage_id in range(baseline_stage_id + 1, get_latest_stage_id())
        if tracker.getStageInfo(stage_id)
    ]
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
