"""Test helpers for measuring shuffle size and collecting Spark stage metrics."""

import uuid


def measure_shuffle_bytes(spark, action):
    """Call ``action`` and return the total shuffle bytes written by its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark, action):
    """Call ``action`` and return the metrics of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def fake_uid_sql(seed_expr):
    """Return a SQL expression that derives a deterministic test UUID from ``seed_expr``."""
    pattern = "(.{8})(.{4})(.{4})(.{4})(.{12})"
    return f"regexp_replace(md5(string({seed_expr})), '{pattern}', '$1-$2-$3-$4-$5')"
