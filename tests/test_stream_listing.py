"""Tests for file listing parallelism in streaming jobs. All test data is synthetic."""

from kilocast.sources.meter_files import stream_meter_files
from kilocast.streaming.job import StreamJob


def test_stream_lists_landing_folders_with_one_task_per_core(
    spark, warehouse, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    for meter_id in range(n_cores + 40):
        folder = (
            tmp_path / "landing" / "delivery=0" / f"meter_id={meter_id}" / "file_id=1"
        )
        folder.mkdir(parents=True)
        (folder / "readings.txt").write_text("1/1/2024;00:00:00;1;0;230;4;0;0;0\n")
    row_counts, job_group_ids = [], []

    def record_batch(batch_df, _):
        row_counts.append(batch_df.coalesce(1).count())
        job_group_ids.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))

    StreamJob(
        "listing",
        warehouse,
        stream_meter_files(spark, str(tmp_path / "landing")),
        record_batch,
    ).catch_up()

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_ids[0]))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        == n_cores
    )
    assert row_counts == [n_cores + 40]
