"""Per-phase timing and task metrics for jobs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fieldgauge.frames import create_literal_df

WHOLE_RUN_PHASE = "whole_run"

_PHASES_SCHEMA = """
    place int, phase string, started_at timestamp, seconds double, n_jobs bigint, n_tasks bigint, n_failed_tasks bigint
"""
_BATCH_PHASES_SCHEMA = (
    "batch_id bigint, phase string, started_at timestamp, seconds double, n_rows bigint"
)

# Spark updates job status with a short delay.
_WAIT_TIMEOUT_SECONDS = 5.0


class PhaseTracker:
    """Times consecutive phases and uses job tags to count the Spark tasks in each.

    Tags propagate to the threads of ``run_concurrently`` and do not affect the caller's job group, so several runs can be
    measured concurrently in one session.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._context = spark.sparkContext
        self._started_at = datetime.now(timezone.utc)
        self._began = time.monotonic()
        self._rows: list[dict] = []
        self._counted_stages: set[int] = set()

    @property
    def seconds(self) -> float:
        return time.monotonic() - self._began

    @contextmanager
    def measuring(self, phase: str) -> Iterator[None]:
        tag = f"{phase}-{uuid.uuid4().hex}"
        started_at = datetime.now(timezone.utc)
        start_monotonic = time.monotonic()
        self._context.addJobTag(tag)
        try:
            yield
        finally:
            self._context.removeJobTag(tag)
        elapsed_seconds = time.monotonic() - start_monotonic
        self._rows.append(
            {"phase": phase, "started_at": started_at, "seconds": elapsed_seconds}
            | self._counts(tag)
        )

    def table(self) -> DataFrame:
        """Return one row per completed phase, ordered by ``place``, followed by a total row for the run."""
        totals = {
            metric: sum(row[metric] for row in self._rows)
            for metric in ("n_jobs", "n_tasks", "n_failed_tasks")
        }
        total_row = {
            "phase": WHOLE_RUN_PHASE,
            "started_at": self._started_at,
            "seconds": self.seconds,
        } | totals
        rows = [
            row | {"place": position}
            for position, row in enumerate([*self._rows, total_row], 1)
        ]
        return create_literal_df(self._spark, rows, _PHASES_SCHEMA).coalesce(1)

    def _counts(self, tag: str) -> dict[str, int]:
        """Count the jobs, completed tasks and failed tasks for ``tag``.

        A stage shared by several jobs is counted once. Spark retains at most ``spark.ui.retainedStages`` stages.
        """
        tracker = self._context.statusTracker()
        deadline = time.monotonic() + _WAIT_TIMEOUT_SECONDS
        while True:
            job_ids = self._context._jsc.sc().statusTracker().getJobIdsForTag(tag)
            jobs = list(filter(None, map(tracker.getJobInfo, job_ids)))
            if (
                all(job.status != "RUNNING" for job in jobs)
                or time.monotonic() > deadline
            ):
                break
            time.sleep(0.005)
        stage_ids = {
            stage_id for job in jobs for stage_id in job.stageIds
        } - self._counted_stages
        self._counted_stages |= stage_ids
        stages = list(filter(None, map(tracker.getStageInfo, stage_ids)))
        return {
            "n_jobs": len(jobs),
            "n_tasks": sum(stage.numCompletedTasks for stage in stages),
            "n_failed_tasks": sum(stage.numFailedTasks for stage in stages),
        }


def get_batch_phase_metrics(
    spark: SparkSession, progress_updates: Iterable[StreamingQueryProgress]
) -> DataFrame:
    """Return the phase durations Spark reported for each micro-batch; 'triggerExecution' covers the whole batch."""
    rows = [
        {
            "batch_id": progress.batchId,
            "phase": phase,
            "started_at": datetime.fromisoformat(progress.timestamp),
            "seconds": millis / 1000,
            "n_rows": progress.numInputRows,
        }
        for progress in progress_updates
        for phase, millis in progress.durationMs.items()
    ]
    return create_literal_df(spark, rows, _BATCH_PHASES_SCHEMA).coalesce(1)
