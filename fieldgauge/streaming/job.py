"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import to_micros, add_duration, utc_date
from fieldgauge.jobs.phases import get_batch_phase_metrics
from fieldgauge.session import run_concurrently
from fieldgauge.sinks.files import partition_overwrite_writer
from fieldgauge.sizing import KeySet

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Base class for jobs that stream a directory of Parquet files into tables under ``output_dir``.

    Spark may replay a micro-batch after a failure. To keep writes idempotent, every job writes its
    output under the batch id and reads stored state only from earlier batches.
    """

    source_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self,
        source_dir: str,
        every: str | None = None,
        files_per_batch: int = 1000,
        n_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval such as '1 minute', it stops once it has caught up.

        ``n_partitions`` overrides the session's shuffle partition count. For a stateful job the count
        is fixed on the first run, and every partition adds overhead to every batch.
        """
        reader = self.spark.readStream.schema(self.source_schema)
        source = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ).parquet(source_dir)
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A query copies the session config on start, so the override can be reverted right afterwards.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(_SHUFFLE_PARTITIONS, n_partitions or original_partitions)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, source_dir: str, **options: int) -> None:
        """Process the files added since the last run, then stop."""
        self.start(source_dir, **options).awaitTermination()

    def follow(
        self, source_dir: str, every: str | None = None, watch_seconds: int = 60
    ) -> None:
        """Start the query and block until it terminates, writing each batch's phase metrics to ``phase_timings``."""
        query, next_batch_id, is_terminated = self.start(source_dir, every), 0, False
        while not is_terminated:
            is_terminated = query.awaitTermination(watch_seconds)
            completed_batches = [
                progress
                for progress in query.recentProgress
                if "addBatch" in progress.durationMs
            ]
            if new_batches := [
                progress
                for progress in completed_batches
                if progress.batchId >= next_batch_id
            ]:
                metrics_df, next_batch_id = (
                    get_batch_phase_metrics(self.spark, new_batches),
                    new_batches[-1].batchId + 1,
                )
                partition_overwrite_writer(metrics_df, ["batch_id"]).parquet(
                    f"{self.output_dir}/phase_timings"
                )
            if (
                not is_terminated
                and query.lastProgress
                and not query.status["isDataAvailable"]
            ):
                self.when_idle(source_dir)

    def when_idle(self, source_dir: str) -> None:
        """Hook that ``follow`` calls periodically while no new data is available."""

    def prepare(self, source: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""
        return source

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""


def get_time_bounds(
    batch: DataFrame, column: str, margin: timedelta = timedelta()
) -> tuple[Column, Column]:
    """Return a batch's minimum and maximum timestamps, widened by ``margin``.

    The bounds are literals, so filters on them are pushed down to the Parquet scan, which then skips older data.
    """
    epoch_micros = unix_micros(column)
    min_micros, max_micros = batch.agg(
        F.min(epoch_micros) - to_micros(margin), F.max(epoch_micros) + to_micros(margin)
    ).first()
    return timestamp_micros(lit(min_micros).cast("long")), timestamp_micros(
        lit(max_micros).cast("long")
    )


def build_history_filter(
    batch: DataFrame, column: str, margin: timedelta = timedelta()
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that limits a ``day``-partitioned table to a batch's keys and the days within ``margin`` of its rows.

    Other partitions are pruned and other keys are dropped before any shuffle, so a late row adds only its own days and key.
    """
    start_date = utc_date(add_duration(column, -margin))
    end_date = utc_date(add_duration(column, margin))
    keys, days = run_concurrently(
        batch.sparkSession,
        lambda: KeySet(batch.select(KEY).distinct()),
        lambda: [
            day
            for (day,) in batch.select(explode(sequence(start_date, end_date)))
            .distinct()
            .collect()
        ],
    )
    return lambda df: keys.prefilter(df.filter(col("day").isin(days) | isnull("day")))
