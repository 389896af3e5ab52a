"""Streaming jobs over the service call log.

Calls can be duplicated or arrive days late, beyond any practical watermark. Previously seen calls are therefore
stored in a narrow state table, from which each micro-batch reads only the relevant days and keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, when

from fieldgauge.frames import union_all
from fieldgauge.functions.timestamps import add_duration, time_bucket, utc_date
from fieldgauge.operators.responses import (
    CALL_KEY_COLUMNS,
    build_envelope_reader,
    with_verdict,
)
from fieldgauge.scoring.rules import Rule
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sources import schemas
from fieldgauge.streaming.job import StreamJob, build_history_filter

_CALL_ID_SCHEMA = "run_id bigint, tpt_id_key string, rule_name string"
_CALL_KEY = (*CALL_KEY_COLUMNS, "service", "started_at")
_SEEN_CALLS_SCHEMA = (
    f"{_CALL_ID_SCHEMA}, service string, started_at timestamp, day date"
)


class FetchScoreMatchJob(StreamJob):
    """Flags usable fetches with no score call within ``limit``. A late-arriving match clears the flag."""

    source_schema = schemas.SERVICE_CALLS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: Sequence[Rule],
        limit: timedelta = timedelta(minutes=5),
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules, self.limit = rules, limit
        self.calls = UpsertTable(
            spark,
            f"{output_dir}/calls",
            _SEEN_CALLS_SCHEMA,
            _CALL_KEY,
            partition_by=["day"],
        )
        self.matches = UpsertTable(
            spark,
            f"{output_dir}/matches",
            f"{_CALL_ID_SCHEMA}, fetched_at timestamp, matched boolean, scored_at timestamp",
            CALL_KEY_COLUMNS,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        fetches_df = with_verdict(
            source.filter("service = 'fetch'"),
            build_envelope_reader(self.rules).count("body"),
        )
        streams = [
            fetches_df.filter("verdict = 'usable'"),
            source.filter("service = 'score'"),
        ]
        return union_all(stream.select(*_CALL_KEY) for stream in streams)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.calls.upsert(
            batch_id, batch.distinct().withColumn("day", utc_date("started_at"))
        )
        pairs_df = (
            self.calls.read(
                before=batch_id + 1,
                only=build_history_filter(
                    self.calls.batch(batch_id), "started_at", self.limit
                ),
            )
            .groupBy(*CALL_KEY_COLUMNS)
            .agg(
                expr("max(started_at) FILTER (WHERE service = 'fetch') AS fetched_at"),
                expr("max(started_at) FILTER (WHERE service = 'score') AS sent_at"),
                expr(f"max(batch_id) = {batch_id} AS has_news"),
            )
            .filter("has_news AND fetched_at IS NOT NULL")
        )
        is_within_limit = col("sent_at").between(
            col("fetched_at"), add_duration("fetched_at", self.limit)
        )
        with_scored_at_df = pairs_df.withColumn(
            "scored_at", when(is_within_limit, col("sent_at"))
        )
        matches_df = with_scored_at_df.selectExpr(
            *CALL_KEY_COLUMNS,
            "fetched_at",
            "scored_at IS NOT NULL AS matched",
            "scored_at",
        )
        self.matches.upsert(batch_id, matches_df)

    def result(self) -> DataFrame:
        return self.matches.read().drop("batch_id")


class ServiceHealthJob(StreamJob):
    """Tracks failures per service and UTC hour, flagging an ``outage`` when volume and failure rate meet thresholds."""

    source_schema = schemas.SERVICE_CALLS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        min_calls: int = 5,
        outage_share: float = 0.25,
    ) -> None:
        super().__init__(spark, output_dir)
        self.min_calls = min_calls
        self.outage_share = outage_share
        calls_schema = f"{_SEEN_CALLS_SCHEMA}, http_status int"
        self.calls = UpsertTable(
            spark, f"{output_dir}/calls", calls_schema, _CALL_KEY, partition_by=["day"]
        )
        hourly_schema = """
            service string, hour_start timestamp, n_calls bigint, n_unanswered bigint, n_errors bigint,
            failure_share double, outage boolean
        """
        self.hours = UpsertTable(
            spark, f"{output_dir}/hours", hourly_schema, ["service", "hour_start"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select(*_CALL_KEY, "http_status")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        existing_calls_df = self.calls.read(
            before=batch_id, only=build_history_filter(batch, "started_at")
        )
        new_calls_df = batch.distinct().join(
            existing_calls_df, list(_CALL_KEY), "left_anti"
        )
        self.calls.upsert(
            batch_id, new_calls_df.withColumn("day", utc_date("started_at"))
        )

        increments_df = self.calls.batch(batch_id).select(
            "service",
            timestamp_micros(time_bucket("started_at", timedelta(hours=1))).alias(
                "hour_start"
            ),
            expr("1L AS n_calls"),
            expr("IF(http_status IS NULL, 1L, 0L) AS n_unanswered"),
            expr("IF(http_status >= 400, 1L, 0L) AS n_errors"),
        )
        hourly_df = (
            union_all([increments_df, self.hours.read(before=batch_id)])
            .groupBy("service", "hour_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("n_calls", "n_unanswered", "n_errors")
                ],
                expr("bool_or(batch_id IS NULL) AS has_news"),
            )
            .filter("has_news")
            .selectExpr(
                "* EXCEPT (has_news)",
                "(n_unanswered + n_errors) / n_calls AS failure_share",
                f"n_calls >= {self.min_calls} AND failure_share >= {self.outage_share} AS outage",
            )
        )
        self.hours.upsert(batch_id, hourly_df)

    def result(self) -> DataFrame:
        return self.hours.read().drop("batch_id")
