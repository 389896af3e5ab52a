"""Streaming jobs over result records, which may be out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fieldgauge.frames import union_all
from fieldgauge.operators.history import SERIES, scored_entries
from fieldgauge.sinks.results import CurrentResults
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sources import schemas
from fieldgauge.streaming.job import StreamJob


class ScoreTotalsJob(StreamJob):
    """Maintains the current record per key and year, and score totals per rule and year.

    Totals are updated incrementally from each batch's additions and retractions; they are never recomputed.
    """

    source_schema = schemas.STORED_RESULTS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.records = CurrentResults(spark, f"{output_dir}/current")
        schema = """
            rule_name string, trial_year int,
            n_entries bigint, n_failed bigint, n_complete bigint, score_sum decimal(20,4)
        """
        self.totals = UpsertTable(
            spark, f"{output_dir}/totals", schema, ["rule_name", "trial_year"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        merged_df = self.records.table.batch(self.records.merge(batch, batch_id))

        def build_deltas(entries_expr: str, sign: int) -> DataFrame:
            return merged_df.selectExpr(
                "trial_year", f"inline({entries_expr})"
            ).selectExpr(
                "rule_name",
                "trial_year",
                f"{sign} AS n_entries",
                f"IF(score IS NULL, {sign}, 0) AS n_failed",
                f"IF(score >= 100, {sign}, 0) AS n_complete",
                f"{sign} * ifnull(score, 0) AS score_sum",
            )

        additions_df = build_deltas(
            "arrays_zip(rule_results.rule_name, rule_results.score)", 1
        )
        totals_df = (
            union_all(
                [
                    self.totals.read(before=batch_id),
                    additions_df,
                    build_deltas("replaced.entries", -1),
                ]
            )
            .groupBy("rule_name", "trial_year")
            .agg(
                expr("sum(n_entries) AS n_entries"),
                expr("sum(n_failed) AS n_failed"),
                expr("sum(n_complete) AS n_complete"),
                expr("CAST(sum(score_sum) AS decimal(20,4)) AS score_sum"),
            )
        )
        self.totals.upsert(
            batch_id, totals_df.withColumn("removed", col("n_entries") == 0)
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("batch_id")


class RegressionAlertsJob(StreamJob):
    """Keeps an alert open while a document's latest score is at least ``min_loss`` points below its best.

    Streaming state is bounded at five aggregates per key and rule, regardless of history length.
    """

    source_schema = schemas.STORED_RESULTS_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, min_loss: int = 5) -> None:
        super().__init__(spark, output_dir)
        self.min_loss = min_loss
        schema = """
            tpt_id_key string, rule_name string, best_score decimal(7,4), best_at timestamp,
            latest_score decimal(7,4), latest_at timestamp, points_lost decimal(8,4)
        """
        self.alerts = UpsertTable(spark, f"{output_dir}/open_alerts", schema, SERIES)

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            scored_entries(source)
            .groupBy(*SERIES)
            .agg(
                expr("max(score) AS best_score"),
                expr("min_by(recorded_at, struct(-score, recorded_at)) AS best_at"),
                expr("max_by(score, recorded_at) AS latest_score"),
                expr("max(recorded_at) AS latest_at"),
                expr("min(score) AS worst_score"),
            )
            .withColumn("points_lost", expr("best_score - latest_score"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.alerts.next_batch_id():
            # The upsert skips a replayed batch, but Spark commits its state only if every row is consumed.
            batch.write.format("noop").mode("append").save()
        # A series whose score range is below min_loss has no alert to open or close.
        candidates_df = batch.filter(
            expr("best_score - worst_score") >= self.min_loss
        ).drop("worst_score")
        self.alerts.upsert(
            batch_id,
            candidates_df.withColumn("removed", col("points_lost") < self.min_loss),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")
