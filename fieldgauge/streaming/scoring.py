"""Streaming alternative to polling that scores documents as their changes arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, greatest

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import format_record_timestamp
from fieldgauge.jobs.storing import store_from_tables
from fieldgauge.operators import assessment, changes
from fieldgauge.session import run_concurrently
from fieldgauge.sinks.files import write_table
from fieldgauge.sinks.results import ResultStore
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sizing import KeySet
from fieldgauge.sources import schemas
from fieldgauge.sources.tables import Tables
from fieldgauge.streaming.job import StreamJob

_OUTCOMES_SCHEMA = """
    tpt_id_key string, doc_type string, trial_year int, last_change timestamp,
    outcomes array<struct<
        rule_name string, outcome string, earned bigint, possible bigint, score double, missing_fields string>>
"""


class LiveScoring(StreamJob):
    """Scores every changed key in each batch against the rules and documents as of processing time.

    There is no window or watermark, so late changes are never dropped. A key's outcomes are stored in one
    row, which a later batch overwrites entirely even if different rules now apply to the key.
    """

    source_schema = schemas.CHANGE_LOG_SCHEMA

    def __init__(self, tables: Tables, output_dir: str) -> None:
        super().__init__(tables.spark, output_dir)
        self.tables = tables
        self.store = ResultStore(self.spark, output_dir)
        self.outcomes = UpsertTable(
            self.spark, f"{output_dir}/outcomes", _OUTCOMES_SCHEMA, [KEY], by_key=True
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        """Add the batch timestamp as ``seen_at``. On replay, Spark restores it from the checkpoint."""
        return source.withColumn("seen_at", current_timestamp())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.outcomes.next_batch_id():
            return
        invalid_df = batch.withColumn("reason", changes.invalid_reason()).filter(
            "reason IS NOT NULL"
        )
        outcomes_df, _ = run_concurrently(
            self.spark,
            lambda: self._score(changes.filter_valid_changes(batch), batch_id),
            lambda: write_table(
                invalid_df, f"{self.output_dir}/quarantine/batch_id={batch_id}"
            ),
        )
        # Written last to act as the commit marker: a batch in this table is complete and can be skipped on replay.
        self.outcomes.upsert(batch_id, outcomes_df)

    def result(self) -> DataFrame:
        return assessment.explode_outcomes(self.outcomes.read().drop("batch_id"))

    def _score(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Score the batch's keys, write their result records and return their outcomes."""
        keys_df = batch.groupBy(KEY).agg(
            F.max("create_date").alias("last_change"),
            format_record_timestamp(F.max("seen_at")).alias("timestamp"),
        )
        rules, changed_keys = run_concurrently(
            self.spark, self.tables.weighted_rules, lambda: KeySet(keys_df)
        )
        routed_keys = KeySet(
            assessment.route_by_catalog(
                changed_keys,
                self.tables.catalog(changed_keys),
                self.tables.codes(),
                rules,
            )
        )
        previous_df = self.outcomes.read(batch_id, keys=routed_keys).selectExpr(
            KEY, "last_change AS earlier_change"
        )
        write_records = partial(
            self.store.put_batch, batch_id, n_rows=routed_keys.n_keys
        )
        return (
            store_from_tables(self.tables, rules, routed_keys, write_records)
            .join(previous_df, KEY, "left")
            .withColumn("last_change", greatest("last_change", "earlier_change"))
            .drop("earlier_change", "compressed")
        )
