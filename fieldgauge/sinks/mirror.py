"""A typed local copy of the documents, updated from the document service's raw responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, inline, lit, row_number, struct

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.sql_text import identifier, sql_case
from fieldgauge.operators.responses import (
    CALL_KEY_COLUMNS,
    build_envelope_reader,
    triage,
)
from fieldgauge.scoring.corpus import Corpus, DocumentTable
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.slots import FIELD_TRIALS
from fieldgauge.session import checkpoint, run_concurrently
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sizing import KeySet

_KEY_COLUMNS = [KEY, "rule_name"]
_HEADER_SCHEMA = "tpt_id_key string, rule_name string, state string, run_id bigint, fetched_at timestamp, n_documents bigint"
_REJECTED_SCHEMA = "run_id bigint, tpt_id_key string, rule_name string, verdict string, http_status int, body string"


class DocumentMirror:
    """Stores the documents from the latest usable ('present') or empty ('absent') fetch for each key and rule.

    All other responses go to the ``quarantine`` table and never overwrite documents. A (key, rule) pair with only such
    responses is 'unknown'. Batches may be replayed or arrive out of order. When a reader passes ``keys``, the read cost
    scales with those keys, and rows for other keys may be pruned.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self._reader = build_envelope_reader(rules)
        schema = f"{_HEADER_SCHEMA}, documents {self._reader.documents_type}"
        self.table = UpsertTable(
            spark, f"{path}/documents", schema, _KEY_COLUMNS, by_key=True
        )
        self.quarantine = UpsertTable(
            spark, f"{path}/quarantine", _REJECTED_SCHEMA, CALL_KEY_COLUMNS
        )

    def merge(self, calls_df: DataFrame) -> None:
        """Merge a batch of call log rows into the mirror. Score calls and fetches for unknown rules are ignored."""
        fetches_df = calls_df.filter(
            col("rule_name").isin([rule.name for rule in self.rules])
        )
        responses_df = checkpoint(triage(fetches_df, self.rules))
        rejected_df = responses_df.filter("verdict NOT IN ('usable', 'empty')").select(
            *CALL_KEY_COLUMNS, "verdict", "http_status", "body"
        )
        keys = KeySet(responses_df.select(KEY).distinct())
        run_concurrently(
            calls_df.sparkSession,
            lambda: self.table.upsert(
                self.table.next_batch_id(), self._news(responses_df, keys), keys.n_keys
            ),
            lambda: self.quarantine.upsert(
                self.quarantine.next_batch_id(), rejected_df
            ),
        )

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Return each (key, rule) pair with its documents serialized as a JSON array, including null fields."""
        json_sql_by_rule = {
            rule.name: f"to_json({_documents_column(rule)}, map('ignoreNullFields', 'false'))"
            for rule in self.rules
        }
        return (
            self.table.read(keys=keys)
            .drop("batch_id")
            .withColumn("documents", expr(sql_case("rule_name", json_sql_by_rule)))
        )

    def corpus(self, rule: Rule, keys: KeySet | None = None) -> Corpus:
        """Build a corpus of the 'present' documents for one weighted rule, for the scorer and its reports."""
        rule_df = self.table.read(
            only=lambda df: df.filter(col("rule_name") == rule.name), keys=keys
        )
        extra_columns = {FIELD_TRIALS.key_member: col(KEY), "root": lit(rule.root)}
        return Corpus(
            [
                DocumentTable(
                    rule_df.select(KEY, inline(_documents_column(rule)))
                    .withColumns(extra_columns)
                    .drop(KEY),
                    [rule],
                )
            ]
        )

    def _news(self, responses_df: DataFrame, keys: KeySet) -> DataFrame:
        """Return the pairs that are new or have a newer usable or empty fetch. Only their bodies are fully parsed."""
        is_conclusive = "verdict IN ('usable', 'empty')"
        candidates_df = responses_df.selectExpr(
            *_KEY_COLUMNS,
            "CASE verdict WHEN 'usable' THEN 'present' WHEN 'empty' THEN 'absent' ELSE 'unknown' END AS state",
            f"IF({is_conclusive}, run_id, NULL) AS run_id",
            f"IF({is_conclusive}, started_at, NULL) AS fetched_at",
            "bigint(n_documents) AS n_documents",
            "IF(verdict = 'usable', body, NULL) AS body",
        )
        recency = struct("fetched_at", "run_id")
        recency_rank = row_number().over(
            Window.partitionBy(*_KEY_COLUMNS).orderBy(recency.desc())
        )
        existing_df = self.table.read(keys=keys)
        updates_df = (
            candidates_df.withColumn("age", recency_rank)
            .filter("age = 1")
            .join(
                existing_df.select(*_KEY_COLUMNS, recency.alias("held")),
                _KEY_COLUMNS,
                "left",
            )
            .filter(col("held").isNull() | (recency > col("held")))
        )
        return with_column_evaluated_once(
            updates_df, "documents", self._reader.documents("body")
        ).drop("age", "held", "body")


def _documents_column(rule: Rule) -> str:
    return f"documents.{identifier(rule.name)}"
