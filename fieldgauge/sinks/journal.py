"""Persist service responses incrementally so that an interrupted job can resume without requesting them again."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from fieldgauge.functions.keys import KEY
from fieldgauge.session import checkpoint, glob_paths, scratch_table
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sources.remote import ServiceUnavailableError


@dataclass(frozen=True)
class Journal:
    """A persistent log of one job's service responses, keyed by the ``identity`` columns.

    With ``resume``, the job continues in the directory of its latest attempt. Otherwise it starts a new directory.
    """

    spark: SparkSession
    path: str
    resume: bool = False
    identity: Sequence[str] = (KEY, "rule_name")

    def answers(
        self,
        questions: DataFrame,
        fetch: Callable[[DataFrame], DataFrame],
        wave_size: int,
        retry_failed: bool = True,
    ) -> DataFrame:
        """Send the pending requests in ``questions`` and return all responses, read back from the journal.

        A request is pending if it has no response yet or, with ``retry_failed``, if its ``outcome`` is 'failed'.
        Requests are sent in batches (waves), each persisted before the next starts, so a task or job failure loses
        at most one batch. Raises ``ServiceUnavailableError`` after a batch in which a connection reported an outage.

        Response rows are wide, so each is written once and never shuffled: batches are not compacted.
        """
        identity = list(self.identity)
        schema = fetch(questions).schema.toNullable().toDDL()
        table = UpsertTable(
            self.spark, self._folder(), schema, identity, fan_in=sys.maxsize
        )
        if first_batch_id := table.next_batch_id():
            completed_df = table.versions().filter(
                "outcome != 'failed'" if retry_failed else "true"
            )
            questions = questions.join(completed_df, identity, "left_anti")
        with _split_into_waves(checkpoint(questions), identity, wave_size) as batches:
            for batch_id, batch_df in enumerate(batches, first_batch_id):
                table.upsert(batch_id, fetch(batch_df))
                if (
                    outage_error := table.batch(batch_id)
                    .filter("is_outage")
                    .agg(F.max("error"))
                    .first()[0]
                ):
                    raise ServiceUnavailableError(
                        f"{outage_error}; the answers so far are kept in {table.path}"
                    )
        latest_df = (
            _drop_superseded_failures(table, first_batch_id)
            if first_batch_id
            else table.versions()
        )
        return latest_df.drop("removed", "batch_id")

    def _folder(self) -> str:
        attempt_ids = [
            int(path.rpartition("=")[2])
            for path in glob_paths(self.spark, f"{self.path}/start=*")
        ]
        return f"{self.path}/start={max(attempt_ids) + (not self.resume) if attempt_ids else 0}"


def _drop_superseded_failures(table: UpsertTable, first_batch_id: int) -> DataFrame:
    """Return the latest row for each request. Only failures before ``first_batch_id`` can have been superseded."""
    versions_df = table.versions()
    is_prior_failure = expr(f"batch_id < {first_batch_id} AND outcome = 'failed'")
    failures_df = table.versions(first_batch_id).filter(is_prior_failure)
    version_keys_df = versions_df.select(*table.key, "batch_id")
    join_condition = " AND ".join(
        [
            *(f"old.{name} = new.{name}" for name in table.key),
            "old.batch_id < new.batch_id",
        ]
    )
    unresolved_df = checkpoint(
        failures_df.alias("old").join(
            version_keys_df.alias("new").hint("merge"),
            expr(join_condition),
            "left_anti",
        )
    )
    return versions_df.filter(~is_prior_failure).unionByName(unresolved_df)


@contextmanager
def _split_into_waves(
    questions: DataFrame, identity: Sequence[str], wave_size: int
) -> Iterator[list[DataFrame]]:
    """Split requests into batches. Multiple batches are staged in a partitioned table so each reads only its own rows.

    Batches are range-partitioned in the order in which connections send requests, so the keys in a service call
    have the same locality in the service's store as they would with a single batch.
    """
    n_batches = -(-questions.count() // wave_size)
    if n_batches <= 1:
        yield [questions] * n_batches
        return
    range_columns = sorted(identity, key=lambda name: name == KEY)
    batched_df = questions.repartitionByRange(n_batches, *range_columns).withColumn(
        "wave", spark_partition_id()
    )
    with scratch_table(batched_df, "waves", partition_by=["wave"]) as staged_df:
        yield [
            staged_df.filter(col("wave") == batch_index).drop("wave")
            for batch_index in range(n_batches)
        ]
