"""Score work items and store the result records. Shared by all batch runs and the scoring streams.

Each ``store_from_*`` function stores a record for every key in ``work_items`` that has a document, and returns the
processing status of all keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, expr, lit, struct

from fieldgauge.frames import union_all
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import micros_between
from fieldgauge.operators import assessment
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.scorer import score_with_inputs
from fieldgauge.sizing import KeySet
from fieldgauge.sources.tables import Tables

# Writes records and returns them as stored.
RecordWriter = Callable[[DataFrame], DataFrame]

# For each given key, returns the existing record that a new one would replace, if any.
PreviousRecordsReader = Callable[[KeySet], DataFrame]


class CallResults(NamedTuple):
    """A service's responses (``rows``) and their per-key summary (``tally``), which is all that reporting needs."""

    rows: DataFrame
    tally: DataFrame


def summarize_calls(calls_df: DataFrame) -> DataFrame:
    """Aggregate calls by key into ``ends`` (rule_name and outcome) and ``wait`` (total latency in microseconds)."""
    return calls_df.groupBy(KEY).agg(
        collect_list(struct("rule_name", "outcome")).alias("ends"),
        F.sum(micros_between("started_at", "ended_at")).alias("wait"),
    )


def store_from_tables(
    tables: Tables,
    rules: Sequence[Rule],
    work_items: KeySet,
    write_records: RecordWriter,
) -> DataFrame:
    """Score documents from their tables and store the results. Only the requested documents are shuffled, once."""
    entries_df = assessment.build_scored_entries(
        score_with_inputs(tables.corpus(rules, keys=work_items)), rules
    )
    return assessment.build_key_accounts(
        work_items.frame, _store(entries_df, work_items, write_records)
    )


def store_from_fetches(
    tables: Tables,
    fetches: CallResults,
    rules: Sequence[Rule],
    work_items: KeySet,
    write_records: RecordWriter,
    read_previous: PreviousRecordsReader,
) -> DataFrame:
    """Score the documents returned by ``fetch_documents`` and store the results.

    A rule whose fetch failed or was not due keeps its entry from the record returned by ``read_previous``.
    """
    unfetched_pairs = KeySet(
        fetches.tally.filter("array_contains(ends.outcome, 'fetched')")
        .selectExpr(
            KEY, "filter(ends, e -> e.outcome != 'failed').rule_name AS answered"
        )
        .join(work_items.for_join(), KEY)
        .selectExpr(KEY, "array_except(rule_names, answered) AS rule_names")
        .filter("size(rule_names) > 0")
    )
    entries_df = assessment.build_scored_entries(
        assessment.score_fetched(fetches.rows, rules, tables.conventions(rules)), rules
    )
    stored_df = _store(
        entries_df.unionByName(_get_previous_entries(unfetched_pairs, read_previous)),
        work_items,
        write_records,
    )
    return assessment.build_key_accounts(
        work_items.frame, stored_df, ignored=unfetched_pairs.for_join()
    )


def store_from_responses(
    responses_df: DataFrame,
    work_items: KeySet,
    write_records: RecordWriter,
    read_previous: PreviousRecordsReader,
    fetches_df: DataFrame | None = None,
) -> DataFrame:
    """Store the external scorer results returned by ``send_requests``.

    A failed call produces an empty entry. As with a failed fetch, any existing entry in the record returned by
    ``read_previous`` is preserved.
    """
    calls_df = union_all(
        df.select(KEY, "rule_name", "outcome")
        for df in (responses_df, fetches_df)
        if df is not None
    )
    failed_df = (
        calls_df.filter("outcome = 'failed'")
        .groupBy(KEY)
        .agg(collect_set("rule_name").alias("rule_names"))
    )
    preserved_df = _get_previous_entries(
        KeySet(failed_df.join(responses_df, KEY, "left_semi")), read_previous
    )
    entries_df = (
        assessment.build_reply_entries(responses_df)
        .join(preserved_df, [KEY, "rule_name"], "left_anti")
        .unionByName(preserved_df)
    )
    return assessment.build_reply_accounts(
        work_items.frame, responses_df, _store(entries_df, work_items, write_records)
    )


def with_call_stats(
    key_status_df: DataFrame, call_results: Sequence[CallResults]
) -> DataFrame:
    """Add each key's total request latency as ``micros``, along with the remaining call summary columns."""
    if not call_results:
        return key_status_df.withColumn("micros", lit(0))
    joined_df = with_call_stats(key_status_df, call_results[1:]).join(
        call_results[0].tally, KEY, "left"
    )
    return joined_df.withColumn("micros", expr("micros + ifnull(wait, 0)")).drop("wait")


def _get_previous_entries(
    key_rule_pairs: KeySet, read_previous: PreviousRecordsReader
) -> DataFrame:
    return assessment.join_requested_work(
        assessment.extract_stored_entries(read_previous(key_rule_pairs)),
        key_rule_pairs.for_join(),
    )


def _store(
    entries_df: DataFrame, work_items: KeySet, write_records: RecordWriter
) -> DataFrame:
    return write_records(
        assessment.build_result_records(
            assessment.join_requested_work(
                entries_df, assessment.filter_routed(work_items.for_join())
            )
        )
    )
