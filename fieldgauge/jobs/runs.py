"""Batch scoring runs. The run types differ only in how they select their keys.

Each run writes the following to ``output_dir``::

    results/                    one record per key that has a document; see ``ResultStore``
    outcomes/run_id=<id>        one row per key and rule; this is the run's return value
    summaries/run_id=<id>       one row of summary counts
    phase_timings/run_id=<id>   duration and Spark tasks for each phase and for the whole run
    fetches/run_id=<id>         journal of document service responses, if that service is used
    replies/run_id=<id>         journal of external scorer responses, if that scorer is used
    alerts/run_id=<id>          alert messages, for scheduled and given-keys runs
    audit/folder=run_<time>     five CSV audit lists, in a run_id=<id> folder

The run ID combines the run time, the run type, and a digest of the arguments and work items. A retry therefore
overwrites only the reports of its first attempt, and other runs never touch them. Scheduled runs need no digest: the
run time determines the window, and the change log is append-only. No attempt deletes a stored record.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit

from fieldgauge.frames import create_literal_df
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import join_labels
from fieldgauge.functions.timestamps import (
    to_utc,
    format_record_timestamp,
    parse_record_timestamp,
)
from fieldgauge.jobs.phases import PhaseTracker
from fieldgauge.jobs.storing import (
    CallResults,
    store_from_fetches,
    store_from_responses,
    store_from_tables,
    summarize_calls,
    with_call_stats,
)
from fieldgauge.operators import (
    accounts,
    assessment,
    changes,
    lineage,
    outside_scorer,
    polling,
)
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.scorer import build_rule_inputs
from fieldgauge.session import checkpoint, run_concurrently
from fieldgauge.sinks.audit_lists import write_audit_lists
from fieldgauge.sinks.files import write_table
from fieldgauge.sinks.journal import Journal
from fieldgauge.sinks.results import ResultStore
from fieldgauge.sizing import KeySet
from fieldgauge.sources.csv_files import read_key_list
from fieldgauge.sources.document_service import (
    Transport,
    fetch_documents,
    explode_key_rule_pairs,
)
from fieldgauge.sources.remote import Limits
from fieldgauge.sources.scoring_service import OutsideScorer, send_requests
from fieldgauge.sources.tables import Tables

SCHEDULED = "scheduled"
GIVEN_KEYS = "given_keys"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The input tables, output location and record timestamp for a run.

    If ``transport`` is set, documents are fetched from the document service instead of read from their tables. A
    (key, rule) pair whose fetch fails gets the outcome 'no_document'. The outcomes also include each pair's
    ``fetch_outcome`` and whether its key was ``stored``.

    If ``scorer`` is set, results come from the external scorer and no weights are read. A pair whose call fails gets
    the outcome 'no_score'. The outcomes include each response's ``version`` and the ``n_entries`` of the key's record.

    If either service is down, the run raises ``ServiceUnavailableError``. Rerunning with ``resume`` sends only the
    requests that have no response yet. The ``timings`` audit list reports each key's time spent waiting on the
    services, which is zero if none is used.
    """

    tables: Tables
    run_time: datetime
    output_dir: str
    transport: Transport | None = None
    limits: Limits = Limits()
    scorer: OutsideScorer | None = None
    resume: bool = False

    @property
    def store(self) -> ResultStore:
        return ResultStore(self.tables.spark, self.output_dir)

    def id_for(self, run_type: str) -> str:
        """Return the full ID of a scheduled run, or the ID prefix for any other ``run_type``. IDs sort by time."""
        return f"{to_utc(self.run_time):%Y%m%dT%H%M%S.%f}Z-{run_type}"

    def phase_timings(self) -> DataFrame:
        """Read the phase timings of all runs that wrote to ``output_dir``."""
        return self.tables.spark.read.parquet(f"{self.output_dir}/phase_timings")

    def scheduled(self) -> DataFrame:
        """Score the keys that changed in the lagged window before the run time, and write alerts."""
        keys = changes.get_changed_keys(
            self.tables.changes_between(*changes.get_poll_window(self.run_time))
        )
        return self._score_keys(SCHEDULED, (), keys)

    def window(
        self, start: datetime, end: datetime, rule_names: Collection[str] | None = None
    ) -> DataFrame:
        """Score the keys that changed between ``start`` and ``end`` inclusive, optionally with a subset of rules."""
        keys = changes.get_changed_keys(self.tables.changes_between(start, end))
        return self._score_keys(
            "window", (to_utc(start), to_utc(end)), keys, rule_names=rule_names
        )

    def quick_check(self, n_changes: int = 10) -> DataFrame:
        """Smoke-test the full job on the latest ``n_changes`` changes before starting a long run."""
        keys = changes.get_recently_changed_keys(self.tables.change_log(), n_changes)
        return self._score_keys("quick_check", (n_changes,), keys)

    def catch_up(self) -> DataFrame:
        """Score the keys with changes that no scheduled run picked up."""
        keys = polling.find_keys_with_missed_changes(
            self.tables.change_log(), self.tables.poll_runs()
        )
        return self._score_keys("catch_up", (), keys)

    def backfill(self, csv_path: str, year: int) -> DataFrame:
        """Score every key in a CSV file, changed or not, and store the results under ``year``."""
        return self._score_keys(
            "backfill", (year,), read_key_list(self.tables.spark, csv_path), year=year
        )

    def cohort_backfill(self, cohort: lineage.Cohort) -> DataFrame:
        """Score a cohort's trials and store them under its year, or under each trial's year if it spans several."""
        trials_df = lineage.get_cohort_trials(
            self.tables.catalog(),
            self.tables.codes(),
            self.tables.parent_links(),
            cohort,
        )
        keys = (
            trials_df.dropna(subset=KEY)
            .groupBy(KEY)
            .agg(join_labels(collect_set("parent_td")).alias("parent_tds"))
        )
        return self._score_keys(
            "cohort_backfill", (cohort,), keys, year=cohort.only_year
        )

    def given_keys(self, keys: DataFrame) -> DataFrame:
        """Score the distinct keys of a DataFrame using their catalog type and year, and write alerts."""
        return self._score_keys(GIVEN_KEYS, (), keys.select(KEY).dropna().distinct())

    def explicit_items(self, items_df: DataFrame, year: int) -> DataFrame:
        """Score keys using their declared ``doc_type``, without reading the change log or the catalog."""
        phase_tracker = PhaseTracker(self.tables.spark)
        with phase_tracker.measuring("choose_keys"):
            rules = self._rules()
            work_df = assessment.route_by_declared_type(items_df, rules)
        return self._execute(
            "explicit_items", (year,), lambda: work_df, year, rules, phase_tracker
        )

    def _rules(self, rule_names: Collection[str] | None = None) -> list[Rule]:
        return (
            self.tables.rules(rule_names)
            if self.scorer
            else self.tables.weighted_rules(rule_names)
        )

    def _score_keys(
        self,
        run_type: str,
        run_args: tuple,
        keys: DataFrame,
        rule_names: Collection[str] | None = None,
        year: int | None = None,
    ) -> DataFrame:
        tables = self.tables
        phase_tracker = PhaseTracker(self.tables.spark)
        with phase_tracker.measuring("choose_keys"):
            rules, codes, selected_keys = run_concurrently(
                tables.spark,
                lambda: self._rules(rule_names),
                tables.codes,
                lambda: KeySet(keys),
            )

        def route_keys() -> DataFrame:
            return assessment.route_by_catalog(
                selected_keys, tables.catalog(selected_keys), codes, rules
            )

        return self._execute(run_type, run_args, route_keys, year, rules, phase_tracker)

    def _execute(
        self,
        run_type: str,
        run_args: tuple,
        route_keys: Callable[[], DataFrame],
        year: int | None,
        rules: Sequence[Rule],
        phase_tracker: PhaseTracker,
    ) -> DataFrame:
        with phase_tracker.measuring("route"):
            work_df = (
                route_keys()
                if year is None
                else route_keys().withColumn("trial_year", lit(year))
            )
            work_items = KeySet(work_df.withColumn("timestamp", self._stamp()))
        run_args += ("outside",) * bool(self.scorer)
        digest = sha256(
            " ".join(map(str, [*run_args, work_items.digest])).encode()
        ).hexdigest()[:16]
        run_id = (
            self.id_for(run_type)
            if run_type == SCHEDULED
            else f"{self.id_for(run_type)}-{digest}"
        )

        fetches = responses = None
        if self.transport:
            with phase_tracker.measuring("fetch"):
                fetches = self._fetch(run_id, work_items, rules)
        if self.scorer:
            with phase_tracker.measuring("call_scorer"):
                responses = self._call_scorer(run_id, work_items, rules, fetches)
        with phase_tracker.measuring("score_and_store"):
            key_status_df = self._store(run_id, work_items, rules, fetches, responses)
        with phase_tracker.measuring("account"):
            key_status_df = checkpoint(
                with_call_stats(
                    key_status_df,
                    [calls for calls in (fetches, responses) if calls is not None],
                )
            )
            outcomes_df = assessment.explode_outcomes(
                key_status_df.drop("micros"), rules
            )
            if self.transport:
                outcomes_df = assessment.with_fetch_outcomes(outcomes_df)
        with phase_tracker.measuring("report"):
            written_df = self._report(
                run_id,
                key_status_df,
                outcomes_df,
                phase_tracker.seconds,
                run_type in (SCHEDULED, GIVEN_KEYS),
            )
        self._write(run_id, "phase_timings", phase_tracker.table())
        logger.info(
            "run %s worked on %d keys in %.1f s",
            run_id,
            work_items.n_keys,
            phase_tracker.seconds,
        )
        return written_df

    def _fetch(
        self, run_id: str, work_items: KeySet, rules: Sequence[Rule]
    ) -> CallResults:
        call_service = partial(
            fetch_documents, rules=rules, transport=self.transport, limits=self.limits
        )
        fetches_df = self._journal(run_id, "fetches").answers(
            explode_key_rule_pairs(work_items.frame),
            call_service,
            self.limits.keys_per_wave,
        )
        return CallResults(fetches_df, checkpoint(summarize_calls(fetches_df)))

    def _call_scorer(
        self,
        run_id: str,
        work_items: KeySet,
        rules: Sequence[Rule],
        fetches: CallResults | None,
    ) -> CallResults:
        if fetches is None:
            inputs_df = build_rule_inputs(self.tables.corpus(rules, work_items))
        else:
            inputs_df = assessment.extract_fetched_inputs(fetches.rows)
        requested_inputs_df = assessment.join_requested_work(
            inputs_df, work_items.for_join().select(KEY, "rule_names")
        )
        requests_df = outside_scorer.requests(
            requested_inputs_df,
            rules,
            self.scorer.mapping_path,
            self.scorer.weights_path,
        )
        call_service = partial(send_requests, scorer=self.scorer, limits=self.limits)
        responses_df = self._journal(run_id, "replies").answers(
            requests_df, call_service, self.limits.requests_per_wave
        )
        return CallResults(
            responses_df, summarize_calls(responses_df).select(KEY, "wait")
        )

    def _store(
        self,
        run_id: str,
        work_items: KeySet,
        rules: Sequence[Rule],
        fetches: CallResults | None,
        responses: CallResults | None,
    ) -> DataFrame:
        def read_records_at_run_time(keys: KeySet) -> DataFrame:
            return self.store.history(keys).filter(
                parse_record_timestamp() == parse_record_timestamp(self._stamp())
            )

        write_records = partial(self.store.put, run_id, n_rows=work_items.n_keys)
        if responses is not None:
            return store_from_responses(
                responses.rows,
                work_items,
                write_records,
                read_records_at_run_time,
                fetches and fetches.rows,
            )
        if fetches is not None:
            # Journal files are split by connection and rule, so they are too few and too skewed to use as partitions.
            repartitioned = CallResults(fetches.rows.repartition(KEY), fetches.tally)
            return store_from_fetches(
                self.tables,
                repartitioned,
                rules,
                work_items,
                write_records,
                read_records_at_run_time,
            )
        return store_from_tables(self.tables, rules, work_items, write_records)

    def _report(
        self,
        run_id: str,
        key_status_df: DataFrame,
        outcomes_df: DataFrame,
        seconds: float,
        write_alerts: bool,
    ) -> DataFrame:
        spark, key_status_df = self.tables.spark, key_status_df.withColumn(
            "run_id", lit(run_id)
        )
        run_df = create_literal_df(
            spark,
            [
                {
                    "run_id": run_id,
                    "started_at": to_utc(self.run_time),
                    "seconds": seconds,
                }
            ],
            "run_id string, started_at timestamp, seconds double",
        )
        report_writers = [
            lambda: self._write(run_id, "outcomes", outcomes_df),
            lambda: self._write(
                run_id, "summaries", accounts.summarize_runs(key_status_df, run_df)
            ),
            lambda: write_audit_lists(
                key_status_df, run_df, f"{self.output_dir}/audit"
            ),
        ]
        if write_alerts:
            report_writers.append(
                lambda: self._write(run_id, "alerts", accounts.alerts(key_status_df))
            )
        return run_concurrently(spark, *report_writers)[0]

    def _stamp(self) -> Column:
        return format_record_timestamp(lit(to_utc(self.run_time)))

    def _journal(self, run_id: str, journal_name: str) -> Journal:
        return Journal(
            self.tables.spark,
            f"{self.output_dir}/{journal_name}/run_id={run_id}",
            self.resume,
        )

    def _write(self, run_id: str, table_name: str, df: DataFrame) -> DataFrame:
        return write_table(
            df.drop("run_id"), f"{self.output_dir}/{table_name}/run_id={run_id}"
        )
