"""Read the input tables from a directory using their explicit schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fieldgauge.frames import spread
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import to_utc
from fieldgauge.scoring.corpus import Corpus, DocumentTable
from fieldgauge.scoring.profiles import DeclaredProfiles
from fieldgauge.scoring.rules import (
    DEFAULT_REGION,
    Rule,
    RuleError,
    load_rules,
    with_weights,
)
from fieldgauge.scoring.selection import prune_type
from fieldgauge.scoring.slots import FIELD_TRIALS, Conventions
from fieldgauge.session import glob_paths
from fieldgauge.sinks.keyed import read_by_key
from fieldgauge.sinks.results import ResultStore
from fieldgauge.sizing import KeySet, broadcast_if_small
from fieldgauge.sources import schemas


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<table>.parquet``, a file or directory on any file system that Spark supports.

    Reads are not cached. Override a method to load that table from another source. If ``store_dir`` is set to a run
    output directory, its records replace the ``stored_results`` table. A table in ``overlay_dir``, such as a loaded
    export, overrides the table of the same name. If a ``profiles`` table is provided, keys are weighted by region
    (see ``DeclaredProfiles``).

    The ``keys`` argument is a pruning hint: rows for other keys may be skipped, and are if the table is laid out by key.
    """

    spark: SparkSession
    folder: str
    store_dir: str | None = field(default=None, kw_only=True)
    overlay_dir: str | None = field(default=None, kw_only=True)
    profiles: DataFrame | None = field(default=None, kw_only=True)
    default_region: str = field(default=DEFAULT_REGION, kw_only=True)

    def read(
        self,
        name: str,
        schema: str | StructType,
        keys: KeySet | None = None,
        key_column: str = KEY,
    ) -> DataFrame:
        overlay_paths = self.overlay_dir and glob_paths(
            self.spark, f"{self.overlay_dir}/{name}.parquet"
        )
        return read_by_key(
            self.spark,
            overlay_paths or [f"{self.folder}/{name}.parquet"],
            schema,
            keys,
            key_column,
        )

    def change_log(self) -> DataFrame:
        return self.read("change_log", schemas.CHANGE_LOG_SCHEMA)

    def changes_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the change log rows with a ``create_date`` between ``start`` and ``end``, inclusive."""
        return self.change_log().filter(
            col("create_date").between(to_utc(start), to_utc(end))
        )

    def catalog(self, keys: KeySet | None = None) -> DataFrame:
        return self.read("field_testing", schemas.CATALOG_SCHEMA, keys)

    def codes(self) -> DataFrame:
        """Read the code lookup table, broadcast if small. A few codes dominate the catalog and would skew a shuffle."""
        return broadcast_if_small(self.read("master_code", schemas.CODES_SCHEMA))

    def parent_links(self) -> DataFrame:
        return self.read("td_reference", schemas.PARENT_LINKS_SCHEMA)

    def key_list(self) -> DataFrame:
        return self.read("backfill_keys", schemas.KEY_LIST_SCHEMA)

    def rule_registry(self) -> DataFrame:
        return self.read("rule_registry", schemas.RULE_REGISTRY_SCHEMA)

    def field_weights(self) -> DataFrame:
        return self.read("field_weights", schemas.FIELD_WEIGHTS_SCHEMA)

    def poll_runs(self) -> DataFrame:
        return self.read("poll_runs", schemas.POLL_RUNS_SCHEMA)

    def service_calls(self, to_parse: bool = False) -> DataFrame:
        """Read the service call log. If ``to_parse`` is set, repartition as needed to parse bodies in parallel."""
        calls_df = self.read("service_calls", schemas.SERVICE_CALLS_SCHEMA)
        return spread(calls_df, "run_id", KEY) if to_parse else calls_df

    def stored_results(
        self, to_parse: bool = False, keys: KeySet | None = None
    ) -> DataFrame:
        """Read the results of earlier runs. If ``to_parse`` is set, repartition as needed to parse inputs in parallel.

        If ``keys`` is given, records for other keys may be skipped.
        """
        if self.store_dir:
            return (
                ResultStore(self.spark, self.store_dir)
                .history(keys)
                .drop("compressed", "run_id")
            )
        records_df = self.read("stored_results", schemas.STORED_RESULTS_SCHEMA, keys)
        filtered_df = keys.prefilter(records_df) if keys else records_df
        return (
            spread(filtered_df, KEY, "timestamp", scan=records_df)
            if to_parse
            else filtered_df
        )

    def plan_documents(
        self, paths: Sequence[str] | None = None, keys: KeySet | None = None
    ) -> DataFrame:
        """Read trial descriptions and protocols with their ``root``, pruning the schema to ``paths`` if given."""
        schema = _document_schema(schemas.PLAN_DOCUMENT_SCHEMA, paths).add(
            "root", "string"
        )
        return self.read("plan_documents", schema, keys, FIELD_TRIALS.key_member)

    def trial_documents(
        self, paths: Sequence[str] | None = None, keys: KeySet | None = None
    ) -> DataFrame:
        """Read trials with their ``root``, pruning the schema to ``paths`` if given."""
        schema = _document_schema(schemas.TRIAL_DOCUMENT_SCHEMA, paths)
        trials_df = self.read("trial_documents", schema, keys, FIELD_TRIALS.key_member)
        return trials_df.withColumn("root", lit(schemas.TRIAL_ROOT))

    def rules(self, names: Collection[str] | None = None) -> list[Rule]:
        """Load the validated rules without weights, which is enough to route keys and parse responses."""
        return load_rules(self.rule_registry(), names)

    def weighted_rules(self, names: Collection[str] | None = None) -> list[Rule]:
        region_options = {
            "region": self.default_region,
            "all_regions": self.profiles is not None,
        }
        return with_weights(self.rules(names), self.field_weights(), **region_options)

    def conventions(self, rules: Sequence[Rule]) -> Conventions:
        return (
            FIELD_TRIALS
            if self.profiles is None
            else DeclaredProfiles.of(self.profiles, rules, self.default_region)
        )

    def corpus(
        self, rules: Sequence[Rule] | None = None, keys: KeySet | None = None
    ) -> Corpus:
        """Build a corpus of the documents that ``rules`` apply to. Defaults to all documents and all weighted rules.

        Only the tables, roots and nested fields that the rules need are read. If ``keys`` is given,
        documents for other keys may be skipped.
        """
        rules = self.weighted_rules() if rules is None else rules
        unknown_root_rules = sorted(
            rule.name
            for rule in rules
            if rule.root not in schemas.DOCUMENT_SCHEMA_BY_ROOT
        )
        if unknown_root_rules:
            raise RuleError(
                f"no table holds the root of these rules: {unknown_root_rules}"
            )
        readers = {
            schemas.PLAN_ROOTS: self.plan_documents,
            (schemas.TRIAL_ROOT,): self.trial_documents,
        }
        rules_by_reader = {
            reader: [rule for rule in rules if rule.root in roots]
            for roots, reader in readers.items()
        }
        tables = [
            _build_document_table(reader, table_rules, keys)
            for reader, table_rules in rules_by_reader.items()
            if table_rules
        ]
        return Corpus(tables, self.conventions(rules))


def _build_document_table(
    reader: Callable[..., DataFrame], rules: Sequence[Rule], keys: KeySet | None
) -> DocumentTable:
    scan_df = reader(
        [*FIELD_TRIALS.paths, *(path for rule in rules for path in rule.selection)],
        keys,
    )
    filtered_df = scan_df.filter(
        col("root").isin(sorted({rule.root for rule in rules}))
    )
    if keys:
        filtered_df = keys.prefilter(filtered_df, FIELD_TRIALS.key_member)
    return DocumentTable(
        spread(filtered_df, FIELD_TRIALS.key_member, scan=scan_df), rules
    )


def _document_schema(ddl: str, paths: Sequence[str] | None) -> StructType:
    full_schema = StructType.fromDDL(ddl)
    return full_schema if paths is None else prune_type(full_schema, paths)
