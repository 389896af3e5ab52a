"""Storage for result records: the history of all runs and the table of current records."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    max_by,
    rank,
    regexp_replace,
    row_number,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
)

from fieldgauge.frames import (
    create_literal_df,
    spread,
    union_all,
    with_column_evaluated_once,
)
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import join_labels
from fieldgauge.functions.timestamps import parse_record_timestamp
from fieldgauge.operators import records
from fieldgauge.session import checkpoint, glob_paths
from fieldgauge.sinks.files import SUCCESS_MARKER_OPTIONS, list_complete_folders
from fieldgauge.sinks.keyed import (
    should_bucket,
    find_bucketed_tables,
    read_by_key,
    write_by_key,
)
from fieldgauge.sinks.upsert_table import UpsertTable
from fieldgauge.sizing import KeySet
from fieldgauge.sources.schemas import STORED_RESULTS_SCHEMA

# The stored_results schema, plus the earned and possible totals for each score and a compression flag.
RECORD_SCHEMA = """
    tpt_id_key string, trial_year int, timestamp string, doc_type string,
    rule_results array<struct<
        rule_name string, version string, score decimal(7,4), missing_fields array<string>, input string,
        earned bigint, possible bigint>>,
    compressed_input binary, compressed boolean
"""

_STORED_RECORD_SCHEMA = f"{RECORD_SCHEMA}, stored_at timestamp, run_id string"

IMPORTED_RUN_ID = "0-imported"


class _StoreFolders(NamedTuple):
    """A store's latest consolidated ``table`` (if any), the folders it covers, and the remaining run and stream folders."""

    table: list[str]
    covered: list[str]
    of_runs: list[str]
    of_streams: list[str]


class LatestSnapshot(NamedTuple):
    """A point-in-time snapshot of a store's ``rows``, with the ``versions`` that identify each key's latest record."""

    rows: DataFrame
    versions: KeySet

    @property
    def stamps(self) -> DataFrame:
        """Return each key with the ``timestamp`` of its latest record, without rescanning the store."""
        return self.versions.frame.selectExpr(
            f"record_key AS {KEY}", "record_stamp AS timestamp"
        )


@dataclass(frozen=True)
class ResultStore:
    """Append-only store for the records of all runs and scoring streams.

    A record supersedes only an earlier or imported record with the same key and timestamp. Records are never removed
    otherwise: each write goes to its own folder, which becomes visible once complete. The layout of ``output_dir`` is::

        results/run_id=<id>~<attempt>   records from one put, bucketed by key if the write is large
        streamed_results/batches-*      records from streaming batches
        consolidated/<n>                a snapshot of the live records, bucketed by key, and the writes it covers
    """

    spark: SparkSession
    output_dir: str

    def put(self, run_id: str, records_df: DataFrame, n_rows: int = 0) -> DataFrame:
        """Write records for a run and return them as stored.

        If the run has written before, records already in the store are skipped. ``n_rows`` is an estimated row count.
        Large writes are bucketed by key immediately, so lookups never need a full scan of an import or backfill.
        """
        prefix = f"{self.output_dir}/results/run_id={run_id}~"
        folder = prefix + uuid.uuid4().hex[:12]
        has_prior_write = bool(list_complete_folders(self.spark, f"{prefix}*"))
        incoming_df = checkpoint(records_df) if has_prior_write else records_df
        output_df = (
            self._news(incoming_df) if has_prior_write else incoming_df
        ).withColumn("stored_at", current_timestamp())
        if should_bucket(n_rows):
            write_by_key(
                output_df.withColumn(
                    "run_id", lit(_name(folder).removeprefix("run_id="))
                ),
                folder,
                n_rows,
            )
        else:
            output_df.sortWithinPartitions(KEY).write.options(
                **SUCCESS_MARKER_OPTIONS
            ).parquet(folder)
        return (
            incoming_df
            if has_prior_write
            else read_by_key(self.spark, [folder], incoming_df.schema)
        )

    def put_batch(
        self, batch_id: int, records_df: DataFrame, n_rows: int = 0
    ) -> DataFrame:
        """Like ``put``, but for streaming micro-batches, which are compacted into fewer folders as they accumulate."""
        audit_columns = {
            "stored_at": current_timestamp(),
            "run_id": lit(f"batch-{batch_id:010d}"),
        }
        output_df = records_df.withColumns(audit_columns).sortWithinPartitions(KEY)
        self._streamed.upsert(
            batch_id, output_df, n_rows if should_bucket(n_rows) else None
        )
        return self._streamed.batch(batch_id)

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self._streamed.next_batch_id()

    def import_records(self, stored_results_df: DataFrame) -> None:
        """Deduplicate and import records written by a legacy system."""
        deduplicated_df = records.deduplicate_records(stored_results_df).withColumn(
            "compressed", isnotnull("compressed_input")
        )
        self.put(IMPORTED_RUN_ID, deduplicated_df, stored_results_df.count())

    def history(self, keys: KeySet | None = None) -> DataFrame:
        """Return all records that have not been superseded. If ``keys`` is given, other keys may be pruned."""
        return _as_records(_keep_latest_versions(self._rows(self._folders(), keys)))

    def current(self) -> DataFrame:
        """Return the latest record per key and year. Ranking uses narrow columns, so inputs are shuffled at most once."""
        versions_df = self._rows(self._folders())
        join_keys = [KEY, "timestamp", "stored_at", "run_id", "_part"]
        latest_df = records.current(
            _keep_latest_versions(versions_df.select(*join_keys, "trial_year"))
        )
        return _as_records(
            versions_df.join(latest_df, join_keys, "left_semi").select(
                *versions_df.columns
            )
        )

    def choose_latest(self) -> LatestSnapshot:
        """Identify the latest record for each key in a single pass over narrow columns."""
        versions_df = self._rows(self._folders())
        window = Window.partitionBy(KEY).orderBy(
            parse_record_timestamp().desc(), _precedence().desc(), "_version"
        )
        latest_df = (
            _with_version(versions_df)
            .withColumn("_place", rank().over(window))
            .filter("_place = 1")
        )
        version_ids_df = latest_df.selectExpr(
            f"_version AS {KEY}", f"{KEY} AS record_key", "timestamp AS record_stamp"
        )
        return LatestSnapshot(
            versions_df, KeySet(version_ids_df.groupBy(version_ids_df.columns).count())
        )

    def latest(
        self, for_parsing: bool = False, snapshot: LatestSnapshot | None = None
    ) -> DataFrame:
        """Return the latest record for each key across all years.

        Records are ranked on narrow columns and then filtered from the scan, so inputs are neither sorted nor shuffled.
        With ``for_parsing``, a small store is repartitioned across the cores. Pass ``snapshot`` to reuse the result of
        ``choose_latest``.
        """
        versions_df, latest_versions = snapshot or self.choose_latest()
        latest_df = latest_versions.only(_with_version(versions_df), "_version").select(
            versions_df.columns
        )
        # Records from the same write with the same key and timestamp can only be distinguished by their content.
        if not latest_versions.frame.filter("count > 1").isEmpty():
            latest_df = records.deduplicate_records(latest_df)
        return _as_records(
            spread(latest_df, KEY, scan=versions_df) if for_parsing else latest_df
        )

    def consolidate(self, target_dir: str | None = None) -> None:
        """Compact all writes into one table bucketed by key for efficient lookups, dropping superseded records.

        Readers switch to the new table only once it is complete, so an interruption has no effect. Runs may write
        concurrently, but consolidations should not overlap. If ``target_dir`` is given, the table starts a new store in
        that folder, which must not already contain one.
        """
        target = ResultStore(self.spark, target_dir or self.output_dir)
        folders = self._folders()
        if target != self and any(target._folders()):
            raise ValueError(f"{target_dir} already holds a store")
        if target == self and not folders.of_runs + folders.of_streams:
            return
        prior_attempts = glob_paths(self.spark, f"{target.output_dir}/consolidated/*")
        sequence_number = max(
            (int(_name(folder).partition("-")[0]) + 1 for folder in prior_attempts),
            default=0,
        )
        folder = f"{target.output_dir}/consolidated/{sequence_number:010d}-{uuid.uuid4().hex[:12]}"
        covered_folders = (
            folders.covered + folders.of_runs + folders.of_streams
            if target == self
            else []
        )
        manifest_df = create_literal_df(
            self.spark,
            [{"name": _name(path)} for path in covered_folders],
            "name string",
        )
        manifest_df.coalesce(1).write.text(f"{folder}/covers")
        versions_df = self._rows(folders)
        write_by_key(
            _keep_latest_versions(versions_df).drop("_part"),
            f"{folder}/records",
            versions_df.count(),
        )

    def superseded(self) -> list[str]:
        """List the folders made obsolete by consolidation, which a retention job can delete once their readers finish."""
        folders = self._folders()
        tables = list_complete_folders(
            self.spark, f"{self.output_dir}/consolidated/*/records"
        )
        older_tables = [
            table.removesuffix("/records")
            for table in tables
            if [table] < folders.table
        ]
        return older_tables + [
            folder for folder in folders.covered if _name(folder).startswith("run_id=")
        ]

    def overview(self, run_id: str) -> DataFrame:
        """Summarize each key and year: the record count, the latest record, and whether it came from ``run_id``."""
        record_summary = struct(
            "timestamp",
            "doc_type",
            join_labels("rule_results.rule_name").alias("rule_names"),
            (col("run_id") == run_id).alias("from_this_run"),
        )
        return (
            self.history()
            .groupBy(KEY, "trial_year")
            .agg(
                count("*").alias("n_records"),
                max_by(record_summary, parse_record_timestamp()).alias("latest"),
            )
            .select(KEY, "trial_year", "n_records", "latest.*")
        )

    @property
    def _streamed(self) -> UpsertTable:
        path = f"{self.output_dir}/streamed_results"
        return UpsertTable(
            self.spark, path, _STORED_RECORD_SCHEMA, [KEY, "timestamp"], by_key=True
        )

    def _news(self, incoming_df: DataFrame) -> DataFrame:
        content_hash = sha2(to_json(struct(*incoming_df.columns)), 256)
        existing_hashes_df = self.history(
            KeySet(incoming_df.select(KEY).distinct())
        ).select(content_hash.alias("_held"))
        return incoming_df.join(
            existing_hashes_df, content_hash == col("_held"), "left_anti"
        )

    def _folders(self) -> _StoreFolders:
        table = list_complete_folders(
            self.spark, f"{self.output_dir}/consolidated/*/records"
        )[-1:]
        manifest_rows = (
            self.spark.read.text(table[0].removesuffix("records") + "covers").collect()
            if table
            else []
        )
        covered_names = {name for (name,) in manifest_rows}
        run_folders = list_complete_folders(self.spark, f"{self.output_dir}/results/*")
        stream_folders = self._streamed.folders()
        return _StoreFolders(
            table,
            [
                folder
                for folder in run_folders + stream_folders
                if _name(folder) in covered_names
            ],
            [folder for folder in run_folders if _name(folder) not in covered_names],
            [folder for folder in stream_folders if _name(folder) not in covered_names],
        )

    def _rows(self, folders: _StoreFolders, keys: KeySet | None = None) -> DataFrame:
        """Read all record versions, tagged by source in ``_part``, as stream compaction may duplicate consolidated rows."""
        bucketed_folders = find_bucketed_tables(
            self.spark, f"{self.output_dir}/results/*"
        ).intersection(folders.of_runs)
        path_groups = filter(
            None, [folders.table, folders.of_streams, sorted(bucketed_folders)]
        )
        dfs = [
            read_by_key(self.spark, paths, _STORED_RECORD_SCHEMA, keys)
            for paths in path_groups
        ]
        if unbucketed_folders := [
            folder for folder in folders.of_runs if folder not in bucketed_folders
        ]:
            reader = self.spark.read.schema(_STORED_RECORD_SCHEMA).option(
                "basePath", f"{self.output_dir}/results"
            )
            dfs.append(reader.parquet(*unbucketed_folders))
        dfs = dfs or [create_literal_df(self.spark, [], _STORED_RECORD_SCHEMA)]
        versions_df = union_all(
            df.withColumn("_part", lit(index)) for index, df in enumerate(dfs)
        )
        return keys.prefilter(versions_df) if keys else versions_df


def _precedence() -> Column:
    return struct(
        substring_index("run_id", "~", 1) != IMPORTED_RUN_ID, "stored_at", "run_id"
    )


def _with_version(df: DataFrame) -> DataFrame:
    version_id = to_json(
        expr(
            f"array({KEY}, timestamp, string(unix_micros(stored_at)), run_id, string(_part))"
        )
    )
    return with_column_evaluated_once(
        df.dropna(subset=[KEY, "timestamp"]), "_version", version_id
    )


def _keep_latest_versions(versions_df: DataFrame) -> DataFrame:
    precedence_rank = row_number().over(
        Window.partitionBy(KEY, parse_record_timestamp()).orderBy(_precedence().desc())
    )
    return (
        versions_df.withColumn("_age", precedence_rank).filter("_age = 1").drop("_age")
    )


def _as_records(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn(
        "run_id", regexp_replace("run_id", r"~\w+\z", "")
    ).drop("stored_at", "_part")


def _name(folder: str) -> str:
    return folder.rpartition("/")[2]


class CurrentResults:
    """The latest full record for each key and year, maintained by merging batches in any order.

    The ``replaced`` column holds the timestamp and scores of the previous record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        replaced_type = "struct<timestamp string, entries array<struct<rule_name string, score decimal(7,4)>>>"
        schema = f"{STORED_RESULTS_SCHEMA}, replaced {replaced_type}"
        self.table = UpsertTable(spark, path, schema, [KEY, "trial_year"], by_key=True)

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> int:
        """Upsert the records that are newer than those in the table, and return the batch ID."""
        batch_id = self.table.next_batch_id() if batch_id is None else batch_id
        keys = KeySet(batch_df.select(KEY).distinct())
        existing_df = self.table.read(before=batch_id, keys=keys).selectExpr(
            f"{KEY} AS old_key",
            "trial_year AS old_year",
            "struct(timestamp, arrays_zip(rule_results.rule_name, rule_results.score) AS entries) AS replaced",
        )
        updates_df = (
            records.current(batch_df)
            .join(
                existing_df,
                expr(f"{KEY} = old_key AND trial_year <=> old_year"),
                "left",
            )
            .filter(
                col("replaced").isNull()
                | (
                    parse_record_timestamp()
                    > parse_record_timestamp("replaced.timestamp")
                )
            )
        )
        self.table.upsert(batch_id, updates_df.drop("old_key", "old_year"))
        return batch_id

    def read(self) -> DataFrame:
        return self.table.read().drop("replaced", "batch_id")

    def merge_report(self, batch_id: int) -> DataFrame:
        """Return the records as of a batch, with the action it took on each: 'inserted', 'replaced' or 'kept'."""
        return self.table.read(before=batch_id + 1).select(
            KEY,
            "trial_year",
            expr(
                f"IF(batch_id < {batch_id}, 'kept', IF(replaced IS NULL, 'inserted', 'replaced')) AS action"
            ),
            "timestamp",
            expr(
                f"IF(batch_id = {batch_id}, replaced.timestamp, NULL) AS previous_timestamp"
            ),
            "doc_type",
            size("rule_results.score").alias("n_entries"),
            records.lowest_score(),
        )
