"""Upserts on plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from fieldgauge.frames import union_all
from fieldgauge.sinks.files import SUCCESS_MARKER_OPTIONS, list_complete_folders
from fieldgauge.sinks.keyed import read_by_key, write_by_key
from fieldgauge.sizing import KeySet

Span = tuple[int, int]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``, written in numbered batches.

    Each batch is a folder that becomes visible once Spark writes its success marker. Writes are therefore
    atomic and idempotent: an interrupted write leaves the table unchanged, and a committed batch is not
    rewritten. Reads return each key's row from the latest batch, unless it is a tombstone (``removed`` is true).

    Every ``fan_in`` folders are also compacted into one, which keeps the number of folders to read logarithmic.
    A compaction that starts at the first batch drops tombstones. Within a folder, files are either partitioned
    by ``partition_by``, which enables partition pruning, or bucketed if ``by_key`` is set (see ``sinks.keyed``).
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    fan_in: int = 16
    partition_by: Sequence[str] = ()
    by_key: bool = False

    def upsert(self, batch_id: int, df: DataFrame, n_rows: int | None = None) -> None:
        """Write ``df``, which must have at most one row per key, as a batch.

        With ``by_key``, compacted folders are bucketed, and so is the batch if an ``n_rows`` estimate is given.
        """
        committed_spans = self._written()
        if (batch_id, batch_id) not in committed_spans:
            is_removed = col("removed") if "removed" in df.columns else lit(False)
            batch_df = df.withColumns(
                {"removed": is_removed, "batch_id": lit(batch_id)}
            )
            self._write((batch_id, batch_id), batch_df, n_rows)
        span_length = 1
        while (batch_id + 1) % (span_length * self.fan_in) == 0:
            span_length *= self.fan_in
        first_batch_id = batch_id + 1 - span_length
        if span_length > 1 and (first_batch_id, batch_id) not in committed_spans:
            spans = [
                span for span in self._live(batch_id + 1) if span[0] >= first_batch_id
            ]
            versions_df = self._rows(spans)
            compacted_df = self._latest(versions_df)
            n_rows = versions_df.count() if self.by_key else None
            self._write(
                (first_batch_id, batch_id),
                compacted_df if first_batch_id else compacted_df.filter("NOT removed"),
                n_rows,
            )

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
        keys: KeySet | None = None,
    ) -> DataFrame:
        """Read the table, or its state ``before`` a given batch, with the ``batch_id`` that wrote each row.

        ``only`` filters the scan before deduplication. If it keeps a row, it must also keep all later rows for
        that key. If document ``keys`` are given, rows for other keys may be pruned.
        """
        spans = self._live(before)
        df = keys.prefilter(self._rows(spans, keys)) if keys else self._rows(spans)
        df = only(df) if only else df
        return (
            (self._latest(df) if len(spans) > 1 else df)
            .filter("NOT removed")
            .drop("removed")
        )

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the row versions that ``read`` deduplicates, without the deduplication shuffle."""
        return self._rows(self._live(before))

    def folders(self) -> list[str]:
        """List the folders that ``versions`` reads."""
        return [self._folder(span) for span in self._live(None)]

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by one batch."""
        return (
            self._rows([(batch_id, batch_id)])
            .filter("NOT removed")
            .drop("removed", "batch_id")
        )

    def next_batch_id(self) -> int:
        return max((last + 1 for _, last in self._written()), default=0)

    def superseded(self) -> list[str]:
        """List the folders a retention job can delete: those not needed for reads or to replay the last batch."""
        last_batch_id = self.next_batch_id() - 1
        retained_spans = {
            *self._live(None),
            *self._live(last_batch_id),
            (last_batch_id, last_batch_id),
        }
        return [
            self._folder(span) for span in self._written() if span not in retained_spans
        ]

    def _folder(self, span: Span) -> str:
        return f"{self.path}/batches-{span[0]:010d}-{span[1]:010d}"

    def _written(self) -> list[Span]:
        folders = list_complete_folders(self.spark, f"{self.path}/batches-*")
        return [tuple(map(int, folder.split("-")[-2:])) for folder in folders]

    def _live(self, before: int | None) -> list[Span]:
        """Return the smallest set of spans that covers every batch ID below ``before``."""
        spans = []
        for first, last in sorted(
            self._written(), key=lambda span: (span[0], -span[1])
        ):
            if (before is None or last < before) and (
                not spans or first > spans[-1][1]
            ):
                spans.append((first, last))
        return spans

    def _rows(self, spans: Sequence[Span], keys: KeySet | None = None) -> DataFrame:
        schema = f"{self.schema}, removed boolean, batch_id int"
        folders = [self._folder(span) for span in spans]
        if self.partition_by and folders:
            return union_all(map(self.spark.read.schema(schema).parquet, folders))
        return read_by_key(self.spark, folders, schema, keys)

    def _latest(self, df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("batch_id"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _write(self, span: Span, df: DataFrame, n_rows: int | None) -> None:
        folder = self._folder(span)
        if self.by_key and n_rows:
            write_by_key(df, folder, n_rows)
        else:
            # Rebalance to avoid every task writing a small file to every partition.
            df = df.hint("rebalance", *self.partition_by) if self.partition_by else df
            df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).partitionBy(
                *self.partition_by
            ).parquet(folder)
