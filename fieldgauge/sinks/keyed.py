"""Parquet tables bucketed by key, so that lookup cost scales with the number of keys rather than table size.

Rows are stored in ``key_buckets=<n>/key_bucket=<hash of the key mod n>``, sorted by key, in small row groups that each
have a Bloom filter. A lookup opens only the buckets for its keys and decodes only the row groups that contain them.
Other readers see an ordinary partitioned table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fieldgauge.frames import (
    with_optimizer_barrier,
    create_literal_df,
    union_all,
    with_column_evaluated_once,
)
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.sql_text import sql_in
from fieldgauge.session import glob_paths
from fieldgauge.sinks.files import SUCCESS_MARKER_OPTIONS
from fieldgauge.sizing import KeySet

ROWS_PER_BUCKET = 50_000
ROWS_PER_GROUP = 250

# A scan probes every row group with every key, so large key sets are split by bucket across several scans.
# The false positive rate is low enough that a row group rarely matches by accident, even across all keys of a scan.
# Above MAX_PROBED_KEYS, the matching buckets are read in full.
MAX_PROBED_KEYS = 100_000
_KEYS_PER_SCAN = 200
_MAX_SCANS = 40
_FALSE_POSITIVE_RATE = 1e-9

_PARTITION_COLUMNS = ("key_buckets", "key_bucket")


def should_bucket(n_rows: int) -> bool:
    """Return whether a write is large enough to justify the shuffle that bucketing requires."""
    return n_rows >= ROWS_PER_BUCKET


def write_by_key(df: DataFrame, path: str, n_rows: int, column: str = KEY) -> None:
    """Overwrite ``path`` with a bucketed table. ``n_rows`` may be an estimate; it only sets the number of buckets.

    A bucket that is skewed by a hot key is written by several tasks.
    """
    n_buckets = max(1, -(-n_rows // ROWS_PER_BUCKET))
    bucketed_df = df.withColumn("key_bucket", _bucket_id(column, n_buckets))
    # Catalyst would drop a plain literal from the sort, and the writer would then re-sort by partition columns only.
    bucketed_df = with_column_evaluated_once(bucketed_df, "key_buckets", lit(n_buckets))
    options = {
        "partitionOverwriteMode": "static",
        "compression": "zstd",
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.expected.ndv#{column}": ROWS_PER_GROUP,
        f"parquet.bloom.filter.fpp#{column}": _FALSE_POSITIVE_RATE,
    }
    sorted_df = bucketed_df.hint("rebalance", "key_bucket").sortWithinPartitions(
        *_PARTITION_COLUMNS, column
    )
    sorted_df.write.mode("overwrite").options(
        **options, **SUCCESS_MARKER_OPTIONS
    ).partitionBy(*_PARTITION_COLUMNS).parquet(path)


def read_by_key(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str | StructType,
    keys: KeySet | None = None,
    column: str = KEY,
) -> DataFrame:
    """Read and union the tables at ``paths``. For bucketed tables, rows outside ``keys`` may be pruned."""
    reader = spark.read.schema(schema)
    bucket_roots = {path: glob_paths(spark, f"{path}/key_buckets=*") for path in paths}
    unbucketed_paths = [path for path, roots in bucket_roots.items() if not roots]
    dfs = [reader.parquet(*unbucketed_paths)] if unbucketed_paths else []
    for [bucket_root] in filter(None, bucket_roots.values()):
        scans = (
            list(_scan_buckets(reader, bucket_root, keys, column))
            if keys
            else [reader.parquet(bucket_root).drop(*_PARTITION_COLUMNS)]
        )
        # Without the barrier, downstream operators would be planned and compiled once per scan.
        dfs += (
            [with_optimizer_barrier(union_all(scans), column)]
            if len(scans) > 1
            else scans
        )
    return union_all(dfs) if dfs else create_literal_df(spark, [], schema)


def find_bucketed_tables(spark: SparkSession, pattern: str) -> set[str]:
    """Return the paths of the bucketed tables that match a glob pattern."""
    return {
        bucket_root.rpartition("/")[0]
        for bucket_root in glob_paths(spark, f"{pattern}/key_buckets=*")
    }


def _bucket_id(column: str, n_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(n_buckets))


def _scan_buckets(
    reader: DataFrameReader, bucket_root: str, keys: KeySet, column: str
) -> Iterator[DataFrame]:
    """Yield scans of the buckets for ``keys``. If there are too many keys to collect, collect only their bucket IDs."""
    can_list_keys = keys.can_list(MAX_PROBED_KEYS)
    n_buckets = _parse_partition_number(bucket_root)
    keys_by_bucket = defaultdict(list)
    if can_list_keys:
        for key, key_hash in keys.hashes.items():
            keys_by_bucket[key_hash % n_buckets].append(key)
    else:
        buckets_df = (
            keys.frame.dropna(subset=KEY).select(_bucket_id(KEY, n_buckets)).distinct()
        )
        keys_by_bucket.update((bucket, []) for (bucket,) in buckets_df.collect())
    folders = glob_paths(
        keys.frame.sparkSession,
        f"{bucket_root}/key_bucket={{{','.join(map(str, keys_by_bucket))}}}",
    )
    n_scans = min(
        len(folders),
        _MAX_SCANS,
        -(-keys.n_keys // _KEYS_PER_SCAN) if can_list_keys else 1,
    )
    for scan_folders in (folders[offset::n_scans] for offset in range(n_scans)):
        scan_keys = sorted(
            key
            for folder in scan_folders
            for key in keys_by_bucket[_parse_partition_number(folder)]
        )
        yield reader.parquet(*scan_folders).filter(
            sql_in(column, scan_keys) if can_list_keys else "true"
        )


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
