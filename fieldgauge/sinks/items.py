"""Store result records as size-limited items that can be reassembled byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldgauge.functions.keys import KEY
from fieldgauge.operators import parts, records
from fieldgauge.sinks.files import write_table
from fieldgauge.sources.schemas import STORED_RESULTS_SCHEMA


def write_items(
    stored_results_df: DataFrame,
    output_dir: str,
    max_bytes: int = records.MAX_RECORD_BYTES,
) -> DataFrame:
    """Deduplicate records, compress oversized ones, split any that are still too large, and write ``record_items``."""
    items_df = parts.split_records(
        records.compress_store(stored_results_df, max_bytes), max_bytes
    )
    return write_table(items_df, f"{output_dir}/record_items")


def read_items(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Reassemble the records at ``path`` and return all of them with their ``state``.

    Complete records are written to ``complete_records`` with the ``stored_results`` schema. The rest are written to
    ``quarantined_records``, along with the part numbers of their missing and altered parts.
    """
    items_df = spark.read.schema(parts.ITEM_SCHEMA).parquet(path)
    assembled_df = write_table(
        parts.reassemble_records(items_df), f"{output_dir}/assembled_records", ["state"]
    )
    complete_df = assembled_df.filter("state = 'complete'").select(
        *StructType.fromDDL(STORED_RESULTS_SCHEMA).names
    )
    incomplete_df = assembled_df.filter("state = 'incomplete'")
    quarantined_df = incomplete_df.select(
        KEY, "timestamp", "n_items", "missing_parts", "altered_parts"
    )
    write_table(complete_df, f"{output_dir}/complete_records")
    write_table(quarantined_df, f"{output_dir}/quarantined_records")
    return assembled_df
