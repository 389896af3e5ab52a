"""Row keys for joining results computed on narrow projections back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from fieldgauge.frames import unique_column_names
from fieldgauge.llm.expressions import column


def row_key() -> Column:
    """Build a key that identifies a document even if ids are null or duplicated. Keys sort by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("variant")
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in the single column of ``keys``. The texts are shuffled once."""
    key_col, row_number_col = unique_column_names(docs.columns, "key", "place")
    non_text_cols = map(column, docs.drop("text").columns)
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*non_text_cols).cast("string")
    )
    # Match the other side's key type exactly, so the join needs no cast and reuses the window's partitioning.
    keyed = docs.withColumn(key_col, row_key().cast(keys.schema[0].dataType))
    deduplicated = keyed.withColumn(
        row_number_col, row_number().over(dedup_window)
    ).filter(col(row_number_col) == 1)
    return deduplicated.join(keys.toDF(key_col), key_col, "left_semi").drop(
        key_col, row_number_col
    )
