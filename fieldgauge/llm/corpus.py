"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fieldgauge.frames import spread

N_FOLDS = 4
HELD_OUT_FOLD = 2

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (doc_id, text) from the documents table, prepared for compute-heavy text processing."""
    return prepare_for_text_processing(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def prepare_for_text_processing(docs: DataFrame) -> DataFrame:
    """Repartition a small table across the cores, and cap the Arrow batch size unless the session already sets it.

    Token ids take twice the memory of their text, and a task holds one batch in each of its Python workers.
    """
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spread(docs, "doc_id")


def is_held_out(n_folds: int = N_FOLDS, fold: int = HELD_OUT_FOLD) -> Column:
    """Return whether a row is in the held-out fold, which is excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read (doc_id, label) from one column of the ``labels`` table, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )
