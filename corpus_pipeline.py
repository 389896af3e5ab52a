"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, source mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
return the columns of ``docs`` and pass extra columns through regardless of name; the last reads only id and text. Every
stage accepts full texts of any length and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fieldgauge.frames import unique_column_names
from fieldgauge.llm import exact_dedup, mixing, quality, queries, simhash
from fieldgauge.llm.corpus import prepare_for_text_processing, read_table
from fieldgauge.session import scratch_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows accepted by a classifier trained on the labelled documents in ``sf_dir``. Null text counts as empty."""
    return quality.drop_low_quality(
        prepare_for_text_processing(docs),
        queries.quality_model(spark, sf_dir),
        queries.MIN_QUALITY,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null text counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per SimHash connected component. Texts without words form one component."""
    return simhash.drop_near_duplicates(
        prepare_for_text_processing(docs),
        queries.SHINGLE_WORDS,
        queries.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target word count.

    Texts without words are dropped. ``n_chars`` is recomputed for the one truncated row per source.
    """
    [original_length_col] = unique_column_names(docs.columns, "whole")
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    length = F.length("text")
    mixed_df = mixing.mix_corpus(
        docs.withColumn(original_length_col, length),
        weights,
        queries.MIX_SCALE,
        queries.MAX_EPOCHS,
    )
    return mixed_df.withColumn(
        "n_chars",
        when(length < col(original_length_col), length).otherwise(col("n_chars")),
    ).drop(original_length_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and of the decoded text."""
    encoded_df = queries.with_token_digests(
        prepare_for_text_processing(docs.select("doc_id", "text"))
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared scratch directory for the next stage."""
    staging_dir = scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
