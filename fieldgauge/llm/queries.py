"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Results contain digests instead
of texts, so they are small enough to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fieldgauge.llm import (
    bpe,
    collocations,
    exact_dedup,
    mixing,
    search,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from fieldgauge.llm.corpus import (
    prepare_for_text_processing,
    is_held_out,
    read_documents,
    read_table,
    read_training_labels,
)
from fieldgauge.llm.language_model import score_texts
from fieldgauge.llm.quality import QualityModel, fit_quality, score_quality
from fieldgauge.llm.toxicity import fit_toxicity, score_toxicity

DEFAULT_N_SHARDS = 40
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3
SECRET_MASK = "[SECRET]"
VECTOR_SCALE = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
N_MODEL_FOLDS = 10
MAX_PHRASE_WORDS = 5
MIN_PHRASE_COUNT = 100
N_PHRASES = 2000


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), DEFAULT_N_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near-duplicates."""
    components = simhash.find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = with_token_digests(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, adding ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    vocabulary = bpe.Vocabulary.from_file()
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(bpe.packed("token_ids"), 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
        .withColumns(digests)
        .drop("decoded")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalisation, and whether it is retained."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", exact_dedup.normalised_text().alias("text")
    )
    groups = exact_dedup.find_exact_duplicates(
        docs.withColumn("text_sha256", sha2("text", 256)), content=col("text")
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the held-out labels."""
    return _to_predictions(
        score_quality(read_documents(spark, data_dir), quality_model(spark, data_dir)),
        MIN_QUALITY,
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality(
        read_documents(spark, data_dir),
        read_training_labels(spark, data_dir, "quality"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without the held-out labels."""
    model = fit_toxicity(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )
    return _to_predictions(
        score_toxicity(read_documents(spark, data_dir), model), MIN_TOXICITY
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.build_training_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after masking secrets, and the number of re-encoded characters."""
    vocabulary = bpe.Vocabulary.from_file()
    counted = token_counts.count_tokens(
        secret_scan.find_secrets(read_documents(spark, data_dir)), vocabulary
    )
    masks = transform(
        "secrets", lambda span: span.withField("replacement", lit(SECRET_MASK))
    )
    masked = token_counts.apply_edits(
        counted.withColumn("n_unmasked", col("n_tokens")), masks, vocabulary
    )
    return masked.select(
        "doc_id",
        col("n_unmasked").alias("n_tokens"),
        size("secrets").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_edited"),
        "n_reencoded_chars",
        sha2(coalesce("text", lit("")), 256).alias("edited_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantised inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    return search.top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline, trained on a 90% split."""
    held_out = is_held_out(N_MODEL_FOLDS, fold=0)
    scored = score_texts(read_documents(spark, data_dir), learn_from=~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 frequent phrases per language, ranked by association strength."""
    docs = prepare_for_text_processing(
        read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    )
    return collocations.top_collocations(
        collocations.find_collocations(docs, MAX_PHRASE_WORDS, MIN_PHRASE_COUNT),
        N_PHRASES,
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
