"""Mix sources to target weights by sampling each source's shuffled documents up to an exact word budget."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fieldgauge.frames import unique_column_names
from fieldgauge.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    literal_array,
    text_or_empty,
)
from fieldgauge.session import checkpoint, shuffle_partitions
from fieldgauge.sizing import broadcast_if_small
from fieldgauge.skew import MIN_HOT_ROWS


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``cycle`` round-robin to the sources in code point order, nulls last.

    Sources are indexed within range partitions, so only one count per partition is collected to the driver.
    """
    order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    partitioned = checkpoint(sources.withColumn("range", spark_partition_id()))
    counts = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    local_index = row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    global_index = literal_array(offsets, "long")[col("range")] + local_index
    return partitioned.select(
        "source",
        literal_array(cycle, "double")[global_index % len(cycle)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many words to sample from each row of (doc_id, text, source).

    A budget of ``scale`` times the corpus word count is split among the sources by ``weights`` (source, weight). Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.
    Each source's documents are ordered by a hash seeded with ``seed``. Sampling repeats that order for as many epochs
    as needed and stops at the target, rounded to a whole word, which may be mid-document. Adds these columns:

    - ``size``, ``source_size``: the word count of the text, and of all texts of its source.
    - ``target``: the source's word budget.
    - ``position``: the number of words of the source that precede the row in one epoch.
    - ``taken``: the number of words sampled from the row across all epochs.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null and blank texts
    have size 0. Rows with null or duplicate ids are separate documents, and a row with too many duplicates for one task
    to sort is salted across tasks. The result is deterministic, regardless of partitioning.
    """
    key_col, salt_col, bucket_col, offset_col = unique_column_names(
        docs.columns, "key", "share", "cell", "before"
    )
    keyed = docs.drop("source_size", "target").withColumns(
        {
            "size": regexp_count(
                text_or_empty(), lit(f"{NON_WHITESPACE_PATTERN}+")
            ).cast("long"),
            key_col: shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1),
        }
    )
    # Split each source into more key ranges than there are tasks, so even the largest is sorted at full parallelism.
    n_tasks = shuffle_partitions(docs.sparkSession)
    key_range = shiftright(key_col, 62 - n_tasks.bit_length())
    bucketed, bucket_stats = _bucket_by_key_range(keyed, bucket_col, key_range)
    if hot_keys := _find_hot_keys(keyed.select(key_col), bucket_stats, n_tasks):
        # Duplicates differ only by row position, so the salt is nondeterministic and must be checkpointed before reuse.
        salt = when(
            col(key_col).isin(hot_keys),
            pmod(F.hash(monotonically_increasing_id()), lit(n_tasks)),
        )
        salted_range = array(
            key_range, _hot_key_range_id(col(key_col), hot_keys), salt_col
        )
        bucketed, bucket_stats = _bucket_by_key_range(
            checkpoint(keyed.withColumn(salt_col, salt.otherwise(0))),
            bucket_col,
            salted_range,
        )

    offsets = _compute_bucket_offsets(bucket_stats, weights, scale, max_epochs).toDF(
        bucket_col, offset_col, "source_size", "target"
    )
    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(key_col, "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    plan = bucketed.join(broadcast_if_small(checkpoint(offsets)), bucket_col)
    plan = plan.withColumn(
        "position", col(offset_col) + F.sum("size").over(bucket_window) - col("size")
    )
    return plan.withColumn("taken", _sampled_word_count(max_epochs)).drop(
        key_col, bucket_col, offset_col
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Build the corpus planned by ``plan_mix``, with the columns of ``docs`` and each row once per epoch sampling it.

    The document in which a source's budget runs out is truncated after its last sampled word. Documents without words
    are dropped.
    """
    extra_cols = docs.drop("doc_id", "text", "source").columns
    aliases = {name: f"other_{i}" for i, name in enumerate(extra_cols)}
    aliased_cols = [aliases.get(name, name) for name in docs.columns]
    plan = plan_mix(docs.toDF(*aliased_cols), weights, scale, max_epochs, seed).filter(
        "taken > 0"
    )
    exploded = plan.withColumn(
        "n_words", explode(sequence("taken", lit(1), -col("size")))
    )
    words = split("text", f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})")
    truncated_text = array_join(F.slice(words, 1, col("n_words").cast("int")), "")
    mixed = exploded.withColumn(
        "text", when(expr("n_words < size"), truncated_text).otherwise(col("text"))
    )
    return mixed.select(aliased_cols).toDF(*docs.columns)


def _bucket_by_key_range(
    keyed: DataFrame, bucket_col: str, key_range: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with (source, key range) added as ``bucket_col``, and each bucket's ``size`` and ``n_rows``."""
    bucketed = keyed.withColumn(
        bucket_col, struct(struct("source").alias("origin"), key_range.alias("range"))
    )
    bucket_stats = bucketed.groupBy(col(bucket_col).alias("cell")).agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    return bucketed, checkpoint(bucket_stats)


def _find_hot_keys(keys: DataFrame, bucket_stats: DataFrame, n_tasks: int) -> list[int]:
    """Return the keys with more than one task's share of the rows. There are always fewer than ``n_tasks``.

    The per-key count is skipped unless a bucket exceeds the threshold.
    """
    n_rows, max_bucket_rows = bucket_stats.select(
        zeroifnull(F.sum("n_rows")), zeroifnull(F.max("n_rows"))
    ).first()
    threshold = max(MIN_HOT_ROWS, n_rows / n_tasks)
    if max_bucket_rows <= threshold:
        return []
    return [
        key
        for key, _ in keys.groupBy(*keys.columns)
        .count()
        .filter(col("count") > threshold)
        .collect()
    ]


def _hot_key_range_id(key: Column, hot_keys: Sequence[int]) -> Column:
    """Return a range id that is monotonic in ``key`` and isolates each hot key in its own range."""

    def count_boundaries(acc: Column, hot_key: Column) -> Column:
        return acc + (hot_key <= key).cast("int") + (hot_key < key).cast("int")

    return aggregate(literal_array(hot_keys, "long"), lit(0), count_boundaries)


def _compute_bucket_offsets(
    bucket_stats: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Return each bucket's word offset within its source, along with the source's size and target."""
    bucket_stats = bucket_stats.withColumn("origin", col("cell.origin"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(struct("source").alias("origin"))
        .agg(F.sum("weight"))
    )
    source_sizes = bucket_stats.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    sources = source_sizes.join(
        positive_weights.toDF("origin", "weight"), "origin", "left"
    )
    sources = checkpoint(
        sources.coalesce(bucket_stats.sparkSession.sparkContext.defaultParallelism)
    )
    offset = F.sum("size").over(
        Window.partitionBy("origin").orderBy("cell.range")
    ) - col("size")
    with_targets = bucket_stats.join(
        sources.withColumn("target", _source_target_size(sources, scale, max_epochs)),
        "origin",
    )
    return with_targets.select("cell", offset, "source_size", "target")


def _source_target_size(sources: DataFrame, scale: float, max_epochs: float) -> Column:
    """Compute each source's target by water-filling: redistribute the excess until no more sources hit their cap."""
    weight = col("weight").cast("double")
    cap = when(weight.isNull(), 0.0).otherwise(col("source_size") * float(max_epochs))
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = cap <= coalesce(allocation, lit(0.0))
        n_capped, remaining_budget, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size") * float(scale)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if uncapped_weight is None:
            return cap
        if n_capped <= prev_n_capped:
            return least(cap, allocation)
        allocation = remaining_budget * weight / uncapped_weight
        prev_n_capped = n_capped


def _sampled_word_count(max_epochs: float) -> Column:
    budget = least(
        F.round("target").cast("long"), floor(col("source_size") * float(max_epochs))
    )
    epoch_size = greatest("source_size", lit(1))
    last_epoch_words = least(
        greatest(budget % epoch_size - col("position"), lit(0)), col("size")
    )
    return call_function("div", budget, epoch_size) * col("size") + last_epoch_words
