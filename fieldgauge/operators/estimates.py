"""Approximate statistics from sketches and samples whose size does not grow with the data."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from fieldgauge.frames import union_all
from fieldgauge.functions import keys
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.timestamps import to_micros, micros_between, utc_date
from fieldgauge.operators import changes
from fieldgauge.scoring.corpus import Corpus
from fieldgauge.scoring.scorer import score
from fieldgauge.session import checkpoint

# 2**14 registers: about 8 KB per daily sketch, with a standard error of 0.8 percent.
_HLL_BITS = 14


def daily_key_sketches(change_log: DataFrame) -> DataFrame:
    """Return the change log row count and a HyperLogLog ``sketch`` of the keys for each UTC day."""
    return (
        changes.filter_valid_changes(change_log)
        .groupBy(utc_date("create_date").alias("change_day"))
        .agg(count("*").alias("n_rows"), hll_sketch_agg(KEY, _HLL_BITS).alias("sketch"))
    )


def estimate_daily_and_weekly_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct key counts for each day with changes."""
    same_day_filter = "FILTER (WHERE days_later = 0)"
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(date_add("change_day", "days_later").alias("change_day"))
        .agg(
            expr(f"max(n_rows) {same_day_filter} AS n_rows"),
            expr(f"max(hll_sketch_estimate(sketch)) {same_day_filter} AS day_keys"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_keys"),
        )
        .filter("n_rows IS NOT NULL")
    )


def estimate_keys_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct key count (``n_keys``) over an inclusive date range."""
    sketches_in_range = sketches.filter(col("change_day").between(start_date, end_date))
    return sketches_in_range.select(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_keys")
    )


def find_hot_keys(
    change_log: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return every key with at least ``min_share`` of the rows, and none with less than ``min_share - max_error``.

    The error of a frequent-items sketch with ``m`` counters is less than ``3.5 / m`` of the total row count.
    """
    threshold = min_share - max_error / 2
    n_counters = math.ceil(7 / max_error)
    n_candidates = math.ceil(1 / (min_share - max_error))
    return (
        change_log.filter(col(KEY).isNotNull())
        .selectExpr(
            f"approx_top_k({KEY}, {n_candidates}, {n_counters}) AS top",
            "count(*) AS n_total",
        )
        .selectExpr(f"inline(top) AS ({KEY}, estimated_rows)", "n_total")
        .filter(col("estimated_rows") >= col("n_total") * threshold)
    )


def estimate_arrival_delays(change_log: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles in seconds per UTC day, and count rows delayed by more than ``changes.LAG``."""
    daily_stats = (
        change_log.filter("create_date IS NOT NULL")
        .withColumn("delay", micros_between("create_date", "arrived_at"))
        .groupBy(utc_date("create_date").alias("change_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("delay") > to_micros(changes.LAG)).alias("n_beyond_lag"),
            percentile_approx("delay", [0.5, 0.95, 0.99], 5000).alias("q"),
        )
    )
    return daily_stats.selectExpr(
        "* EXCEPT (q)", "q[0] / 1e6 AS p50", "q[1] / 1e6 AS p95", "q[2] / 1e6 AS p99"
    )


def estimate_score_quantiles(scores: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per rule and indication."""
    quantiles = scores.groupBy("rule_name", keys.indication().alias("indication")).agg(
        count("score").alias("n_keys"),
        percentile_approx("score", [0.1, 0.5, 0.9], 1000).alias("q"),
    )
    return quantiles.filter("n_keys > 0").selectExpr(
        "* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def estimate_mean_scores(
    corpus: Corpus, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each rule's mean score from a sample of its root's keys.

    Selecting the keys with the smallest hashes gives a uniform sample that is deterministic for the
    same keys and seed. Only documents with sampled keys are scored.
    """
    key_member = corpus.conventions.key_member
    all_keys = checkpoint(
        union_all(
            table.frame.select("root", key_member) for table in corpus.tables
        ).distinct()
    )
    sampled_keys = union_all(
        all_keys.filter(col("root") == root)
        .orderBy(xxhash64(lit(seed), key_member), key_member)
        .limit(sample_size)
        for root in sorted({rule.root for rule in corpus.rules})
    )
    sampled_corpus = corpus.transform(
        lambda documents: documents.join(
            sampled_keys, ["root", key_member], "left_semi"
        )
    )
    return (
        score(sampled_corpus)
        .groupBy("root", "rule_name")
        .agg(count("*").alias("n_sampled"), avg("score").alias("estimated_mean"))
        .join(all_keys.groupBy("root").agg(count("*").alias("n_keys")), "root")
        .select("rule_name", "n_keys", "n_sampled", "estimated_mean")
    )
