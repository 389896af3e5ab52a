"""Cluster incomplete documents by their missing fields to reveal data entry patterns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
)

from fieldgauge.functions.keys import KEY
from fieldgauge.scoring.rules import Rule
from fieldgauge.session import checkpoint
from fieldgauge.skew import salted_join

_MIN_PARTITIONS = 8
_PATTERNS_PER_PARTITION = 50_000


class Clustering(NamedTuple):
    """Cluster assignments per key (``members``) and each cluster's size and missing rate per field (``profiles``)."""

    members: DataFrame
    profiles: DataFrame


def cluster(
    scores: DataFrame, rule: Rule, n_clusters: int = 8, seed: int = 0
) -> Clustering:
    """Run k-means on the distinct missing-field patterns for ``rule``, weighted by key count."""
    rule_scores = checkpoint(
        scores.filter(col("rule_name") == rule.name).select(KEY, "missing")
    )
    incomplete_df = rule_scores.filter("size(missing) > 0")
    patterns = checkpoint(incomplete_df.groupBy("missing").agg(count("*").alias("n")))
    n_patterns = patterns.count()
    if n_patterns <= n_clusters:
        all_patterns = sort_array(collect_list(struct("missing", "n")))
        assignments = patterns.select(
            posexplode(all_patterns).alias("cluster", "row")
        ).select("row.*", "cluster")
    else:
        assignments = _fit_k_means(
            patterns, n_patterns, sorted(rule.leaves_by_field), n_clusters, seed
        )
    assignments = checkpoint(assignments)

    # Append a null sentinel field to every pattern; its count is the cluster's total number of keys.
    profiles = checkpoint(
        assignments.selectExpr(
            "cluster", "n", "explode(missing || array(NULL)) AS field"
        )
        .groupBy("cluster", "field")
        .agg(F.sum("n").alias("n_missing"))
        .withColumn("n_keys", F.max("n_missing").over(Window.partitionBy("cluster")))
        .filter("field IS NOT NULL")
        .selectExpr("cluster", "n_keys", "field", "n_missing / n_keys AS missing_share")
    )
    centroids = profiles.groupBy("cluster").agg(
        expr("sort_array(collect_list(struct(field, missing_share))) AS centre")
    )
    diff_sql = "int(array_contains(missing, c.field)) - c.missing_share"
    distance_sql = f"aggregate(centre, 0D, (sum, c) -> sum + pow({diff_sql}, 2))"
    distances = assignments.join(broadcast(centroids), "cluster").selectExpr(
        "missing",
        "size(missing) AS n_missing",
        "cluster",
        f"{distance_sql} AS squared_distance",
    )
    return Clustering(
        salted_join(incomplete_df, distances, "missing", spread_by=KEY).drop("missing"),
        profiles,
    )


def _fit_k_means(
    patterns: DataFrame, n_patterns: int, fields: list[str], n_clusters: int, seed: int
) -> DataFrame:
    """Fit k-means deterministically and assign each pattern to a cluster.

    Initialisation samples by partition and row, so partitioning and row order are derived from the patterns alone.
    The centroid sums are integer-valued, so task completion order cannot affect them.
    """
    n_partitions = max(_MIN_PARTITIONS, -(-n_patterns // _PATTERNS_PER_PARTITION))
    vectorizer = CountVectorizerModel.from_vocabulary(
        fields, inputCol="missing", outputCol="features"
    )
    sorted_patterns = patterns.repartition(
        n_partitions, "missing"
    ).sortWithinPartitions("missing")
    features_df = checkpoint(vectorizer.transform(sorted_patterns))
    estimator = KMeans(
        k=n_clusters,
        seed=seed,
        weightCol="n",
        predictionCol="cluster",
        maxIter=100,
        initSteps=3,
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
