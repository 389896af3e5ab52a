"""Tests that salting distributes hot keys across tasks without adaptive query execution."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from fieldgauge import skew
from fieldgauge.skew import salted_join
from tests.comparing import get_physical_plan, collect_tuples


@pytest.fixture(autouse=True)
def plain_shuffles(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_splits_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k", "0 AS share"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr(
        "id AS k", "explode(array('a', 'b')) AS v"
    )
    joined_df = salted_join(skewed_df, lookup_df, "k", spread_by="id", how=how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_df.join(lookup_df, "k", how)
    )
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task", "k")
        .agg(count_distinct("id"))
    )
    assert max(n_rows for *_, n_rows in collect_tuples(partition_counts_df)) < 3000 / 2


def test_uniform_keys_are_joined_without_salting(spark):
    df = spark.range(50_000)
    assert "Generate" not in get_physical_plan(
        salted_join(df, df, "id", spread_by="id")
    )


def test_low_frequency_keys_are_salted_when_partition_count_is_high(spark, monkeypatch):
    """Partitions average 100 rows, so 2,000 keys of 250 rows are salted although each is well under 0.1% of the data."""
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 10_000)
    df = spark.range(1_000_000).selectExpr("id", "IF(id < 500000, id % 2000, id) AS k")
    salt_counts_df = df.groupBy(
        "k", skew.salt_column(df, "k", "id").alias("share")
    ).count()
    assert collect_tuples(
        salt_counts_df, "max(count) < 100", "count_if(k >= 2000 AND share > 0)"
    ) == [(True, 0)]
