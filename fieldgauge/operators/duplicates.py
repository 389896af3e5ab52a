"""Detect documents with duplicate keys. They are scored together, so one stale duplicate can lower a key's score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import join_labels
from fieldgauge.functions.sql_text import sql_array, identifier, literal
from fieldgauge.scoring.slots import FIELD_TRIALS
from fieldgauge.sizing import KeySet


def differences(
    documents: DataFrame, key_member: str = FIELD_TRIALS.key_member
) -> DataFrame:
    """Return ``n_documents`` and the top-level members that differ for each duplicate key and root.

    Members are compared by the min and max hash of their JSON, which avoids shuffling full documents.
    """
    key = col(key_member).alias(KEY)
    duplicate_keys = KeySet(documents.groupBy(key).count().filter("count > 1"))
    members = [name for name in documents.columns if name not in (key_member, "root")]
    hashes_sql = sql_array(
        f"xxhash64(to_json(array({identifier(name)})))" for name in members
    )
    differing_members_sql = sql_array(
        f"IF(min(hashes[{index}]) < max(hashes[{index}]), {literal(name)}, NULL)"
        for index, name in enumerate(members)
    )
    return (
        duplicate_keys.prefilter(documents, key_member)
        .select(key, "root", expr(hashes_sql).alias("hashes"))
        .groupBy(KEY, "root")
        .agg(
            count("*").alias("n_documents"),
            join_labels(expr(differing_members_sql)).alias("differing_members"),
        )
        .filter("n_documents > 1")
    )
