"""Decode the document catalog and look up each key's type, year and matching rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from fieldgauge.frames import union_all
from fieldgauge.functions import keys
from fieldgauge.functions.keys import KEY
from fieldgauge.functions.labels import normalize_label
from fieldgauge.functions.sql_text import sql_array, literal
from fieldgauge.scoring.rules import Rule


def short_doc_type(doc_type: Column) -> Column:
    """Map the catalog's full document type name to the abbreviation used by the rules."""
    return when(doc_type == "Trial Description", "TD").otherwise(doc_type)


def trial_year() -> Column:
    """Parse ``field_year`` as an integer, or null unless it is four ASCII digits with optional surrounding spaces."""
    return expr(r"try_cast(regexp_extract(field_year, r'\A *([0-9]{4}) *\z') AS int)")


def with_type_text(catalog: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``type_text``, which is null for an unknown code."""
    type_lookup = codes.selectExpr(
        "code_id AS field_testing_type_code_id", "decode1 AS type_text"
    )
    return catalog.join(type_lookup, "field_testing_type_code_id", "left")


def with_status(catalog: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``status_code`` and the label ``status``, which is ': ' for an unknown code."""
    status_lookup = codes.selectExpr(
        "code_id AS status_code_id", "code_value AS status_code", "decode1 AS status"
    )
    label = concat_ws("", "status_code", lit(": "), "status")
    return catalog.join(status_lookup, "status_code_id", "left").withColumn(
        "status", label
    )


def with_catalog_entry(
    items: DataFrame, catalog: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add ``doc_type``, ``trial_year`` and ``n_catalog_rows`` to items, keeping keys not in the catalog.

    Catalog rows are deduplicated per key by taking the maximum year, then the maximum type, so the
    result does not depend on row order.
    """
    entries = (
        with_type_text(catalog, codes)
        .groupBy(KEY)
        .agg(
            F.max(struct(trial_year().alias("year"), "type_text")).alias("row"),
            count("*").alias("n"),
        )
    )
    return items.join(entries, KEY, "left").select(
        *items.columns,
        short_doc_type(col("row.type_text")).alias("doc_type"),
        col("row.year").alias("trial_year"),
        zeroifnull("n").alias("n_catalog_rows"),
    )


def matching_rule_names(
    rules: Sequence[Rule], doc_types_sql: str = "array(doc_type)"
) -> Column:
    """Return the sorted names of the rules that match the key's length and a type in the ``doc_types_sql`` array."""
    match_exprs = [
        f"IF(array_contains({doc_types_sql}, {literal(rule.doc_type)}) AND length({KEY}) = {rule.key_length},"
        f" {literal(rule.name)}, NULL)"
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    return expr(f"array_except({sql_array(match_exprs)}, array(string(NULL)))")


def decode(catalog: DataFrame, codes: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Decode every catalog row, adding its parsed key components and whether it matches a rule."""
    typed_catalog = with_type_text(catalog, codes).withColumn(
        "doc_type", short_doc_type(col("type_text"))
    )
    return with_status(typed_catalog, codes).select(
        "field_testing_id",
        KEY,
        "doc_type",
        "status",
        trial_year().alias("trial_year"),
        keys.indication().alias("indication"),
        keys.trial_type().alias("trial_type"),
        keys.country().alias("country"),
        keys.suffix().alias("suffix"),
        keys.year().alias("key_year"),
        (size(matching_rule_names(rules)) > 0).alias("routable"),
    )


def get_latest_status(catalog: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the ``status_code`` of the most recently inserted catalog row for each key."""
    latest = catalog.groupBy(KEY).agg(
        max_by("status_code_id", "field_testing_id").alias("status_code_id")
    )
    return with_status(latest, codes).select(KEY, "status_code")


def reconcile_coverage(
    catalog: DataFrame, document_keys: DataFrame, records: DataFrame
) -> DataFrame:
    """Reconcile the catalog, documents and stored records, reporting missing or duplicate data per key.

    The three sources are unioned and counted in one aggregation, which is cheaper than two full outer joins.
    """
    key_occurrences = union_all(
        [
            catalog.selectExpr(KEY, "true AS in_catalog"),
            document_keys.selectExpr(KEY, "true AS in_documents"),
            records.select(KEY, "timestamp")
            .distinct()
            .selectExpr(KEY, "true AS in_store"),
        ]
    )
    counts = (
        key_occurrences.filter(col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            count("in_catalog").alias("n_catalog_rows"),
            count("in_documents").alias("n_documents"),
            count("in_store").alias("n_records"),
        )
    )
    state_sql = """
        CASE WHEN n_catalog_rows = 0 THEN 'not_in_catalog'
             WHEN n_documents = 0 THEN 'no_document'
             WHEN n_catalog_rows > 1 THEN 'catalog_duplicate'
             WHEN n_documents > 1 THEN 'document_duplicate'
             WHEN n_records = 0 THEN 'never_stored'
             ELSE 'covered' END
    """
    return counts.withColumn("state", expr(state_sql))


def find_unrouted_items(
    items: DataFrame, catalog: DataFrame, codes: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the items that match no rule, with the ``reason``.

    For a key missing from the catalog, ``known_as`` is its normalized (uppercased and trimmed) form,
    if that form is in the catalog.
    """
    unrouted = with_catalog_entry(items, catalog, codes).filter(
        size(matching_rule_names(rules)) == 0
    )
    catalog_keys = catalog.selectExpr(f"{KEY} AS known_as").distinct()
    join_condition = (normalize_label(col(KEY)) == col("known_as")) & (
        col("n_catalog_rows") == 0
    )
    reason = (
        when(col("known_as").isNotNull(), "misspelt")
        .when(col("n_catalog_rows") == 0, "not_in_catalog")
        .when(col("doc_type").isNull(), "unknown_type")
        .when(col("doc_type").isin([rule.doc_type for rule in rules]), "wrong_length")
        .otherwise("type_without_rule")
    )
    return unrouted.join(catalog_keys, join_condition, "left").select(
        *items.columns, "doc_type", reason.alias("reason"), "known_as"
    )
