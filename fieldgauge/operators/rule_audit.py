"""Validation checks for the rule configuration."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.functions.json_text import read_json
from fieldgauge.functions.labels import join_labels
from fieldgauge.functions.sql_text import sql_array, literal
from fieldgauge.scoring.slots import FIELD_TRIALS

PROFILE_COLUMNS = ("status", "region", "trial", "indication")


def with_mapping(registry: DataFrame) -> DataFrame:
    """Add ``mapping``, a map from path to label. Fails the job if a mapping is not a JSON object of strings."""
    parsed = with_column_evaluated_once(
        registry,
        "members",
        expr(read_json("attribute_mapping", "map<string, variant>")),
    )
    mapping_sql = """
        IF(forall(map_values(members), label -> schema_of_variant(label) <=> 'STRING'),
           transform_values(members, (path, label) -> string(label)),
           raise_error(rule_name || ': the mapping is not one JSON object of texts'))
    """
    return with_column_evaluated_once(parsed, "mapping", expr(mapping_sql)).drop(
        "members"
    )


def find_rule_inconsistencies(
    registry: DataFrame,
    weights: DataFrame,
    known_exception_codes: Collection[str] = tuple(FIELD_TRIALS.waivers),
) -> DataFrame:
    """Find mismatches between each rule's selection, mapping and weights. Mismatched items are never scored."""
    weighted_fields = weights.groupBy("version", "status").agg(
        collect_set("field").alias("weighted"), collect_set("exception").alias("codes")
    )
    rules = with_mapping(registry).join(weighted_fields, ["version", "status"], "left")
    checks = {
        "path_not_selected": """
            filter(map_keys(mapping), path -> NOT exists(selection, s -> startswith(s || '.', path || '.')))""",
        "path_not_mapped": f"array_except(selection, map_keys(mapping) || array(root || '.{FIELD_TRIALS.key_member}'))",
        "field_not_weighted": "array_except(map_values(mapping), ifnull(weighted, array()))",
        "field_not_scorable": "array_except(weighted, transform(selection, path -> mapping[path]))",
        "exception_unbound": f"array_except(codes, {sql_array(map(literal, known_exception_codes))})",
    }
    map_entries_sql = ", ".join(
        f"'{finding}', {sql}" for finding, sql in checks.items()
    )
    return rules.selectExpr(
        "rule_name", f"explode(map({map_entries_sql})) AS (finding, subjects)"
    ).selectExpr("rule_name", "finding", "explode(subjects) AS subject")


def compute_profile_totals(weights: DataFrame) -> DataFrame:
    """Aggregate field counts and total weight by version, status and profile."""
    return weights.groupBy("version", *PROFILE_COLUMNS).agg(
        count("*").alias("n_fields"),
        count_if(col("weight") > 0).alias("n_scored"),
        count("exception").alias("n_exceptions"),
        F.sum("weight").alias("total_weight"),
        join_labels(collect_set("section")).alias("sections"),
    )
