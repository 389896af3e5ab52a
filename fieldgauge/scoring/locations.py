"""Find the exact location of each missing value that lowers a document's score."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from fieldgauge.frames import union_all
from fieldgauge.functions.sql_text import sql_array, literal
from fieldgauge.scoring.corpus import Corpus, join_profiles, explode_by_rule
from fieldgauge.scoring.nested import NestedPosition, Term, collect_terms
from fieldgauge.scoring.slots import Slots

Probe = tuple[str, str | None]

_PARENT_STRUCTS_SCHEMA = (
    "array<struct<place string, is_present boolean, probes array<int>>>"
)


def gap_locations(corpus: Corpus) -> DataFrame:
    """Return one row per key, rule, scored field and gap location, such as ``crops[1].name``.

    A location is truncated at the first missing node. ``kind`` is 'value' for a missing leaf, and
    'container' for a null element, a null struct, or a null or empty array.
    """
    parent_dfs, field_rows = [], []
    for table in corpus.tables:
        probe_ids: dict[Probe, int] = {}
        for rule in table.rules:
            field_rows += [
                {
                    "rule_name": rule.name,
                    "profile": profile,
                    "probe": probe_ids.setdefault(
                        (path, weight.exception), len(probe_ids)
                    ),
                    "field": weight.field,
                    "member": path[max(path.rfind("."), 0) :],
                }
                for profile, weights in rule.weights_by_profile.items()
                for weight in weights
                for path in rule.leaves_by_field[weight.field]
            ]
        parent_structs = expr(
            f"inline({_parent_structs_sql(corpus.slots(table), list(probe_ids))})"
        )
        parent_dfs.append(
            table.frame.select(corpus.document_key(), "root", parent_structs)
        )

    gaps_df = (
        union_all(parent_dfs)
        .withColumn("probe", explode("probes"))
        .filter("probe IS NOT NULL")
    )
    schema = "probe int, field string, member string"
    return (
        join_profiles(
            explode_by_rule(gaps_df, corpus.rules),
            corpus.conventions,
            field_rows,
            schema,
        )
        .selectExpr(
            corpus.key,
            "rule_name",
            "field",
            "IF(is_present, place || member, place) AS location",
            "IF(is_present, 'value', 'container') AS kind",
        )
        .distinct()
    )


def _parent_structs_sql(slots: Slots, probes: Sequence[Probe]) -> str:
    """Return SQL for the parent structs of the probed paths, each with the IDs of the probes that detect a gap."""
    checks_by_parent = defaultdict(list)
    for probe_id, (path, exception) in enumerate(probes):
        parent = slots.document.find(path).parent
        is_present = f"{parent.value} IS NOT NULL" if parent.value else "true"
        gap_check = f"IF({slots.gap(path, exception).sql}, {probe_id}, NULL)"
        checks_by_parent[parent.lists, _location_sql(parent), is_present].append(
            gap_check
        )
    terms = [
        Term(
            lists,
            f"struct({location} AS place, {is_present} AS is_present, {sql_array(gap_checks)} AS probes)",
        )
        for (lists, location, is_present), gap_checks in checks_by_parent.items()
    ]
    return (
        collect_terms(terms) if terms else f"CAST(array() AS {_PARENT_STRUCTS_SCHEMA})"
    )


def _location_sql(node: NestedPosition) -> str:
    """Return SQL for the location of ``node``, or of the first missing container on the path to it."""
    steps = []
    while node.parent:
        steps.insert(0, node)
        node = node.parent
    segments, when_clauses = [], []
    for step in steps:
        if step.name is None:
            segments += ["'['", f"string({step.position})", "']'"]
        else:
            segments.append(literal(f".{step.name}" if segments else step.name))
        is_missing = (
            f"(size({step.value}) > 0) IS NOT TRUE"
            if step.is_list
            else f"{step.value} IS NULL"
        )
        when_clauses.append(f"WHEN {is_missing} THEN concat({', '.join(segments)})")
    return (
        f"CASE {' '.join(when_clauses)} ELSE concat({', '.join(segments)}) END"
        if steps
        else "''"
    )
