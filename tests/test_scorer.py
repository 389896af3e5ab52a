"""Tests for the scorer against hand-computed cases and a brute-force reference implementation."""

import json
import math
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldgauge.operators import breakdowns
from fieldgauge.operators.nesting import nest_children
from fieldgauge.plans import scores
from fieldgauge.scoring.corpus import Corpus
from fieldgauge.scoring.counts import missing_containers, path_presence
from fieldgauge.scoring.locations import gap_locations
from fieldgauge.scoring.rules import FieldWeight, Rule, RuleError
from fieldgauge.scoring.scorer import build_score_report, score_table
from fieldgauge.scoring.slots import FIELD_TRIALS, Conventions
from fieldgauge.sources.schemas import PLAN_DOCUMENT_SCHEMA, TD_ROOT, TRIAL_ROOT
from tests.builders import frame, make_plan_document
from tests.comparing import assert_rows_equal, collect_dicts, collect_tuples

MAPPING = {
    "siteType": "Site",
    "numberOfReplicates": "Replicates",
    "guidelines": "Guidelines",
    "targets.name": "Target",
    "trialResponsibles.hasName": "Responsible",
    "plannedAssessments.partRated": "Part",
    "plannedAssessments.sampleSize": "Sample",
    "plannedAssessments.sampleSizeUnit": "Sample",
    "treatments.applications.products.equipment.method": "Method",
}
EXCEPTIONS = {"Target": "CROPSAFETY", "Part": "PHSES", "Site": "NO_MEANING"}
POINTS = {
    "Site": 1,
    "Replicates": 2,
    "Guidelines": 4,
    "Target": 8,
    "Responsible": 16,
    "Part": 32,
    "Sample": 64,
}
RULE = Rule(
    "R",
    "v1",
    TD_ROOT,
    tuple(MAPPING),
    MAPPING | {"targets": "Target", "treatments.applications": "Method"},
    (
        *(
            FieldWeight(name, points, "s", EXCEPTIONS.get(name), ("I", "R"))
            for name, points in POINTS.items()
        ),
        FieldWeight("Method", 128, "t", None, ("I", "R")),
        FieldWeight("Method", 0, "t", None, ("F", "A")),
        FieldWeight("Site", 3, "s", None, ("F", "A")),
    ),
)

COMPLETE_ASSESSMENT = {"partRated": "leaf", "sampleSize": 1.0, "sampleSizeUnit": "m"}
EXEMPT_ASSESSMENT = COMPLETE_ASSESSMENT | {
    "partRated": None,
    "standardEvaluationId": "PH7",
}

# Each case: key, overrides to a complete document, and the expected earned points, possible points and missing fields.
CASES = [
    ("IR complete", {}, 255, 255, ""),
    ("IR blank", {"siteType": " \t\n\x0b\x0c\r"}, 254, 255, "Site"),
    ("IR other space", {"siteType": "\xa0"}, 255, 255, ""),
    ("IR control character", {"siteType": " \x01"}, 255, 255, ""),
    ("IR zero", {"numberOfReplicates": 0}, 255, 255, ""),
    ("IR one filled text", {"guidelines": [None, "", "g"]}, 255, 255, ""),
    ("IR no filled text", {"guidelines": [None, " "]}, 251, 255, "Guidelines"),
    ("IR empty list", {"targets": []}, 247, 255, "Target"),
    ("IR null element", {"targets": [{"name": "x"}, None]}, 247, 255, "Target"),
    (
        "IR nameless",
        {"trialResponsibles": [{"hasName": True}, {"hasName": False}]},
        239,
        255,
        "Responsible",
    ),
    (
        "IR not a number",
        {"plannedAssessments": [COMPLETE_ASSESSMENT | {"sampleSize": math.nan}]},
        191,
        255,
        "Sample",
    ),
    ("IR no assessments", {"plannedAssessments": None}, 159, 255, "Part|Sample"),
    (
        "IR deep gap",
        {"treatments": [{"applications": [{"products": [{"equipment": None}]}]}]},
        127,
        255,
        "Method",
    ),
    ("IR crop safety", {"keywords": ["CROPSAFETY"], "targets": None}, 247, 247, ""),
    (
        "IR wrong case",
        {"keywords": ["cropsafety", None], "targets": None},
        247,
        255,
        "Target",
    ),
    ("IR all exempt", {"plannedAssessments": [EXEMPT_ASSESSMENT]}, 223, 223, ""),
    (
        "IR some exempt",
        {"plannedAssessments": [EXEMPT_ASSESSMENT, COMPLETE_ASSESSMENT]},
        255,
        255,
        "",
    ),
    ("FA weightless gap", {"treatments": []}, 3, 3, ""),
    ("ZZ no profile", {}, 0, 0, ""),
]


def make_corpus(spark, *documents, rule=RULE):
    return Corpus.of(
        frame(spark, PLAN_DOCUMENT_SCHEMA, documents), [rule], FIELD_TRIALS
    )


def test_scores_match_hand_computed_cases(spark):
    corpus = make_corpus(
        spark, *(make_plan_document(key, **overrides) for key, overrides, *_ in CASES)
    )
    expected = [
        (
            key,
            "R",
            earned,
            possible,
            100 * earned / possible if possible else None,
            missing,
        )
        for key, _, earned, possible, missing in CASES
    ]
    assert_rows_equal(build_score_report(corpus), expected)


def test_scores_aggregate_per_key_but_exemptions_apply_per_document(spark):
    exempt_document = make_plan_document(
        "IR", keywords=["CROPSAFETY"], targets=[], siteType=None
    )
    corpus = make_corpus(
        spark, exempt_document, make_plan_document("IR", numberOfReplicates=None)
    )
    assert collect_tuples(
        build_score_report(corpus), "earned", "possible", "missing_fields"
    ) == [(252, 255, "Replicates|Site")]


def test_fill_policies_differ_on_partially_filled_field(spark):
    corpus = make_corpus(
        spark,
        make_plan_document(
            "IR", trialResponsibles=[{"hasName": True}, {"hasName": False}]
        ),
    )
    assert_rows_equal(
        breakdowns.compare_fill_policies(corpus),
        [("IR", "R", 255, 1, 23900 / 255, 24700 / 255, 100.0)],
    )


def test_gap_locations_end_at_missing_value_or_container(spark):
    products = [{"equipment": {"method": ""}}, {"equipment": None}, None]
    treatments = [
        {"applications": [{"products": products}]},
        {"applications": []},
        None,
    ]
    corpus = make_corpus(
        spark, make_plan_document("IR", treatments=treatments, guidelines=[])
    )
    assert collect_tuples(gap_locations(corpus), "location", "kind") == [
        ("guidelines", "value"),
        ("treatments[0].applications[0].products[0].equipment.method", "value"),
        ("treatments[0].applications[0].products[1].equipment", "container"),
        ("treatments[0].applications[0].products[2]", "container"),
        ("treatments[1].applications", "container"),
        ("treatments[2]", "container"),
    ]
    assert collect_tuples(missing_containers(corpus), "field", "n_null", "n_empty") == [
        ("Method", 0, 1)
    ]


def test_empty_mapping_produces_null_score_and_empty_reports(spark):
    corpus = make_corpus(
        spark, make_plan_document("IR"), rule=replace(RULE, mapping={})
    )
    assert collect_tuples(build_score_report(corpus)) == [("IR", "R", 0, 0, None, "")]
    for build_report in (
        path_presence,
        missing_containers,
        gap_locations,
        breakdowns.field_credits,
    ):
        assert collect_tuples(build_report(corpus)) == []


def test_scores_more_paths_than_fit_in_one_bitmask_word(spark):
    columns = [f"it's {i:03}" for i in range(130)]
    schema = "id int, " + ", ".join(f"`{name}` int" for name in columns)
    null_columns = [columns[0], columns[62], columns[63], columns[129]]
    documents_df = frame(
        spark,
        schema,
        [{"id": 1} | {name: 0 for name in columns if name not in null_columns}],
    )
    rule = Rule.from_path_weights("Wide", "v1", "rows", dict.fromkeys(columns, 1))
    assert collect_tuples(
        score_table(documents_df, "id", [rule]), "earned", "missing_fields"
    ) == [(126, "|".join(null_columns))]


def test_reports_all_unknown_paths(spark):
    rule = Rule.from_path_weights("R", "v1", "rows", {"a.b": 1, "a.B": 1, "id.x": 1})
    with pytest.raises(RuleError, match=r"schema: a\.B \(R\), id\.x \(R\)"):
        score_table(frame(spark, "id int, a struct<b int>", []), "id", [rule])


def test_reserved_root_column_is_rejected_not_overwritten(spark):
    with pytest.raises(RuleError, match="reserved"):
        score_table(
            frame(spark, "id int, root string", []),
            "id",
            [Rule.from_path_weights("R", "v", "r", {"root": 1})],
        )


def test_parent_with_many_children_is_split_without_changing_score(spark):
    parents_df = frame(spark, "id int", [(1,), (2,), (3,)])
    children_df = frame(
        spark,
        "id int, x int",
        [(1, n) for n in range(200)] + [(1, None), (2, 5), (2, 5), (9, 1)],
    )
    documents_df = nest_children(parents_df, children_df, "id", "lines", list_size=20)
    sizes = collect_tuples(documents_df, "id", "array_size(lines)")
    assert sizes[-2:] == [(2, 2), (3, None)]
    assert (
        sum(size for _, size in sizes[:-2]) == 201
        and max(size for _, size in sizes[:-2]) <= 40
    )
    rule = Rule.from_path_weights("R", "v1", "rows", {"lines.x": 1})
    assert collect_tuples(score_table(documents_df, "id", [rule]), "id", "earned") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def nullable_list(elements):
    return st.none() | st.lists(st.none() | elements, max_size=3)


NULLABLE_TEXTS = st.none() | st.text(" \t\x0b\x00\x1f!a\u0085", max_size=2)
INNER_STRUCTS = st.fixed_dictionaries(
    {"text": NULLABLE_TEXTS, "tags": nullable_list(NULLABLE_TEXTS)}
)
OUTER_STRUCTS = st.fixed_dictionaries(
    {
        "number": st.sampled_from([None, 0.0, math.nan]),
        "inner": nullable_list(INNER_STRUCTS),
    }
)


def reference_filled_slots(value, path_segments):
    """Recursively compute whether each slot under ``value`` is filled, without using Spark."""
    if not path_segments:
        leaf_values = value if isinstance(value, list) else [value]
        return [
            any(
                v is not None and v == v and str(v).strip(" \t\n\x0b\x0c\r") != ""
                for v in leaf_values
            )
        ]
    if isinstance(value, list):
        return [
            slot
            for item in value or [None]
            for slot in reference_filled_slots(item, path_segments)
        ]
    return (
        [False]
        if value is None
        else reference_filled_slots(value[path_segments[0]], path_segments[1:])
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(nullable_list(OUTER_STRUCTS), min_size=25, max_size=25))
def test_counts_and_scores_match_reference_implementation(spark, values):
    schema = "id int, outer array<struct<number double, inner array<struct<text string, tags array<string>>>>>"
    documents_df = frame(spark, schema, list(enumerate(values)))
    weights = {"outer.number": 1, "outer.inner.text": 2, "outer.inner.tags": 4}
    rule = Rule.from_path_weights("R", "v1", "r", weights)
    slots = {
        (i, path): reference_filled_slots({"outer": v}, path.split("."))
        for i, v in enumerate(values)
        for path in weights
    }

    presence_df = path_presence(
        Corpus.of(documents_df, [rule], Conventions("id", "id"))
    )
    assert_rows_equal(
        presence_df,
        [
            (i, "R", f"r.{path}", len(filled_flags), sum(filled_flags))
            for (i, path), filled_flags in slots.items()
        ],
    )
    expected_earned = [
        (i, sum(weight for path, weight in weights.items() if all(slots[i, path])))
        for i in range(len(values))
    ]
    assert (
        collect_tuples(score_table(documents_df, "id", [rule]), "id", "earned")
        == expected_earned
    )


def project_paths(value, paths):
    if isinstance(value, list):
        return [project_paths(item, paths) for item in value]
    if isinstance(value, dict):
        names = {path[0] for path in paths}
        return {
            name: project_paths(
                value[name], [path[1:] for path in paths if path[0] == name]
            )
            for name in names
        }
    return value if value == value else None


def expected_views(rows_by_table):
    documents = rows_by_table["plan_documents"] + [
        trial | {"root": TRIAL_ROOT} for trial in rows_by_table["trial_documents"]
    ]
    return sorted(
        (
            row["tptIdKey"],
            name,
            json.dumps(
                project_paths(row, [path.split(".")[1:] for path in selection]),
                sort_keys=True,
            ),
        )
        for name, _, _, root, _, _, selection, _ in rows_by_table["rule_registry"]
        for row in documents
        if row["root"] == root
    )


def test_selected_documents_contain_exactly_the_selected_paths(spark, odd, odd_dir):
    views = collect_tuples(
        scores.selected_documents(spark, odd_dir), "tpt_id_key", "rule_name", "document"
    )
    parsed = [
        (key, name, json.dumps(json.loads(text), sort_keys=True))
        for key, name, text in views
    ]
    assert sorted(parsed) == expected_views(odd)


def test_requests_round_trip_and_are_partitioned_by_rule(spark, odd, odd_dir, tmp_path):
    rows = collect_dicts(
        scores.scoring_requests(
            spark, odd_dir, "m/{rule}", "w/{version}", str(tmp_path)
        )
    )
    parsed = []
    for row in rows:
        name, version, request = (
            row["rule_name"],
            row["version"],
            json.loads(row["request"]),
        )
        expected_config = {
            "attributeMapping": f"m/{name}",
            "weights": f"w/{version}",
            "version": version,
        }
        assert request["tests"] == [{name: expected_config}]
        [documents] = request["data"].values()
        assert len(documents) == row["n_documents"]
        parsed += [
            (row["tpt_id_key"], name, json.dumps(document, sort_keys=True))
            for document in documents
        ]
    assert sorted(parsed) == expected_views(odd)

    expected_config = tmp_path.glob("scoring_requests/*/part-*")
    written = [
        (file.parent.name, line)
        for file in expected_config
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(written) == sorted(
        (f"rule_name={row['rule_name']}", row["request"]) for row in rows
    )
