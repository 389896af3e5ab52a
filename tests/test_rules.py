"""Tests for loading and validating rules, mappings and weights files."""

import pytest
from fieldgauge.operators import rule_audit
from fieldgauge.scoring import rules
from fieldgauge.scoring.rules import (
    FieldWeight,
    RuleError,
    load_rules,
    parse_mapping,
    with_weights,
)
from fieldgauge.sources import schemas
from tests.builders import frame

HEADER = "Field,Status,Region,Trial,Indication,Weight,Exception,Section"

# Synthetic mappings that are deliberately malformed.
INVALID_MAPPINGS = [
    "",
    "[]",
    '{"r.a": 1}',
    '{"r.a": null}',
    '{"r.a": {"b": "c"}}',
    '{"r.a": "A"} x',
    "{'r.a': 'A'}",
]


def make_registry(spark, mapping='{"r.a": "A"}', selection=("r.a",)):
    return frame(
        spark,
        schemas.RULE_REGISTRY_SCHEMA,
        [("R", "TD", 12, "r", 0, "v1", list(selection), mapping)],
    )


def write_weights_files(base_dir, **lines_by_version):
    for version, lines in lines_by_version.items():
        (base_dir / f"version={version}").mkdir(parents=True)
        (base_dir / f"version={version}" / "weights.csv").write_text("\n".join(lines))
    return str(base_dir)


@pytest.mark.parametrize("text", INVALID_MAPPINGS)
def test_mapping_must_be_single_json_object_of_strings(spark, text):
    with pytest.raises(RuleError):
        parse_mapping("R", text)
    with pytest.raises(
        Exception, match="R: the mapping is not one JSON object of texts"
    ):
        rule_audit.find_rule_inconsistencies(
            make_registry(spark, text), frame(spark, schemas.FIELD_WEIGHTS_SCHEMA, [])
        ).collect()


def test_rejects_duplicate_mapping_paths():
    with pytest.raises(RuleError, match="twice"):
        parse_mapping("R", '{"r.a": "A", "r.a": "B"}')


def test_rejects_unknown_rules_and_paths_outside_root(spark):
    with pytest.raises(RuleError, match="not in the registry"):
        load_rules(make_registry(spark), ["Other"])
    with pytest.raises(RuleError, match="outside the root"):
        load_rules(make_registry(spark, selection=["q.a"]))


def test_rejects_config_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_CONFIG_ROWS", 0)
    with pytest.raises(RuleError, match="more than 0 rows"):
        load_rules(make_registry(spark))


def test_weights_are_filtered_by_version_status_and_region(spark):
    rows = [
        (version, "A", status, region, "R", "I", weight, None, "s")
        for version, status, region, weight in [
            ("v1", 0, "TBD", 1),
            ("v1", 1, "TBD", 2),
            ("v1", 0, "LOCAL", 3),
        ]
    ]
    loaded_rules = load_rules(make_registry(spark))
    [rule] = with_weights(
        loaded_rules, frame(spark, schemas.FIELD_WEIGHTS_SCHEMA, rows)
    )
    assert rule.weights == (FieldWeight("A", 1, "s", None, ("I", "R")),)
    with pytest.raises(RuleError, match="weighted twice"):
        with_weights(loaded_rules, frame(spark, schemas.FIELD_WEIGHTS_SCHEMA, rows * 2))
