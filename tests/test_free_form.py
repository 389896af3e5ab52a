"""Tests for rule paths over maps, VARIANT and schemaless JSON against a recursive reference. All JSON is synthetic."""

import json
import re
from contextlib import suppress
from random import Random

import pyarrow.parquet as pq
import pytest
from fieldgauge.scoring.corpus import Corpus
from fieldgauge.scoring.counts import path_presence
from fieldgauge.scoring.free_form import free_form
from fieldgauge.scoring.rules import Rule, RuleError
from fieldgauge.scoring.scorer import score_table
from fieldgauge.scoring.slots import Conventions
from tests.builders import frame
from tests.comparing import assert_rows_equal, get_physical_plan, collect_tuples

PATHS = ["doc", "doc.a", "doc.*", "doc.a.b", "doc.*.a", "doc.a.*", "doc.*.*.b"]
RULE = Rule.from_path_weights("R", "v", "things", dict.fromkeys(PATHS, 1))


def is_filled(value) -> bool:
    if isinstance(value, list):
        return any(map(is_filled, value))
    return (
        bool(value.strip(" \t\n\x0b\x0c\r"))
        if isinstance(value, str)
        else value not in (None, {})
    )


def slots(value, segments) -> list[bool]:
    if not segments:
        return [is_filled(value)]
    if isinstance(value, list):
        return [slot for element in value for slot in slots(element, segments)] or [
            False
        ]
    fields = value.items() if isinstance(value, dict) else ()
    return [
        slot
        for name, child in fields
        if segments[0] in (name, "*")
        for slot in slots(child, segments[1:])
    ] or [False]


def try_parse_json(text):
    with suppress(TypeError, ValueError):
        return json.loads(text)


def random_json(rng, depth=4):
    kind = rng.choice(["object", "object", "list", "scalar"]) if depth else "scalar"
    if kind == "object":
        names = rng.sample(["a", "b", "A", "*", '"', "#a", ""], rng.randint(0, 3))
        return {name: random_json(rng, depth - 1) for name in names}
    if kind == "list":
        return [random_json(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice(
        [
            None,
            "",
            " \t\x0b",
            "\xa0",
            "#",
            "{}",
            "[]",
            '{"a": 1}',
            "null",
            "\\",
            0,
            -1.5e300,
            False,
        ]
    )


@pytest.mark.parametrize(
    "reading", [free_form("text"), "try_parse_json(text)"], ids=["text", "variant"]
)
def test_slots_and_scores_match_recursive_reference(spark, reading):
    rng = Random(0)
    texts = [
        json.dumps(random_json(rng), indent=rng.choice([None, 1])) for _ in range(400)
    ]
    texts += [None, "", '{"a": 1', "{'a': 1}", '{"a": "open']
    docs_df = (
        frame(spark, "id int, text string", enumerate(texts))
        .repartition(2)
        .selectExpr("id", f"{reading} AS doc")
    )
    expected_slots = [
        {path: slots({"doc": try_parse_json(text)}, path.split(".")) for path in PATHS}
        for text in texts
    ]

    presence_df = path_presence(
        Corpus.of(docs_df, [RULE], Conventions("id", "id"))
    ).drop("rule_name")
    expected_counts = [
        (n, f"things.{path}", len(flags), sum(flags))
        for n, row in enumerate(expected_slots)
        for path, flags in row.items()
    ]
    assert_rows_equal(presence_df, expected_counts)
    scored_df = score_table(docs_df, "id", [RULE])
    assert collect_tuples(scored_df, "id", "earned") == [
        (n, sum(map(all, row.values()))) for n, row in enumerate(expected_slots)
    ]
    assert not re.search("Python|Arrow", get_physical_plan(scored_df))


def test_parses_json_with_large_values_deep_nesting_and_duplicate_keys(spark):
    expected = {
        '{"a": {"b": null}, "a": {"b": 1, "b": 2}}': (1, 1),
        '{"a": ' + "[" * 1500 + '{"b": 1}' + "]" * 1500 + "}": (1, 1),
        '{"a": ' + '{"b":' * 20_000 + "1" + "}" * 20_001: (1, 1),
        '{"a": {"b": '
        + "9" * 5000
        + ', "'
        + "n" * 60_000
        + '": "'
        + " " * 60_000
        + 'x"}}': (2, 2),
        '{"a": {"b": 1}} junk': (1, 0),
    }
    docs_df = frame(spark, "id int, text string", enumerate(expected)).selectExpr(
        "id", f"{free_form('text')} AS doc"
    )
    corpus = Corpus.of(
        docs_df,
        [Rule.from_path_weights("R", "v", "things", {"doc.a.*": 1})],
        Conventions("id", "id"),
    )
    assert [
        row[1:]
        for row in collect_tuples(path_presence(corpus), "id", "n_slots", "n_filled")
    ] == list(expected.values())


def test_scores_typed_maps_inside_nested_arrays(spark):
    rows = [
        (1, [[[(7, {"x": "a"}), (8, {"x": " "})]]]),
        (2, [[[(7, {"x": "a"})]]]),
        (3, [[[]], None]),
    ]
    docs_df = frame(spark, "id int, m array<array<map<int, struct<x string>>>>", rows)
    rule = Rule.from_path_weights(
        "R", "v", "things", {"m.7.x": 1, "m.*.x": 2, "m.seven": 4}
    )
    assert collect_tuples(score_table(docs_df, "id", [rule]), "id", "earned") == [
        (1, 1),
        (2, 3),
        (3, 0),
    ]
    with pytest.raises(RuleError, match=r"m\.\*\.y"):
        score_table(
            docs_df, "id", [Rule.from_path_weights("R", "v", "things", {"m.*.y": 1})]
        )
