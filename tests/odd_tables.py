"""Generators for small test tables that consist mostly of edge cases.

All data is synthetic, including the deliberately corrupted JSON and zlib streams.
"""

from __future__ import annotations

import json
import zlib
from datetime import timedelta
from itertools import product
from random import Random

from pyspark.sql.types import ArrayType, DataType, StructType

from fieldgauge.scoring.rules import PROTOCOL, TD_STATUS_0, TD_STATUS_1, TRIAL
from fieldgauge.sources.schemas import (
    DOCUMENT_SCHEMA_BY_ROOT,
    PROTOCOL_ROOT,
    TD_ROOT,
    TRIAL_ROOT,
)
from tests.builders import at, call, make_rule_result, iter_leaf_paths, make_record

TD_KEYS = [
    f"{profile}22{location}{n}0ADR"
    for profile, location, n in product(["IR", "FA", "NA"], ["XAB", "QÖD"], range(3))
]
PROTOCOL_KEYS = [key[:10] for key in TD_KEYS[::2]]
TRIAL_KEYS = [f"{key}{n}" for key in TD_KEYS for n in ("01", "𝔸2")]
EDGE_CASE_KEYS = [
    "",
    "I",
    "IR2",
    TD_KEYS[0].lower(),
    f"{TD_KEYS[0]} ",
    f'{TD_KEYS[1]}, "x"',
    "two\nlines",
    "ＩR22XAB00ADR",
]
KEYS = TD_KEYS + PROTOCOL_KEYS + TRIAL_KEYS + EDGE_CASE_KEYS

RULES = [
    (TD_STATUS_0, "TD", 12, TD_ROOT, 0, "td_v1"),
    (TD_STATUS_1, "TD", 12, TD_ROOT, 1, "td_v1"),
    (PROTOCOL, "Protocol", 10, PROTOCOL_ROOT, 1, "protocol_v1"),
    (TRIAL, "Trial", 14, TRIAL_ROOT, 1, "trial_v1"),
]

CODES = [
    (101, "1", "Trial Description"),
    (102, "2", "Protocol"),
    (103, "3", "Trial"),
    (104, "4", "Field Note"),
    (200, "0", "Draft"),
    (201, "1", None),
    (202, None, "Imported"),
]

_FILLED_VALUES = {
    "string": ["x", " a", "\xa0", "PH1", "ph1", "CROPSAFETY"],
    "int": [0, 3],
    "double": [0.0],
    "boolean": [True],
}
_MISSING_VALUES = {
    "string": [None, "", " \t", "\x0b\r\n"],
    "int": [None],
    "double": [None, float("nan")],
    "boolean": [False],
}


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    catalog = _make_catalog_rows(rng)
    return {
        **make_config_tables(rng),
        "field_testing": catalog,
        "td_reference": [
            (
                rng.choice([None, 10**6, *range(len(catalog))]),
                rng.choice([None, "UNKNOWN", *TD_KEYS, *EDGE_CASE_KEYS[3:5]]),
            )
            for _ in range(90)
        ],
        "backfill_keys": [
            (
                rng.choice([None, *KEYS]),
                rng.choice([None, "TD", "Trial Description", "Protocol", "Trial"]),
            )
            for _ in range(200)
        ],
        "plan_documents": [
            document(rng, root, key) | {"root": root}
            for root, keys in [
                (TD_ROOT, TD_KEYS + TD_KEYS[:5] + EDGE_CASE_KEYS[:3]),
                (PROTOCOL_ROOT, PROTOCOL_KEYS[1:] + TD_KEYS[:1]),
            ]
            for key in keys
        ],
        "trial_documents": [
            document(rng, TRIAL_ROOT, key) for key in TRIAL_KEYS[2:] + TRIAL_KEYS[2:6]
        ],
        "change_log": _make_change_log_rows(rng),
        "poll_runs": [
            (run_id, at(hours), 1, at(hours, microseconds=700_000), state)
            for run_id, (hours, state) in enumerate(
                [
                    (10, "success"),
                    (15, "success"),
                    (15, "success"),
                    (20, "failed"),
                    (25, "success"),
                    (-99, "success"),
                ]
            )
        ],
        "service_calls": _make_service_call_rows(rng),
        "stored_results": _make_stored_result_rows(rng),
    }


def make_config_tables(rng: Random) -> dict[str, list]:
    """Build the code, rule and weight tables. Fields map to multiple paths, and any field may have any exception."""
    registry, weights = [], []
    for name, doc_type, key_length, root, status, version in RULES:
        leaf_paths = list(
            iter_leaf_paths(StructType.fromDDL(DOCUMENT_SCHEMA_BY_ROOT[root]))
        )
        selection = [
            f"{root}.{path}"
            for path in (leaf_paths[:20] if status == 0 else leaf_paths)
        ]
        mapping = {
            path: f"Field {index * 2 // 3}, é"
            for index, path in enumerate(selection[2:])
        }
        mapping |= {
            path.rpartition(".")[0]: label
            for path, label in mapping.items()
            if path.count(".") > 1
        }
        mapping |= {f"{root}.nowhere": "Unselected", "elsewhere.name": "Unweighted"}
        registry.append(
            (
                name,
                doc_type,
                key_length,
                root,
                status,
                version,
                selection,
                json.dumps(mapping),
            )
        )
        fields = sorted({*mapping.values(), "Unmapped"} - {"Unweighted"})
        versions = [version, "td_v2"] if root == TD_ROOT else [version]
        for weight_version, field, region, profile in product(
            versions, fields, ["TBD", "LOCAL"], ["RI", "AF"]
        ):
            exception = rng.choice(
                [None, None, "CROPSAFETY", "PHSES", "PHSES", "OTHER"]
            )
            weight = rng.choice([-1, 0, 1, 4, 5])
            section = rng.choice("abÄ")
            weights.append(
                (
                    weight_version,
                    field,
                    status,
                    region,
                    *profile,
                    weight,
                    exception,
                    section,
                )
            )
    return {"master_code": CODES, "rule_registry": registry, "field_weights": weights}


def document(rng: Random, root: str, key: str) -> dict:
    missing_rate = rng.choice([0, 0.01, 0.03, 0.3])

    def generate_value(data_type: DataType):
        is_missing = rng.random() < missing_rate
        if isinstance(data_type, ArrayType):
            items = [
                generate_value(data_type.elementType) for _ in range(rng.randint(1, 2))
            ]
            return rng.choice([None, []]) if is_missing else items
        if isinstance(data_type, StructType):
            return (
                None
                if is_missing
                else {field.name: generate_value(field.dataType) for field in data_type}
            )
        return rng.choice(
            (_MISSING_VALUES if is_missing else _FILLED_VALUES)[
                data_type.simpleString()
            ]
        )

    schema = StructType.fromDDL(DOCUMENT_SCHEMA_BY_ROOT[root])
    return {field.name: generate_value(field.dataType) for field in schema} | {
        "tptIdKey": key
    }


def _to_json(value) -> str:
    return json.dumps(value, ensure_ascii=False).replace("NaN", "null")


def _make_catalog_rows(rng: Random) -> list:
    typed_keys = [(key, {12: 1, 10: 2}.get(len(key), 3)) for key in KEYS[:-4]]
    rows = [
        (key, str(type_code), 100 + type_code, rng.choice([200, 201, 202]), "2022")
        for key, type_code in typed_keys
    ]
    rows += [
        (
            rng.choice([None, *KEYS[:-4]]),
            rng.choice([None, "1", "3"]),
            rng.choice([None, 101, 103, 104, 999]),
            rng.choice([None, 200, 999]),
            rng.choice(
                [None, "", "2022", " 2023 ", "2024\n", "２０２５", "+202", "2022/23"]
            ),
        )
        for _ in range(40)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_change_log_rows(rng: Random) -> list:
    rows = []
    for _ in range(900):
        jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        event_time = at(rng.choice([0, 0, -312]) + rng.randint(-20, 36) / 2) + jitter
        delay = timedelta(hours=rng.choice([0, 0, 1, 11.5, 18, 18.001, 70, -3, -400]))
        key = rng.choice([TD_KEYS[0], rng.choice([None, "UNKNOWN", *KEYS])])
        rows.append(
            (key, None if rng.random() < 0.03 else event_time, event_time + delay)
        )
    return rows + rows[:50]


def _make_service_call_rows(rng: Random) -> list:
    rows = []
    key_rule_pairs = [
        (key, rule)
        for rule in RULES
        for key in (TD_KEYS + PROTOCOL_KEYS + TRIAL_KEYS)[::3]
        if len(key) == rule[2]
    ]
    key_rule_pairs += [(key, RULES[0]) for key in EDGE_CASE_KEYS]
    for run_id, (key, (name, _, _, root, *_)) in product(
        range(8), [*key_rule_pairs, (TD_KEYS[0], ("Retired", *RULES[0][1:]))]
    ):
        valid_body = _to_json({"data": {root: [document(rng, root, key)]}})
        drifted_doc = {
            "tptIdKey": {"old": None},
            "crops": [[{"age": {"days": 1}}]],
            "Crops": [],
            "syncState": None,
        }
        fetch_response = rng.choice(
            [valid_body] * 12
            + [
                f" {valid_body}\n",
                valid_body[:-1],
                f"{valid_body} x",
                f"{valid_body},{valid_body}",
                f"{valid_body}}}",
                f"[{valid_body}]",
                "",
                "null",
                None,
            ]
            + [
                "{'data': {}}",
                {},
                {"data": "none"},
                {"data": []},
                {"Data": {root: [{}]}},
                {"data": {root: {}}},
            ]
            + [
                {"data": {root: documents, "other": 1}}
                for documents in ([], [None], [{}, 7], [drifted_doc], "")
            ]
        )
        score = rng.choice(
            [
                "100",
                "33.33335",
                "1e1",
                "-2.5",
                "999.99995",
                '"50"',
                "true",
                "null",
                "0.00004",
            ]
        )
        labels = rng.choice(['["b","a",null,"a"]', "[]", '"x"'])
        result = f'[{{"other":3,"{name}":{{"score":{score},"missing_fields":{labels},"version":"v1"}}}},4]'
        score_response = rng.choice(
            [result] * 6
            + [f'[{{"{name}":{{"score":7}}}}]', result[:-1], result + "]", "[]", "{}"]
        )
        base_time = at(rng.randint(0, 5) / 2, microseconds=rng.choice([0, 999_500]))
        for service, body, offset in [
            ("fetch", fetch_response, 0),
            ("score", score_response, rng.choice([-1, 0, 300, 301])),
        ]:
            start_time = base_time + timedelta(seconds=offset)
            end_time = rng.choice(
                [
                    None,
                    start_time - timedelta(seconds=1),
                    start_time + timedelta(microseconds=7_000),
                ]
            )
            row = call(
                run_id,
                key,
                name,
                service,
                body,
                rng.choice([200] * 12 + [399, 400, None]),
                start_time,
                end_time,
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_stored_result_rows(rng: Random) -> list:
    rows = []
    for key in TD_KEYS[::2]:
        record_times = {
            at(rng.choice([-9000, -2000, -696.5, -1, 0]), seconds=rng.randint(0, 2) * 2)
            for _ in range(9)
        }
        for record_time, millis in product(
            sorted(record_times), rng.sample([0, 7, 95, 100, 1000], 3)
        ):
            text = _to_json({TD_ROOT: [document(rng, TD_ROOT, key)]})
            rule_results = [
                make_rule_result(
                    name,
                    rng.choice([None, 100, 100, 95, "94.9999"]),
                    rng.choice([None, [], [], ["a"], ["b", None, "a", "a"]]),
                    rng.choice(
                        [text, text, text[:-1], "{}", None, _to_json({TD_ROOT: []})]
                    ),
                )
                for name in rng.sample(
                    [TD_STATUS_1, TD_STATUS_0, "Retired"], rng.choice([0, 1, 2, 3, 3])
                )
            ]
            stream = zlib.compress(text.encode())
            compressed = rng.choice(
                [None, None, None, stream, stream[:-1], zlib.compress(b"\xff"), b""]
            )
            timestamp = f"{record_time:%Y-%m-%dT%H:%M:%S}.{millis}Z"
            rows.append(
                make_record(
                    key,
                    timestamp,
                    *rule_results,
                    year=rng.choice([None, 2021, 2022]),
                    compressed=compressed,
                )
            )
    large_text = "é" * 204_800
    rows += [
        make_record(
            TD_KEYS[0], "2024-01-30T20:00:00.0Z", make_rule_result(text=large_text)
        ),
        make_record(
            TD_KEYS[9],
            "2024-01-01T00:00:00.0Z",
            make_rule_result("B", text=large_text),
            make_rule_result("A", text="x"),
            make_rule_result(TRIAL),
        ),
        make_record(
            TD_KEYS[9],
            "2023-12-31T23:59:59.999Z",
            make_rule_result(TD_STATUS_1, text="xyz"),
            make_rule_result(TD_STATUS_0, text=large_text),
        ),
    ]
    return rows + rows[::7]
