"""Tests for reports, using small tables with hand-calculated expected results."""

import json
from datetime import datetime, timezone
from functools import partial
from itertools import product

import pytest

from fieldgauge.operators.lineage import Cohort
from fieldgauge.plans import call_log, changes, dashboards, lineage, scores
from fieldgauge.scoring.rules import PROTOCOL, TD_STATUS_0, TD_STATUS_1, TRIAL
from fieldgauge.sources.csv_files import read_key_list
from fieldgauge.sources.schemas import PROTOCOL_ROOT, TD_ROOT, TRIAL_ROOT
from tests.builders import (
    at,
    call,
    make_rule_result,
    make_plan_document,
    make_record,
    write_tables,
)
from tests.comparing import assert_rows_equal, collect_tuples
from tests.odd_tables import CODES


@pytest.fixture
def folder(spark, tmp_path):
    """Return a table writer preconfigured with one protocol rule whose three fields have weights 1, 1 and 2."""
    fields = {
        f"{PROTOCOL_ROOT}.{field}": label
        for field, label in zip(("siteType", "gepCode", "keywords"), "ABC")
    }
    registry = [
        (
            PROTOCOL,
            "Protocol",
            10,
            PROTOCOL_ROOT,
            1,
            "v",
            list(fields),
            json.dumps(fields),
        )
    ]
    weights = [
        ("v", label, 1, "TBD", "R", "I", weight, None, "s")
        for label, weight in zip("ABC", (1, 1, 2))
    ]
    return partial(
        write_tables,
        tmp_path,
        master_code=CODES,
        rule_registry=registry,
        field_weights=weights,
    )


def make_protocol(number: int, *sites: str | None, **overrides) -> dict:
    responsibles = [{"siteName": site} for site in sites]
    return make_plan_document(
        f"IR22XAB{number:03}",
        PROTOCOL_ROOT,
        trialResponsibles=responsibles,
        **overrides,
    )


def make_stored_result(
    key: str, day: str, score: int | None, *missing_fields: str
) -> dict:
    return make_record(
        key, f"{day}T00:00:00.0Z", make_rule_result("R", score, missing_fields)
    )


def test_poll_run_workload(spark, folder):
    runs = [
        (1, at(20), 1, at(20), "success"),
        (2, at(25), 1, at(25), "success"),
        (3, at(30), 1, at(30), "failed"),
    ]
    change_log = [("both", at(8), at(8))] * 2 + [
        ("late", at(8), at(21)),
        ("first", at(2), at(2)),
        ("first", at(3), at(3)),
    ]
    assert collect_tuples(
        changes.poll_run_workload(spark, folder(poll_runs=runs, change_log=change_log))
    ) == [
        (1, at(2), at(8.5), 3, 2, 3, 0, 1),
        (2, at(7), at(13.5), 2, 2, 1, 1, 0),
    ]


def test_site_scorecard(spark, folder):
    documents = [
        make_protocol(1, " nörd", "NöRD", "west"),
        make_protocol(2, "West\t", keywords=[], gepCode=""),
    ]
    documents.append(make_protocol(3, " ", None))
    assert collect_tuples(
        dashboards.site_scorecard(spark, folder(plan_documents=documents)).drop(
            "rule_name"
        )
    ) == [
        ("(none)", 1, 1, 100, None, 0),
        ("NöRD", 1, 1, 100, None, 0),
        ("WEST", 2, 1, 62.5, "B", 1),
    ]


def test_frequent_gap_sets(spark, folder):
    missing_sets = (
        [("siteType", "gepCode", "keywords")] * 4
        + [("siteType", "gepCode"), ("siteType",)]
        + [()] * 4
    )
    documents = [
        make_protocol(number, **dict.fromkeys(fields))
        for number, fields in enumerate(missing_sets)
    ]
    result_df = dashboards.frequent_gap_sets(spark, folder(plan_documents=documents))
    assert_rows_equal(result_df, [(PROTOCOL, "A|B", 2, 5, 0.5, 0.5 / (0.6 * 0.5))])


def test_unrouted_keys(spark, folder):
    codes = {"IR22XAB001": 102, "SHORT": 102, "NOTE": 104, "ODD": 999}
    catalog = [
        (number, key, None, code, None, None)
        for number, (key, code) in enumerate(codes.items())
    ]
    change_log = [(key, at(), at()) for key in [*codes, " ir22xab001", "NOBODY"]]
    result_df = changes.unrouted_keys(
        spark, folder(field_testing=catalog, change_log=change_log)
    )
    assert collect_tuples(result_df, "tpt_id_key", "reason", "known_as") == [
        (" ir22xab001", "misspelt", "IR22XAB001"),
        ("NOBODY", "not_in_catalog", None),
        ("NOTE", "type_without_rule", None),
        ("ODD", "unknown_type", None),
        ("SHORT", "wrong_length", None),
    ]


def test_duplicate_documents(spark, folder):
    documents = [
        make_protocol(1),
        make_protocol(2),
        make_protocol(2),
        make_protocol(3),
        make_protocol(3),
        make_protocol(3, siteType=None, crops=[]),
    ]
    result_df = changes.duplicate_documents(spark, folder(plan_documents=documents))
    assert collect_tuples(result_df.drop("root")) == [
        ("IR22XAB002", 2, ""),
        ("IR22XAB003", 3, "crops|siteType"),
    ]


def test_broken_parent_links(spark, folder):
    catalog = [(1, "TD", "1", None, None, None), (2, "trial", "3", None, None, None)]
    links = [
        (2, "TD"),
        (1, "TD"),
        (1, "trial"),
        (2, "td"),
        (2, "td"),
        (9, "TD"),
        (None, "TD"),
        (2, None),
    ]
    assert collect_tuples(
        lineage.broken_parent_links(
            spark, folder(field_testing=catalog, td_reference=links)
        )
    ) == [
        (None, None, "TD", "incomplete", 1),
        (1, "TD", "TD", "self_link", 1),
        (1, "TD", "trial", "parent_not_td", 1),
        (2, "trial", None, "incomplete", 1),
        (2, "trial", "td", "parent_unknown", 2),
        (9, None, "TD", "child_unknown", 1),
    ]


def test_cohort_backfill_plan(spark, folder, tmp_path):
    parents = [
        ("123456789A", 200, "2021"),
        ("987654321A", 201, "2021"),
        ("123456789A", 200, "2022"),
    ]
    parents += [("short", 200, ""), ("other", 202, "")]
    trials = ["fresh", "stale", 'never,\n"stored"']
    data_dir = folder(
        field_testing=[
            *(
                (number, key, "3", None, None, None)
                for number, key in enumerate(trials)
            ),
            *(
                (number, key, "1", None, *rest)
                for number, (key, *rest) in enumerate(parents, 10)
            ),
        ],
        td_reference=[
            (0, "987654321A"),
            (1, "987654321A"),
            (2, "987654321A"),
            (1, "123456789A"),
            (1, "123456789A"),
        ],
        stored_results=[
            make_stored_result("fresh", "2024-01-02", 1),
            make_stored_result("stale", "2024-01-01", 1),
        ],
        change_log=[
            (key, datetime(2024, 1, 2, tzinfo=timezone.utc), at()) for key in trials[:2]
        ],
    )
    for cohort, expected_counts, expected_due_keys in [
        (
            Cohort(),
            [
                ("", "", 1, 0, 0, 0),
                ("A", "2021", 2, 3, 1, 1),
                ("A", "2022", 1, 1, 0, 1),
            ],
            trials[:0:-1],
        ),
        (Cohort(["A", "B"], [2022, 2023]), [("A", "2022", 1, 1, 0, 1)], ["stale"]),
        (Cohort(["B"]), [], []),
    ]:
        assert (
            collect_tuples(
                lineage.cohort_backfill_plan(spark, data_dir, cohort, str(tmp_path))
            )
            == expected_counts
        )
        assert collect_tuples(read_key_list(spark, str(tmp_path / "due_trials"))) == [
            *zip(expected_due_keys)
        ]


@pytest.fixture
def four_protocols(folder):
    """Write three protocols that score 100, 75 and 25, and a fourth with no matching weights."""
    documents = [
        make_protocol(1),
        make_protocol(2, siteType=None),
        make_protocol(3, siteType=" ", keywords=[]),
    ]
    return folder(
        plan_documents=[*documents, make_plan_document("ZZ22XAB004", PROTOCOL_ROOT)]
    )


def test_completeness_rollup(spark, four_protocols):
    metrics = {
        "(all)": (4, 3, 1, 200 / 3, 200 / 3),
        "I": (3, 3, 1, 200 / 3, 200 / 3),
        "Z": (1, 0, 0, None, None),
    }
    groups = product(metrics, ("(all)", "22"), ("(all)", "XAB"))
    assert_rows_equal(
        dashboards.completeness_rollup(spark, four_protocols),
        [(PROTOCOL, *g, *metrics[g[0]]) for g in groups],
    )


def test_costliest_fields(spark, four_protocols):
    expected = [
        ("A", 3, 2, 2 / 3, 2, 1, 1),
        ("C", 3, 1, 1 / 3, 2, 0, 2),
        ("B", 3, 0, 0.0, 0, 0, 3),
    ]
    assert_rows_equal(
        dashboards.costliest_fields(spark, four_protocols).drop("rule_name"), expected
    )


def test_worst_documents(spark, four_protocols):
    expected = [
        ("XAB", 1, "IR22XAB003", 25.0, "A|C", 200 / 3),
        ("XAB", 2, "IR22XAB002", 75.0, "A", 200 / 3),
    ]
    assert_rows_equal(
        dashboards.worst_documents(spark, four_protocols).drop("rule_name"), expected
    )


@pytest.fixture
def family(spark, tmp_path):
    """Write linked TDs and trials. Status 0 requires a site type, status 1 a GEP code and deadline, and trials a quality."""
    rules = [
        (TD_STATUS_0, TD_ROOT, 0, {"siteType": (1, 1)}),
        (
            TD_STATUS_1,
            TD_ROOT,
            1,
            {"gepCode": (1, 0), "dataDeadline": (3, 3), "keywords": (0, 1)},
        ),
        (TRIAL, TRIAL_ROOT, 1, {"quality": (1, 1)}),
    ]
    mappings = {
        name: {f"{root}.{field}": field for field in weights_by_field}
        for name, root, _, weights_by_field in rules
    }
    return write_tables(
        tmp_path,
        master_code=CODES,
        rule_registry=[
            (
                name,
                "any",
                3,
                root,
                status,
                "v",
                list(mappings[name]),
                json.dumps(mappings[name]),
            )
            for name, root, status, _ in rules
        ],
        field_weights=[
            (version, field, status, "TBD", "R", "I", weight, None, "s")
            for *_, status, weights_by_field in rules
            for field, weights in weights_by_field.items()
            for version, weight in zip(("v", "td_v2"), weights)
        ],
        plan_documents=[
            make_plan_document("IR1", keywords=[]),
            make_plan_document("IR2", gepCode=None),
            make_plan_document("IR3", siteType=None),
            make_plan_document("ZZ4"),
        ],
        trial_documents=[
            {"tptIdKey": "IRa", "quality": "x"},
            {"tptIdKey": "IRb"},
            {"tptIdKey": "IRc"},
        ],
        field_testing=[
            *[
                (1, "IR1", "1", 101, 200, None),
                (2, "IR1", "1", 101, 201, None),
                (3, "IR2", "1", 101, 999, None),
            ],
            *[
                (10 + n, key, "3", 103, 200, None)
                for n, key in enumerate(["IRa", "IRb", "IRc", "IRd"])
            ],
        ],
        td_reference=[
            (10, "IR2"),
            (10, "IR2"),
            (11, "IR2"),
            (12, "IR2"),
            (13, "IR2"),
            (13, "lost"),
            (3, "IR1"),
        ],
    )


def test_td_status_readiness(spark, family):
    assert collect_tuples(dashboards.td_status_readiness(spark, family)) == [
        ("IR1", "1", 100, 100, "status_1", ""),
        ("IR2", None, 100, 75, "status_0", "gepCode"),
        ("IR3", None, 0, 100, "none", "siteType"),
        ("ZZ4", None, None, None, "unscored", None),
    ]


def test_parent_child_completeness(spark, family):
    expected = [
        ("IR2", 75.0, 4, 3, 1, 100 / 3, "IRb"),
        ("lost", None, 1, 0, 0, None, None),
    ]
    assert_rows_equal(lineage.parent_child_completeness(spark, family), expected)


def test_weights_version_impact(spark, family):
    impact_df = scores.weights_version_impact(spark, family).filter(
        f"rule_name = '{TD_STATUS_1}'"
    )
    assert collect_tuples(impact_df.drop("rule_name")) == [
        ("IR1", 4, 4, 100, 75, "down", "", "keywords"),
        ("IR2", 4, 4, 75, 100, "up", "gepCode", ""),
        ("IR3", 4, 4, 100, 100, "same", "", ""),
        ("ZZ4", 0, 0, None, None, "unscored", "", ""),
    ]


def test_catalog_coverage_audit(spark, folder):
    data_dir = folder(
        field_testing=[
            (n, key, "1", 101, 200, None) for n, key in enumerate([None, *"bccdef"])
        ],
        plan_documents=[make_plan_document(key) for key in "acdef"],
        trial_documents=[{"tptIdKey": "d"}],
        stored_results=[make_stored_result("f", "2024-01-01", 1)] * 2,
    )
    assert collect_tuples(changes.catalog_coverage_audit(spark, data_dir)) == [
        ("a", 0, 1, 0, "not_in_catalog"),
        ("b", 1, 0, 0, "no_document"),
        ("c", 2, 1, 0, "catalog_duplicate"),
        ("d", 1, 2, 0, "document_duplicate"),
        ("e", 1, 1, 0, "never_stored"),
        ("f", 1, 1, 1, "covered"),
    ]


def test_run_timing_summary(spark, folder):
    spans = [
        ("a", "fetch", 0, 3),
        ("a", "score", 5, 7),
        ("b", "fetch", 2, 1),
        ("b", "score", 9, None),
    ]
    calls = [
        call(
            1,
            key,
            PROTOCOL,
            service,
            started=at(microseconds=start),
            ended=end and at(microseconds=end),
        )
        for key, service, start, end in spans * 2
    ]
    assert collect_tuples(
        call_log.run_timing_summary(spark, folder(service_calls=calls))
    ) == [(1, 2, 14, 7, "a", 9, 3, 2, 1)]
