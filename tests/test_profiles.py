"""Tests for scoring documents from multiple regions in one pass, using the weights of each declared profile."""

import json
from dataclasses import replace

import pytest

from fieldgauge.jobs.runs import Run
from fieldgauge.scoring.counts import count_field_slots
from fieldgauge.scoring.scorer import build_profile_report, build_score_report
from fieldgauge.sources import schemas
from fieldgauge.sources.tables import Tables
from tests.builders import at, frame, make_plan_document, write_tables
from tests.comparing import get_physical_plan, collect_tuples
from tests.services import FakeService

ROOT = schemas.PROTOCOL_ROOT
DECLARED_PROFILE_ROWS = [
    ("IR1", "LOCAL", "TT", None),
    ("IR1", "LOCAL", "TT", None),
    ("IR2", "NORTH", None, None),
    ("IR3", "NORTH", "TT", None),
    ("IR4", "LOCAL", None, "II"),
    ("IR4", None, None, None),
    ("ZZ5", None, "R", "I"),
    ("ir0", "LOCAL", "TT", None),
    (None, "LOCAL", "TT", None),
]


@pytest.fixture(scope="module")
def regional(spark, tmp_path_factory) -> Tables:
    """Build tables in which every document has a ``siteType`` and a null ``experimentalSeason``."""
    mapping = {f"{ROOT}.siteType": "site", f"{ROOT}.experimentalSeason": "season"}
    weights = {
        ("TBD", "R", "I"): (1, 3),
        ("LOCAL", "TT", "I"): (4, 1),
        ("LOCAL", "R", "II"): (0, 0),
    }
    weights["TBD", "R", "II"] = (5, 5)
    data_dir = write_tables(
        tmp_path_factory.mktemp("regional"),
        rule_registry=[
            ("P", "Protocol", 3, ROOT, 0, "v", list(mapping), json.dumps(mapping))
        ],
        field_weights=[
            ("v", field, 0, *profile, weight, None, "general")
            for profile, profile_weights in weights.items()
            for field, weight in zip(mapping.values(), profile_weights)
        ],
        plan_documents=[
            make_plan_document(key, ROOT, experimentalSeason=None)
            for key in ("IR0", "IR1", "IR2", "IR3", "IR4", "ZZ5")
        ],
    )
    return Tables(
        spark,
        data_dir,
        profiles=frame(spark, schemas.DECLARED_PROFILES_SCHEMA, DECLARED_PROFILE_ROWS),
    )


def test_applies_only_most_specific_profile_with_weights(regional):
    report_df = build_profile_report(regional.corpus())
    assert collect_tuples(report_df.drop("rule_name")) == [
        ("IR0", "TBD", "R", "I", "TBD", "scored", 1, 4, 25.0, "season"),
        ("IR1", "LOCAL", "TT", "I", "LOCAL", "scored", 4, 5, 80.0, "season"),
        ("IR2", "NORTH", "R", "I", "TBD", "scored", 1, 4, 25.0, "season"),
        ("IR3", "NORTH", "TT", "I", None, "no_score", 0, 0, None, ""),
        ("IR4", "LOCAL", "R", "II", "LOCAL", "no_score", 0, 0, None, ""),
        ("ZZ5", "TBD", "R", "I", "TBD", "scored", 1, 4, 25.0, "season"),
    ]
    assert get_physical_plan(report_df).count("plan_documents.parquet") == 1


def test_falls_back_to_custom_default_region(regional):
    report_df = build_profile_report(
        replace(regional, default_region="LOCAL").corpus()
    ).filter("outcome = 'scored'")
    regions = collect_tuples(report_df, "tpt_id_key", "region", "weights_region")
    assert regions == [("IR1", "LOCAL", "LOCAL"), ("IR3", "NORTH", "LOCAL")]


def test_scores_are_unchanged_for_keys_without_declared_profile(spark, odd_tables):
    tables_with_empty_profiles = replace(
        odd_tables, profiles=frame(spark, schemas.DECLARED_PROFILES_SCHEMA, [])
    )
    assert collect_tuples(
        build_score_report(tables_with_empty_profiles.corpus())
    ) == collect_tuples(build_score_report(odd_tables.corpus()))


@pytest.mark.parametrize("fetches", [False, True])
def test_runs_and_reports_use_declared_profiles(spark, regional, tmp_path, fetches):
    transport = (
        FakeService(regional, tmp_path, experimentalSeason=None).transport
        if fetches
        else None
    )
    items_df = frame(
        spark, schemas.KEY_LIST_SCHEMA, [("IR0", "Protocol"), ("IR1", "Protocol")]
    )
    assert collect_tuples(
        Run(regional, at(), str(tmp_path), transport).explicit_items(items_df, 2022),
        "score",
    ) == [(25,), (80,)]
    assert collect_tuples(
        count_field_slots(regional.corpus()).filter("tpt_id_key = 'IR1'"), "weight"
    ) == [(1,), (4,)]
