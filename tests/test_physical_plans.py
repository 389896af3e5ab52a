"""Tests for physical plan properties that determine whether a query scales to large data."""

import re

import pytest
from pyspark.sql.functions import array, size, when

from fieldgauge import frames, sizing
from fieldgauge.jobs.storing import store_from_tables
from fieldgauge.operators import assessment, records, responses
from fieldgauge.plans import call_log, changes, dashboards, scores
from fieldgauge.scoring.rules import TD_STATUS_0
from fieldgauge.sinks.results import ResultStore
from fieldgauge.sources import tables as tables_module
from tests.builders import at
from tests.comparing import get_physical_plan, collect_tuples


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Simulate large tables by disabling auto-broadcast and the repartitioning of tables with few splits."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )
    monkeypatch.setattr(tables_module, "spread", lambda df, *keys, scan=None: df)


def get_plan_nodes(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def count_shuffles(df, column_pattern: str) -> int:
    """Count the shuffles whose input includes a column matching ``column_pattern``."""
    nodes = get_physical_plan(df).split("\n\n")
    return sum(
        bool(re.search(rf"\) Exchange\nInput.*\b({column_pattern})#", node))
        for node in nodes
    )


def get_read_schemas(df) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))


@pytest.mark.parametrize(
    "query",
    [
        scores.score_all_documents,
        scores.path_presence,
        scores.field_credits,
        scores.section_scores,
        scores.score_policy_comparison,
        scores.waiver_effects,
        scores.gap_locations,
    ],
)
def test_scoring_scans_each_table_once_and_shuffles_once(spark, data_dir, query):
    nodes = get_plan_nodes(query(spark, data_dir))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (2, 1)
    assert not [
        node for node in nodes if re.search("Python|Arrow|Cartesian|NestedLoop", node)
    ]


def test_read_schema_is_pruned_to_rule_fields(spark, data_dir):
    read_schemas = get_read_schemas(
        scores.score_all_documents(spark, data_dir, [TD_STATUS_0])
    )
    assert (
        "siteType" in read_schemas
        and "treatments" not in read_schemas
        and "partRated" not in read_schemas
    )


def test_change_window_filter_is_pushed_down(tables):
    assert "GreaterThanOrEqual(create_date" in get_physical_plan(
        tables.changes_between(at(2), at(8.5))
    )


def test_top_records_are_limited_before_shuffle(tables):
    nodes = get_plan_nodes(records.get_top_records(tables.stored_results(), 1))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_response_bodies_are_parsed_only_in_generate_and_never_shuffled(
    spark, data_dir
):
    for query in (call_log.failure_streaks, call_log.fetch_to_fetch_changes):
        for node in get_physical_plan(query(spark, data_dir)).split("\n\n")[1:]:
            assert "from_json" not in node or ") Generate" in node
            assert ") Exchange" not in node or "body#" not in node


@pytest.mark.parametrize(
    "query",
    [
        changes.poll_window_replay,
        changes.poll_run_workload,
        changes.change_to_fetch_latency,
        dashboards.site_scorecard,
    ],
)
def test_range_and_lookup_joins_are_equi_joins(spark, data_dir, query):
    assert not [
        node
        for node in get_plan_nodes(query(spark, data_dir))
        if re.search("Cartesian|NestedLoop", node)
    ]


@pytest.mark.parametrize(
    ("n_keys", "prefilter", "join"),
    [
        (3, "In(tpt_id_key", "BroadcastHashJoin"),
        (500, "LeftSemi", "BroadcastHashJoin"),
        (5000, "_words", "SortMergeJoin"),
    ],
)
def test_key_set_size_determines_join_strategy(
    spark, tables, monkeypatch, n_keys, prefilter, join
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 100_000)
    key_set = sizing.KeySet(spark.range(n_keys).selectExpr("string(id) AS tpt_id_key"))
    filtered_df = key_set.prefilter(tables.stored_results())
    assert prefilter in get_physical_plan(
        filtered_df
    ) and "Exchange" not in get_plan_nodes(filtered_df)
    assert join in get_plan_nodes(
        tables.stored_results().join(key_set.for_join(), "tpt_id_key")
    )


def test_repartitions_only_tables_with_few_splits(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_plan_nodes(
        frames.spread(spark.range(0, 1000, 1, n_cores), "id")
    )
    assert (
        "Exchange" in get_plan_nodes(frames.spread(spark.range(0, 1000, 1, 1), "id"))
    ) == (n_cores > 2)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(200_000).selectExpr("id", "string(id) AS tpt_id_key")
    filtered_df = sizing.KeySet(df.filter("id < 20000")).prefilter(df)
    [(n_true_positives, n_false_positives)] = collect_tuples(
        filtered_df, "count_if(id < 20000)", "count_if(id >= 20000)"
    )
    assert n_true_positives == 20_000 and n_false_positives < 0.01 * 180_000


def test_key_set_with_wide_rows_prefilters_by_semi_join_on_keys_only(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 100_000)
    wide_key_set = sizing.KeySet(
        spark.range(500).selectExpr(
            "string(id) AS tpt_id_key", "repeat('x', 1000) AS note"
        )
    )
    plan = get_physical_plan(
        wide_key_set.prefilter(tables.stored_results()).join(
            wide_key_set.for_join(), "tpt_id_key"
        )
    )
    assert "LeftSemi" in plan and "_words" not in plan and "SortMergeJoin" in plan


@pytest.mark.parametrize("broadcast_limit", [0, 10**8])
def test_run_filters_catalog_and_documents_before_any_shuffle(
    tables, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_limit)
    rules, stored_dfs = tables.weighted_rules(), []
    key_set = sizing.KeySet(
        tables.key_list().selectExpr("tpt_id_key", "'stamp' AS timestamp").distinct()
    )
    routed_df = assessment.route_by_catalog(
        key_set, tables.catalog(), tables.codes(), rules
    )
    store_from_tables(
        tables,
        rules,
        sizing.KeySet(routed_df),
        lambda records_df: stored_dfs.append(records_df) or records_df,
    )
    for df, table_name in (
        (routed_df, "field_testing"),
        (stored_dfs[0], "plan_documents"),
        (stored_dfs[0], "trial_documents"),
    ):
        pre_shuffle_plan = (
            get_physical_plan(df)
            .partition(f"{table_name}.parquet")[2]
            .partition(") Exchange")[0]
        )
        assert "LeftSemi" in pre_shuffle_plan
    assert count_shuffles(stored_dfs[0], "treatments|document|input|buf") == 1


def test_inputs_are_shuffled_once(spark, tables, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.import_records(tables.stored_results())
    assert count_shuffles(store.current(), "rule_results") == 1
    assert (
        count_shuffles(
            call_log._build_typed_records(tables), "reply|result|first|buf|rule_results"
        )
        == 1
    )


def test_only_bodies_with_schema_drift_are_traversed(tables, monkeypatch):
    original_unexpected_paths = responses._unexpected_paths
    drift_label = when(
        size(original_unexpected_paths(tables.rules())) > 0, "drift"
    ).otherwise("none")
    monkeypatch.setattr(
        responses, "_unexpected_paths", lambda rules: array(drift_label)
    )
    calls_df = tables.service_calls().filter("size(json_object_keys(body)) = 1")
    assert set(
        collect_tuples(responses.detect_schema_drift(calls_df, tables.rules()), "path")
    ) == {("drift",)}
