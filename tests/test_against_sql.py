"""Tests that every named query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from fieldgauge.cli import QUERIES
from fieldgauge.plans import call_log, runs
from fieldgauge.plans.sql import StatementRegistry
from tests.comparing import assert_matches_sql

STATEMENTS = StatementRegistry()
ALL_QUERIES = QUERIES | {
    name: query for name, query in vars(runs).items() if name in STATEMENTS
}
QUERY_NAMES_WITH_SQL = sorted(name for name in ALL_QUERIES if name in STATEMENTS)


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    result_df = ALL_QUERIES[name](spark, odd_dir)
    assert assert_matches_sql(result_df, odd_dir, STATEMENTS[name]) > 0


@pytest.mark.parametrize(
    "name",
    ["scheduled_run", "score_all_documents", "outcome_ledger", "family_completeness"],
)
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(ALL_QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


def test_alert_feed_matches_sql_excluding_message(spark, odd_dir):
    assert_matches_sql(
        call_log.alert_feed(spark, odd_dir).drop("message"),
        odd_dir,
        STATEMENTS["alert_events"],
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"rule_config_audit"}))
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
