"""Edge case tests for column expressions."""

import zlib
from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, expr

from fieldgauge.functions import keys, timestamps
from fieldgauge.functions.compression import deflate, inflate
from fieldgauge.functions.json_text import read_json
from fieldgauge.functions.labels import join_labels, normalize_label
from fieldgauge.functions.sql_text import literal
from fieldgauge.operators.catalog import trial_year
from fieldgauge.operators.changes import get_poll_window
from tests.builders import at, frame
from tests.comparing import collect_dicts


def assert_column_results(spark, column, schema, cases):
    """Assert that ``column`` evaluates to the expected value for each ``(input, expected)`` case."""
    result_df = frame(spark, schema, [(value,) for value, _ in cases]).select(
        column.alias("result")
    )
    assert [row["result"] for row in collect_dicts(result_df)] == [
        expected for _, expected in cases
    ]


def test_parse_record_timestamp_handles_unpadded_milliseconds(spark):
    cases = [
        (f"2024-01-30T00:00:00.{millis}Z", at(milliseconds=int(millis)))
        for millis in ("7", "007", "95", "1000")
    ]
    assert_column_results(
        spark, timestamps.parse_record_timestamp("stamp"), "stamp string", cases
    )


def test_format_record_timestamp_pads_and_rounds_milliseconds(spark):
    cases = [
        (at(microseconds=7_499), "2024-01-30T00:00:00.007Z"),
        (at(microseconds=-500), "2024-01-30T00:00:00.000Z"),
        (datetime(2023, 11, 5, 4, 45, tzinfo=timezone.utc), "2023-11-05T04:45:00.000Z"),
        (datetime(2023, 3, 12, 2, 30, tzinfo=timezone.utc), "2023-03-12T02:30:00.000Z"),
    ]
    assert_column_results(
        spark, timestamps.format_record_timestamp("moment"), "moment timestamp", cases
    )


def test_dates_and_run_folder_names_use_utc(spark):
    assert_column_results(
        spark,
        timestamps.utc_date("moment"),
        "moment timestamp",
        [(at(), date(2024, 1, 30))],
    )
    assert_column_results(
        spark,
        timestamps.run_folder_name("moment"),
        "moment timestamp",
        [(at(1.5), "run_01302024_013000")],
    )


def test_poll_window_is_truncated_to_seconds():
    non_utc_time = at(20, microseconds=999_999).astimezone(timezone(timedelta(hours=2)))
    assert (
        get_poll_window(non_utc_time)
        == get_poll_window(datetime(2024, 1, 30, 20))
        == (at(2), at(8.5))
    )


def test_year_parsing_requires_ascii_digits(spark):
    catalog_years = [
        (" 2023 ", 2023),
        ("2023\n", None),
        ("２０２３", None),
        ("+202", None),
        ("", None),
        (None, None),
    ]
    assert_column_results(spark, trial_year(), "field_year string", catalog_years)
    assert_column_results(
        spark,
        keys.year(),
        "tpt_id_key string",
        [("IR22X", 2022), ("IR2", None), ("IR-2", None)],
    )


def test_labels_are_joined_in_code_point_order(spark):
    cases = [
        (["𝔸", "Ｚ", "b", None, "B", "b"], "B|b|Ｚ|𝔸"),
        ([], ""),
        ([None], ""),
        (None, None),
    ]
    assert_column_results(spark, join_labels("labels"), "labels array<string>", cases)


def test_normalize_label_changes_only_ascii_characters(spark):
    assert_column_results(
        spark,
        normalize_label(col("name")),
        "name string",
        [("\t straße-é\xa0 \n", "STRAßE-é\xa0")],
    )


def test_literal_escapes_quotes_and_variable_substitution(spark):
    text = "it's \\n ${spark.app.name} \n é"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_read_json_requires_exactly_one_complete_value(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}}',
        '{"a": 1}, "b": null',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "",
    ]
    cases = [
        (' {"a": 1, "z": [{}]}\n', {"a": 1, "b": None}),
        ('{"A": 1}', {"a": None, "b": None}),
        ('{"b": [1, {}, 3], "a": 2}', {"a": 2, "b": [1, None, 3]}),
        (
            '{"z": 1, "z": 2, "b": [[1], "x", 3.0], "a": 2e0}',
            {"a": 2, "b": [None, None, 3]},
        ),
        ('{"a": [{"b": [1]}], "b": {"a": 1}}', {"a": None, "b": None}),
        ('{"a": [], "b": [1, 2', None),
        ('{"a": 1, "z": "line\nbreak"}', None),
        ("[1]", None),
        (None, None),
        *((text, None) for text in malformed),
    ]
    assert_column_results(
        spark,
        expr(read_json("body", "struct<a: int, b: array<int>>")),
        "body string",
        cases,
    )


def test_compression_round_trip_is_lossless(spark):
    texts = ["", "é𝔸\x00" * 50_000, None]
    assert_column_results(
        spark, inflate(deflate(col("text"))), "text string", list(zip(texts, texts))
    )


def test_inflate_returns_null_for_corrupted_streams(spark):
    # Synthetic, deliberately corrupted zlib streams.
    streams = [zlib.compress(b"text")[:-1], zlib.compress(b"\xff"), b"", b"junk"]
    assert_column_results(
        spark,
        inflate(col("stream")),
        "stream binary",
        [(stream, None) for stream in streams],
    )
