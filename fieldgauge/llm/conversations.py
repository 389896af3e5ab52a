"""Repair conversations so that they consist of an optional system turn followed by user/assistant turn pairs.

Spark detects the faults and applies the edits. Python receives one symbol per row and chooses the edits (``min_plus``).
A conversation too large for a single row is split into segments. Each segment is summarized as a state-to-state cost
matrix, the summaries determine the states at the segment boundaries, and all segments are then repaired in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fieldgauge.frames import with_column_evaluated_once
from fieldgauge.llm import min_plus
from fieldgauge.llm.min_plus import (
    AFTER_USER,
    DELETE,
    DOOMED,
    END,
    INSERT,
    KEEP,
    START,
    MinPlusSolver,
)
from fieldgauge.session import checkpoint
from fieldgauge.sizing import broadcast_if_small

SEGMENT_BYTES = 8 * 1024 * 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_ROW_OVERHEAD_BYTES = 100

_LAST_CHAR_SQL = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
_FAULT_SQL = f"""
    CASE WHEN {_LAST_CHAR_SQL} = '' THEN 'blank'
         WHEN is_repeat THEN 'duplicate'
         WHEN {_LAST_CHAR_SQL} NOT IN ('.', '!', '?') THEN 'truncated' END
"""
_SORTED_ROWS_SQL = f"sort_array(collect_list(struct(turn, role, text, is_repeat, {_FAULT_SQL} AS fault))) AS rows"
_ROLE_INITIAL_SQL = "IF(left(r.role, 1) IN ('s', 'u', 'a'), left(r.role, 1), 'o')"
_SYMBOL_SQL = f"IF(r.fault IS NULL, {_ROLE_INITIAL_SQL}, IF(r.fault = 'truncated', upper({_ROLE_INITIAL_SQL}), '{DOOMED}'))"
_SYMBOL_STRING_SQL = f"array_join(transform(rows, r -> {_SYMBOL_SQL}), '')"

_PLAN_SCHEMA = (
    "struct<cost: long, audit: string, sources: array<int>, roles: array<string>>"
)


def repair_conversations(
    turns: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Repair (conv_id, turn, role, text) rows into one row per conversation, or per ``segment`` if ``whole`` is false.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as a single space, all
    null ids form one conversation, and no other columns are read. Roles are identified by their first letter. Only a
    row's first matching fault is counted: ``blank``, ``duplicate`` (same role and text as an earlier row) or
    ``truncated`` (does not end in one of ``.!?``). ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid
    role transitions between adjacent rows.

    Blank and duplicate rows are deleted. Any other row is kept, deleted or relabelled with the expected role, and empty
    turns may be inserted. ``audit`` is the minimum-cost edit sequence, one initial per edit, with ties broken by ASCII
    order. ``cost`` is its total cost, and ``repaired`` lists the resulting (role, text) turns. Segmentation does not
    affect a conversation's summed counts, or its audit and turns when concatenated in segment order.
    """
    rows = turns.selectExpr(
        "struct(conv_id) AS id",
        "bigint(turn) AS turn",
        "ifnull(role, ' ') AS role",
        "ifnull(text, ' ') AS text",
    )
    size = expr(
        f"sum(bigint(octet_length(text)) + octet_length(role) + {_ROW_OVERHEAD_BYTES}) AS size"
    )
    large_conversations = checkpoint(
        rows.groupBy("id").agg(size).where(col("size") > segment_bytes)
    )
    large_bytes = large_conversations.agg(F.sum("size")).first()[0]
    if not large_bytes:
        return _repair_segments(_group_whole_conversations(rows), whole=True)
    large_ids = broadcast_if_small(large_conversations.select("id"))
    segments = _segment_large_conversations(
        rows.join(large_ids, "id", "left_semi"), -(-large_bytes // segment_bytes)
    )
    return _repair_segments(
        _group_whole_conversations(rows.join(large_ids, "id", "left_anti")), whole=True
    ).union(_repair_segments(segments, whole=False))


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return each conversation's counts, audit and the SHA-256 of its repaired ``role:text`` lines.

    Partial SHA-256 digests cannot be merged, so a large conversation's segments are streamed through the hash in order.
    """
    lines_sql = "IF(size(repaired) > 0, array_join(transform(repaired, t -> concat(t.role, ':', t.text)), '\n'), NULL)"
    serialized = repaired.selectExpr(
        "conv_id",
        "segment",
        "whole",
        *COUNT_COLUMNS,
        "audit",
        f"binary({lines_sql}) AS lines",
    )
    digest = expr("sha2(ifnull(lines, X''), 256) AS repaired_sha256")
    report = serialized.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    schema = report.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            totals, audits, hasher, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                sha256(),
                b"",
            )
            for segment in segments:
                totals = {name: total + segment[name] for name, total in totals.items()}
                audits.append(segment["audit"])
                if segment["lines"] is not None:
                    hasher.update(separator + segment["lines"])
                    separator = b"\n"
            row = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": hasher.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    sorted_segments = (
        serialized.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return report.union(sorted_segments.mapInArrow(merge_segments, schema))


def _group_whole_conversations(rows: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment using one shuffle. The caller must check that it fits."""
    duplicate_window = Window.partitionBy("id", "role", "text").orderBy("turn")
    return (
        rows.repartition("id")
        .withColumn("is_repeat", row_number().over(duplicate_window) > 1)
        .groupBy("id")
        .agg(expr(_SORTED_ROWS_SQL))
        .selectExpr(
            "*",
            f"concat({_SYMBOL_STRING_SQL}, '{END}') AS symbols",
            "0 AS segment",
            "CAST(NULL AS struct<turn: long, role: string>) AS previous",
            f"{START} AS first_state",
            f"{START} AS last_state",
        )
    )


def _segment_large_conversations(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition large conversations into even segments. Equal turns, and even identical rows, may be split up."""
    sort_cols = ["id", "turn", "role", "text"]
    partitioned = rows.withColumn(
        "tie", monotonically_increasing_id()
    ).repartitionByRange(n_partitions, *sort_cols, "tie")
    position_cols = {
        "segment": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed = checkpoint(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(position_cols)
    )
    first_occurrences = indexed.groupBy("id", "role", "text").agg(
        F.min("place").alias("place"), lit(True).alias("is_first")
    )
    segments = checkpoint(
        indexed.join(first_occurrences.select("place", "is_first"), "place", "left")
        .withColumn("is_repeat", isnull("is_first"))
        .repartition(n_partitions, "id", "segment")
        .groupBy("id", "segment")
        .agg(expr(_SORTED_ROWS_SQL))
    )
    summaries = segments.select(
        "id",
        "segment",
        expr(
            "struct(element_at(rows, -1).turn AS turn, left(element_at(rows, -1).role, 1) AS role) AS last_row"
        ),
        arrow_udf(_summarize_segments, "array<array<array<double>>>")(
            expr(_SYMBOL_STRING_SQL)
        ).alias("summary"),
    )
    boundaries = (
        summaries.groupBy("id")
        .agg(
            expr(
                "sort_array(collect_list(struct(segment, last_row, summary))) AS parts"
            )
        )
        .withColumn(
            "states", arrow_udf(_resolve_boundary_states, "array<int>")("parts.summary")
        )
        .selectExpr(
            "id",
            """inline(transform(parts, (part, n) -> struct(
                part.segment, get(parts, n - 1).last_row AS previous, n = size(parts) - 1 AS is_last,
                states[n] AS first_state, states[n + 1] AS last_state)))""",
        )
    )
    return segments.join(boundaries, ["id", "segment"]).withColumns(
        {
            "symbols": expr(f"concat({_SYMBOL_STRING_SQL}, IF(is_last, '{END}', ''))"),
            "last_state": expr(f"IF(is_last, {START}, last_state)"),
        }
    )


def _repair_segments(segments: DataFrame, whole: bool) -> DataFrame:
    def lag_sql(field: str) -> str:
        return f"IF(n = 0, previous.{field}, get(rows, n - 1).{field})"

    def sum_over_rows(term_sql: str) -> Column:
        return expr(
            f"aggregate(transform(rows, (r, n) -> {term_sql}), 0L, (sum, x) -> sum + ifnull(bigint(x), 0))"
        )

    plan = arrow_udf(_plan_repairs, _PLAN_SCHEMA)(
        "symbols", "first_state", "last_state"
    )
    turn_sql = "struct(ifnull(role, get(rows, source).role) AS role, ifnull(get(rows, source).text, '') AS text)"
    return with_column_evaluated_once(segments, "plan", plan).select(
        "id.conv_id",
        "segment",
        lit(whole).alias("whole"),
        sum_over_rows(f"greatest(r.turn - {lag_sql('turn')} - 1, 0)").alias("gaps"),
        *[sum_over_rows(f"r.fault = '{fault}'").alias(fault) for fault in FAULT_TYPES],
        sum_over_rows(
            f"concat(left({lag_sql('role')}, 1), left(r.role, 1)) NOT IN ('su', 'ua', 'au')"
        ).alias("illegal"),
        "plan.cost",
        "plan.audit",
        expr(
            f"zip_with(plan.sources, plan.roles, (source, role) -> {turn_sql}) AS repaired"
        ),
    )


def _summarize_segments(symbols: pa.Array) -> pa.Array:
    solver = MinPlusSolver()
    summaries = [
        min_plus.summarize_segment(solver, segment) for segment in symbols.to_pylist()
    ]
    return pa.array(summaries, pa.list_(pa.list_(pa.list_(pa.float64()))))


def _resolve_boundary_states(summaries: pa.Array) -> pa.Array:
    end_summary = min_plus.summarize_segment(MinPlusSolver(), END)
    return pa.array(
        [
            min_plus.find_boundary_states([*conv_summaries, end_summary])
            for conv_summaries in summaries.to_pylist()
        ],
        pa.list_(pa.int32()),
    )


def _plan_repairs(
    symbols: pa.Array, first_states: pa.Array, last_states: pa.Array
) -> pa.Array:
    """Return each segment's minimum-cost edit path, with the source row and new role of every output turn."""
    solver = MinPlusSolver()
    inputs = list(
        zip(symbols.to_pylist(), first_states.to_pylist(), last_states.to_pylist())
    )
    plans = {}
    for segment, first_state, last_state in set(inputs):
        cost, audit, _ = solver.solve(segment, first_state, last_state)
        plans[segment, first_state, last_state] = (
            cost,
            audit,
            *_reconstruct_turns(segment, audit, first_state),
        )
    turn_fields = {"sources": pa.list_(pa.int32()), "roles": pa.list_(pa.string())}
    return pa.array(
        [plans[key] for key in inputs],
        pa.struct({"cost": pa.int64(), "audit": pa.string(), **turn_fields}),
    )


def _reconstruct_turns(
    symbols: str, audit: str, state: int
) -> tuple[list[int | None], list[str | None]]:
    """Replay ``audit`` to get each output turn's source row (None if inserted) and new role (None if kept as is)."""
    sources, roles, row_index = [], [], 0
    for edit in audit:
        if edit != DELETE:
            sources.append(None if edit == INSERT else row_index)
            roles.append(
                None if edit == KEEP else "assistant" if state == AFTER_USER else "user"
            )
            is_system = edit == KEEP and symbols[row_index] in "sS"
            state = min_plus.AFTER_SYSTEM if is_system else min_plus.next_state(state)
        row_index += edit != INSERT
    return sources, roles
