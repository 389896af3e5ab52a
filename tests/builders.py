"""Builders for small synthetic test rows and tables."""

from __future__ import annotations

import copy
import json
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from fieldgauge.sources import schemas

SCHEMA_BY_TABLE = {
    "change_log": schemas.CHANGE_LOG_SCHEMA,
    "field_testing": schemas.CATALOG_SCHEMA,
    "master_code": schemas.CODES_SCHEMA,
    "td_reference": schemas.PARENT_LINKS_SCHEMA,
    "backfill_keys": schemas.KEY_LIST_SCHEMA,
    "plan_documents": f"root string, {schemas.PLAN_DOCUMENT_SCHEMA}",
    "trial_documents": schemas.TRIAL_DOCUMENT_SCHEMA,
    "rule_registry": schemas.RULE_REGISTRY_SCHEMA,
    "field_weights": schemas.FIELD_WEIGHTS_SCHEMA,
    "poll_runs": schemas.POLL_RUNS_SCHEMA,
    "service_calls": schemas.SERVICE_CALLS_SCHEMA,
    "stored_results": schemas.STORED_RESULTS_SCHEMA,
}

START = datetime(2024, 1, 30, tzinfo=timezone.utc)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-30 00:00 UTC."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def to_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet_file(
    path: Path, schema: str, rows: Iterable[Sequence | dict]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence | dict]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMA_BY_TABLE.items():
        write_parquet_file(
            folder / f"{name}.parquet", schema, rows_by_table.get(name, [])
        )
    return str(folder)


def iter_leaf_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from iter_leaf_paths(data_type.elementType, path)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_paths(
                field.dataType, f"{path}.{field.name}".lstrip(".")
            )
    else:
        yield path


def make_complete_value(data_type: DataType):
    """Build a value with no missing fields and one element in every array."""
    if isinstance(data_type, ArrayType):
        return [make_complete_value(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {field.name: make_complete_value(field.dataType) for field in data_type}
    return {"string": "x", "int": 1, "double": 1.5, "boolean": True}[
        data_type.simpleString()
    ]


def make_plan_document(key: str, root: str = schemas.TD_ROOT, **overrides) -> dict:
    """Build a fully populated trial description or protocol, then apply the field overrides."""
    defaults = make_complete_value(StructType.fromDDL(schemas.PLAN_DOCUMENT_SCHEMA))
    return defaults | {"tptIdKey": key, "root": root} | copy.deepcopy(overrides)


def make_rule_result(
    rule_name: str = "R",
    score: str | int | None = 50,
    gaps: Sequence | None = (),
    text: str | None = None,
):
    return {
        "rule_name": rule_name,
        "version": "v",
        "score": None if score is None else Decimal(score),
        "missing_fields": gaps,
        "input": text,
    }


def make_record(
    key: str,
    timestamp: str,
    *rule_results: dict,
    year: int | None = 2022,
    compressed: bytes | None = None,
) -> dict:
    return {
        "tpt_id_key": key,
        "trial_year": year,
        "timestamp": timestamp,
        "doc_type": "TD",
        "rule_results": list(rule_results),
        "compressed_input": compressed,
    }


def call(
    run_id: int,
    key: str,
    rule_name: str,
    service: str,
    body=None,
    status=200,
    started=START,
    ended=None,
):
    """Build a service call log row. A non-null body that is not a string is serialized as JSON."""
    body_text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    return (run_id, key, rule_name, service, started, ended, status, body_text)
