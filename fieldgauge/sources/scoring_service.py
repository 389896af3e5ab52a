"""Sending scoring requests to a scorer outside the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldgauge.functions.keys import KEY
from fieldgauge.operators.outside_scorer import MAPPING_PATH, WEIGHTS_PATH, with_reply
from fieldgauge.sources.remote import CALL_COLUMNS, Connection, Limits, Request

EMPTY_REQUEST = '{"data":{},"tests":[]}'

# Requests and replies hold whole documents, so few are kept as Python objects at a time.
_CALLS_PER_BATCH = 200


@dataclass(frozen=True)
class OutsideScorer:
    """The caller's access to a scorer, and where that finds a rule's files.

    ``send`` takes a key, a rule's name and the request, and returns the HTTP status and the reply, or raises. It runs
    on the executors and does its own authentication. To see whether the scorer is up at all, it is called with two
    empty texts and the ``EMPTY_REQUEST``.
    """

    send: Callable[[str, str, str], tuple[int, str]]
    mapping_path: str = MAPPING_PATH
    weights_path: str = WEIGHTS_PATH


def send_requests(
    requests: DataFrame, scorer: OutsideScorer, limits: Limits = Limits()
) -> DataFrame:
    """One row per request: 'scored' with its typed ``reply``, or 'failed' with the ``rejected_body``.

    Each connection sends its requests in the order of rule and key, as fetches are sent. Every action on the result
    calls the scorer, so write it before using it; ``sinks.journal`` does.
    """
    schema = StructType.fromDDL(
        f"{KEY} string, rule_name string, body string, {CALL_COLUMNS}"
    )
    send = scorer.send
    arrow_schema = to_arrow_schema(schema)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = Connection(limits)
        probe = Request(partial(send, "", "", EMPTY_REQUEST))

        def answered(task: dict) -> dict:
            call = connection.call(Request(partial(send, *task.values())), probe)
            return (
                task
                | call._asdict()
                | {"body": call.body and call.body.encode(errors="backslashreplace")}
            )

        for batch in batches:
            for first in range(0, len(batch), _CALLS_PER_BATCH):
                tasks = batch.slice(first, _CALLS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(map(answered, tasks)), arrow_schema
                )

    tasks = (
        requests.select(KEY, "rule_name", "request")
        .repartition(limits.n_connections, KEY, "rule_name")
        .sortWithinPartitions("rule_name", KEY)
    )
    return with_reply(
        tasks.mapInArrow(ask, schema).withColumn("service", lit("score")),
        keep_input=True,
    ).selectExpr(
        "* EXCEPT (service, body)",
        "IF(reply IS NULL, 'failed', 'scored') AS outcome",
        "IF(reply IS NULL, body, NULL) AS rejected_body",
    )
