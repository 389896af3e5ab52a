"""Fetching the documents of many keys from the remote document service.

Every action on a result calls the service, so write it before using it; ``sinks.journal`` does. The module travels to
the workers by value, so executors need only the transport.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldgauge.functions.keys import KEY
from fieldgauge.scoring.rules import Rule
from fieldgauge.scoring.slots import FIELD_TRIALS
from fieldgauge.sources.answers import extract_documents
from fieldgauge.sources.remote import (
    CALLER_ERROR_STATUSES,
    CALL_COLUMNS,
    Connection,
    Limits,
    Request,
)

# Takes a root, the selected paths and some keys. Returns the HTTP status and a body of the form
# {"data": {ROOT: [documents]}}, or raises. It runs on the executors and does its own authentication.
# To see whether the service is up at all, it is called with a key that it has answered before, or else with none.
Transport = Callable[[str, Sequence[str], Sequence[str]], tuple[int, str]]

# The same for a service that can answer as of a past time. It also takes that time for each key.
DatedTransport = Callable[
    [str, Sequence[str], Sequence[str], Sequence[datetime]], tuple[int, str]
]

_KEY_MEMBER = FIELD_TRIALS.key_member
_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_RESPONSE_SCHEMA = f"""
    tpt_id_key string, rule_name string, share int, root string, documents array<string>, {CALL_COLUMNS},
    due_at timestamp, first_fetched_at timestamp
"""


def explode_key_rule_pairs(work: DataFrame) -> DataFrame:
    """One row per key of ``work`` and rule in its ``rule_names``."""
    return work.select(KEY, explode("rule_names").alias("rule_name"))


def fetch_documents(
    pairs: DataFrame,
    rules: Sequence[Rule],
    transport: Transport,
    limits: Limits = Limits(),
) -> DataFrame:
    """One row per key and ``rule_name``, with the outcome 'fetched', 'no_document' or 'failed'.

    A fetched row's ``body`` has the form of an answer for that key alone, with every value spelled as it came. A
    request that fails is halved until the keys at fault stand alone, so a key's outcome does not depend on its batch.
    A service that is down gets a bounded number of requests per connection, however many keys wait.
    """
    asks = pairs.selectExpr(
        KEY, "rule_name", "0 AS share", "array(timestamp_micros(0)) AS due_times"
    )
    return fetch_when_due(asks, rules, transport, limits).drop(
        "share", "due_at", "first_fetched_at"
    )


def fetch_when_due(
    asks: DataFrame,
    rules: Sequence[Rule],
    transport: Transport | DatedTransport,
    limits: Limits = Limits(),
    is_dated: bool = False,
) -> DataFrame:
    """Like ``fetch_documents``, for pairs with some ascending ``due_times``, which may lie in several ``share`` rows.

    The answer is that for the last time, ``due_at``. If it has documents, ``first_fetched_at`` is the earliest time
    that yields any. An ordinary service is asked once for all times. With one that ``is_dated`` the earliest is found
    by bisection, which takes documents that are there at one of the times to be there at the later ones.
    """
    selections = {rule.name: (rule.root, rule.selection) for rule in rules}
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def send(
        root: str, selection: Sequence[str], keys: Sequence[str], times: Sequence[int]
    ) -> tuple[int, str]:
        if not is_dated:
            return transport(root, selection, keys)
        return transport(
            root,
            selection,
            keys,
            [_EPOCH + timedelta(microseconds=time) for time in times],
        )

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _DocumentClient(send, Connection(limits))
        requests = _batch_fetch_tasks(
            chain.from_iterable(map(_iter_fetch_tasks, batches)),
            limits.keys_per_request,
        )
        for (rule_name, share, due_times), following in pairwise(
            chain(requests, [None])
        ):
            shared = {
                "rule_name": rule_name,
                "share": share,
                "root": selections[rule_name][0],
            }
            rows = client.fetch_when_due(
                *selections[rule_name], due_times, is_dated, is_last=not following
            )
            yield pa.RecordBatch.from_pylist(
                [row | shared for row in rows], arrow_schema
            )

    answers = (
        asks.select(KEY, "rule_name", "share", "due_times")
        .repartition(limits.n_connections, KEY, "share")
        .sortWithinPartitions("rule_name", "share", KEY)
        .mapInArrow(ask, schema)
    )
    return answers.selectExpr(
        KEY,
        "rule_name",
        "CASE WHEN documents IS NULL THEN 'failed' WHEN size(documents) = 0 THEN 'no_document' ELSE 'fetched' END"
        " AS outcome",
        "ifnull(array_size(documents), 0) AS n_documents",
        f"* EXCEPT ({KEY}, rule_name, root, documents)",
        """concat('{"data":{"', root, '":[', array_join(documents, ','), ']}}') AS body""",
    )


def _iter_fetch_tasks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, int, str, list[int]]]:
    """Each row's rule, share, key and due times. Few of the times are ever sent, so they stay microseconds."""
    times = batch["due_times"]
    micros = times.values.cast(pa.int64()).to_numpy()
    own = (
        micros[start:end].tolist() for start, end in pairwise(times.offsets.to_pylist())
    )
    return zip(*(batch[name].to_pylist() for name in ("rule_name", "share", KEY)), own)


def _batch_fetch_tasks(
    tasks: Iterable[tuple], n_keys: int
) -> Iterator[tuple[str, int, dict[str, list[int]]]]:
    """A rule's name, a share, and the due times of as many of its keys as one request takes."""
    for (rule_name, share), group in groupby(tasks, itemgetter(0, 1)):
        while due_times := {key: times for _, _, key, times in islice(group, n_keys)}:
            yield rule_name, share, due_times


class _DocumentClient:
    """The work of one connection. Its times are microseconds."""

    def __init__(
        self, transport: Callable[..., tuple[int, str]], connection: Connection
    ) -> None:
        self._transport = transport
        self._connection = connection
        self._known_good: Request | None = None

    def fetch_when_due(
        self,
        root: str,
        selection: Sequence[str],
        due_times: Mapping[str, Sequence[int]],
        is_dated: bool,
        is_last: bool,
    ) -> list[dict]:
        fetch = partial(self._fetch, root, selection, is_last=is_last)
        rows = fetch({key: times[-1] for key, times in due_times.items()})
        # The earliest time with documents lies within these places, and mostly is the very first.
        bounds = {
            key: (0, (len(due_times[key]) - 1) * is_dated)
            for key, row in rows.items()
            if row["documents"]
        }
        while tried := {
            key: low and (low + high) // 2
            for key, (low, high) in bounds.items()
            if low < high
        }:
            times = {key: due_times[key][place] for key, place in tried.items()}
            for key, row in fetch(times).items():
                low, high = bounds.pop(key)
                if row["is_outage"]:
                    rows[key] = row
                else:
                    bounds[key] = (
                        (low, tried[key])
                        if row["documents"]
                        else (tried[key] + 1, high)
                    )
        firsts = {key: due_times[key][high] for key, (_, high) in bounds.items()}
        return [
            row | {"due_at": due_times[key][-1], "first_fetched_at": firsts.get(key)}
            for key, row in rows.items()
        ]

    def _fetch(
        self,
        root: str,
        selection: Sequence[str],
        times: Mapping[str, int],
        is_last: bool,
    ) -> dict[str, dict]:
        """Both halves of a failed request are tried before either is halved again, and only single keys are retried."""

        def request(keys: list[str]) -> Request:
            send = partial(
                self._transport, root, selection, keys, [times[key] for key in keys]
            )
            return Request(send, partial(_parse_documents_by_key, root=root, keys=keys))

        rows, waiting = {}, deque([list(times)])
        while waiting:
            keys, probe = waiting.popleft(), self._known_good or request([])
            call = self._connection.call(
                request(keys),
                probe,
                len(keys) in (1, len(times)),
                is_last and not waiting,
            )
            if not call.error:
                self._known_good = request(keys[:1])
            elif (
                len(keys) > 1
                and not call.is_outage
                and call.http_status not in CALLER_ERROR_STATUSES
            ):
                waiting += keys[: len(keys) // 2], keys[len(keys) // 2 :]
                continue
            rows |= {
                key: call._asdict()
                | {KEY: key, "documents": call.content and call.content[key]}
                for key in keys
            }
        return rows


def _parse_documents_by_key(
    body: str, root: str, keys: Sequence[str]
) -> dict[str, list[bytes]] | None:
    """Each key's documents as JSON, or None if the answer is of no use."""
    documents = extract_documents(body, ("data", root), _KEY_MEMBER)
    if documents is None:
        return None
    by_key = {key: [] for key in keys}
    for key, text in documents:
        if key in by_key:
            by_key[key].append(text.encode(errors="backslashreplace"))
    return by_key


cloudpickle.register_pickle_by_value(sys.modules[__name__])
