"""The command line: ``python -m fieldgauge --help``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.frames import create_literal_df
from fieldgauge.functions.keys import KEY
from fieldgauge.jobs import loads
from fieldgauge.jobs.runs import Run
from fieldgauge.operators import records
from fieldgauge.operators.lineage import Cohort
from fieldgauge.plans import (
    call_log,
    changes,
    dashboards,
    lineage,
    models,
    scores,
    store,
)
from fieldgauge.scoring.rules import DEFAULT_REGION
from fieldgauge.scoring.scorer import build_profile_report
from fieldgauge.session import build_session
from fieldgauge.sinks.files import write_table
from fieldgauge.sinks.items import read_items, write_items
from fieldgauge.sinks.mirror import DocumentMirror
from fieldgauge.sinks.results import CurrentResults, ResultStore
from fieldgauge.sizing import KeySet
from fieldgauge.sources import schemas
from fieldgauge.sources.csv_files import read_key_list
from fieldgauge.sources.database import Connection, DatabaseTables
from fieldgauge.sources.remote import Limits
from fieldgauge.sources.scoring_service import OutsideScorer
from fieldgauge.sources.tables import Tables
from fieldgauge.streaming.calls import FetchScoreMatchJob, ServiceHealthJob
from fieldgauge.streaming.changes import (
    ChangeWindowsJob,
    CleanChangesJob,
    EditSessionsJob,
)
from fieldgauge.streaming.fetching import RETRY_DELAYS, FetchingScoring, heartbeat
from fieldgauge.streaming.job import StreamJob
from fieldgauge.streaming.results import RegressionAlertsJob, ScoreTotalsJob
from fieldgauge.streaming.scoring import LiveScoring

Command = Callable[[Tables, Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (scores, dashboards, changes, lineage, call_log, store, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

STREAM_JOBS: dict[str, Callable[[Tables, str], StreamJob]] = {
    "scoring": LiveScoring,
    "clean-changes": lambda tables, folder: CleanChangesJob(tables.spark, folder),
    "change-windows": lambda tables, folder: ChangeWindowsJob(tables.spark, folder),
    "edit-sessions": lambda tables, folder: EditSessionsJob(tables.spark, folder),
    "score-totals": lambda tables, folder: ScoreTotalsJob(tables.spark, folder),
    "regression-alerts": lambda tables, folder: RegressionAlertsJob(
        tables.spark, folder
    ),
    "fetch-score-match": lambda tables, folder: FetchScoreMatchJob(
        tables.spark, folder, tables.rules()
    ),
    "service-health": lambda tables, folder: ServiceHealthJob(tables.spark, folder),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("fieldgauge").setLevel(logging.INFO)
    options.command(_build_tables(spark or build_session(), options), options).show(
        truncate=60
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fieldgauge", description="Completeness scoring for field-trial documents."
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder in which the command writes its tables"
    )
    parser.add_argument(
        "--jdbc-url", help="read the change log, catalog and codes from this database"
    )
    parser.add_argument(
        "--jdbc-properties", type=Path, help="JSON file of connection properties"
    )
    parser.add_argument(
        "--overlay", help="folder of tables that stand in for those of the same name"
    )
    parser.add_argument(
        "--profiles",
        help="Parquet table that states region, trial and indication for some keys",
    )
    parser.add_argument(
        "--default-region", default=DEFAULT_REGION, help="the region of all other keys"
    )
    parser.add_argument(
        "--rate",
        type=float,
        default=Limits.requests_per_second,
        help="requests a second to a service",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, command: Command) -> ArgumentParser:
        subparser = commands.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    _add_cohort_arguments(add("run", _run))

    names = add("query", _query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in QUERIES.items():
        query = names.add_parser(name, help=function.__doc__.splitlines()[0])
        if "store_dir" in inspect.signature(function).parameters:
            query.add_argument(
                "--store",
                dest="store_dir",
                help="read the records that runs wrote to this folder",
            )

    stream = add("stream", _stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    fetching = add("stream-fetching", _stream_fetching)
    fetching.add_argument(
        "transport", type=resolve_name, help="module:function that calls the service"
    )
    fetching.add_argument(
        "--retry-hours",
        nargs="+",
        type=_hours,
        default=RETRY_DELAYS,
        help="by default 5, 10 and 15",
    )
    fetching.add_argument(
        "--until", type=datetime.fromisoformat, help="move the clock on to this time"
    )
    for job in (stream, fetching):
        job.add_argument("source", help="folder into which Parquet files are delivered")
        job.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    lookup = add("lookup", _lookup)
    lookup.add_argument("keys", nargs="+")
    lookup.add_argument("--records", type=int, default=1, help="records per key")

    add("score", _score)
    add("consolidate", _consolidate).add_argument(
        "--into", help="start a new store in this folder instead"
    )
    add("write-items", _write_items).add_argument(
        "--max-bytes", type=int, default=records.MAX_RECORD_BYTES
    )
    add("read-items", _read_items).add_argument("items", help="folder of the items")
    add("lay-out-by-key", _lay_out_by_key)
    add("load-documents", _load_documents).add_argument(
        "files", help="folder of JSON-lines files"
    )
    _add_time_range_arguments(add("extract", _extract))
    add("merge-results", _merge_results).add_argument(
        "batch", help="Parquet file or folder of result records"
    )
    add("mirror", _mirror).add_argument(
        "batch", help="Parquet file or folder of logged service calls"
    )
    add("load-weights", _load_weights).add_argument(
        "files", help="a <version>.csv file, or a folder of them"
    )
    add("load-mappings", _load_mappings).add_argument(
        "files", nargs="+", metavar="RULE=FILE"
    )

    fetch = add("fetch", _fetch)
    fetch.add_argument("csv", help="headed CSV file of keys and their doc_type")
    fetch.add_argument(
        "transport", type=resolve_name, help="module:function that calls the service"
    )
    fetch.add_argument(
        "--resume",
        action="store_true",
        help="ask only for what the last attempt got no answer to",
    )
    return parser


def _add_cohort_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="run time, by default now; repeat it to retry a run",
    )
    parser.add_argument(
        "--transport",
        type=resolve_name,
        help="module:function with which to fetch the documents",
    )
    parser.add_argument(
        "--scorer",
        type=resolve_name,
        help="module:function that calls an outside scorer",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="ask only for what the last attempt got no answer to",
    )
    kinds = parser.add_subparsers(required=True, metavar="KIND")

    def add(
        method: Callable,
        arguments: Callable[[SparkSession, Namespace], tuple] = lambda *_: (),
    ) -> ArgumentParser:
        kind = kinds.add_parser(method.__name__.replace("_", "-"), help=method.__doc__)
        kind.set_defaults(method=method, arguments=arguments)
        return kind

    add(Run.scheduled)
    add(Run.catch_up)
    add(Run.quick_check, lambda _, o: (o.changes,)).add_argument(
        "--changes", type=int, default=10
    )

    window = add(Run.window, lambda _, o: (o.start, o.end, o.rules))
    _add_time_range_arguments(window)
    window.add_argument("--rules", nargs="+", help="the rules to apply, by default all")

    given = add(Run.given_keys, lambda spark, o: (read_key_list(spark, o.csv),))
    given.add_argument("csv", help="headed CSV file of keys")

    backfill = add(Run.backfill, lambda _, o: (o.csv, o.year))
    items = add(
        Run.explicit_items,
        lambda spark, o: (read_key_list(spark, o.csv, [KEY, "doc_type"]), o.year),
    )
    for kind in (backfill, items):
        kind.add_argument("csv", help="headed CSV file of keys")
        kind.add_argument("year", type=int, help="the year to store the results under")

    cohort = add(
        Run.cohort_backfill, lambda _, o: (Cohort(o.suffixes, o.years, o.statuses),)
    )
    cohort.add_argument("--suffixes", nargs="+", help="by default any")
    cohort.add_argument("--years", nargs="+", type=int, help="by default any")
    cohort.add_argument("--statuses", nargs="+", default=Cohort.statuses)


def _add_time_range_arguments(parser: ArgumentParser) -> None:
    for bound in ("start", "end"):
        parser.add_argument(
            bound,
            type=datetime.fromisoformat,
            help="ISO time, included; UTC unless it names a zone",
        )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _limits(options: Namespace) -> Limits:
    return Limits(requests_per_second=options.rate)


def _build_tables(spark: SparkSession, options: Namespace) -> Tables:
    choices = {
        "overlay_dir": options.overlay,
        "profiles": (
            spark.read.schema(schemas.DECLARED_PROFILES_SCHEMA).parquet(
                options.profiles
            )
            if options.profiles
            else None
        ),
        "default_region": options.default_region,
    }
    if not options.jdbc_url:
        return Tables(spark, options.data, **choices)
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return DatabaseTables(
        spark, options.data, Connection(options.jdbc_url, properties), **choices
    )


def _run(tables: Tables, options: Namespace) -> DataFrame:
    """Score a set of keys, store the results and account for every key."""
    run_time = options.at or datetime.now(timezone.utc)
    scorer = options.scorer and OutsideScorer(options.scorer)
    run = Run(
        tables,
        run_time,
        options.output,
        options.transport,
        _limits(options),
        scorer,
        options.resume,
    )
    outcomes = options.method(run, *options.arguments(tables.spark, options))
    return (
        outcomes.groupBy("rule_name", "outcome").count().orderBy("rule_name", "outcome")
    )


def _query(tables: Tables, options: Namespace) -> DataFrame:
    """Run a named query and save its result under reports/."""
    if options.overlay or options.profiles or options.default_region != DEFAULT_REGION:
        raise SystemExit(
            "named queries read only --data; use the commands score or run instead"
        )
    function = QUERIES[options.name]
    folders = {
        "output_dir": options.output,
        "store_dir": getattr(options, "store_dir", None),
    }
    taken = {
        name: folder
        for name, folder in folders.items()
        if name in inspect.signature(function).parameters
    }
    return write_table(
        function(tables.spark, options.data, **taken),
        f"{options.output}/reports/{options.name}",
    )


def _stream(tables: Tables, options: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    return _run_stream_job(
        STREAM_JOBS[options.name](tables, f"{options.output}/streams/{options.name}"),
        options,
    )


def _stream_fetching(tables: Tables, options: Namespace) -> DataFrame:
    """Start or resume the stream that fetches and scores changed documents, and retries those not there yet."""
    if options.until:
        heartbeat(tables.spark, options.source, options.until)
    folder = f"{options.output}/streams/fetching"
    return _run_stream_job(
        FetchingScoring(
            tables, folder, options.transport, options.retry_hours, _limits(options)
        ),
        options,
    )


def _run_stream_job(job: StreamJob, options: Namespace) -> DataFrame:
    job.follow(options.source, options.every)
    return job.result()


def _score(tables: Tables, options: Namespace) -> DataFrame:
    """Score all documents, each under its stated profile, and save the scores under reports/."""
    return write_table(
        build_profile_report(tables.corpus()), f"{options.output}/reports/scores"
    )


def _consolidate(tables: Tables, options: Namespace) -> DataFrame:
    """Merge the writes of the output folder's store into one table, and list the folders that this makes needless."""
    results = ResultStore(tables.spark, options.output)
    results.consolidate(options.into)
    needless = create_literal_df(
        tables.spark,
        [{"folder": folder} for folder in results.superseded()],
        "folder string",
    )
    return write_table(needless, f"{options.output}/reports/superseded")


def _write_items(tables: Tables, options: Namespace) -> DataFrame:
    """Write the stored results as checked items of a bounded size."""
    return (
        write_items(tables.stored_results(), options.output, options.max_bytes)
        .groupBy("n_parts")
        .count()
    )


def _read_items(tables: Tables, options: Namespace) -> DataFrame:
    """Put records together from their items, and set aside those that lost a part."""
    return (
        read_items(tables.spark, options.items, options.output).groupBy("state").count()
    )


def _lay_out_by_key(tables: Tables, options: Namespace) -> DataFrame:
    """Copy the catalog, the documents and the stored results in a layout from which a run reads only its keys."""
    return loads.lay_out_by_key(tables, options.output)


def _load_documents(tables: Tables, options: Namespace) -> DataFrame:
    """Load and score an export of the document service, and set its bad lines aside."""
    return write_table(
        loads.load_documents(tables, options.files, options.output),
        f"{options.output}/reports/export",
    )


def _lookup(tables: Tables, options: Namespace) -> DataFrame:
    """Show the leading records that runs have stored for some keys."""
    keys = KeySet(
        create_literal_df(
            tables.spark, [{KEY: key} for key in set(options.keys)], f"{KEY} string"
        )
    )
    entries = records.look_up_entries(
        ResultStore(tables.spark, options.output).history(keys), keys, options.records
    )
    return entries.orderBy(KEY, "place", "rule_name")


def _extract(tables: Tables, options: Namespace) -> DataFrame:
    """Save the catalog type and year of the keys changed between two times."""
    return loads.extract_changed(tables, options.start, options.end, options.output)


def _merge_results(tables: Tables, options: Namespace) -> DataFrame:
    """Merge a batch of records into the table of current results."""
    current = CurrentResults(tables.spark, f"{options.output}/current_results")
    batch_id = current.merge(
        tables.spark.read.schema(schemas.STORED_RESULTS_SCHEMA).parquet(options.batch)
    )
    return current.merge_report(batch_id).groupBy("action").count()


def _mirror(tables: Tables, options: Namespace) -> DataFrame:
    """Merge a batch of the service's answers into the local copy of the documents."""
    mirror = DocumentMirror(tables.spark, f"{options.output}/mirror", tables.rules())
    mirror.merge(
        tables.spark.read.schema(schemas.SERVICE_CALLS_SCHEMA).parquet(options.batch)
    )
    return (
        mirror.read()
        .groupBy("rule_name", "state")
        .count()
        .orderBy("rule_name", "state")
    )


def _load_weights(tables: Tables, options: Namespace) -> DataFrame:
    """Validate weights files and load them into a table."""
    return loads.load_weights(tables.spark, options.files, options.output)


def _load_mappings(tables: Tables, options: Namespace) -> DataFrame:
    """Validate mapping files and write a rule registry that uses them."""
    return loads.load_mappings(
        tables, dict(pair.split("=", 1) for pair in options.files), options.output
    )


def _fetch(tables: Tables, options: Namespace) -> DataFrame:
    """Fetch the documents of a list of keys from the document service."""
    items = read_key_list(tables.spark, options.csv, [KEY, "doc_type"])
    fetched = loads.fetch_items(
        tables,
        items,
        options.transport,
        options.output,
        _limits(options),
        options.resume,
    )
    return fetched.groupBy("outcome").count()
