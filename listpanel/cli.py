"""Track changes to published watchlists: maintain a history, publish a panel and query both."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import sys
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listpanel.errors import ListPanelError
from listpanel.jobs import archive, journal, normal_form, state
from listpanel.jobs.backfill import backfill
from listpanel.jobs.intake import intake, intake_log
from listpanel.jobs.publication import Publication
from listpanel.jobs.refresh import refresh
from listpanel.jobs.retraction import retract_run, read_corrections
from listpanel.operators import records, series
from listpanel.plans.catalog import QUERIES
from listpanel.schemas import ADDRESSES, ENTITIES, METRICS
from listpanel.session import build_session, settings
from listpanel.sources.deliveries import Delivery
from listpanel.sources.scratch import materialize
from listpanel.sources.store import Release, Store
from listpanel.sources.tables import DataFolder
from listpanel.streaming import addresses, alerts, entity_addresses, readiness
from listpanel.streaming.refresh import start_refresh
from listpanel.streaming.runtime import KEEP_RELEASES_CONF

Command = Callable[[SparkSession, argparse.Namespace], None]

_STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    "refresh": lambda data, *args: start_refresh(data.streams(), *args),
    "readiness": lambda data, *args: readiness.start_readiness(data.streams(), *args),
    "alerts": lambda data, *args: alerts.start_alerts(data.stream(ENTITIES), *args),
    "address-ingest": lambda data, *args: addresses.start_ingest(
        data.stream(ADDRESSES), *args
    ),
    "monthly-counts": lambda data, *args: addresses.start_monthly_counts(
        data.stream(ADDRESSES), *args
    ),
    "new-listings": lambda data, *args: addresses.start_new_listings(
        data.stream(ADDRESSES), data.history(), *args
    ),
    "entity-addresses": lambda data, *args: entity_addresses.start_join(
        data.stream(ENTITIES), data.stream(ADDRESSES), *args
    ),
}

_POSITIONAL_ARGS: dict[str, dict[str, Any]] = {
    "feed_dir": {"help": "folder with the eight CSV files of a delivery"},
    "landing_dir": {"help": "folder with a folder like 2024-01-31 for each delivery"},
    "history_path": {"help": "the folder at which readers find the history"},
    "panel_path": {"help": "the file at which readers find the panel"},
    "data_dir": {"help": "folder with the Parquet input tables"},
    "state_dir": {"help": "folder in which the job keeps its releases"},
    "run_date": {
        "help": "download day, like 2024-01-31",
        "type": datetime.date.fromisoformat,
    },
    "country": {"help": "a country of the panel"},
    "query": {
        "help": "see the command 'queries'",
        "choices": QUERIES,
        "metavar": "query",
    },
    "job": {"choices": _STREAMS},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success, or print the error and return 1."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (ListPanelError, ValueError) as error:
        print(f"listpanel: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listpanel", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional, **_POSITIONAL_ARGS[positional])
        return subparser

    source_group = add_command("init", _init, "state_dir").add_mutually_exclusive_group(
        required=True
    )
    source_group.add_argument("--parquet", help="a Parquet history, used where it lies")
    source_group.add_argument("--csv", help="a CSV history, imported into the state")

    refresh_parser = add_command(
        "refresh", _refresh, "feed_dir", "state_dir", "run_date"
    )
    refresh_parser.add_argument(
        "--first-load", action="store_true", help="start a history if none exists"
    )
    validate_parser = add_command("validate", _validate, "feed_dir", "run_date")
    validate_parser.add_argument(
        "--quarantine", help="write the bad records to this new Parquet folder"
    )
    add_command("load", _load, "feed_dir", "state_dir", "run_date")

    intake_parser = add_command("intake", _intake, "landing_dir", "state_dir")
    intake_parser.add_argument(
        "--publish", nargs=2, metavar=("HISTORY_PATH", "PANEL_PATH")
    )
    intake_parser.add_argument(
        "--every", type=float, help="keep running, with so many seconds' pause"
    )
    add_command("publish", _publish, "state_dir", "history_path", "panel_path")
    add_command("normalise", _normalise, "state_dir")
    add_command("journal", _journal, "data_dir", "state_dir").add_argument(
        "--compact", action="store_true", help="then fold the stored changes in"
    )
    retract_parser = add_command(
        "retract", _retract, "data_dir", "state_dir", "run_date"
    )
    as_of_parser = add_command("as-of", _as_of, "state_dir", "run_date")

    add_command("backfill", _backfill, "data_dir", "state_dir").add_argument(
        "--min-share",
        type=float,
        help="hold back runs that shrank below this share, like 0.8",
    )
    stream_parser = add_command("stream", _stream, "job", "data_dir", "state_dir")
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often, like '1 hour'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work through a backlog in such steps"
    )
    for subparser in (intake_parser, stream_parser):
        subparser.add_argument(
            "--keep", type=int, help="expire the job's own releases but so many"
        )
    add_command("export", _export, "state_dir").add_argument(
        "--to",
        help="write history and panel, with their classic headers, to this new folder",
    )
    add_command("expired", _expired, "state_dir").add_argument(
        "--keep",
        type=int,
        default=3,
        help="the number of releases that must stay readable",
    )
    add_command("status", _status, "state_dir")

    series_parser = add_command("series", _series, "state_dir", "country")
    series_parser.add_argument("--metric", default="levels", choices=METRICS)
    query_parser = add_command("query", _query, "query", "data_dir")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    list_parsers = add_command("countries", _countries, "state_dir"), add_command(
        "log", _log, "state_dir"
    )
    for subparser in (
        series_parser,
        query_parser,
        retract_parser,
        as_of_parser,
        *list_parsers,
    ):
        subparser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=500, help="rows to print without --output"
        )

    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the state directory from an existing history."""
    store = Store(spark, args.state_dir)
    if args.csv:
        _print_release(state.import_history(store, args.csv))
    else:
        _print_release(state.adopt_history(store, args.parquet))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery into the history, then publish the history and panel."""
    paths = args.feed_dir, args.state_dir
    _print_release(refresh(spark, *paths, args.run_date, first_load=args.first_load))


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge or reject each new delivery in a landing directory and log the outcome."""
    publication = Publication(*args.publish) if args.publish else None
    paths = args.landing_dir, args.state_dir
    _print_release(intake(spark, *paths, publication=publication, keep=args.keep))
    while args.every is not None:
        time.sleep(args.every)
        intake(spark, *paths, publication=publication, keep=args.keep)


def _log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the intake outcome for each delivery."""
    _write_or_show(
        intake_log(Store(spark, args.state_dir).current()).orderBy("run_date"), args
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the current history and panel to fixed paths and print the backup paths."""
    release = Store(spark, args.state_dir).current()
    for backup_path in Publication(args.history_path, args.panel_path).publish(release):
        print(backup_path)


def _normalise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalise the current history into entity, address, alias and comment tables."""
    store = Store(spark, args.state_dir)
    _print_release(
        normal_form.save_normal_form(store, state.saved_history(store.current()))
    )


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retract a bad run from the history and panel, and show the corrections."""
    data = DataFolder(spark, args.data_dir)
    store = Store(spark, args.state_dir)
    release = retract_run(store, data.feeds(), data.runs, args.run_date)
    _write_or_show(read_corrections(release, args.run_date), args)


def _journal(spark: SparkSession, args: argparse.Namespace) -> None:
    """Journal the changes from each new run in the feed tables, retaining all past versions."""
    data = DataFolder(spark, args.data_dir)
    store = Store(spark, args.state_dir)
    release = journal.record_runs(store, data.history(), data.feeds(), data.runs)
    _print_release(journal.compact(store) if args.compact else release)


def _as_of(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the history as of a given date, reconstructed from the journal."""
    _write_or_show(
        journal.read_history_as_of(
            Store(spark, args.state_dir).current(), args.run_date
        ),
        args,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery into four typed feed tables."""
    delivery = Delivery(spark, args.feed_dir, args.run_date)
    _print_release(archive.load_delivery(Store(spark, args.state_dir), delivery))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show validation results for each file in a delivery, and fail if it is rejected."""
    delivery = Delivery(spark, args.feed_dir, args.run_date)
    validation_df = materialize(records.validate_deliveries(delivery.records()))
    validation_df.orderBy("file_name").show(truncate=False)
    if args.quarantine:
        records.bad_records(delivery.records()).write.parquet(args.quarantine)
    if not validation_df.first().accepted:
        raise delivery.refusal("a file is missing or has bad records")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the history from the runs in the feed tables."""
    data = DataFolder(spark, args.data_dir)
    store = Store(spark, args.state_dir)
    _print_release(backfill(store, data.feeds(), data.runs, min_share=args.min_share))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in the feed tables."""
    data = DataFolder(spark, args.data_dir, args.files_per_batch)
    with settings(
        spark, {} if args.keep is None else {KEEP_RELEASES_CONF: str(args.keep)}
    ):
        _STREAMS[args.job](
            data, Store(spark, args.state_dir), args.interval
        ).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the current history as CSV to the state directory or a given directory."""
    store = Store(spark, args.state_dir)
    if args.to:
        state.export_release(store.current(), args.to)
    else:
        _print_release(state.export_history(store))


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the paths that are not needed by any recent release or running job."""
    for path in Store(spark, args.state_dir).expired_paths(args.keep):
        print(path)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the current release and the directories it references."""
    _print_release(Store(spark, args.state_dir).current())


def _series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the time series for one country and metric from the published panel."""
    panel_df = state.saved_panel(Store(spark, args.state_dir).current())
    _write_or_show(
        series.checked_series(panel_df, args.country, args.metric, allowed=METRICS),
        args,
    )


def _countries(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the countries in the published panel."""
    panel_df = state.saved_panel(Store(spark, args.state_dir).current())
    _write_or_show(series.country_choices(panel_df), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    query = QUERIES[args.query]
    _write_or_show(
        query(spark, args.data_dir, **_parse_query_params(query, args.set)), args
    )


def _parse_query_params(
    query: Callable[..., DataFrame], overrides: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` overrides, casting each value to the type of the parameter's default."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    param_types = {
        parameter.name: type(parameter.default) for parameter in optional_params
    }
    params = {}
    for name, _, raw_value in (override.partition("=") for override in overrides):
        if name not in param_types:
            raise ValueError(
                f"unknown parameter {name!r}; this query has: {sorted(param_types)}"
            )
        params[name] = getattr(param_types[name], "fromisoformat", param_types[name])(
            raw_value
        )
    return params


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _print_release(release: Release) -> None:
    table_paths = {name: release.folders(name) for name in release.tables}
    print(
        json.dumps(
            {"release": release.number, **release.facts, "tables": table_paths},
            indent=2,
        )
    )
