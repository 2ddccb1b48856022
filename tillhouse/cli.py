"""The command line: `python -m tillhouse COMMAND STORE ...`, or the same arguments after `spark-submit`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.loads.backlog import load_sales_backlog
from tillhouse.loads.inbox import (
    FEED_LOADERS,
    load_folder,
    load_inbox,
    reject_unsupported_files,
)
from tillhouse.operators.joins import union_all
from tillhouse.orders.postings import process_call_log
from tillhouse.plans.catalog import register_all
from tillhouse.schemas import SCHEMAS
from tillhouse.session import build_session
from tillhouse.sources.constraints import ConstraintError
from tillhouse.sources.csv_feeds import read_feed
from tillhouse.sources.remote import RemoteDatabase
from tillhouse.sources.store import ConcurrentCommitError, Store
from tillhouse.streaming import feeds, ledgers, orders, purchases
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import read_stream, start
from tillhouse.warehouse.extract import NORMALISED_LAYOUT, SAME_LAYOUT, extract
from tillhouse.warehouse.refresh import control_totals, refresh

QUERY_PACKAGES = (
    "plans",
    "sources",
    "loads",
    "orders",
    "warehouse",
    "audits",
    "reports",
    "streaming",
    "models",
)
REMOTE_LAYOUTS = {"same": SAME_LAYOUT, "normalised": NORMALISED_LAYOUT}
STREAM_JOBS = {
    job.name: job
    for job in (
        ledgers.STOCK_ON_HAND,
        ledgers.BANK_BALANCE,
        ledgers.DAILY_TAKINGS,
        purchases.PURCHASE_MATCHES,
        feeds.CUSTOMERS,
        feeds.SALES,
        orders.ORDER_STATUS,
    )
}
EXIT_FILES_REJECTED = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0, 1 on failure, or `FILES_REFUSED` if a load ran but refused some file."""
    options = _build_parser().parse_args(arguments)
    try:
        return options.run(build_session(options.master), options) or 0
    except (
        FileNotFoundError,
        AnalysisException,
        ConcurrentCommitError,
        ConstraintError,
    ) as mistake:
        raise SystemExit(f"tillhouse: {mistake}") from mistake


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's `queries` module."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a folder of one feed's CSV files."""
    return _report_files(
        load_folder(spark, options.feed, options.folder, options.store).files, options
    )


def _backlog(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a large folder of sales files in several commits; run it again to resume."""
    store = Store.open(spark, options.store)
    results = load_sales_backlog(
        store, read_feed(spark, options.folder, "sales"), options.commits
    )
    verdicts = [result.files for result in results]
    return _report_files(
        union_all(
            [*verdicts, reject_unsupported_files(spark, options.folder, "sales")]
        ),
        options,
    )


def _inbox(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a folder with files of all four feeds, then refresh the warehouse."""
    _, files = load_inbox(spark, options.folder, options.store)
    return _report_files(files, options)


def _calls(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the order calls of a Parquet log that were not applied yet."""
    calls = spark.read.schema(SCHEMAS["shop_calls"]).parquet(options.log)
    verdicts = process_call_log(Store.open(spark, options.store), calls).verdicts
    _write_or_show(
        verdicts.groupBy("call_type", "outcome", "reason")
        .count()
        .orderBy("call_type", "reason"),
        options,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the warehouse."""
    store = Store.open(spark, options.store)
    warehouse = (
        Store.open(spark, options.warehouse, create=True)
        if options.warehouse
        else store
    )
    _write_or_show(control_totals(refresh(store, warehouse)), options)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill the store and its warehouse from a database, over JDBC."""
    settings = json.loads(Path(options.settings).read_text())
    remote = RemoteDatabase(spark, settings.pop("url"), settings, options.connections)
    store = extract(
        remote,
        Store.open(spark, options.store, create=True),
        REMOTE_LAYOUTS[options.layout],
    )
    _write_or_show(control_totals(store), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run or resume a streaming job on folders in which Parquet files land."""
    job = STREAM_JOBS[options.job]
    if len(options.folders) != len(job.sources):
        raise SystemExit(
            f"{job.name} needs one folder for each of: {', '.join(job.sources)}"
        )
    streams = [
        read_stream(spark, folder, table, options.files)
        for folder, table in zip(options.folders, job.sources)
    ]
    store = Store.open(spark, options.store, create=True)
    if options.backfill:
        store = replay(job, store)
    start(job, store, streams, options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query. One that writes does so on a branch and leaves the store as it is."""
    _write_or_show(discover_queries()[options.name](spark, options.store), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL over the store's tables, views and lookup functions."""
    register_all(Store.open(spark, options.store))
    _write_or_show(spark.sql(options.statement), options)


def _report_files(files: DataFrame, options: argparse.Namespace) -> int:
    report = files.select(
        "feed",
        "file_name",
        "accepted",
        "total_rows",
        "bad_rows",
        "first_bad_line",
        "error",
    )
    _write_or_show(report.orderBy("accepted", "file_name"), options)
    return 0 if files.filter("NOT accepted").isEmpty() else EXIT_FILES_REJECTED


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail ledgers and warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument("store", help="location of the tables")
        added.add_argument("--master", help="Spark master, unless spark-submit sets it")
        added.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        added.add_argument(
            "--rows", type=int, default=40, help="rows of the result to show"
        )
        return added

    load = command(_load)
    load.add_argument("feed", choices=FEED_LOADERS)
    load.add_argument("folder")

    backlog = command(_backlog)
    backlog.add_argument("folder")
    backlog.add_argument("--commits", type=int, default=10)

    command(_inbox).add_argument("folder")
    command(_calls).add_argument("log")
    command(_refresh).add_argument("--warehouse", help="publish to this store instead")

    remote = command(_extract)
    remote.add_argument(
        "settings",
        help="JSON file with the JDBC url and further reader options, such as the login",
    )
    remote.add_argument("--layout", choices=REMOTE_LAYOUTS, default="same")
    remote.add_argument(
        "--connections", type=int, default=8, help="parallel reads per table"
    )

    stream = command(_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("folders", nargs="+")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--backfill",
        action="store_true",
        help="on the first run, start with the stored rows",
    )
    stream.add_argument("--files", type=int, help="most files per batch")

    command(_query).add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command(_sql).add_argument("statement")
    return parser
