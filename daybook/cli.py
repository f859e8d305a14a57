"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import logging
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.audits.stores import reconcile
from daybook.days import as_day, day_range
from daybook.operators.filters import filter_by_days
from daybook.plans.catch_up import backfill, resume
from daybook.plans.convert import convert
from daybook.plans.erase import erase_users, get_users_to_erase
from daybook.plans.extract import ResponseSource, extract, service_source
from daybook.plans.history import load_history
from daybook.plans.merge import merge_fetches
from daybook.plans.publish import publish_all_days, publish_changes, publish_parquet
from daybook.plans.requests import DEFAULT_PAGE_SIZE, plan_history
from daybook.plans.takeover import migrate_legacy_lake
from daybook.registry import discover_queries
from daybook.schemas import SCOPE_KEY, SCOPES_SCHEMA
from daybook.session import start_session
from daybook.sources.datasets import create_small_df
from daybook.sources.flat_files import read_day_files, read_day_parquet
from daybook.sources.http_client import HttpClient
from daybook.sources.lake import BRONZE_TABLE, Lake
from daybook.sources.run_log import EXTRACT
from daybook.sources.tables import ParquetTable
from daybook.sources.warehouse import Warehouse
from daybook.sources.zones import ColumnarZone, RawZone
from daybook.streaming.loads import convert_new_days

API_KEY_VARIABLE = "DAYBOOK_API_KEY"

Arguments = argparse.Namespace
# A command returns the days that it could not finish, if it works on days.
Command = Callable[[Lake, Arguments], list[date] | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if some day is left unfinished."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(
        f"daybook {args.command_name}"
    )
    if args.command_name == "query":
        _output_result(discover_queries()[args.name](spark, args.data_dir), args)
        return 0
    unfinished = args.command(_open_lake(spark, args), args)
    if unfinished:
        print("Unfinished days:", *unfinished)
    return 1 if unfinished else 0


def _load(lake: Lake, args: Arguments) -> list[date]:
    """Extract, convert and publish the days of a range that are not complete yet."""
    with _source(lake, args) as source:
        last_day = args.last_day or args.first_day
        report = backfill(
            lake, source, args.first_day, last_day, args.force, args.incremental
        )
    for day, action in report.actions.items():
        print(day, action)
    return report.days_that_are("failed")


def _extract(lake: Lake, args: Arguments) -> list[date]:
    """Fetch days and land their bodies in the raw zone."""
    days = day_range(args.first_day, args.last_day or args.first_day)
    with _source(lake, args) as source:
        runs = extract(source(days), lake.raw)
    return sorted(set(days) - {run.load_day for run in runs if run.passed})


def _merge(lake: Lake, args: Arguments) -> list[date]:
    """Fetch days and replace what the zones hold of them, scope by scope."""
    days = day_range(args.first_day, args.last_day or args.first_day)
    with _source(lake, args) as source:
        return merge_fetches(lake, source(days)).unfinished_days


def _history(lake: Lake, args: Arguments) -> None:
    """Fetch each scope's entries in one window, file them by day and publish."""
    plan = plan_history(
        _read_scopes(lake, args), args.url_template, args.since, args.before
    )
    print(
        len(load_history(lake, plan, _create_client(args), args.connections)),
        "days loaded",
    )


def _convert(lake: Lake, args: Arguments) -> None:
    """Convert days of the raw zone to Parquet."""
    convert(lake.raw, lake.columnar, args.days or None)


def _convert_new(lake: Lake, args: Arguments) -> None:
    """Convert the days that were landed since this command last ran."""
    convert_new_days(lake.raw, lake.columnar, f"{args.lake}/checkpoints/convert")


def _publish(lake: Lake, args: Arguments) -> None:
    """Replace the bronze table from all days of the columnar zone."""
    job = publish_changes if args.incremental else publish_all_days
    job(lake.columnar, lake.bronze)


def _resume(lake: Lake, _: Arguments) -> list[date]:
    """Finish the days that were landed but not published."""
    return [day for day, task in resume(lake).items() if task == EXTRACT]


def _import(lake: Lake, args: Arguments) -> None:
    """Bring a folder of <day>.json or <day>.parquet into the raw or the columnar zone."""
    if args.format == "parquet":
        lake.columnar.write_days(read_day_parquet(lake.spark, args.folder))
        return
    if not args.scope:
        raise SystemExit(
            "JSON files need their --scope, by which merges and erasures find them"
        )
    objects = read_day_files(lake.spark, args.folder, whole_files=args.whole_files)
    lake.raw.write_days(
        objects.withColumns(dict(zip(SCOPE_KEY, map(F.lit, args.scope), strict=True)))
    )


def _take_over(lake: Lake, args: Arguments) -> None:
    """Import <day>.json and parquet/<day>.parquet, convert the missing days and publish."""
    report = migrate_legacy_lake(lake, args.folder, tuple(args.scope))
    print(
        len(report.carried_days),
        "days carried over,",
        len(report.converted_days),
        "converted",
    )


def _register(lake: Lake, args: Arguments) -> None:
    """Create or replace a table from a Parquet file."""
    publish_parquet(args.path, lake.warehouse.table(args.name))


def _erase(lake: Lake, args: Arguments) -> None:
    """Remove the people whose erase_requested is true from the zones and the bronze table."""
    erase_users(lake, get_users_to_erase(lake.spark.read.parquet(args.people)))


def _inventory(lake: Lake, args: Arguments) -> None:
    """List the namespaces and tables with their sizes."""
    _output_result(lake.warehouse.inventory(), args)


def _obsolete(lake: Lake, _: Arguments) -> None:
    """List the bronze table's earlier folders, which no new query reads."""
    if isinstance(lake.bronze, ParquetTable) and lake.bronze.is_stored():
        for folder in lake.bronze.obsolete_publishes():
            print(folder.uri)


def _reconcile(lake: Lake, args: Arguments) -> None:
    """Compare each day's row counts across the stores."""
    _output_result(reconcile(lake).orderBy("load_day"), args)


def _sql(lake: Lake, args: Arguments) -> None:
    """Run a statement on the warehouse's tables."""
    _output_result(lake.spark.sql(args.statement), args)


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    lake = Lake.under(spark, args.lake)
    location = args.warehouse or lake.warehouse.folder.uri
    warehouse = Warehouse(spark, location, args.catalog, args.provider, args.prefix)
    warehouse.register_stored_tables()
    return replace(
        lake,
        raw=RawZone(spark, args.raw or lake.raw.folder.uri, args.raw_compression),
        columnar=ColumnarZone(
            spark, args.columnar or lake.columnar.folder.uri, args.keep_variants
        ),
        warehouse=warehouse,
        bronze_name=args.table,
    )


@contextmanager
def _source(lake: Lake, args: Arguments) -> Iterator[ResponseSource]:
    if args.responses:
        recorded = lake.spark.read.parquet(args.responses)
        yield lambda days: filter_by_days(recorded, days)
        return
    scopes = _read_scopes(lake, args)
    client = _create_client(args)
    with service_source(
        scopes, args.url_template, client, args.run_no, connections=args.connections
    ) as source:
        yield source


def _read_scopes(lake: Lake, args: Arguments) -> DataFrame:
    if not args.url_template:
        raise SystemExit("Fetching needs --url-template")
    if args.scopes:
        scopes = lake.spark.read.parquet(args.scopes)
    else:
        scopes = create_small_df(
            lake.spark, [(*args.scope, None, None, DEFAULT_PAGE_SIZE)], SCOPES_SCHEMA
        )
    if args.page_size is None:
        return scopes
    return scopes.withColumn("page_size", F.lit(args.page_size))


def _create_client(args: Arguments) -> HttpClient:
    return HttpClient(
        os.environ.get(API_KEY_VARIABLE, ""),
        requests_per_second=args.requests_per_second,
        page_parameter=args.page_parameter,
    )


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybook", description="Load and query time entries."
    )
    commands = parser.add_subparsers(
        dest="command_name", metavar="command", required=True
    )
    lake = _build_lake_options()
    fetch = _build_fetch_options()
    output = _build_output_options()

    def add(
        command: Command, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name,
            parents=[lake, *options],
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    load, publish = add(_load, fetch), add(_publish)
    load.add_argument("--force", action="store_true", help="load complete days again")
    for command in (load, publish):
        command.add_argument(
            "--incremental",
            action="store_true",
            help="swap changed days in place; not atomic",
        )
    add(_extract, fetch)
    add(_merge, fetch)
    history = add(_history, _build_service_options(recorded=False))
    history.add_argument("--since", type=as_day, help="the first day; default: open")
    history.add_argument(
        "--before", type=as_day, help="the day after the last; default: open"
    )
    conversion = add(_convert)
    conversion.add_argument("days", nargs="*", type=as_day, help="default: all days")
    add(_convert_new)
    add(_resume)
    flat = add(_import)
    flat.add_argument("format", choices=["json", "parquet"])
    flat.add_argument("folder")
    flat.add_argument("--scope", nargs=2, metavar=("WORKSPACE_ID", "USER_ID"))
    flat.add_argument(
        "--whole-files", action="store_true", help="keep each JSON file as one body"
    )
    old_lake = add(_take_over)
    old_lake.add_argument("folder")
    old_lake.add_argument(
        "--scope", nargs=2, metavar=("WORKSPACE_ID", "USER_ID"), required=True
    )
    register = add(_register)
    register.add_argument("path")
    register.add_argument("name", help="namespace.table")
    add(_erase).add_argument("people", help="Parquet with user_id and erase_requested")
    add(_inventory, output)
    add(_obsolete)
    add(_reconcile, output)
    add(_sql, output).add_argument("statement")

    query = commands.add_parser(
        "query", parents=[output], help="Run a ready-made query."
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="the folder of Parquet data sets that it reads")
    return parser


def _build_lake_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--lake", required=True, help="the location of all stores")
    for store in ("raw", "columnar", "warehouse"):
        options.add_argument(f"--{store}", help=f"default: <lake>/{store}")
    options.add_argument(
        "--raw-compression", default="none", help="a codec such as gzip"
    )
    options.add_argument("--table", default=BRONZE_TABLE, help="default: %(default)s")
    options.add_argument(
        "--catalog", default="spark_catalog", help="default: %(default)s"
    )
    options.add_argument(
        "--provider", help="the catalog's table format, such as iceberg"
    )
    options.add_argument(
        "--keep-variants", action="store_true", help="for fields of mixed types"
    )
    options.add_argument(
        "--prefix", default="", help="goes before the name of every namespace"
    )
    return options


def _build_fetch_options() -> argparse.ArgumentParser:
    options = _build_service_options(recorded=True)
    options.add_argument("first_day", type=as_day)
    options.add_argument(
        "last_day", type=as_day, nargs="?", help="inclusive; default: first_day"
    )
    options.add_argument(
        "--run-no", type=int, default=1, help="the scheduler's attempt number"
    )
    return options


def _build_service_options(recorded: bool) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--scopes", help="Parquet of the workspaces and users to fetch")
    source.add_argument("--scope", nargs=2, metavar=("WORKSPACE_ID", "USER_ID"))
    if recorded:
        source.add_argument(
            "--responses", help="Parquet of responses, in place of a fetch"
        )
    options.add_argument(
        "--url-template", help="a URL with {workspace_id} and {user_id}"
    )
    options.add_argument(
        "--page-parameter", default="page", help="default: %(default)s"
    )
    options.add_argument(
        "--page-size", type=int, help="default: the scope's own, or 1000"
    )
    options.add_argument("--connections", type=int, help="default: one per core")
    options.add_argument("--requests-per-second", type=float, help="per connection")
    return options


def _build_output_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without it"
    )
    return options
