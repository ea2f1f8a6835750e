"""Command-line interface. See ``python -m curbledger --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from curbledger.discovery import discover_queries
from curbledger.plans.bronze_layer import run_bronze
from curbledger.plans.gold_layer import run_gold
from curbledger.plans.nightly import RunResult, run_export, run_nightly
from curbledger.plans.settings import RunSettings
from curbledger.plans.silver_layer import Landed, run_silver
from curbledger.rules import MatchThresholds, Policy
from curbledger.session import build_session
from curbledger.sources.deliveries import Deliveries
from curbledger.sources.tables import read_table
from curbledger.storage.catalog import Database
from curbledger.storage.export import Warehouse
from curbledger.table_names import TableNames

STEPS = {
    "nightly": "run the four steps below in turn",
    "bronze": "land the deliveries as raw tables",
    "silver": "clean the bronze tables",
    "gold": "settle a year from the silver tables",
    "export": "publish the gold tables to the warehouse",
}


def _add_step_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "data_dir",
        help="folder of the input tables, among them the usage and marker lists",
    )
    add(
        "--files",
        help="ingest plain files from this folder instead of the staged tables",
    )
    add("--database", default=Database.name)
    add("--location", help="folder of the database's tables")
    add("--table-format", default=Database.table_format)
    add(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("KIND", "NAME"),
        help=f"another name for one of the tables {', '.join(asdict(TableNames()))}",
    )
    add("--warehouse", help="folder to export to; without it the export is skipped")
    add("--year", type=int, default=Policy.year)
    add(
        "--rate",
        type=float,
        default=Policy.rate_ils,
        help="ILS per square metre and day",
    )
    add(
        "--cap",
        type=float,
        default=Policy.cap_ils,
        help="most ILS per business and day",
    )
    add(
        "--near",
        type=float,
        default=MatchThresholds.near_m,
        help="metres for a regular match",
    )
    add(
        "--fallback",
        type=float,
        default=MatchThresholds.fallback_m,
        help="metres at most",
    )
    add(
        "--long",
        type=float,
        default=MatchThresholds.long_m,
        help="metres of a long segment",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "curbledger", description="Street closure compensation."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for step, help_text in STEPS.items():
        _add_step_options(subparsers.add_parser(step, help=help_text))
    subparsers.add_parser("list", help="list the queries with their purposes")
    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="as shown by 'list'"
    )
    query_parser.add_argument("data_dir", help="folder of the input tables")
    query_parser.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    return parser


def _run_step(spark: SparkSession, args: argparse.Namespace) -> RunResult:
    database = Database(args.database, args.location, table_format=args.table_format)
    settings = RunSettings.in_one_database(
        database,
        names=TableNames(**dict(args.table)),
        warehouse=Warehouse(args.warehouse) if args.warehouse else None,
        thresholds=MatchThresholds(args.near, args.fallback, args.long),
        policy=Policy(args.year, args.rate, args.cap),
    )
    ineligible_usages = read_table(spark, args.data_dir, "ineligible_usages")
    municipal_markers = read_table(spark, args.data_dir, "municipal_markers")

    def load_deliveries() -> Deliveries:
        if args.files:
            return Deliveries.from_files(spark, args.files)
        return Deliveries.from_tables(spark, args.data_dir)

    if args.command == "nightly":
        return run_nightly(
            spark, load_deliveries(), ineligible_usages, municipal_markers, settings
        )
    database.attach_stored_tables(spark)
    match args.command:
        case "bronze":
            tables = run_bronze(spark, load_deliveries(), settings)
        case "silver":
            tables = run_silver(
                spark, Landed.from_catalog(spark, settings), ineligible_usages, settings
            )
        case "gold":
            tables = run_gold(spark, municipal_markers, settings)
        case _:
            return RunResult({}, run_export(spark, settings), settings)
    return RunResult({args.command: tables}, [], settings)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Pipeline steps print each table's row count and return 1 if an export failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        df = discover_queries()[args.name](spark, args.data_dir)
        if args.output:
            df.write.parquet(args.output)
        else:
            df.show()
        return 0

    result = _run_step(spark, args)
    if result.layers:
        result.summary().show(truncate=False)
    for export in result.exports:
        print(f"{export.table}: {'FAILED' if export.error else 'exported'}")
    return int(any(export.error for export in result.exports))


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    sys.exit(main())
