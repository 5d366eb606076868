"""Command-line interface with subcommands for jobs, ad hoc SQL and named queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import audits, full_run, listings, sales
from tallyhouse.operators import profiling
from tallyhouse.plans.catalog import named_queries
from tallyhouse.session import build_session
from tallyhouse.sources import archive
from tallyhouse.sources.csv_format import SALES_FILES
from tallyhouse.sources.csv_records import list_files
from tallyhouse.sources.deliveries import read_raw_records
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ingest

# Jobs that only require an input directory and an output directory.
_FOLDER_JOBS = {
    "explore-listings": (listings.explore, "describe every column of listing files"),
    "clean-listings": (listings.clean, "clean listing files and export them as CSV"),
    "rebuild-dimensions": (
        sales.rebuild_dimensions,
        "derive customers, orders and products",
    ),
    "sales-report": (sales.sales_report, "store the sales report and its extracts"),
    "customer-analysis": (
        sales.customer_analysis,
        "store customer comparisons and rankings",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {args.command}", args.master)
    args.run(spark, args).show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Retail data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit's choice"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder with one subfolder per output"
    )
    output_parser.add_argument(
        "--database", default="default", help="catalog database of the tables"
    )
    io_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    io_parser.add_argument("--input", required=True, help="folder of CSV files")

    for name, (job, help_text) in _FOLDER_JOBS.items():
        command = commands.add_parser(name, parents=[io_parser], help=help_text)
        command.set_defaults(run=_run_folder_job, job=job)

    command = commands.add_parser(
        "load-lines", parents=[io_parser], help="load sales files to a table"
    )
    command.add_argument(
        "--table", default=sales.RAW_TABLE, help="name of the table to replace"
    )
    command.set_defaults(run=_load_lines)

    command = commands.add_parser(
        "audit-lines", parents=[io_parser], help="reconcile each sales file"
    )
    command.set_defaults(run=_audit_lines)

    command = commands.add_parser(
        "ingest-lines", parents=[io_parser], help="load new sales files once"
    )
    command.add_argument(
        "--interval", help='keep watching, for example every "1 minute"'
    )
    command.set_defaults(run=_ingest_lines)

    command = commands.add_parser(
        "run-all", parents=[output_parser], help="run or resume all batch jobs"
    )
    command.add_argument("--listings", required=True, help="folder of listing files")
    command.add_argument("--sales", required=True, help="folder of sales files")
    command.add_argument(
        "--stop-after", metavar="OUTPUT", help="the last output to build"
    )
    command.set_defaults(run=_run_all)

    command = commands.add_parser(
        "sql", parents=[output_parser], help="ask the stored tables in SQL"
    )
    command.add_argument("question")
    command.set_defaults(
        run=lambda spark, args: _create_warehouse(spark, args).sql(args.question)
    )

    command = commands.add_parser("query", help="run a named query on a data folder")
    command.add_argument(
        "name", choices=named_queries(), metavar="NAME", help='see "list"'
    )
    command.add_argument("--data", required=True, help="folder of the Parquet tables")
    command.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    command.set_defaults(run=_run_query)

    command = commands.add_parser(
        "restore", help="write archived records back to CSV files"
    )
    command.add_argument("archive", choices=archive.LAYOUTS)
    command.add_argument("--data", required=True, help="folder of the Parquet tables")
    command.add_argument("--output", required=True, help="new folder for the CSV files")
    command.set_defaults(run=_restore)

    commands.add_parser("list", help="list the named queries")
    return parser


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.output, args.database)


def _run_folder_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.job(_create_warehouse(spark, args), args.input)


def _load_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return sales.load(_create_warehouse(spark, args), args.input, args.table)


def _audit_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    records = read_raw_records(spark, args.input, SALES_FILES)
    return audits.audit_sales_records(_create_warehouse(spark, args), records)


def _ingest_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    path = _create_warehouse(spark, args).path("ingested_lines")
    stream = ingest.start_folder_ingest(
        spark, args.input, SALES_FILES, path, args.interval
    )
    stream.awaitTermination()
    return profiling.shape(ingest.ingested_rows(spark, path))


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _create_warehouse(spark, args)
    full_run.run_all(warehouse, args.listings, args.sales, args.stop_after)
    return full_run.count_output_rows(warehouse)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = named_queries()[args.name](spark, args.data)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    output_dir = archive.restore(spark, args.data, args.archive, args.output)
    return list_files(spark, output_dir)
