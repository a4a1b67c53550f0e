"""The command line: run the refresh, print the reports, or run one query."""

import argparse
import logging
from collections.abc import Sequence

from kerbline.config import load_config
from kerbline.plans.analysis import register_gold_view, build_standard_reports
from kerbline.plans.layers import GoldFiles
from kerbline.plans.refresh import rebuild_gold, rebuild_silver, run_refresh
from kerbline.queries.catalog import all_queries
from kerbline.session import build_session
from kerbline.sources.writers import replace_table


def _run_refresh(args: argparse.Namespace) -> None:
    config = load_config(args.config)
    job = {None: run_refresh, "silver": rebuild_silver, "gold": rebuild_gold}[args.only]
    job(build_session(args.master), config)


def _run_report(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    gold = register_gold_view(spark, GoldFiles.under(args.gold).parquet)
    reports = (
        {args.sql: spark.sql(args.sql)} if args.sql else build_standard_reports(gold)
    )
    for title, report in reports.items():
        print(title)
        report.show(args.rows, truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](build_session(args.master), args.data)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:33}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print of each table"
    )
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild silver and gold from the sources"
    )
    refresh_parser.add_argument("config", help="TOML file with the folders and sources")
    refresh_parser.add_argument(
        "--only",
        choices=["silver", "gold"],
        help="rebuild one layer from the one before",
    )
    refresh_parser.set_defaults(run=_run_refresh)

    report_parser = subparsers.add_parser(
        "report", help="print the standard reports on a published gold table"
    )
    report_parser.add_argument("gold", help="the gold folder")
    report_parser.add_argument(
        "--sql", help="run this statement on the view gold_data instead"
    )
    report_parser.set_defaults(run=_run_report)

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of raw tables"
    )
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="a name from the list command",
    )
    query_parser.add_argument("data", help="the folder of raw Parquet tables")
    query_parser.add_argument(
        "--output", help="store the result here as Parquet instead of printing it"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that the process exits with a non-zero code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
