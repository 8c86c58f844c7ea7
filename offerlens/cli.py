"""Command-line interface: `import` builds a data directory; each named query is a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from offerlens.catalog import get_query_registry
from offerlens.session import build_session
from offerlens.sources import importing
from offerlens.sources.stored import StoredTable
from offerlens.sources.tables import Tables

# argparse settings for each optional query parameter.
QUERY_OPTIONS = {
    "output": {
        "help": "folder for the tables that the job stores (default: a fresh one)"
    },
    "platforms": {"nargs": "+", "help": "collect only these platforms"},
    "address_limit": {
        "type": int,
        "help": "collect only the first so many addresses of a list",
    },
    "report_only": {
        "action": "store_true",
        "help": "report on saved records without collecting",
    },
    "share": {"type": float, "help": "share of the addresses to draw"},
    "seed": {"type": int, "help": "seed of the draw"},
    "n_lists": {"type": int, "help": "address lists to deal the sample into"},
    "predict_from": {
        "type": date.fromisoformat,
        "help": "first day that is not trained on",
    },
    "load_from": {
        "type": date.fromisoformat,
        "help": "first day of arrival of the load to apply",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="offerlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    import_parser = subparsers.add_parser(
        "import", help="Build a data folder from JSON files."
    )
    import_parser.add_argument("data_dir", help="the data folder to create tables in")
    import_parser.add_argument(
        "--addresses", nargs="+", metavar="FILE", help="address lists"
    )
    import_parser.add_argument("--products", metavar="FILE", help="the product catalog")
    import_parser.add_argument(
        "--snapshots", nargs="+", metavar="FOLDER", help="folders of snapshots"
    )
    for name in importing.LABEL_TABLES:
        import_parser.add_argument(
            _flag(name), metavar="FILE", help=f"the rows of table {name}"
        )
    import_parser.set_defaults(handler=_run_import)

    for name, query in get_query_registry().items():
        doc = inspect.getdoc(query)
        query_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        query_parser.add_argument("data_dir", help="the folder with the input tables")
        query_parser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        query_parser.add_argument(
            "--save", metavar="PATH", help="store the whole result as a table"
        )
        for option in list(inspect.signature(query).parameters)[2:]:
            query_parser.add_argument(
                _flag(option), default=argparse.SUPPRESS, **QUERY_OPTIONS[option]
            )
        query_parser.set_defaults(handler=_run_query, query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger = logging.getLogger("offerlens")
    logger.setLevel(logging.INFO)
    try:
        arguments.handler(build_session(), arguments)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: value for name, value in vars(arguments).items() if name in QUERY_OPTIONS
    }
    result = arguments.query(spark, arguments.data_dir, **options)
    if arguments.save:
        result = StoredTable(spark, arguments.save).replace(result)
    result.show(arguments.rows, truncate=60)


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = Tables(spark, arguments.data_dir)
    for name in importing.LABEL_TABLES:
        if path := getattr(arguments, name):
            importing.import_labels(tables, name, path)
    if arguments.addresses:
        importing.import_addresses(tables, *arguments.addresses)
    if arguments.products:
        importing.import_products(tables, arguments.products)
    if arguments.snapshots:
        importing.import_snapshots(tables, *arguments.snapshots)
