"""Run one corpus query on a folder of tables, and print or store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from offerlens.catalog import get_module_queries
from offerlens.llm import queries
from offerlens.session import build_session
from offerlens.sources.stored import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m offerlens.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("corpus", help="the folder with the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="store the whole result as a table"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    result = queries_by_name[args.query](spark, args.corpus)
    if args.save:
        result = StoredTable(spark, args.save).replace(result)
    result.show()


if __name__ == "__main__":
    main()
