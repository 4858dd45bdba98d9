"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.llm import queries
from tillstream.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    by_name = {query.__name__: query for query in queries.ALL_QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm",
        description=__doc__,
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(query)}"
            for name, query in by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=by_name, metavar="QUERY")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the corpus tables"
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="a folder that does not exist yet",
    )
    args = parser.parse_args(argv)
    by_name[args.query](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
