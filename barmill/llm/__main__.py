"""Run a built-in corpus query against a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from barmill.llm import queries
from barmill.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and either write the result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="barmill.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds <table>.parquet for each table",
    )
    parser.add_argument(
        "--output", help="a new folder for the result (default: show its first rows)"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](get_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
