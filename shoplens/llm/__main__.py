"""Apply one corpus operator to a data folder, and publish its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from shoplens.llm import queries
from shoplens.session import build_session
from shoplens.sources.sinks import write_parquet
from shoplens.sources.versions import publish


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m shoplens.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:<25} {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of those below"
    )
    parser.add_argument(
        "--data", required=True, help="a folder of named Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder that results are published in"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    with publish(spark, args.output) as run_dir:
        result = write_parquet(queries_by_name[args.name](spark, args.data), run_dir)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
