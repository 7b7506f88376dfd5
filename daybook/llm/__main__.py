"""CLI entry point: run a corpus query on an input directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from daybook.llm import queries
from daybook.queries.catalog import get_public_functions
from daybook.scratch import temporary_scratch
from daybook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="daybook.llm",
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument("--inputs", required=True, help="folder of input datasets")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    with temporary_scratch():
        queries_by_name[args.query](build_session(), args.inputs).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
