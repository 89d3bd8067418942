"""Run one training-data query: ``python -m courtside.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from courtside.llm import queries
from courtside.session import build_session

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(function)}" for name, function in _QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="courtside.llm",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=_QUERIES, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    _QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
