"""Run a predefined corpus query and write the result to a new directory as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction, signature

from tierlake.llm import queries
from tierlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    available_queries = {
        name: function
        for name, function in getmembers(queries, isfunction)
        if list(signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = ArgumentParser(prog="tierlake.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    available_queries[args.query](build_session(args.local), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
