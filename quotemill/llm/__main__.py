"""Command-line entry point for the corpus queries: `python -m quotemill.llm --help`."""

from __future__ import annotations

import inspect
from collections.abc import Sequence

from quotemill import cli
from quotemill.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query."""
    query_functions = [
        query
        for _, query in inspect.getmembers(queries, inspect.isfunction)
        if inspect.getmodule(query) is queries
    ]
    parser, _ = cli.build_job_parser(
        query_functions, "python -m quotemill.llm", "Training-data queries on Spark."
    )
    cli.main(argv, parser)


if __name__ == "__main__":
    main()
