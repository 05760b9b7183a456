"""Finding the named queries and their SQL definitions."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from quotemill.plans import (
    charts,
    learning,
    live,
    market,
    pages,
    quality,
    service,
    stores,
    topic,
)

Query = Callable[..., DataFrame]
AREAS = (pages, topic, live, stores, service, quality, charts, market, learning)


def named_queries() -> dict[str, Query]:
    """All named queries, by name."""
    return {
        name: function
        for area in AREAS
        for name, function in vars(area).items()
        if inspect.isfunction(function)
        and function.__module__ == area.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """One DuckDB statement over the datasets that gives the query's result; None if it has no SQL.

    A SQL file may use the relations defined in the `shared` folder, which are put in front of it.
    """
    file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not file.is_file():
        return None
    shared = {
        f.name.removesuffix(".sql"): f
        for f in (resources.files(__package__) / "shared").iterdir()
    }
    needed: dict[str, str] = {}

    def read(source) -> str:
        text = source.read_text(encoding="utf-8")
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", text):
            if name in shared and name not in needed:
                needed[name] = read(shared[name])
        return text

    body = read(file)
    relations = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in needed.items()
    )
    return f"WITH {relations}\nSELECT * FROM (\n{body})" if needed else body
