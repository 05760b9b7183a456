"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, binding `value` to a lambda variable instead of inlining it at every reference."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(*columns: Column) -> Column:
    """Return a generator that adds `columns` to each row and blocks predicate pushdown on them.

    A filter on an ordinary projected column is pushed below the projection, which evaluates the expression
    a second time. It cannot be pushed below a generator.
    """
    return inline(array(struct(*columns)))
