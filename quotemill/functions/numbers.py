"""Validation and conversion of prices and other numeric values."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, when

_DECIMAL = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(col_name: str) -> Column:
    """Check whether a column is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def is_positive(col_name: str) -> Column:
    """Check whether a column is finite and greater than 0."""
    return (col(col_name) > 0) & (col(col_name) < math.inf)


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to the range [-limit, limit], preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def pair_sort_key(primary: Column, secondary: Column) -> Column:
    """Pack a pair of bigints into a single numeric sort key.

    `max_by` over a struct forces sort-based aggregation, whereas a numeric key allows hash aggregation.
    """
    return primary.cast("decimal(19,0)") * lit(Decimal(2**64)) + secondary.cast(
        "decimal(19,0)"
    )


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal as a double; null if invalid. A plain cast would also accept `1d`, `inf` and `0x1p3`."""
    return regexp_extract(text, _DECIMAL, 1).try_cast("double")
