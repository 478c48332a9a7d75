"""Column helpers with no direct equivalent in ``pyspark.sql.functions``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that its negation selects all remaining rows."""
    return coalesce(condition, lit(False))


def integer_divide(dividend: Column | str, divisor: Column | int | timedelta) -> Column:
    """Apply integer division to integers or intervals, without floating-point precision loss."""
    return call_function("div", dividend, lit(divisor))


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    entries = (lit(item) for pair in mapping.items() for item in pair)
    return try_element_at(create_map(*entries), key)


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so that they are not recomputed downstream.

    Predicate pushdown inlines projected expressions into every downstream filter. Generators are
    not inlined, so the columns are wrapped in a single-row generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
