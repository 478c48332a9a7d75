"""Strict parsers for timestamps and numbers in files and messages.

Spark's casts are lenient: they accept ``2025-3-1``, ``1.5d``, ``0x1p3`` and ``NaN``. These parsers
validate the format first and return null for malformed input, regardless of ANSI mode.

They return SQL strings rather than columns because the message parser built from them is also
used as the body of a SQL function.
"""

from __future__ import annotations

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses ``yyyy-MM-dd HH:mm:ss``; malformed or invalid times become null."""
    return f"IF({expr} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({expr} AS TIMESTAMP_NTZ), NULL)"


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a double; malformed input becomes null.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
    Values that overflow a double become infinite; see :func:`finite_sql`.
    """
    return f"IF({expr} RLIKE r'{_DECIMAL_PATTERN}', try_cast({expr} AS DOUBLE), NULL)"


def finite_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"IF(abs({expr}) < double('Infinity'), {expr}, NULL)"
