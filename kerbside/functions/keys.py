"""Row keys of the trip table: ``<cid>_<rdt>``.

``rdt`` is a reverse timestamp: the maximum signed 64-bit integer minus the send time in epoch
milliseconds. Keys therefore sort by cluster and, within a cluster, newest first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    instr,
    length,
    lit,
    lpad,
    right,
    substr,
    try_subtract,
    when,
)

from kerbside.functions.clock import from_epoch_millis, datetime_to_millis

LONG_MAX = 9223372036854775807

# A timestamped key is a cluster ID, an underscore and a reverse timestamp between 2002 and 2034.
_TIMESTAMPED_KEY_PATTERN = r"^[0-9]+_9223370[0-9]{12}\z"
_RDT_DIGITS = 19

# Latest send time, in epoch milliseconds, that produces a valid timestamped key.
MAX_KEY_MILLIS = LONG_MAX - 9223370 * 10**12


def reverse_timestamp(millis: Column) -> Column:
    """Convert a send time in epoch milliseconds to a reverse timestamp (``rdt``)."""
    return (LONG_MAX - millis).cast("string")


def row_key(cid: Column, rdt: Column | str, digits: int = 1) -> Column:
    """Build a trip's row key. Zero-padding ``cid`` to ``digits`` keeps more than ten clusters sorted."""
    prefix = cid.cast("string")
    if digits > 1:
        prefix = lpad(prefix, greatest(lit(digits), length(prefix)), "0")
    return concat(prefix, lit("_"), rdt)


def key_suffix(key_col: str = "_id") -> Column:
    """Return the part of the key after the first underscore, or null if there is no underscore."""
    separator_pos = instr(key_col, "_")
    return when(separator_pos > 0, substr(key_col, separator_pos + 1))


def is_timestamped_key(key_col: str = "_id") -> Column:
    """Check whether a key matches the timestamped format, so that its send time can be extracted."""
    return col(key_col).rlike(_TIMESTAMPED_KEY_PATTERN)


def sent_millis(key_col: str = "_id") -> Column:
    """Extract the send time in epoch milliseconds. Assumes a valid timestamped key."""
    return try_subtract(
        lit(LONG_MAX), right(key_col, lit(_RDT_DIGITS)).try_cast("long")
    )


def sent_at(key_col: str = "_id") -> Column:
    """Extract the send time as a naive UTC timestamp, or null if the key is not timestamped."""
    return when(is_timestamped_key(key_col), from_epoch_millis(sent_millis(key_col)))


def format_row_key(cid: int, send_time: datetime, digits: int = 1) -> str:
    """Format the row key for ``cid`` and ``send_time`` as a Python string, for use as a range bound."""
    return f"{cid:0{digits}}_{LONG_MAX - datetime_to_millis(send_time)}"
